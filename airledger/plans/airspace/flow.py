"""Rank airspace cells by traffic flow."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.graph import page_rank
from airledger.operators.sequences import with_previous
from airledger.operators.sightings import airborne_positions
from airledger.plans.airspace.grid import DegreeGrid
from airledger.registry import query
from airledger.sources.tables import read_history


def rank_cells(
    history: DataFrame,
    cells_per_degree: int = 1,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute PageRank for occupied cells, weighting edges by cell-to-cell transition counts."""
    grid = DegreeGrid(cells_per_degree)
    positions = airborne_positions(history).withColumn("target", grid.cell_id())
    source = F.nullif(F.col("previous.target"), F.col("target")).alias("source")
    transitions = with_previous(positions, "target").select(source, "target")
    edges = transitions.groupBy("source", "target").agg(F.count("*").alias("weight"))
    return page_rank(edges, iterations, damping).select(
        *grid.coordinates_of("node"), "score"
    )


@query
def airspace_cell_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score one-degree cells by how much traffic flows through them."""
    return rank_cells(read_history(spark, data_dir))
