"""Expose the tables in a data directory as Spark SQL views."""

from pyspark.sql import DataFrame, SparkSession

from airledger.plans.marts.backfill import history_of
from airledger.plans.marts.layer import GoldLayer
from airledger.schema import INPUT_TABLE_SCHEMAS
from airledger.sources.folders import Folder
from airledger.sources.tables import (
    table_exists,
    quarantine_table,
    read_table,
    rejected_responses_table,
)
from airledger.streaming.bronze import EmergencyArchive
from airledger.streaming.punctual import DedupConsumer, PhaseWindowConsumer
from airledger.streaming.revising import (
    AlertConsumer,
    FollowUpConsumer,
    SlidingCountConsumer,
)
from airledger.streaming.sessions import SessionConsumer

_CONSUMERS_WITH_RESULTS = (
    PhaseWindowConsumer,
    SlidingCountConsumer,
    SessionConsumer,
    AlertConsumer,
    FollowUpConsumer,
)


def read_stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the current tables, marts and streaming results in ``data_dir``, keyed by name."""
    existing_inputs = [
        name for name in INPUT_TABLE_SCHEMAS if table_exists(spark, data_dir, name)
    ]
    tables = {name: read_table(spark, data_dir, name) for name in existing_inputs}

    dedup_consumer = DedupConsumer(spark, data_dir)
    append_tables = {
        "quarantine": quarantine_table(spark, data_dir),
        "set_aside": rejected_responses_table(spark, data_dir),
        "emergency_messages": EmergencyArchive(spark, data_dir).table,
        "sightings": dedup_consumer.table,
        "late_messages": dedup_consumer.late,
    }
    tables |= {
        name: table.read()
        for name, table in append_tables.items()
        if table.folder.exists()
    }
    for consumer_cls in _CONSUMERS_WITH_RESULTS:
        if (Folder(spark, data_dir) / consumer_cls.name).exists():
            tables[consumer_cls.name] = consumer_cls(spark, data_dir).results()

    if {"carrier_prefixes", "region_boxes"} <= tables.keys():
        gold_layer = GoldLayer.of_data_folder(spark, data_dir)
        tables |= gold_layer.read()
        for mart in map(history_of, gold_layer.marts):
            if (Folder(spark, gold_layer.path) / mart.name).exists():
                tables[mart.name] = mart.read(tables["bronze_states"], gold_layer.path)
    return tables


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register the current contents of each :func:`read_stored_tables` table as a temp view."""
    for name, df in read_stored_tables(spark, data_dir).items():
        df.createOrReplaceTempView(name)
