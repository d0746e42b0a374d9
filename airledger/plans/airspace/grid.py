"""Regular latitude/longitude grids for map aggregations."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DegreeGrid:
    """A grid of square, fractional-degree cells that does not wrap at the antimeridian.

    Cell ids are non-negative and ordered by ``(cell_y, cell_x)``. Each grid row is padded with one
    unused id, so cells at opposite ends of consecutive rows are never treated as adjacent.
    """

    cells_per_degree: int

    def coordinates(self) -> tuple[Column, Column]:
        """Return ``cell_y`` and ``cell_x`` for a row's latitude and longitude."""
        return self._index("latitude").alias("cell_y"), self._index("longitude").alias(
            "cell_x"
        )

    def cell_id(self) -> Column:
        """Return the cell id for a row's latitude and longitude."""
        row_index = self._index("latitude").cast("bigint") + 90 * self.cells_per_degree
        return (
            row_index * self._row_length
            + self._index("longitude")
            + 180 * self.cells_per_degree
        )

    def coordinates_of(
        self, cell_id_col: str, prefix: str = "cell"
    ) -> tuple[Column, Column]:
        """Decode the cell id in ``cell_id_col`` into ``<prefix>_y`` and ``<prefix>_x``."""
        y = F.floor(F.col(cell_id_col) / self._row_length) - 90 * self.cells_per_degree
        x = F.col(cell_id_col) % self._row_length - 180 * self.cells_per_degree
        return y.cast("int").alias(f"{prefix}_y"), x.cast("int").alias(f"{prefix}_x")

    def cells_ahead(self, cell_id_col: str) -> Column:
        """Return the four of a cell's eight neighbours that have a greater id."""
        offsets = (1, self._row_length - 1, self._row_length, self._row_length + 1)
        return F.array(*(F.col(cell_id_col) + offset for offset in offsets))

    @property
    def _row_length(self) -> int:
        return 360 * self.cells_per_degree + 2

    def _index(self, degrees_col: str) -> Column:
        return F.floor(F.col(degrees_col) * self.cells_per_degree).cast("int")
