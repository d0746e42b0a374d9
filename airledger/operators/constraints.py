"""Primary key and not-null constraints for mart tables, which Parquet does not enforce."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from airledger.errors import DataQualityError
from airledger.functions.values import any_null


@dataclass(frozen=True)
class TableConstraints:
    """Constraints on a table. ``condition`` is a SQL predicate that every row must satisfy."""

    name: str
    key: str
    required: tuple[str, ...]
    condition: str = "true"
    row_count: int | None = None

    def watch(self, df: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
        """Return the observed DataFrame and a validation callback to run after writing it.

        Metrics are collected during the write, so validation does not need a second scan.
        """
        observation = Observation()
        counted_df = df.withColumn(
            "_copies", F.count("*").over(Window.partitionBy(self.key))
        )
        observed_df = counted_df.observe(
            observation,
            F.count("*").alias("rows"),
            F.count_if(F.col("_copies") > 1).alias("repeated_key"),
            F.count_if(any_null({self.key, *self.required})).alias("missing_value"),
            F.count_if(F.expr(f"({self.condition}) IS NOT TRUE")).alias(
                "failed_condition"
            ),
        )
        return observed_df.drop("_copies"), lambda: self._enforce(dict(observation.get))

    def _enforce(self, metrics: dict[str, int]) -> None:
        actual_count = metrics.pop("rows")
        violations = [
            f"{rule} in {count} rows" for rule, count in metrics.items() if count
        ]
        if self.row_count is not None and actual_count != self.row_count:
            violations.append(f"{actual_count} rows instead of {self.row_count}")
        if violations:
            raise DataQualityError(
                f"{self.name} was not published: {', '.join(violations)}"
            )


def check_counts_reconcile(label: str, total: int, **subtotals: int) -> None:
    """Raise ``DataQualityError`` unless the named subtotals sum to ``total``."""
    if sum(subtotals.values()) != total:
        breakdown = " + ".join(f"{count} {name}" for name, count in subtotals.items())
        raise DataQualityError(f"{total} {label}, but {breakdown}")


def check_same_counts(expected_counts: DataFrame, copy_df: DataFrame, key: str) -> None:
    """Raise ``DataQualityError`` unless the copy has the expected row ``count`` per ``key``."""
    signed_counts = expected_counts.select(key, (-F.col("count")).alias("sign")).union(
        copy_df.select(key, F.lit(1))
    )
    mismatches = (
        signed_counts.groupBy(key).agg(F.sum("sign").alias("rows")).filter("rows != 0")
    )
    if mismatch := mismatches.first():
        raise DataQualityError(
            f"the copy has {mismatch.rows:+} rows for {key} {mismatch[key]}"
        )
