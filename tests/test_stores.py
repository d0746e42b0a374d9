"""Tests for table read consistency after retries, failed writes and overwrites."""

from datetime import date
from urllib.parse import urlsplit

import pytest

from airledger.errors import DataQualityError
from airledger.operators.constraints import TableConstraints
from airledger.sources.folders import materialize
from airledger.sources.stores import (
    AppendTable,
    DailyOverwriteTable,
    SnapshotTable,
    UpsertTable,
)
from tests.comparison import assert_rows_equal
from tests.rows import make_df, list_parquet_files

BASE_SCHEMA = {"name": "string", "amount": "int"}
DATED_SCHEMA = {**BASE_SCHEMA, "poll_date": "date"}
MONDAY, TUESDAY, WEDNESDAY = (date(2026, 6, day) for day in (1, 2, 3))


def test_publish_rejects_stale_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path, BASE_SCHEMA)
    assert table.read().collect() == []
    assert table.publish(make_df(spark, BASE_SCHEMA, [("a", 1)]), as_of=1_000)
    first_snapshot_df = table.read()
    assert table.publish(make_df(spark, BASE_SCHEMA, [("b", 2)]), as_of=1_000)
    assert not table.publish(make_df(spark, BASE_SCHEMA, [("c", 3)]), as_of=999)
    assert_rows_equal(table.read(), [("b", 2)])
    assert_rows_equal(first_snapshot_df, [("a", 1)])


@pytest.mark.parametrize(
    ("rows", "fault"),
    [
        ([("a", 1), ("a", 2)], "repeated_key"),
        ([(None, 1), ("b", 2)], "missing_value"),
        ([("a", 1), ("b", -2)], "failed_condition"),
        ([("a", 1)], "1 rows instead of 2"),
    ],
)
def test_constraint_violation_rolls_back_publish(spark, tmp_path, rows, fault):
    table = SnapshotTable(spark, tmp_path, BASE_SCHEMA)
    table.publish(make_df(spark, BASE_SCHEMA, [("old", 1)]))
    files_before = list_parquet_files(tmp_path)
    constraints = TableConstraints(
        "pairs", "name", ("amount",), condition="amount > 0", row_count=2
    )
    observed_df, check = constraints.watch(make_df(spark, BASE_SCHEMA, rows))
    with pytest.raises(DataQualityError, match=fault):
        table.publish(observed_df, check=check)
    assert_rows_equal(table.read(), [("old", 1)])
    assert list_parquet_files(tmp_path) == files_before


def test_append_retry_completes_partial_load_without_duplicates(spark, tmp_path):
    table = AppendTable(spark, tmp_path, DATED_SCHEMA)
    rows = [("a", 1, MONDAY), ("b", 2, TUESDAY)]
    table.append(make_df(spark, DATED_SCHEMA, rows[:1]), "first")
    table.append(make_df(spark, DATED_SCHEMA, rows), "first")
    table.append(make_df(spark, DATED_SCHEMA, rows[:1]), "second")
    assert_rows_equal(table.read(), [*rows, rows[0]])
    assert table.loads() == {"first", "second"}


def test_replace_days_overwrites_only_target_partitions(spark, tmp_path):
    table = DailyOverwriteTable(spark, tmp_path, DATED_SCHEMA)
    table.replace_days(
        make_df(
            spark, DATED_SCHEMA, [("a", 1, day) for day in (MONDAY, TUESDAY, WEDNESDAY)]
        )
    )
    table.replace_days(
        make_df(spark, DATED_SCHEMA, [("b", 2, TUESDAY)]), days=[TUESDAY, WEDNESDAY]
    )
    assert_rows_equal(table.read(), [("a", 1, MONDAY), ("b", 2, TUESDAY)])


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, BASE_SCHEMA, ["name"])
    table.compact_every = 2
    expected = {}
    loads = [
        ({"a": 1, "b": 1}, ""),
        ({"a": 0}, "ab"),
        ({"c": None}, ""),
        ({"b": 4}, "c"),
    ]
    for load_index, (updates, replaced_keys) in enumerate(loads):
        replaced_keys_df = make_df(
            spark, BASE_SCHEMA, [(name, None) for name in replaced_keys]
        )
        table.upsert(
            make_df(spark, BASE_SCHEMA, updates.items()),
            f"load-{load_index}",
            replaced_keys_df,
        )
        expected = {
            name: amount
            for name, amount in expected.items()
            if name not in replaced_keys
        }
        expected.update(updates)
        assert_rows_equal(table.read(), expected.items())

    table.upsert(make_df(spark, BASE_SCHEMA, [("replayed", 9)]), f"load-{load_index}")
    assert_rows_equal(table.read(), expected.items())


def test_materialize_writes_to_checkpoint_directory(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(urlsplit(checkpoint_dir).path in name for name in files)
