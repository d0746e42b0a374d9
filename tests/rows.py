"""Helpers for building small test inputs. All aircraft, callsigns and positions are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from airledger.schema import (
    BRONZE_SCHEMA,
    INPUT_TABLE_SCHEMAS,
    RECORD_SCHEMA,
    STATE_SCHEMA,
    STATE_VECTOR_SCHEMA,
    Schema,
)
from airledger.sources.folders import new_load_name
from airledger.sources.polled import PollIndexedTable
from airledger.sources.tables import history_table

MIDNIGHT = int(datetime(2026, 7, 1, tzinfo=UTC).timestamp())

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    INPUT_TABLE_SCHEMAS["region_areas"]["outline"]: pa.list_(
        pa.struct({"longitude": pa.float64(), "latitude": pa.float64()})
    ),
}


def at(epoch_seconds: float) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, UTC)


def state(
    icao24: str | None = "abc123", poll_time: int = MIDNIGHT, **overrides
) -> dict:
    """Build a history row for a cruising aircraft, with optional field overrides."""
    return {
        "icao24": icao24,
        "callsign": "AAL12   ",
        "origin_country": "Norhalt",
        "time_position": poll_time - 2,
        "last_contact": poll_time - 1,
        "longitude": -100.0,
        "latitude": 40.0,
        "baro_altitude": 9_000.0,
        "on_ground": False,
        "velocity": 220.5,
        "true_track": 90.0,
        "vertical_rate": 0.0,
        "sensors": None,
        "geo_altitude": 9_100.0,
        "squawk": "1200",
        "spi": False,
        "position_source": 0,
        "poll_time": poll_time,
        "poll_date": at(poll_time).date(),
        "ingested_at": at(poll_time + 60),
        **overrides,
    }


def vector(row: Mapping) -> list:
    """Convert a row to the feed's positional state vector format."""
    return [row[name] for name in STATE_VECTOR_SCHEMA]


def encode_message(row: Mapping) -> bytes:
    """Encode a row as the JSON value of a topic record."""
    return json.dumps({name: row[name] for name in STATE_SCHEMA}).encode()


def make_record(
    offset: int,
    value: Mapping | bytes | None,
    arrival_time: float = MIDNIGHT,
    **overrides,
) -> dict:
    """Build a topic record whose value is a JSON-encoded row or the given raw bytes."""
    return {
        "msg_offset": offset,
        "msg_partition": 0,
        "msg_key": b"key",
        "msg_value": encode_message(value) if isinstance(value, Mapping) else value,
        "msg_time": at(arrival_time),
        **overrides,
    }


def make_response(
    response_id: int, body: Mapping | str | None, status: int = 200
) -> dict:
    text = json.dumps(body) if isinstance(body, Mapping) else body
    return {
        "response_id": response_id,
        "fetched_at": at(MIDNIGHT),
        "http_status": status,
        "body": text,
    }


def make_arrow_table(schema: Schema, rows: Iterable[Mapping | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_history_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, BRONZE_SCHEMA, rows)


def write_history(
    spark: SparkSession, data_dir: Path, *loads: Iterable[Mapping]
) -> PollIndexedTable:
    """Append each load to the history table in `data_dir` and return the table."""
    table = history_table(spark, str(data_dir))
    for rows in loads:
        table.append(make_history_df(spark, *rows), new_load_name())
    return table


def make_records_df(spark: SparkSession, *values: Mapping | bytes | None) -> DataFrame:
    """Build a DataFrame of topic records with consecutive offsets starting at 0."""
    return make_df(
        spark,
        RECORD_SCHEMA,
        [make_record(offset, value) for offset, value in enumerate(values)],
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write input tables to `data_dir` as Parquet and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(INPUT_TABLE_SCHEMAS[name], rows),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def list_parquet_files(directory: Path | str) -> set[Path]:
    return {path for path in Path(directory).rglob("*.parquet") if path.is_file()}
