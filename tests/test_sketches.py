"""Tests for sketch estimates against exact results."""

import numpy as np
import pytest

from airledger.plans.sketches import distinct, distributions
from tests.rows import MIDNIGHT


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_rows(spark):
    """Return rows whose cardinality exceeds every sketch's capacity; a third share one icao24."""
    return spark.range(300_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 'ffffff', if(id % 90 = 1, 'busy', hex(id))) AS icao24",
        f"{MIDNIGHT} + id % 2 * 86400 AS poll_time",
        "false AS on_ground",
        "0D AS vertical_rate",
        "double(id) AS velocity",
        "double(NULL) AS baro_altitude",
        *(
            f"string(NULL) AS {name}"
            for name in ("callsign", "squawk", "origin_country")
        ),
    )


def test_estimation_error_is_bounded_beyond_sketch_capacity(many_rows, tmp_path):
    summaries_df = distinct.write_daily_summaries(many_rows, str(tmp_path))
    overall = (
        distinct.estimate_distinct_by_period(summaries_df)
        .filter("grain = 'all'")
        .first()
    )
    assert overall.aircraft_estimate == pytest.approx(200_000 - 300_000 / 90, rel=0.05)
    assert all(
        len(summary.aircraft_sketch) < 20_000 for summary in summaries_df.collect()
    )

    for row in distributions.estimate_quantiles(many_rows).collect():
        assert row.estimate / 3_000 == pytest.approx(row.percent_level, abs=0.5)

    frequent_values = distributions.estimate_frequent_values(many_rows).collect()
    estimated_counts = {row.field_value: row.rows_estimate for row in frequent_values}
    assert estimated_counts == pytest.approx(
        {"ffffff": 100_000, "busy": 300_000 / 90}, abs=1_500
    )
