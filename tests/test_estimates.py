"""Tests that approximate reports stay within their documented error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from gatewind.quality.queries import approx_raw_profile
from gatewind.reports import estimates, queries
from tests.building import read_input_rows
from tests.comparing import rows_of


def approx_distinct_count(distinct_values):
    return (
        pytest.approx(len(distinct_values), rel=0.05, abs=2) if distinct_values else 0
    )


def assert_quantiles_are_close(delays, quantiles):
    delays = np.array(delays)
    for fraction, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
        assert value in delays
        assert (
            np.mean(delays < value) - 0.005
            <= fraction
            <= np.mean(delays <= value) + 0.005
        )


def assert_heavy_routes_are_found(exact_counts, estimated_rows):
    total = exact_counts.total()
    reported_routes = {
        (origin, destination) for origin, destination, *_ in estimated_rows
    }
    assert reported_routes >= {
        route for route, count in exact_counts.items() if count >= 0.002 * total
    }
    for origin, destination, estimate, total_rows in estimated_rows:
        assert total_rows == total
        assert exact_counts[origin, destination] >= 0.001 * total
        assert abs(estimate - exact_counts[origin, destination]) <= 0.001 * total


def test_delay_quantiles(spark, odd_dir):
    groups = defaultdict(list)
    for row in read_input_rows(odd_dir, "mart_departures"):
        if row["cancelled"] == 0 and row["dep_delay_min"] is not None:
            groups[row["airport_origin_dk"], row["weather_type_dk"]].append(
                row["dep_delay_min"]
            )
    actual = rows_of(queries.approx_delay_quantiles(spark, odd_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(delays) for key, delays in groups.items()
    }
    for row in actual:
        assert_quantiles_are_close(groups[row[:2]], row[3:])


def test_delay_quantiles_when_group_exceeds_sketch_capacity(spark):
    fact_df = spark.range(300_000, numPartitions=16).selectExpr(
        "1 AS airport_origin_dk",
        "'' AS weather_type_dk",
        "0 AS cancelled",
        "id AS dep_delay_min",
    )
    assert_quantiles_are_close(
        range(300_000), estimates.estimate_delay_quantiles(fact_df).first()[3:]
    )


def test_distinct_aircraft(spark, odd_dir):
    groups = defaultdict(list)
    for row in read_input_rows(odd_dir, "mart_departures"):
        for period in (f"{row['flight_scheduled_ts']:%Y-%m}", "all"):
            if row["tail_number"]:
                groups[row["airport_origin_dk"], period].append(row["tail_number"])
    expected = [
        (*key, len(tails), approx_distinct_count(set(tails)))
        for key, tails in sorted(groups.items())
    ]
    assert rows_of(queries.approx_distinct_aircraft(spark, odd_dir)) == expected


def test_aircraft_count_once_across_months_at_high_cardinality(spark):
    fact_df = spark.range(300_000).selectExpr(
        "1L AS airport_origin_dk",
        "make_timestamp_ntz(2024, CAST(id % 3 + 1 AS int), 1, 0, 0, 0) AS flight_scheduled_ts",
        "concat('N', id % 100000) AS tail_number",
    )
    estimates_df = estimates.estimate_distinct_aircraft(
        estimates.build_aircraft_sketches(fact_df)
    )
    assert (
        rows_of(estimates_df, "aircraft_estimate")
        == [(approx_distinct_count(range(100_000)),)] * 4
    )


def test_busiest_routes(spark, odd_dir):
    routes = [
        (row["origin"], row["destination"])
        for row in read_input_rows(odd_dir, "raw_flights")
    ]
    actual = rows_of(queries.approx_busiest_routes(spark, odd_dir))
    assert_heavy_routes_are_found(Counter(routes), actual)


def test_busiest_routes_when_cardinality_exceeds_sketch_capacity(spark):
    raw_df = spark.range(300_000, numPartitions=8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'HOT' ELSE '\"' END AS origin",
        "CAST(CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 151 ELSE id END AS string) AS destination",
    )
    route_counts = Counter(zip(*raw_df.toArrow().to_pydict().values()))
    assert_heavy_routes_are_found(
        route_counts, rows_of(estimates.estimate_busiest_routes(raw_df))
    )


def test_raw_profile(spark, odd_dir):
    column_values = defaultdict(list)
    for feed in ("flights", "weather"):
        for row in read_input_rows(odd_dir, f"raw_{feed}"):
            for name in row.keys() - {"cancelled", "loaded_ts"}:
                column_values[feed, row["loaded_ts"], name].append(row[name])
    expected = []
    for key, values in sorted(column_values.items()):
        distinct_values = set(values) - {None}
        counts = len(values), values.count(None), values.count("")
        expected.append(
            (
                *key,
                *counts,
                max(map(len, distinct_values), default=None),
                approx_distinct_count(distinct_values),
            )
        )
    assert rows_of(approx_raw_profile(spark, odd_dir)) == expected
