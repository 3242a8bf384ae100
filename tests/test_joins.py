"""Tests for dimension lookups and point-in-time joins."""

import random
from datetime import timedelta
from functools import partial

import pytest

from gatewind.operators import lookups, sizing
from gatewind.operators.constraints import ConstraintViolation
from gatewind.operators.history import OPEN_END
from gatewind.operators.intervals import (
    PERIOD,
    NUM_TIME_BUCKETS,
    interval_join,
    interval_join_any_key,
)
from gatewind.plans.dimensions import (
    build_airport_dimension,
    cancellation_codes,
    weather_types,
)
from gatewind.plans.schemas import AIRPORTS, FACT_DEPARTURE
from tests.building import AIRPORT_ROWS, BOS, JFK, at, make_df
from tests.comparing import get_explain_plan, rows_of

INTERVALS_SCHEMA = "key int, date_start timestamp_ntz, date_end timestamp_ntz, name int"


@pytest.mark.usefixtures("each_join_strategy")
def test_interval_join_matches_brute_force():
    rng = random.Random(4)
    wraparound_offsets = [
        timedelta(0),
        PERIOD * NUM_TIME_BUCKETS,
        -PERIOD * NUM_TIME_BUCKETS * 100,
    ]

    def random_timestamp():
        return (
            at("00:00")
            + rng.choice(wraparound_offsets)
            + timedelta(hours=rng.randrange(60))
        )

    intervals = [
        (rng.randrange(9), random_timestamp(), random_timestamp(), name)
        for name in range(40)
    ]
    intervals += [
        (0, random_timestamp(), OPEN_END, 40),
        (None, random_timestamp(), OPEN_END, 41),
    ]
    points = [
        (point, rng.choice([*range(10), 0, 0, 0, None]), random_timestamp())
        for point in range(400)
    ]
    matches = [
        (point, name)
        for point, key, time in points
        for interval_key, start, end, name in intervals
        if key is not None and key == interval_key and start <= time < end
    ]
    unmatched = sorted(
        {point for point, *_ in points} - {point for point, _ in matches}
    )
    input_dfs = make_df("point int, key int, time timestamp_ntz", points), make_df(
        INTERVALS_SCHEMA, intervals
    )
    join = partial(interval_join, *input_dfs, "key", "time", stored=True)

    assert matches and unmatched
    assert rows_of(join("inner"), "point", "name") == matches
    assert rows_of(join("anti"), "point") == list(zip(unmatched))
    left_joined = join("left")
    assert rows_of(left_joined, "point", "name") == sorted(
        matches + [(point, None) for point in unmatched]
    )


def test_interval_join_splits_skewed_partitions(spark, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    points = spark.range(40_000, numPartitions=8).selectExpr(
        "id",
        "CAST(if(id < 100, id, 0) AS int) AS key",
        "TIMESTAMP_NTZ '2024-01-06' AS time",
    )
    intervals = make_df(
        INTERVALS_SCHEMA, [(key, at("10:00"), OPEN_END, key) for key in range(3)]
    )
    summary_df = interval_join(points, intervals, "key", "time").selectExpr(
        "count(name)", "max(id)"
    )
    assert summary_df.collect() == [(39_903, 39_999)]
    assert "skew=true" in get_explain_plan(summary_df)


@pytest.mark.parametrize(
    ("prefer_first", "expected"),
    [
        (False, [("both", 1), ("both", 2), ("early", 2), ("loop", 1), ("unknown", 2)]),
        (True, [("both", 1), ("early", 2), ("loop", 1), ("unknown", 2)]),
    ],
)
def test_interval_join_any_key_matches_either_key(prefer_first, expected):
    intervals = make_df(
        INTERVALS_SCHEMA, [(1, at("10:00"), OPEN_END, 1), (2, at("08:00"), OPEN_END, 2)]
    )
    trips = make_df(
        "trip string, here int, there int, time timestamp_ntz",
        [
            ("both", 1, 2, at("10:00")),
            ("early", 1, 2, at("09:59")),
            ("too early", 1, 2, at("07:59")),
            ("loop", 1, 1, at("11:00")),
            ("unknown", None, 2, at("11:00")),
        ],
    )
    join_keys = ["here", "there"]
    joined = interval_join_any_key(
        trips, intervals, join_keys, "key", "time", prefer_first=prefer_first
    )
    assert rows_of(joined, "trip", "name") == expected


def test_interval_join_any_key_falls_back_to_second_key_in_a_gap():
    intervals_with_gap = [
        (1, at("08:00"), at("09:00"), 1),
        (1, at("11:00"), OPEN_END, 1),
    ]
    intervals = [*intervals_with_gap, (2, at("08:00"), OPEN_END, 2)]
    departures = [(1, 2, at("09:00")), (1, 2, at("11:00"))]
    trips = make_df("here int, there int, time timestamp_ntz", departures)
    joined = interval_join_any_key(
        trips,
        make_df(INTERVALS_SCHEMA, intervals),
        ["here", "there"],
        "key",
        "time",
        prefer_first=True,
    )
    assert rows_of(joined, "time", "name") == [(at("09:00"), 2), (at("11:00"), 1)]


@pytest.mark.usefixtures("each_join_strategy")
def test_lookup_keeps_unmatched_rows_with_null_surrogate_key():
    airports = build_airport_dimension(make_df(AIRPORTS, AIRPORT_ROWS))
    codes = make_df("code string", zip(["JFK", "jfk", None]))
    result = lookups.lookup_surrogate_key(
        codes, airports, "src_iata_id", "dwh_dk", {"key": "code"}
    )
    assert rows_of(result) == [(None, None), ("JFK", JFK), ("jfk", None)]


def test_lookup_raises_on_duplicate_natural_key():
    airports = build_airport_dimension(
        make_df(AIRPORTS, [*AIRPORT_ROWS, (9, "JFK", None)])
    )
    codes = make_df("code string", [("BOS",)])
    with pytest.raises(ConstraintViolation, match="JFK"):
        lookups.lookup_surrogate_key(
            codes, airports, "src_iata_id", "dwh_dk", {"key": "code"}
        )


def test_broadcast_threshold_accounts_for_string_size(monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 1000)
    facts = make_df("id int", zip(range(5)))
    for length, strategy in ((100, "BroadcastHashJoin"), (1000, "SortMergeJoin")):
        lookup_df = make_df(
            "id int, nested struct<note:string>", [(1, {"note": "é" * length})]
        )
        assert sizing.measure_size(lookup_df) == sizing.SizeEstimate(
            rows=1, text_bytes=2 * length
        )
        assert strategy in get_explain_plan(
            facts.join(sizing.broadcast_if_small(lookup_df), "id")
        )


def test_new_surrogate_keys_are_unique_deterministic_and_above_existing_max():
    existing = make_df("key bigint", zip([-3, 700]))
    codes = make_df("code string", zip(map(str, range(2000))))
    first_run, second_run = (
        rows_of(lookups.assign_surrogate_keys(df, existing, "code", "key"))
        for df in (codes, codes.repartition(5))
    )
    keys = {key for _, key in first_run}
    assert first_run == second_run
    assert len(keys) == 2000 and min(keys) > 700


def test_weather_type_and_cancellation_code_dimensions(spark):
    type_rows = rows_of(weather_types(spark).rows)
    assert [key for key, *_ in type_rows] == [f"{number:06b}" for number in range(64)]
    assert all(key == "".join(map(str, flags)) for key, *flags in type_rows)
    assert dict(rows_of(cancellation_codes(spark).rows))["C"] == "National Air System"
