"""Tests that windows split into blocks give the same results as one window partition per key."""

import random
from datetime import timedelta
from functools import partial
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lag, last, lead, lit

from gatewind.operators.sequences import (
    Sequences,
    add_trailing_aggregates,
    add_centered_window_sum,
)
from tests.building import at, make_df
from tests.comparing import rows_of

READINGS_SCHEMA = "key int, time timestamp_ntz, value int"
PARTITION_STRATEGIES = {
    "by day": Sequences.by_day,
    "by size": partial(Sequences.by_size, limit=7),
    "uncut": Sequences.by_size,
}


@pytest.fixture(autouse=True)
def several_tasks(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="module")
def readings():
    """Return readings for a hot key whose value rarely changes, sparse keys and a single-row key."""
    rng = random.Random(2)
    rows = []
    for key, count, repeat_probability in (
        (0, 600, 0.99),
        (1, 200, 0.5),
        (2, 12, 0.5),
        (3, 1, 0),
    ):
        value = None
        for step in sorted(rng.sample(range(1500), count)):
            value = (
                value
                if rng.random() < repeat_probability
                else rng.choice([None, 1, 2, 3])
            )
            rows.append((key, at("00:00") + timedelta(minutes=15 * step), value))
    return rows


@pytest.fixture(params=PARTITION_STRATEGIES)
def sequences(request, readings):
    return PARTITION_STRATEGIES[request.param](
        make_df(READINGS_SCHEMA, readings[::-1]), ["key"], ["time"]
    )


@pytest.mark.parametrize(("cut", "most"), [("by day", 96), ("by size", 7)])
def test_hot_key_is_split_into_bounded_blocks(readings, cut, most):
    blocks = PARTITION_STRATEGIES[cut](
        make_df(READINGS_SCHEMA, readings), ["key"], ["time"]
    ).blocked.drop("time", "value")
    assert (
        max(row["count"] for row in blocks.groupBy(blocks.columns).count().collect())
        <= most
    )


def test_lead_lag_and_fills_cross_block_boundaries(sequences, readings):
    value = col("value")
    asc_window, desc_window = (
        Window.partitionBy("key").orderBy(order("time")) for order in (asc, desc)
    )
    reference_columns = {
        sequences.with_next: lead(value).over(asc_window),
        sequences.with_previous: lag(value).over(asc_window),
        sequences.fill_forward: last(value, True).over(asc_window),
        sequences.fill_backward: last(value, True).over(desc_window),
    }
    for method, column in reference_columns.items():
        expected = make_df(READINGS_SCHEMA, readings).withColumn("found", column)
        assert rows_of(method("found", value).rows) == rows_of(
            expected
        ), method.__name__


@pytest.mark.parametrize("shortest", [1, 3])
def test_runs_are_merged_across_any_number_of_blocks(sequences, readings, shortest):
    runs = sequences.summarise_runs(
        ["value"],
        lambda prev, row: prev["value"].eqNullSafe(row["value"]),
        {"length": (F.sum, lit(1))},
        having=col("length") >= shortest,
    )
    grouped = [list(run) for _, run in groupby(readings, lambda row: (row[0], row[2]))]
    expected = [
        (
            *run[0][:2],
            run[-1][1],
            next_run[0][1] if next_run[0][0] == run[0][0] else None,
            len(run),
        )
        for run, next_run in zip(grouped, [*grouped[1:], [(None,)]])
        if len(run) >= shortest
    ]
    assert (
        rows_of(runs, "key", "first.time", "last.time", "until", "length") == expected
    )


def count_in_window(readings, in_window):
    return [
        (
            key,
            time,
            sum(
                key == other_key and in_window(time - other_time)
                for other_key, other_time, _ in readings
            ),
        )
        for key, time, _ in readings
    ]


def test_centered_window_sum_includes_both_bounds_and_crosses_midnight(readings):
    half_width = timedelta(minutes=30)
    df = make_df(READINGS_SCHEMA, readings).withColumn("one", lit(1))
    result = add_centered_window_sum(df, ["key"], "time", half_width, "one", "near")
    expected = count_in_window(readings, lambda delta: abs(delta) <= half_width)
    assert rows_of(result, "key", "time", "near") == expected


@pytest.mark.parametrize("span", [timedelta(hours=6), timedelta(days=2)], ids=str)
def test_trailing_window_excludes_lower_bound(readings, span):
    result = add_trailing_aggregates(
        make_df(READINGS_SCHEMA, readings), ["key"], "time", span, {"n": F.count("*")}
    )
    expected = count_in_window(readings, lambda delta: timedelta(0) <= delta < span)
    assert rows_of(result, "key", "time", "n") == expected
