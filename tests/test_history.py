"""Tests for building, extending, validating and repairing SCD Type 2 version chains."""

import random
from datetime import timedelta

import pytest

from gatewind.operators import history
from gatewind.operators.constraints import ConstraintViolation
from gatewind.operators.history import END, OPEN_END, START
from gatewind.plans.detail import merge_into_history, build_weather_versions
from gatewind.plans.schemas import WEATHER_HISTORY
from gatewind.sources.tables import Table
from tests.building import at, make_df, version
from tests.comparing import rows_of

KEYS = ["airport_dk"]
NINE, TEN, HALF_PAST, ELEVEN, NOON = map(
    at, ("09:00", "10:00", "10:30", "11:00", "12:00")
)
VALID_HISTORY = [version(1, TEN, ELEVEN), version(1, ELEVEN)]

INVALID_HISTORIES = {
    "inverted": [version(1, TEN, TEN), version(1, ELEVEN)],
    "open_not_last": [version(1, TEN), version(1, ELEVEN)],
    "overlap": [version(1, TEN, NOON), version(1, ELEVEN)],
    "gap": [version(1, TEN, HALF_PAST), version(1, ELEVEN)],
    "last_not_open": [version(1, TEN, ELEVEN)],
}


def create_history_df(rows):
    return make_df(WEATHER_HISTORY, rows)


def test_new_observations_close_shorten_and_precede_existing_versions():
    batch_df = create_history_df(
        [version(1, start) for start in (NINE, HALF_PAST, NOON)]
    )
    assert rows_of(
        history.scd2_apply(create_history_df(VALID_HISTORY), batch_df, KEYS),
        START,
        END,
        "load_action",
    ) == [
        (NINE, TEN, "inserted"),
        (TEN, HALF_PAST, "shortened"),
        (HALF_PAST, ELEVEN, "inserted"),
        (ELEVEN, NOON, "closed"),
        (NOON, OPEN_END, "inserted"),
    ]


@pytest.mark.parametrize(
    "batch",
    [[], [version(1, TEN, t=40)], [version(2, NOON)]],
    ids=["nothing", "a stored start", "another airport"],
)
def test_history_is_unchanged_without_new_versions_for_key(batch):
    result_df = history.scd2_apply(
        create_history_df(VALID_HISTORY), create_history_df(batch), KEYS
    ).filter("airport_dk = 1")
    assert rows_of(result_df.drop("load_action")) == rows_of(
        create_history_df(VALID_HISTORY)
    )


def test_replace_stored_updates_values_and_preserves_end_time():
    batch_df = create_history_df([version(1, TEN, t=40)])
    result_df = history.scd2_apply(
        create_history_df(VALID_HISTORY), batch_df, KEYS, replace_stored=True
    )
    assert rows_of(result_df, START, END, "t") == [
        (TEN, ELEVEN, 40),
        (ELEVEN, OPEN_END, None),
    ]


def test_open_versions_close_at_next_start_time_for_same_airport():
    next_week = NOON + timedelta(days=7)
    existing_df = create_history_df(
        [version(1, NINE), version(1, TEN), version(2, TEN)]
    )
    batch_df = create_history_df(
        [version(1, TEN), version(1, next_week), version(2, NINE)]
    )
    assert rows_of(
        history.scd2_close_open(existing_df, batch_df, KEYS), *KEYS, START, END
    ) == [
        (1, NINE, TEN),
        (1, TEN, next_week),
        (2, TEN, OPEN_END),
    ]


@pytest.mark.parametrize("problem", INVALID_HISTORIES)
def test_invalid_chain_is_reported_rejected_and_repaired(problem):
    invalid_df = create_history_df([*INVALID_HISTORIES[problem], version(2, NINE)])
    assert rows_of(history.check_scd2_chain(invalid_df, KEYS), START, "problem") == [
        (TEN, problem)
    ]
    with pytest.raises(ConstraintViolation, match="chain"):
        history.enforce_scd2_chain(invalid_df, KEYS)
    history.enforce_scd2_chain(history.scd2_repair_chain(invalid_df, KEYS), KEYS)


def test_min_value_of_empty_dataframe_is_null():
    assert rows_of(history.get_min_value(create_history_df([]), START)) == [(None,)]


def test_merged_history_is_independent_of_arrival_order(spark, tmp_path):
    rng = random.Random(3)
    observations = [
        version(airport, TEN + timedelta(days=day))
        for airport in range(4)
        for day in rng.sample(range(900), 8)
    ]
    rng.shuffle(observations)
    table = Table(spark, tmp_path, WEATHER_HISTORY)
    for batch in (
        observations[:24],
        observations[24:26],
        observations[25:30],
        observations[30:],
    ):
        merge_into_history(table, create_history_df(batch))
    assert rows_of(table.read()) == rows_of(
        build_weather_versions(create_history_df(observations))
    )


def test_merge_writes_only_inserted_and_closed_versions(spark, tmp_path):
    table = Table(spark, tmp_path, WEATHER_HISTORY)
    starts = [at(f"2024-{month:02}-10") for month in (1, 2, 3, 6)]
    merge_into_history(
        table, create_history_df([version(1, start) for start in starts[:3]])
    )
    load = merge_into_history(table, create_history_df([version(1, starts[3])]))
    written_rows = rows_of(load.rows_written(), START, "load_action")
    assert written_rows == [(starts[2], "closed"), (starts[3], "inserted")]
    assert rows_of(table.changes(after_load=1).rows, START) == [(starts[3],)]
    assert rows_of(load.rows(), START, END) == list(
        zip(starts, [*starts[1:], OPEN_END])
    )


def test_merge_builds_history_for_new_airport_in_new_partition(spark, tmp_path):
    table = Table(spark, tmp_path, WEATHER_HISTORY)
    merge_into_history(table, create_history_df([version(2, at("2023-06-01"))]))
    load = merge_into_history(
        table, create_history_df([version(1, TEN), version(1, ELEVEN)])
    )
    assert rows_of(load.rows().filter("airport_dk = 1")) == rows_of(
        create_history_df(VALID_HISTORY)
    )
