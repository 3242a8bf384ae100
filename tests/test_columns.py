"""Shaping, typing and checking rows. The faulty values are made up for the tests."""

from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from gatewind.functions.clock import EPOCH
from gatewind.operators import columns, constraints, increments
from gatewind.operators.casting import cast_columns, check_type_fit
from gatewind.operators.history import OPEN_END
from gatewind.operators.sizing import repartition_if_underutilized
from gatewind.plans.dataset import Dataset
from gatewind.plans.feeds import FLIGHTS, WEATHER
from gatewind.plans.schemas import WEATHER_HISTORY
from gatewind.sources.markers import LOAD_MARKERS
from gatewind.spec import Field, TableSpec
from tests.building import (
    FIRST_LOAD,
    SECOND_LOAD,
    THIRD_LOAD,
    make_df,
    make_raw_flight,
    make_raw_observation,
)
from tests.comparing import get_explain_plan, rows_of


def test_defaults_fill_missing_columns_but_not_explicit_nulls():
    input_df = make_df("airport_dk bigint, rain smallint", [(1, None)])
    filled_df = columns.apply_defaults(input_df, WEATHER_HISTORY, FIRST_LOAD)
    assert rows_of(filled_df, "rain", "snow", "t", "date_end", "loaded_ts") == [
        (None, 0, None, OPEN_END, FIRST_LOAD)
    ]


def test_rounds_decimals_half_away_from_zero_and_doubles_half_to_even():
    spec = TableSpec("whole", (Field("exact", "int"), Field("binary", "int")))
    numbers = [(Decimal(text), float(text)) for text in ("-2.5", "-0.4", "2.5", "3.5")]
    conformed_df = columns.conform_to_schema(
        make_df("exact decimal(3,1), binary double", numbers), spec
    )
    assert rows_of(conformed_df) == [(-3, -2), (0, 0), (3, 2), (4, 4)]


def test_deduplicates_equivalent_rows_but_keeps_corrections():
    rows = [
        make_raw_flight(tail_number=None, dep_delay_min="0"),
        make_raw_flight(tail_number="", dep_delay_min="-0.00", loaded_ts=SECOND_LOAD),
        make_raw_flight(tail_number="", dep_delay_min="6"),
    ]
    deduplicated_df = columns.deduplicate_rows(
        FLIGHTS.typed(make_df(FLIGHTS.raw, rows))
    )
    assert rows_of(deduplicated_df, "tail_number", "dep_delay_min") == [
        ("", 0.0),
        ("", 6.0),
    ]


def test_reports_error_type_for_each_invalid_value():
    invalid_row = make_raw_observation(
        icao_code=None, air_temp="100", humidity="", total_cloud_cover="é" * 201
    )
    raw_df = make_df(
        WEATHER.raw, [invalid_row, make_raw_observation(total_cloud_cover="é" * 200)]
    )
    assert rows_of(
        check_type_fit(raw_df, WEATHER.casting, []), "column_name", "problem"
    ) == [
        ("air_temp", "overflow"),
        ("humidity", "malformed"),
        ("icao_code", "missing"),
        ("total_cloud_cover", "too_long"),
    ]
    assert cast_columns(raw_df, WEATHER.casting).count() == 1


def test_strict_cast_error_includes_column_and_value():
    raw_df = make_df(FLIGHTS.raw, [make_raw_flight(), make_raw_flight(distance="n/a")])
    with pytest.raises(SparkRuntimeException, match="distance.*n/a"):
        cast_columns(raw_df, FLIGHTS.casting, strict=True).collect()


def test_constraint_checks_return_violations():
    df = make_df("a int, b int", [(1, 1), (1, None), (None, None)])
    null_violations_df = constraints.check_not_null(df, ["a", "b"])
    assert rows_of(null_violations_df, "a", "column_name") == [
        (None, "a"),
        (None, "b"),
        (1, "b"),
    ]
    assert rows_of(constraints.check_unique_key(df, ["a"])) == [(1, 2)]


def test_table_spec_rejects_non_key_partition_column_and_unknown_key():
    fields = (Field("id", "int"), Field("day", "date"))
    with pytest.raises(ValueError, match="key column"):
        TableSpec("moving", fields, key=("id",), month_of="day")
    with pytest.raises(ValueError, match="no columns"):
        TableSpec("misspelt", fields, key=("ID",))


def test_increment_excludes_watermark_and_includes_latest_load():
    loads_df = make_df(
        "loaded_ts timestamp_ntz",
        zip([FIRST_LOAD, SECOND_LOAD, THIRD_LOAD, THIRD_LOAD]),
    )
    assert rows_of(increments.filter_increment(loads_df, FIRST_LOAD, SECOND_LOAD)) == [
        (SECOND_LOAD,)
    ]
    bounds_df = increments.get_increment_bounds(loads_df, SECOND_LOAD)
    assert rows_of(bounds_df) == [(SECOND_LOAD, THIRD_LOAD, 2, 1)]


def test_missing_watermark_defaults_to_epoch():
    watermarks_df = make_df(LOAD_MARKERS, [("busy", SECOND_LOAD), ("busy", FIRST_LOAD)])
    assert increments.read_watermarks(watermarks_df, ["busy", "new"]) == {
        "busy": SECOND_LOAD,
        "new": EPOCH,
    }


def test_watermark_filter_is_pushed_down_to_parquet_scan(spark, sample_dir):
    raw_df = increments.filter_increment(
        Dataset(spark, sample_dir).raw(FLIGHTS), SECOND_LOAD
    )
    assert "GreaterThan(loaded_ts" in get_explain_plan(FLIGHTS.staged(raw_df))


def test_repartitions_only_inputs_with_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    parallel_df = spark.range(100, numPartitions=cores)
    assert repartition_if_underutilized(parallel_df) is parallel_df
    repartitioned_df = repartition_if_underutilized(spark.range(100, numPartitions=1))
    assert repartitioned_df.rdd.getNumPartitions() == (
        min(cores, 8) if cores >= 4 else 1
    )
    assert rows_of(repartitioned_df) == list(zip(range(100)))
