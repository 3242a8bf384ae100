"""Point-in-time joins that match timestamps to the validity intervals containing them.

Joining on the key alone would compare each point with every interval of its key, and send a hot
key to one task. Instead, time is split into short periods, each interval is exploded into the
periods it overlaps, and the join is on key and time bucket. A bucket is the period number modulo
`NUM_TIME_BUCKETS`, so even an open-ended interval needs only one copy per bucket. A point falls in
exactly one bucket, so it matches an interval at most once, and the range condition keeps the
result exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    explode,
    least,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from gatewind.functions.clock import MICROSECOND, interval_lit, period_number
from gatewind.operators.history import END, START
from gatewind.operators.lookups import Dimension, role_playing_join
from gatewind.operators.sieves import BloomFilter
from gatewind.operators.sizing import SizeEstimate, apply_join_hint, measure_size
from gatewind.operators.tallies import union_all

PERIOD = timedelta(hours=6)
NUM_TIME_BUCKETS = 1024


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    ts: str,
    how: str = "inner",
    *,
    stored: bool = False,
    sparse: bool = False,
) -> DataFrame:
    """Join on equal `key` and `date_start <= ts < date_end`. Intervals may overlap.

    `how` is 'inner', 'left', 'semi' or 'anti'. The key must be the only column name on both sides.
    Set `stored` if the intervals are materialized: they are then cheap to measure, and are
    broadcast if small enough. If they are too large but `sparse`, an inner join uses a Bloom filter
    to drop points outside their time buckets before the shuffle.
    """
    first_period = period_number(col(START), PERIOD)
    last_period = period_number(col(END) - interval_lit(MICROSECOND), PERIOD)
    last_period = least(last_period, first_period + (NUM_TIME_BUCKETS - 1))
    valid_df = intervals.filter(col(START) < col(END)).withColumnRenamed(key, "_key")
    key_type = points.select(key).union(intervals.select(key)).schema[key].dataType
    exploded_df = valid_df.withColumn(
        "_slot", explode(sequence(first_period, last_period))
    )
    bucketed_df = exploded_df.withColumn(
        "_slot", _time_bucket_key(col("_key").cast(key_type), col("_slot"))
    )
    point_bucket = _time_bucket_key(
        col(key).cast(key_type), period_number(col(ts), PERIOD)
    )
    # Express key equality as a range so that it doesn't become a second sort key.
    join_condition = (
        (point_bucket == col("_slot"))
        & col(key).between(col("_key"), col("_key"))
        & (col(START) <= col(ts))
        & (col(ts) < col(END))
    )
    right_df = bucketed_df.hint("merge")
    if stored:
        size = measure_size(valid_df, last_period - first_period + 1)
        right_df = apply_join_hint(bucketed_df, size)
        if sparse and how == "inner" and not size.allows_broadcast(bucketed_df.schema):
            bloom_filter = BloomFilter.of(bucketed_df, xxhash64("_slot"), size.rows)
            points, _ = bloom_filter.split(points, xxhash64(point_bucket))
    return points.join(right_df, join_condition, how).drop("_key", "_slot")


def compute_key_coverage(
    history_df: DataFrame, key: str, max_keys: int | None = None
) -> Dimension:
    """Return each key's `span`, from its earliest start to its latest end.

    `max_keys` is a known upper bound on the number of numeric keys; without it the size is measured.
    """
    span = struct(F.min(START).alias(START), F.max(END).alias(END))
    spans_df = history_df.groupBy(key).agg(span.alias("span"))
    return Dimension(
        spans_df,
        (key,),
        measure_size(spans_df) if max_keys is None else SizeEstimate(max_keys),
    )


def first_covering_key(
    points: DataFrame,
    coverage: Dimension,
    candidate_cols: Sequence[str],
    key: str,
    ts: str,
) -> DataFrame:
    """For each point, select the first candidate key whose gap-free history covers its timestamp.

    Adds `key`, null if no candidate covers the point, and `covered_from`, the earliest start across
    all candidates.
    """
    roles = {f"_span_{name}": name for name in candidate_cols}
    event_time = col(ts)
    covering_keys = [
        when(
            (col(span_col)[START] <= event_time) & (event_time < col(span_col)[END]),
            col(name),
        )
        for span_col, name in roles.items()
    ]
    span_starts = array(*(col(span_col)[START] for span_col in roles))
    return (
        role_playing_join(points, coverage, key, "span", roles)
        .withColumns(
            {key: coalesce(*covering_keys), "covered_from": array_min(span_starts)}
        )
        .drop(*roles)
    )


def interval_join_any_key(
    points: DataFrame,
    intervals: DataFrame,
    candidate_cols: Sequence[str],
    key: str,
    ts: str,
    *,
    prefer_first: bool = False,
) -> DataFrame:
    """Join each point to the intervals valid at its timestamp for any key in `candidate_cols`.

    Returns one row per match. With `prefer_first`, only the first candidate that matches is used:
    unmatched points, including those in a gap between intervals, fall back to the next candidate.
    Both sides are then read more than once, so pass materialized DataFrames.
    """
    if not prefer_first:
        exploded_df = points.withColumn(
            key, explode(array_distinct(array(*candidate_cols)))
        )
        return interval_join(exploded_df, intervals, key, ts)
    matched_dfs = []
    bounds_df = intervals.select(key, START, END)
    for index, candidate_col in enumerate(candidate_cols):
        if index:
            points = interval_join(points, bounds_df, key, ts, "anti", stored=True)
        points = points.withColumn(key, col(candidate_col))
        matched_dfs.append(interval_join(points, intervals, key, ts, stored=True))
    return union_all(matched_dfs)


def _time_bucket_key(key: Column, period: Column) -> Column:
    """Pack the key's hash and the time bucket into one long, which Spark can radix sort."""
    return shiftleft(xxhash64(key), 32).bitwiseOR(pmod(period, NUM_TIME_BUCKETS))
