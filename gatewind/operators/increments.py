"""Watermark-based incremental extraction of the source rows a flow hasn't processed yet."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from gatewind.functions.clock import EPOCH, timestamp_ntz_lit
from gatewind.spec import LOADED_TS

FLOW_NAME = "flow_name"


def read_watermarks(
    watermarks_df: DataFrame, flows: Sequence[str], default: datetime | None = EPOCH
) -> dict[str, datetime | None]:
    """Return the timestamp of each flow's latest processed load, or `default` if it has none."""
    max_exprs = [F.max(when(col(FLOW_NAME) == flow, col(LOADED_TS))) for flow in flows]
    return {
        flow: ts or default
        for flow, ts in zip(flows, watermarks_df.agg(*max_exprs).first())
    }


def read_watermark(watermarks_df: DataFrame, flow: str) -> datetime:
    return read_watermarks(watermarks_df, [flow])[flow]


def get_increment_bounds(source_df: DataFrame, watermark: datetime) -> DataFrame:
    """Return a one-row summary of the source's loads at or after the watermark.

    `ts1` and `ts2` are the earliest and latest load timestamps, or null if there are none.
    `pending_rows` and `pending_loads` count the rows and loads strictly after the watermark.
    """
    loaded_ts = col(LOADED_TS)
    is_pending = loaded_ts > timestamp_ntz_lit(watermark)
    loads_df = (
        source_df.filter(loaded_ts >= timestamp_ntz_lit(watermark))
        .groupBy(LOADED_TS)
        .count()
    )
    return loads_df.agg(
        F.min(loaded_ts).alias("ts1"),
        F.max(loaded_ts).alias("ts2"),
        coalesce(F.sum(when(is_pending, col("count"))), lit(0)).alias("pending_rows"),
        count_if(is_pending).alias("pending_loads"),
    )


def filter_increment(
    source_df: DataFrame, after: datetime | None = None, through: datetime | None = None
) -> DataFrame:
    """Return the rows with `after < loaded_ts <= through`. Pass None to leave a side unbounded."""
    if after is not None:
        source_df = source_df.filter(col(LOADED_TS) > timestamp_ntz_lit(after))
    if through is not None:
        source_df = source_df.filter(col(LOADED_TS) <= timestamp_ntz_lit(through))
    return source_df
