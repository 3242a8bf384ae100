"""All-or-nothing staging, for users who would rather reject a load than stage part of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from gatewind.operators.history import get_min_value
from gatewind.operators.merge import find_new_rows, group_by_key
from gatewind.operators.sizing import broadcast_if_small, repartition_if_underutilized
from gatewind.operators.tallies import count_rows_by_key
from gatewind.plans.feeds import Feed
from gatewind.plans.schemas import CONFLICTING_FLIGHTS
from gatewind.plans.staging import write_staging
from gatewind.plans.warehouse import Warehouse
from gatewind.session import run_concurrently
from gatewind.sources.files import materialize
from gatewind.spec import LOADED_TS


def stage_all_or_nothing(warehouse: Warehouse, feed: Feed, raw: DataFrame) -> DataFrame:
    """Stage the loads that pass validation, and return one validation result per load.

    A load is rejected if it has a malformed row or, in a feed that accepts corrections, conflicting
    rows for the same key. Only its invalid rows are kept, in quarantine. Each result is independent
    of other loads, so all loads are validated together and the accepted ones written as one batch.
    """
    spark = warehouse.spark
    key_columns = list(feed.staging.key)
    typed, malformed = run_concurrently(
        spark,
        lambda: materialize(feed.typed(repartition_if_underutilized(raw))),
        lambda: materialize(feed.malformed(raw)),
    )
    values = struct(*feed.staging.values)
    has_conflict = (F.min(values) != F.max(values)).alias("differ")
    by_key_and_load = group_by_key(typed, feed.staging, LOADED_TS)
    conflicts = materialize(by_key_and_load.agg(has_conflict).filter("differ"))
    is_rejected = col("malformed_rows") > 0
    if feed.takes_corrections:
        is_rejected |= col("conflicting_keys") > 0
    count_inputs = {
        "raw_rows": raw,
        "malformed_rows": malformed,
        "conflicting_keys": conflicts,
    }
    status = when(is_rejected, "refused").otherwise("accepted")
    load_results = materialize(
        count_rows_by_key([LOADED_TS], count_inputs).withColumn("verdict", status)
    )

    def quarantine_invalid_rows() -> None:
        warehouse.table(feed.quarantine).append(malformed)
        if feed.takes_corrections:
            conflicting_rows = typed.join(
                broadcast_if_small(conflicts), [LOADED_TS, *key_columns], "semi"
            )
            warehouse.table(CONFLICTING_FLIGHTS).append(conflicting_rows)

    accepted = typed.join(
        broadcast_if_small(load_results.filter(~is_rejected)), LOADED_TS, "semi"
    )
    load, _ = run_concurrently(
        spark, lambda: write_staging(warehouse, feed, accepted), quarantine_invalid_rows
    )
    new_keys = find_new_rows(
        load.rows_before(), get_min_value(accepted, LOADED_TS, key_columns), key_columns
    )
    new_key_counts = new_keys.groupBy(LOADED_TS).agg(count("*").alias("new_keys"))
    report = load_results.join(new_key_counts, LOADED_TS, "left").fillna(
        {"new_keys": 0}
    )
    return report.select(lit(feed.name).alias("feed"), "*")
