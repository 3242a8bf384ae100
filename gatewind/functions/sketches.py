"""Mergeable sketches for approximate counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard errors.
_REGISTER_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate values into a HyperLogLog sketch, ignoring nulls and empty strings."""
    return hll_sketch_agg(value, _REGISTER_BITS)
