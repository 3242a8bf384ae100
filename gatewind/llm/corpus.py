"""Table readers and shared configuration for the corpus jobs."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from gatewind.llm.columns import ID

log = logging.getLogger(__name__)

SECRET_CONFIG_KEY = "spark.gatewind.pseudonym.secret"

# This value is public, so it is only suitable for demo runs.
_DEMO_SECRET = "trial"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `benchmark` or `pages` table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Flag the 20% of documents held out from training. Null ids are never held out."""
    return (crc32(col(ID).cast("string")) % 5).eqNullSafe(0)


def get_pseudonym_secret(spark: SparkSession) -> str:
    if secret := spark.conf.get(SECRET_CONFIG_KEY, None):
        return secret
    log.warning(
        "%s isn't set, so anyone can reverse these pseudonyms", SECRET_CONFIG_KEY
    )
    return _DEMO_SECRET
