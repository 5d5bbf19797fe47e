"""A compact Bloom filter of the blacklist that other systems can use to screen passports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.operators.sketches import (
    BLOOM_WORDS,
    bloom_block_count,
    build_bloom_filter,
    probe_bloom_filter,
)
from nightledger.schemas import BLACKLIST, CLIENTS, Table
from nightledger.site import create_dry_run_warehouse
from nightledger.sources.bank import BankExport
from nightledger.storage.warehouse import Release, Warehouse

# Each row packs a block's index and words into one array. With separate columns, the Parquet
# footers would be larger than the filter itself for a small blacklist.
_BLOOM_COLUMNS = ("block", *BLOOM_WORDS)
BLACKLIST_BLOOM_FILTER = Table("blacklist_digest", "parts array<bigint>")


def publish_bloom_filter(warehouse: Warehouse) -> None:
    """Write a Bloom filter of blacklisted passports, with its block count in release metadata."""
    with warehouse.change() as draft:
        passports = draft.read(BLACKLIST).select("passport_num").dropna()
        n_blocks = draft.notes[BLACKLIST_BLOOM_FILTER.name] = bloom_block_count(
            passports.distinct().count()
        )
        blocks = build_bloom_filter(passports, "passport_num", n_blocks)
        draft.replace(
            BLACKLIST_BLOOM_FILTER,
            blocks.select(F.array(*_BLOOM_COLUMNS).alias("parts")),
        )


def flag_blacklist_candidates(tables: Release, df: DataFrame) -> DataFrame:
    """Add a ``maybe_listed`` flag for each ``passport_num``, using only the Bloom filter."""
    blocks = tables.read(BLACKLIST_BLOOM_FILTER).select(
        *(F.col("parts")[i] for i in range(len(_BLOOM_COLUMNS)))
    )
    probed = probe_bloom_filter(
        df,
        "passport_num",
        blocks.toDF(*_BLOOM_COLUMNS),
        tables.notes[BLACKLIST_BLOOM_FILTER.name],
    )
    return probed.withColumnRenamed("maybe_present", "maybe_listed")


def approx_blacklist_screen(spark: SparkSession, location: str) -> DataFrame:
    """Screen all bank clients with the Bloom filter (no false negatives, few false positives)."""
    warehouse = create_dry_run_warehouse(spark, location)
    publish_bloom_filter(warehouse)
    clients = (
        BankExport(spark, location).read(CLIENTS).select("client_id", "passport_num")
    )
    return flag_blacklist_candidates(warehouse.current(), clients)
