"""Integrity checks for problems in the stored data that reports would silently ignore."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.dates import date_literal
from nightledger.operators.sketches import selective_join
from nightledger.plans.links import read_accounts, cards, read_clients
from nightledger.schemas import (
    BANK_DIMENSIONS,
    BLACKLIST,
    TERMINALS,
    TRANSACTIONS,
    Table,
)
from nightledger.session import create_small_df
from nightledger.site import drop_rows, open_tables
from nightledger.sources.bank import read_export
from nightledger.sources.feeds import (
    blacklist_rows,
    transaction_lines,
    select_well_formed,
)
from nightledger.storage.scratch import with_size_stats


def transactions_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate IDs in stored and pending transactions; ``conflict`` flags differing rows."""
    stored = open_tables(spark, location).read(TRANSACTIONS)
    pending = TRANSACTIONS.conform(
        select_well_formed(transaction_lines(drop_rows(spark, location)))
    )
    is_stored = F.col("is_stored")
    transactions = stored.withColumn("is_stored", F.lit(True)).union(
        pending.select("*", F.lit(False))
    )
    # Duplicates are rare, so find their IDs first and shuffle full rows only for those.
    duplicate_ids = with_size_stats(
        transactions.groupBy("trans_id").count().filter("count > 1").drop("count")
    )
    versions = (
        selective_join(transactions, duplicate_ids, "trans_id")
        .groupBy(*TRANSACTIONS.columns)
        .agg(
            F.count_if(is_stored).alias("n_stored"),
            F.count_if(~is_stored).alias("n_waiting"),
        )
    )
    return versions.groupBy("trans_id").agg(
        F.sum("n_stored").alias("n_stored"),
        F.sum("n_waiting").alias("n_waiting"),
        F.count("*").alias("n_versions"),
        (F.count("*") > 1).alias("conflict"),
        F.min("trans_date").alias("first_dt"),
        F.max("trans_date").alias("last_dt"),
    )


def _find_orphans(
    relation: str, children: DataFrame, parents: DataFrame, key: str
) -> DataFrame:
    """Count orphaned child rows per key, aggregating before the anti join to avoid skew."""
    counts = children.groupBy(key).agg(F.count("*").alias("n_rows"))
    return counts.join(parents.select(key).distinct(), key, "left_anti").select(
        F.lit(relation).alias("relation"), F.col(key).alias("missing_key"), "n_rows"
    )


def orphan_references(spark: SparkSession, location: str) -> DataFrame:
    """Find orphaned foreign keys, including nulls, in transactions, cards and accounts."""
    tables = open_tables(spark, location)
    transactions = tables.read(TRANSACTIONS)
    terminals = tables.read(TERMINALS.table).withColumnRenamed(
        "terminal_id", "terminal"
    )
    checks = (
        _find_orphans("transaction_card", transactions, cards(tables), "card_num"),
        _find_orphans("transaction_terminal", transactions, terminals, "terminal"),
        _find_orphans(
            "card_account", cards(tables), read_accounts(tables), "account_num"
        ),
        _find_orphans(
            "account_client", read_accounts(tables), read_clients(tables), "client_id"
        ),
    )
    return reduce(DataFrame.union, checks)


def blacklist_delisted(spark: SparkSession, location: str) -> DataFrame:
    """Find passports still blacklisted in the warehouse but missing from the latest file."""
    tables = open_tables(spark, location)
    delivered = blacklist_rows(drop_rows(spark, location))
    latest_file_date = date_literal(delivered.agg(F.max("file_date")).first()[0])
    listings = delivered.groupBy("passport_num").agg(
        F.max("file_date").alias("last_listed")
    )
    client_counts = (
        read_clients(tables)
        .groupBy("passport_num")
        .agg(F.count("*").alias("n_clients"))
    )
    return (
        tables.read(BLACKLIST)
        .dropna(subset="passport_num")
        .groupBy("passport_num")
        .agg(F.max("entry_dt").alias("last_entry_dt"))
        .filter(F.col("last_entry_dt") <= latest_file_date)
        .join(listings, "passport_num", "left")
        .filter(~F.col("last_listed").eqNullSafe(latest_file_date))
        .join(client_counts, "passport_num", "left")
        .fillna({"n_clients": 0})
    )


def profile_columns(tables: dict[Table, DataFrame]) -> DataFrame:
    """Compute exact statistics for every column of the tables from a single set of value counts."""

    def unpivot_table(table: Table, df: DataFrame) -> DataFrame:
        as_text = df.select(*(F.col(name).cast("string") for name in table.columns))
        values = as_text.unpivot([], table.columns, "column_name", "value")
        return values.withColumn("table_name", F.lit(table.name))

    key_cols = ["table_name", "column_name"]
    value = F.col("value")
    value_count = F.col("count")
    column_stats = (
        reduce(
            DataFrame.union, (unpivot_table(table, df) for table, df in tables.items())
        )
        .groupBy(*key_cols, "value")
        .count()
        .groupBy(*key_cols)
        .agg(
            F.sum(value_count).alias("n_rows"),
            F.sum(F.when(value.isNull(), value_count)).alias("n_null"),
            F.count(value).alias("n_distinct"),
            F.max(F.when(value.isNotNull(), value_count)).alias("top_count"),
            F.sum(F.when(value != F.trim(value), value_count)).alias("n_padded"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
    schema_columns = create_small_df(
        column_stats.sparkSession,
        [
            (t.name, name, dtype == "string")
            for t in tables
            for name, dtype in t.types.items()
        ],
        "table_name string, column_name string, is_text boolean",
    )
    count_cols = ("n_rows", "n_null", "n_distinct", "top_count")
    return schema_columns.join(column_stats, key_cols, "left").select(
        *key_cols,
        *(F.zeroifnull(name).alias(name) for name in count_cols),
        F.when(F.col("is_text"), F.zeroifnull("n_padded")).alias("n_padded"),
        F.when(F.col("is_text"), F.col("max_length")).alias("max_length"),
    )


def source_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile each source column for nulls, distinct values, padding and top value frequency."""
    sources = (dimension.source for dimension in BANK_DIMENSIONS)
    return profile_columns(
        {table: read_export(spark, location, table) for table in sources}
    )
