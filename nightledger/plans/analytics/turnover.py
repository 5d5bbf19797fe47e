"""Transaction volumes by day and city, using sketches where exact results are too expensive."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.functions.dates import day, is_on_days
from nightledger.functions.payments import is_successful, sum_amounts
from nightledger.operators.sketches import frequent_values
from nightledger.plans.links import with_city
from nightledger.schemas import TRANSACTIONS, Table
from nightledger.site import open_tables, create_dry_run_warehouse
from nightledger.storage.warehouse import Release, Warehouse

CARD_SKETCHES = Table(
    "card_sketches", "city string, trans_day date, n_operations bigint, cards binary"
)

# 2^14 registers: about 8 kB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A rank error of about 0.07%.
_KLL_K = 4096
_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
_TRANSACTIONS_PER_TASK = 500_000


def _first_occurrence_depth(key: str, rollup_cols: Sequence[str]) -> Column:
    """Return the minimum rollup depth at which a row is its key's first occurrence in its group."""
    window = Window.partitionBy(key).orderBy(*rollup_cols)
    depth = F.when(F.row_number().over(window) == 1, 0)
    for level, name in enumerate(rollup_cols, 1):
        depth = depth.when(~F.lag(name).over(window).eqNullSafe(F.col(name)), level)
    return depth


def turnover_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate successful transactions by day, city and type, with subtotals.

    ``depth`` is the number of grouping columns and distinguishes a subtotal from a null city or
    type. Each card is counted only at its first row in a group, so exact distinct counts roll up
    as sums. The partition count scales with the input to keep memory per task constant.
    """
    tables = open_tables(spark, location)
    rollup_cols = ("trans_day", "city", "oper_type")
    transactions = tables.read(TRANSACTIONS)
    successful_transactions = transactions.filter(is_successful()).select(
        day("trans_date").alias("trans_day"), "terminal", "oper_type", "card_num", "amt"
    )
    parallelism = spark.sparkContext.defaultParallelism
    n_partitions = max(parallelism, transactions.count() // _TRANSACTIONS_PER_TASK + 1)
    per_card = (
        with_city(tables, successful_transactions)
        .repartition(n_partitions, *rollup_cols, "card_num")
        .groupBy(*rollup_cols, "card_num")
        .agg(F.count("*").alias("n"), F.sum("amt").alias("amt"))
        # Skew is bounded here: each card has at most one row per output row.
        .repartition(n_partitions, "card_num")
        .withColumn("first_at", _first_occurrence_depth("card_num", rollup_cols))
    )
    depth = len(rollup_cols) - F.bit_count(F.grouping_id())
    cards_by_depth = (
        F.count_if(F.col("card_num").isNotNull() & (F.col("first_at") <= level))
        for level in range(len(rollup_cols) + 1)
    )
    leaf_totals = per_card.groupBy(*rollup_cols).agg(
        F.sum("n").alias("n"),
        F.sum("amt").alias("amt"),
        F.array(*cards_by_depth).alias("cards"),
    )
    n_cards = F.array(
        *(F.sum(F.col("cards")[level]) for level in range(len(rollup_cols) + 1))
    )
    return (
        leaf_totals.rollup(*rollup_cols)
        .agg(
            depth.alias("depth"),
            F.sum("n").alias("n_operations"),
            sum_amounts().alias("amt_total"),
            n_cards[depth].alias("n_cards"),
        )
        .select("depth", *rollup_cols, "n_operations", "amt_total", "n_cards")
    )


def sketch_active_cards(
    warehouse: Warehouse, days: Collection[date] | None = None
) -> None:
    """Rebuild HyperLogLog sketches of active cards per city and day, for all or the given days."""
    with warehouse.change() as draft:
        transactions = draft.read(TRANSACTIONS, days).filter("card_num IS NOT NULL")
        card_hash = F.xxhash64("card_num").alias("card")
        card_activity = transactions.select(
            day("trans_date").alias("trans_day"), "terminal", card_hash
        )
        sketches = (
            with_city(draft, card_activity)
            .groupBy("city", "trans_day")
            .agg(
                F.count("*").alias("n_operations"),
                F.hll_sketch_agg("card", _HLL_LG_CONFIG_K).alias("cards"),
            )
        )
        if days is not None:
            unchanged_sketches = draft.read(CARD_SKETCHES).filter(
                ~is_on_days("trans_day", days)
            )
            sketches = sketches.unionByName(unchanged_sketches)
        draft.replace(CARD_SKETCHES, sketches)


def active_cards(tables: Release) -> DataFrame:
    """Estimate daily and trailing seven-day distinct cards per city, using only the sketches."""
    is_same_day = F.col("later") == 0
    return (
        tables.read(CARD_SKETCHES)
        .withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("city", F.date_add("trans_day", "later").alias("trans_day"))
        .agg(
            F.max(F.when(is_same_day, F.col("n_operations"))).alias("n_operations"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("cards"))).alias(
                "cards_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("cards_week"),
        )
        .dropna(subset="n_operations")
    )


def approx_active_cards(spark: SparkSession, location: str) -> DataFrame:
    """Build daily sketches and estimate daily and trailing-week active cards per city."""
    warehouse = create_dry_run_warehouse(spark, location)
    sketch_active_cards(warehouse)
    return active_cards(warehouse.current())


def approx_amount_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate amount quantiles of successful transactions per city and type, for alert thresholds.

    The sketch stores integer cents, so each quantile is exactly an observed amount.
    """
    tables = open_tables(spark, location)
    transactions = (
        tables.read(TRANSACTIONS)
        .filter(is_successful() & F.col("amt").isNotNull())
        .select(
            "terminal", "oper_type", (F.col("amt") * 100).cast("bigint").alias("cents")
        )
    )
    quantile_cents = {
        name: F.kll_sketch_get_quantile_bigint("amounts", F.lit(rank)).cast(
            "decimal(18,0)"
        )
        for name, rank in _QUANTILES.items()
    }
    return (
        with_city(tables, transactions)
        .groupBy("city", "oper_type")
        .agg(
            F.count("*").alias("n_operations"),
            F.kll_sketch_agg_bigint("cents", _KLL_K).alias("amounts"),
        )
        .withColumns(
            {
                name: (value / 100).cast("decimal(18,2)")
                for name, value in quantile_cents.items()
            }
        )
        .drop("amounts")
    )


def approx_heavy_hitters(
    spark: SparkSession, location: str, share: float = 0.001
) -> DataFrame:
    """Find cards and terminals in at least ``share`` of all transactions, with estimated counts.

    Counts are underestimated by at most ``share / 4`` of the total.
    """
    keys = (
        open_tables(spark, location).read(TRANSACTIONS).select("card_num", "terminal")
    )
    heavy_hitters = frequent_values(
        keys.toDF("card", "terminal"), share, error=share / 4
    )
    return heavy_hitters.toDF("key_kind", "key_value", "n_estimate", "n_total")
