"""Tests that approximate results stay within their stated error bounds."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from nightledger.operators.sketches import (
    bloom_block_count,
    build_bloom_filter,
    probe_bloom_filter,
    frequent_values,
)
from nightledger.plans import analytics
from nightledger.plans.analytics.screening import (
    BLACKLIST_BLOOM_FILTER,
    publish_bloom_filter,
)
from nightledger.plans.analytics.turnover import active_cards, sketch_active_cards
from nightledger.site import create_dry_run_warehouse
from tests.support import to_multiset, load_into_duckdb, write_location


@pytest.fixture(params=["sample", "awkward", "empty"])
def location(request):
    return request.getfixturevalue(request.param)


def test_rebuilding_daily_sketch_preserves_other_days(spark, awkward):
    warehouse = create_dry_run_warehouse(spark, awkward)
    sketch_active_cards(warehouse)
    before = to_multiset(active_cards(warehouse.current()))
    sketch_active_cards(warehouse, [date(2024, 3, 10)])
    assert to_multiset(active_cards(warehouse.current())) == before


def test_finds_heavy_hitters_when_cardinality_far_exceeds_counter_capacity(spark):
    key_expr = "CASE WHEN id % 1000 = 0 THEN 'heavy' WHEN id % 3000 = 1 THEN 'light' ELSE hex(id) END"
    keys_df = spark.range(0, 900_000, 1, 2).selectExpr(f"{key_expr} AS key")
    (heavy_hitter,) = frequent_values(keys_df, share=0.001, error=0.00025).collect()
    assert heavy_hitter.value == "heavy"
    assert 900 - 225 <= heavy_hitter.n_estimate <= 900


def test_blacklist_screen_has_no_false_negatives(spark, location):
    connection = load_into_duckdb(location)
    blacklist = {
        row[0] for row in connection.execute("FROM fact_blacklist").fetchall()
    } - {None}
    clients = connection.execute(
        "SELECT client_id, passport_num FROM bank_clients"
    ).fetchall()
    screened_rows = analytics.approx_blacklist_screen(spark, location).collect()
    assert to_multiset(row[:2] for row in screened_rows) == to_multiset(clients)
    misclassified = {
        row.passport_num
        for row in screened_rows
        if row.maybe_listed != (row[1] in blacklist)
    }
    assert not misclassified & (blacklist | {None})
    assert len(misclassified) <= 0.01 * len(clients)


@pytest.mark.parametrize("n_listed", [7, 74])
def test_stored_bloom_filter_is_small_for_short_blacklist(spark, tmp_path, n_listed):
    entries = [(f"P{n}",) for n in range(n_listed)]
    warehouse = create_dry_run_warehouse(
        spark, write_location(tmp_path, fact_blacklist=entries)
    )
    publish_bloom_filter(warehouse)
    files = (
        Path(urlparse(uri).path)
        for uri in warehouse.read(BLACKLIST_BLOOM_FILTER).inputFiles()
    )
    assert sum(file.stat().st_size for file in files) <= 4 * n_listed + 1_024


def test_bloom_filter_is_small_with_low_false_positive_rate(spark, tmp_path):
    n_items = 20_000
    values_df = spark.range(220_000).selectExpr("id", "hex(id) AS value")
    bloom_filter_df = build_bloom_filter(
        values_df.filter(f"id < {n_items}"), "value", bloom_block_count(n_items)
    )
    bloom_filter_df.write.parquet(f"{tmp_path}/digest")
    assert (
        sum(file.stat().st_size for file in Path(tmp_path).rglob("*.parquet"))
        < 3 * n_items
    )
    positives_df = probe_bloom_filter(
        values_df, "value", bloom_filter_df, bloom_block_count(n_items)
    ).filter("maybe_present")
    assert positives_df.filter(f"id < {n_items}").count() == n_items
    assert positives_df.filter(f"id >= {n_items}").count() < 0.005 * 200_000
