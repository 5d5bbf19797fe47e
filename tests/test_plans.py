"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from nightledger.catalog import QUERIES
from nightledger.operators.sketches import selective_join
from nightledger.plans.links import get_time_upper_bound, with_city
from nightledger.schemas import TRANSACTIONS
from nightledger.site import open_tables
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Release
from tests.support import parse_timestamp, to_multiset, write_location


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(monkeypatch):
    """Provide a function that runs a query and returns its result and Parquet write plans."""
    write_plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, path, **options):
        write_plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return lambda query_name, *args: "\n".join(
        [get_physical_plan(QUERIES[query_name](*args)), *write_plans]
    )


def test_fraud_rules_share_one_fact_scan_with_column_pruning_and_pushdown(
    spark, awkward, plans
):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\](.*)", plans("fraud_mart", spark, awkward)
    )
    ((columns, details),) = (scan for scan in scans if "oper_type" in scan[0])
    assert "amt" not in columns and "terminal" not in columns
    assert "EqualTo(oper_type,PAYMENT)" in details


def count_fact_scans(session, query_name, location):
    """Count fact table scans across a query's SQL executions, including probes and counts."""
    shared_state = session._jsparkSession.sharedState()

    def get_executions():
        shared_state.sparkContext().listenerBus().waitUntilEmpty()
        return shared_state.statusStore().executionsList()

    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    session.range(1).collect()
    baseline_id = get_executions().last().executionId()
    QUERIES[query_name](session, location).collect()
    executions_desc = get_executions().reverse().iterator()
    n_scans = 0
    while (execution_id := executions_desc.next().executionId()) > baseline_id:
        nodes = shared_state.statusStore().planGraph(execution_id).allNodes()
        descriptions = (nodes.apply(index).desc() for index in range(nodes.size()))
        n_scans += sum(
            "/fact_transactions.parquet" in description for description in descriptions
        )
    return n_scans


@pytest.mark.parametrize(
    ("name", "most"),
    [("fraud_city_hop", 2), ("payment_anomaly_model", 2), ("fraud_mart", 3)],
)
def test_fact_scan_count_is_bounded_without_broadcasts(stressed, awkward, name, most):
    assert 0 < count_fact_scans(stressed, name, awkward) <= most


def test_backfill_scans_fact_table_three_times_regardless_of_pending_days(
    spark, awkward
):
    assert count_fact_scans(spark, "daily_backfill", awkward) == 3


def test_time_upper_bound_of_date_partitioned_facts_requires_no_scan(spark):
    partitioned_release = Release(
        spark, tables={TRANSACTIONS.name: {"2024-03-01": ["/never/opened"]}}
    )
    assert get_time_upper_bound(partitioned_release) == parse_timestamp(
        "2024-03-01 23:59:59.999999"
    )


def test_same_name_client_pairs_are_distributed_across_all_partitions(spark, tmp_path):
    same_name_clients = [
        (f"k{n}", "Doe", "Jo", None, date(1990, 1, 1)) for n in range(5_000)
    ]
    location = write_location(tmp_path, dim_clients=same_name_clients)
    pairs_df = QUERIES["client_near_duplicates"](spark, location)
    partition_sizes = [
        count for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 5_000 * 4_999 // 2
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 4


def test_lookup_is_broadcast_only_within_size_threshold(spark, stressed, awkward):
    def get_city_join_plan(session):
        tables = open_tables(session, awkward)
        return get_physical_plan(with_city(tables, tables.read(TRANSACTIONS)))

    assert "BroadcastHashJoin [terminal" in get_city_join_plan(spark)
    assert re.search(
        r"SortMergeJoin \[terminal#\d+, _salt", get_city_join_plan(stressed)
    )


def test_selective_join_filters_before_shuffle_when_lookup_is_too_large_to_broadcast(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    df = session.range(200_000).selectExpr("md5(string(id)) AS key", "id")
    lookup_df = materialize(
        df.where("id % 20 = 0").selectExpr("key", "id AS looked_up")
    )
    joined_df = selective_join(df, lookup_df, "key")
    assert re.search(
        r"SortMergeJoin \[key.*BroadcastHashJoin \[block",
        get_physical_plan(joined_df),
        re.S,
    )
    assert to_multiset(joined_df.drop("key")) == to_multiset(
        (n, n) for n in range(0, 200_000, 20)
    )


def test_top_terminals_are_limited_before_the_shuffle(spark, awkward, plans):
    assert re.search(
        "WindowGroupLimit .*Partial", plans("fraud_terminal_hotspots", spark, awkward)
    )


@pytest.mark.parametrize("name", ["card_velocity", "fraud_city_hop", "amount_outliers"])
def test_windows_are_not_partitioned_by_card_alone(spark, awkward, plans, name):
    plan = plans(name, spark, awkward)
    secondary_keys = re.findall(r"windowspecdefinition\(card_num#\d+, (\w+)", plan)
    assert secondary_keys and set(secondary_keys) <= {"_slice", "_range"}
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow", plan
    )
