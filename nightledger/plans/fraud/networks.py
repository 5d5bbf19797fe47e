"""Link analysis based on shared identifiers, near-duplicate names and shared terminals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.text import NAME_PARTS
from nightledger.operators.graph import (
    member_components,
    propagate_scores,
    nearest_sources,
    shared_memberships,
)
from nightledger.operators.similarity import find_similar_pairs
from nightledger.operators.skew import lookup_join
from nightledger.plans.fraud.rules import is_blacklisted
from nightledger.plans.links import (
    join_cardholders,
    read_clients,
    read_clients_with_blacklist_date,
)
from nightledger.schemas import TRANSACTIONS
from nightledger.session import shuffle_partitions, run_concurrently
from nightledger.site import open_tables
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Release

_SAME_NAME_BLOCK_SIZE = 500


def _shared_identifiers(tables: Release) -> DataFrame:
    """Return edges from clients to shared passports and phones, prefixed by type to avoid collisions."""
    identifiers = F.array(
        F.concat(F.lit("passport:"), "passport_num"), F.concat(F.lit("tel:"), "phone")
    )
    memberships = (
        read_clients(tables)
        .select("client_id", F.explode(identifiers))
        .toDF("member", "hub")
    )
    return shared_memberships(memberships.dropna())


def client_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each client's connected component by passport or phone, with its blacklisted count."""
    tables = open_tables(spark, location)
    components = member_components(_shared_identifiers(tables)).withColumnRenamed(
        "member", "client_id"
    )
    clients = read_clients_with_blacklist_date(tables).select(
        "client_id", is_blacklisted().alias("is_listed")
    )
    group_stats = (
        components.join(clients, "client_id")
        .groupBy("component")
        .agg(
            F.min("client_id").alias("group_id"),
            F.count("*").alias("group_size"),
            F.count_if("is_listed").alias("n_blacklisted"),
        )
    )
    return clients.join(
        lookup_join(components, group_stats, "component"), "client_id", "left"
    ).select(
        "client_id",
        F.coalesce("group_id", "client_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("n_blacklisted", F.col("is_listed").cast("bigint")).alias(
            "n_blacklisted"
        ),
    )


def blacklist_proximity(spark: SparkSession, location: str) -> DataFrame:
    """Return the hop count to the nearest blacklisted client via shared passports or phones."""
    tables = open_tables(spark, location)
    blacklisted = (
        read_clients_with_blacklist_date(tables)
        .filter(is_blacklisted())
        .select("client_id")
        .toDF("member")
    )
    nearest = nearest_sources(_shared_identifiers(tables), blacklisted)
    return nearest.toDF("client_id", "hops", "nearest_client")


def client_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Return client pairs with the same date of birth and names within an edit distance of two.

    Case and spaces are ignored. Distinct names are matched first, so the cost of a frequent name
    is bounded by the pairs it outputs. Pairs are generated in tiles (block pairs) of bounded size,
    explicitly repartitioned to use all tasks even when the input is small in bytes.
    """
    normalized_name = F.replace(F.lower(F.concat_ws("", *NAME_PARTS)), F.lit(" "))
    clients = (
        read_clients(open_tables(spark, location))
        .select("date_of_birth", normalized_name, F.struct("client_id", "passport_num"))
        .toDF("group", "text", "person")
        .filter("group IS NOT NULL AND text != ''")
    )
    name_counts = materialize(clients.groupBy("group", "text").count())
    exact_matches = name_counts.filter("count > 1").select(
        "group", "text", "text", F.lit(0)
    )
    tiles = materialize(find_similar_pairs(name_counts).union(exact_matches))
    n_blocks = F.ceil(F.col("count") / _SAME_NAME_BLOCK_SIZE)
    blocks = name_counts.select(
        "group", "text", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    clients = lookup_join(clients, name_counts, ["group", "text"]).select(
        "group", "text", F.pmod(F.xxhash64("person.client_id"), n_blocks), "person"
    )
    left_keys = ["group", "text_a", "block_a"]
    right_keys = ["group", "text_b", "block_b"]
    for block_keys in (left_keys, right_keys):
        tiles = tiles.join(blocks.toDF(*block_keys), block_keys[:2])
    tile_keys, tiles, clients = (
        [*left_keys, *right_keys[1:], "distance"],
        materialize(tiles),
        materialize(clients),
    )
    left_clients, right_clients = (
        tiles.join(clients.toDF(*block_keys, side), block_keys).repartition(
            shuffle_partitions(spark), *tile_keys
        )
        for block_keys, side in ((left_keys, "a"), (right_keys, "b"))
    )
    return (
        left_clients.join(right_clients, tile_keys)
        .filter("distance > 0 OR a.client_id < b.client_id")
        .select(
            F.least("a.client_id", "b.client_id").alias("client_a"),
            F.greatest("a.client_id", "b.client_id").alias("client_b"),
            "distance",
            F.expr("(a.passport_num = b.passport_num) IS TRUE").alias("same_passport"),
        )
    )


def _assign_node_ids(column: str, nodes: DataFrame) -> DataFrame:
    """Assign each row a unique ID. Materialized immediately because the IDs depend on row order."""
    return materialize(nodes.withColumn(column, F.monotonically_increasing_id()))


def terminal_risk_propagation(
    spark: SparkSession, location: str, steps: int = 10, restart_prob: float = 0.15
) -> DataFrame:
    """Score terminals by propagating risk from blacklisted clients' cards via shared terminals.

    Cards and terminals get numeric IDs first, so every iteration joins and groups on integer keys.
    """
    tables = open_tables(spark, location)
    holders = join_cardholders(
        tables, read_clients_with_blacklist_date(tables).filter(is_blacklisted())
    )
    blacklisted_cards = holders.select("card_num", F.lit(1).alias("base")).distinct()
    card_terminals = materialize(
        tables.read(TRANSACTIONS).select("card_num", "terminal").dropna().distinct()
    )
    used_cards = (
        card_terminals.select("card_num")
        .distinct()
        .join(blacklisted_cards, "card_num", "left")
        .fillna(0)
    )
    nodes = {"member": used_cards, "hub": card_terminals.select("terminal").distinct()}
    card_nodes, terminal_nodes = run_concurrently(
        spark, (partial(_assign_node_ids, *item) for item in nodes.items())
    )
    indexed_pairs = lookup_join(
        lookup_join(card_terminals, card_nodes, "card_num"),
        terminal_nodes,
        "terminal",
        profile=card_terminals,
    )
    edges = materialize(indexed_pairs.select("member", "hub", "base"))
    return (
        edges.groupBy("hub")
        .agg(F.count("*").alias("n_cards"), F.sum("base").alias("n_listed_cards"))
        .join(propagate_scores(edges, steps, restart_prob), "hub")
        .join(terminal_nodes, "hub")
        .select("terminal", "n_cards", "n_listed_cards", F.col("score").alias("risk"))
    )
