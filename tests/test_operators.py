"""Compare skew-resistant operators with brute-force results, forcing multi-partition execution."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nightledger.operators.graph import (
    member_components,
    connected_components,
    nearest_sources,
    shared_memberships,
)
from nightledger.operators.merge import synchronise
from nightledger.operators.ordering import (
    find_matching_sequences,
    lower_median,
    running_total,
)
from nightledger.operators.similarity import find_similar_pairs
from nightledger.operators.skew import skew_left_join, lookup_join
from nightledger.operators.timeline import (
    find_location_changes,
    merge_intervals,
    trailing_counts,
)
from nightledger.schemas import TERMINALS
from nightledger.session import create_small_df
from tests.support import parse_timestamp, to_multiset, edit_distance

WINDOW_DURATION = timedelta(minutes=10)


@pytest.fixture(scope="module")
def skewed():
    """Return (key, value) rows, about half of which share one hot key."""
    rng = Random(1)
    return [
        (rng.choice([0, rng.randrange(30)]), rng.randrange(400)) for _ in range(900)
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for key, value in sorted(rows):
        groups[key].append(value)
    return groups.items()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(stressed, skewed, how):
    df = create_small_df(stressed, skewed + [(None, 1)] * 300, "key int, value int")
    lookup_df = create_small_df(
        stressed, [(0, "a"), (0, "b"), (3, "c"), (None, "d")], "key int, s string"
    )
    assert to_multiset(lookup_join(df, lookup_df, "key", how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_skew_left_join_matches_builtin_left_join(stressed, skewed):
    children_df = create_small_df(stressed, skewed, "key int, value int")
    parents_df = create_small_df(
        stressed, [(0, "a"), (99, "b"), (None, "c")], "key int, s string"
    )
    assert to_multiset(skew_left_join(parents_df, children_df, "key")) == to_multiset(
        parents_df.join(children_df, "key", "left")
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_join_distributes_duplicate_rows_across_partitions(stressed, hot_key):
    df = stressed.range(0, 9000, 1, 24).selectExpr(
        f"if(id % 10 = 0, id, {hot_key}) AS key"
    )
    joined_df = lookup_join(df, stressed.range(9000).toDF("key"), "key", "left")
    assert (
        max(to_multiset(joined_df.select(F.spark_partition_id())).values()) < 0.7 * 9000
    )


def test_running_total_numbers_rows_across_ranges(stressed, skewed):
    df = create_small_df(stressed, skewed, "key int, value int")
    expected = [
        (key, value, row_number, len(values))
        for key, values in group_by_key(skewed)
        for row_number, value in enumerate(values, 1)
    ]
    assert to_multiset(running_total(df, "key", ["value"], F.lit(1))) == to_multiset(
        expected
    )


def test_lower_median_is_exact(stressed, skewed):
    df = create_small_df(stressed, skewed, "key int, value int")
    expected = [(key, v[(len(v) - 1) // 2], len(v)) for key, v in group_by_key(skewed)]
    assert to_multiset(lower_median(df, "key", "value")) == to_multiset(expected)


@pytest.mark.parametrize("size", [5, 900])
def test_sequences_are_found_across_partition_boundaries(stressed, skewed, size):
    distinct_rows = sorted(set(skewed))[:size]
    df = create_small_df(stressed, distinct_rows, "key int, value int")
    sequences = find_matching_sequences(
        df, "key", ["value"], 4, lambda _: F.lit(True)
    ).collect()
    expected = [
        (key, *v[n : n + 4])
        for key, v in group_by_key(distinct_rows)
        for n in range(len(v) - 3)
    ]
    assert to_multiset(
        (sequence[0].key, *(row.value for row in sequence)) for (sequence,) in sequences
    ) == to_multiset(expected)


@pytest.fixture(scope="module")
def events():
    """Return (card, seen, city) rows, often exactly one window apart or a microsecond more."""
    rng = Random(2)

    def random_timestamp():
        offset = timedelta(minutes=5 * rng.randrange(70), microseconds=rng.randrange(2))
        return parse_timestamp("2024-03-10") + offset

    return [
        (rng.choice("aab"), random_timestamp(), rng.choice("xxxy")) for _ in range(200)
    ]


def get_events_in_window(events, card, window_end):
    return [
        event
        for event in events
        if event[0] == card and window_end - WINDOW_DURATION <= event[1] <= window_end
    ]


def test_trailing_counts_use_inclusive_window_bounds(stressed, events):
    df = create_small_df(
        stressed, events, "card string, seen timestamp_ntz, city string"
    )
    event_counts = Counter(event[:2] for event in events)
    expected = [
        (*key, n, len(get_events_in_window(events, *key)))
        for key, n in event_counts.items()
    ]
    assert to_multiset(
        trailing_counts(df, "card", "seen", WINDOW_DURATION)
    ) == to_multiset(expected)


def test_find_location_changes_handles_ties_and_time_bucket_boundaries(
    stressed, events
):
    df = create_small_df(
        stressed, events, "card string, seen timestamp_ntz, city string"
    )
    expected = [
        (card, event_time, city, max(other_times))
        for card, event_time, city in set(events)
        if (
            other_times := [
                other_time
                for _, other_time, other_city in get_events_in_window(
                    events, card, event_time
                )
                if other_city != city
            ]
        )
    ]
    assert to_multiset(
        find_location_changes(df, "card", "seen", "city", WINDOW_DURATION)
    ) == to_multiset(expected)


def test_incremental_interval_merge_matches_full_merge(stressed, events):
    def make_intervals_df(batch):
        ddl = "card string, first_dt timestamp_ntz, last_dt timestamp_ntz, n bigint"
        return create_small_df(
            stressed,
            [(card, event_time, event_time, 1) for card, event_time, _ in batch],
            ddl,
        )

    expected = []
    for card, event_time, _ in sorted(events):
        if (
            expected
            and expected[-1][0] == card
            and event_time - expected[-1][2] <= WINDOW_DURATION
        ):
            expected[-1][2:] = event_time, expected[-1][3] + 1
        else:
            expected.append([card, event_time, event_time, 1])
    first_batch_df = merge_intervals(
        make_intervals_df(events[:120]), "card", "n", WINDOW_DURATION
    )
    assert to_multiset(
        merge_intervals(
            first_batch_df.union(make_intervals_df(events[120:])),
            "card",
            "n",
            WINDOW_DURATION,
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize("pairs_per_block", [8, 10**6])
def test_all_similar_pairs_are_found_regardless_of_block_size(spark, pairs_per_block):
    rng = Random(3)
    texts = {
        "".join(letters) for n in range(1, 6) for letters in product("aж", repeat=n)
    }
    for _ in range(150):
        letters = list("ab😀cabcab")
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(letters) + 1)
            letters[position : position + rng.randrange(2)] = rng.choice(
                ["", "a", "c", "ж"]
            )
        texts.add("".join(letters))
    distances = ((a, b, edit_distance(a, b)) for a, b in combinations(sorted(texts), 2))
    df = create_small_df(
        spark, [(2, "aaa"), *((1, t) for t in texts)], "group int, text string"
    )
    actual = find_similar_pairs(df, pairs_per_block).collect()
    assert to_multiset(
        (*sorted(row[1:3]), row.distance) for row in actual
    ) == to_multiset(pair for pair in distances if pair[2] <= 2)


def test_find_similar_pairs_handles_many_texts_with_long_common_prefix(spark):
    suffixes = ["".join(letters) for letters in product("xyz", repeat=4)]
    texts_df = create_small_df(
        spark,
        [(1, "a" * 300 + suffix) for suffix in suffixes],
        "group int, text string",
    )
    expected = [pair for pair in combinations(suffixes, 2) if edit_distance(*pair) <= 2]
    result_df = find_similar_pairs(texts_df).selectExpr(
        "right(text_a, 4)", "right(text_b, 4)"
    )
    assert to_multiset(result_df) == to_multiset(expected)


def make_membership_chain(prefix, length):
    """Return (member, hub) rows forming a chain in which consecutive members share a hub."""
    return [
        (f"{prefix}{n:03d}", f"{prefix}-{n + offset}")
        for n in range(length)
        for offset in (0, 1)
    ]


def run_shared_memberships(session, memberships):
    return shared_memberships(
        create_small_df(session, memberships, "member string, hub string")
    )


def test_member_components_handles_long_chains_and_high_degree_hubs(spark):
    star_memberships = [(f"s{n}", "one phone") for n in range(500)]
    labelled_rows = member_components(
        run_shared_memberships(
            spark,
            make_membership_chain("a", 60)
            + make_membership_chain("b", 2)
            + star_memberships,
        )
    ).collect()
    component_sizes = Counter(
        (member[0], component) for member, component in labelled_rows
    )
    assert sorted(component_sizes.values()) == [2, 60, 500]
    assert len({component for _, component in component_sizes}) == 3


def test_connected_components_contracts_graph_exceeding_task_limit(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(n, 999) for n in range(500, 600)]
        + [(70, 71)]
    )
    components_df = connected_components(
        create_small_df(spark, edges, "a long, b long"), task_edges=10
    )
    assert Counter(row.component for row in components_df.collect()) == {
        0: 61,
        70: 2,
        500: 101,
    }


@pytest.mark.parametrize(
    ("length", "task_sized"), [(101, 1000), (20_001, 12_000), (7, 5)]
)
def test_nearest_sources_breaks_ties_by_smallest_id(spark, length, task_sized):
    first, last = "a000", f"a{length - 1:03d}"
    sources_df = create_small_df(
        spark, [(first,), (last,), ("alone",)], "member string"
    )
    result_df = nearest_sources(
        run_shared_memberships(
            spark, make_membership_chain("a", length) + make_membership_chain("b", 3)
        ),
        sources_df,
        task_sized,
    )
    expected = [
        (f"a{n:03d}", *min((n, first), (length - 1 - n, last))) for n in range(length)
    ]
    assert to_multiset(result_df) == to_multiset([*expected, ("alone", 0, "alone")])


_KEYS = st.sampled_from([None, "a", "a ", "b"])
_VALUES = st.sampled_from([None, "x", "X"])


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(_KEYS, _VALUES), max_size=8), st.dictionaries(_KEYS, _VALUES))
def test_merge_upserts_changes_and_preserves_timestamps_of_unchanged_rows(
    spark, stored, staged
):
    def make_row(key, value, day):
        return key, value, None, None, parse_timestamp(day), None

    target_rows = [make_row(key, value, "2024-01-01") for key, value in stored]
    source_by_key = {
        key: make_row(key, value, "2024-02-02") for key, value in staged.items()
    }
    expected = [
        r
        for r in target_rows
        if r[0] is None or (r[0] in source_by_key and source_by_key[r[0]][1] == r[1])
    ]
    expected += [
        source_by_key[r[0]]
        for r in target_rows
        if r[0] and r[0] in source_by_key and source_by_key[r[0]][1] != r[1]
    ]
    expected += [
        r for key, r in source_by_key.items() if key is None or key not in dict(stored)
    ]
    source_df = create_small_df(spark, source_by_key.values(), TERMINALS.table.ddl)
    target_df = create_small_df(spark, target_rows, TERMINALS.table.ddl)
    assert to_multiset(
        synchronise(target_df, source_df, source_df, TERMINALS)
    ) == to_multiset(expected)
