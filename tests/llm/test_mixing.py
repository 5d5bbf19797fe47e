"""Test that source mixing meets its targets exactly, regardless of partitioning."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from nightledger.llm.mixing import (
    count_words,
    round_robin_weights,
    mix_texts,
    named_weights,
    plan_mix,
)
from nightledger.llm.queries import source_mix
from nightledger.session import create_small_df
from tests.llm.support import (
    DOCUMENT_DDL,
    assert_columns_survive,
    make_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset

SIZED_DOCUMENT_DDL = "doc_id bigint, source string, tokens bigint"


def collect_source_totals(plan_df):
    totals_df = plan_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    return {source: tuple(totals) for source, *totals in totals_df.collect()}


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(stressed):
    # With a budget of 1,000, b is capped first. Redistribution gives c 582, so it is capped next.
    sizes_by_source = {"a": [100] * 5, "b": [4, 6], "c": [90, 90], None: [310]}
    rows = [
        (n, source, size)
        for source, sizes in sizes_by_source.items()
        for n, size in enumerate(sizes)
    ]
    plan_df = plan_mix(
        create_small_df(stressed, rows, SIZED_DOCUMENT_DDL),
        round_robin_weights([1, 2, 3]),
        F.col("tokens"),
    )
    assert collect_source_totals(plan_df) == {
        "a": (500, 215, 215),
        "b": (10, 30, 30),
        "c": (180, 540, 540),
        None: (310, 215, 215),
    }


def test_plan_with_skewed_source_is_independent_of_partitioning(spark, stressed):
    rows = [(n, "hot" if n % 3 else f"s{n % 4}", n % 50) for n in range(3_000)]
    weight_fn = named_weights({"hot": 1, "s0": 1, "s1": 2})
    size_col = F.col("tokens")
    plan_df = plan_mix(
        create_small_df(spark, rows, SIZED_DOCUMENT_DDL), weight_fn, size_col, share=0.4
    )
    shuffled_df = create_small_df(stressed, rows[::-1], SIZED_DOCUMENT_DDL).repartition(
        7
    )
    assert to_multiset(
        plan_mix(shuffled_df, weight_fn, size_col, share=0.4)
    ) == to_multiset(plan_df)
    sampled_sizes = {
        source: totals[2] for source, totals in collect_source_totals(plan_df).items()
    }
    assert sampled_sizes == {"hot": 7_350, "s0": 7_350, "s1": 14_700, "s2": 0, "s3": 0}
    truncated_counts = Counter(
        row.source for row in plan_df.collect() if row.size and row.taken % row.size
    )
    assert max(truncated_counts.values()) == 1


def test_duplicate_rows_are_truncated_equally_and_null_sizes_count_as_zero(spark):
    rows = [(1, "a", 10)] * 4 + [(None, "a", None), (2, "a", -5)]
    plan_df = plan_mix(
        create_small_df(spark, rows, SIZED_DOCUMENT_DDL),
        round_robin_weights([1]),
        F.col("tokens"),
        share=0.35,
    )
    assert to_multiset(plan_df.select("doc_id", "size", "taken")) == {
        (1, 10, 3): 4,
        (None, 0, 0): 1,
        (2, 0, 0): 1,
    }


def test_mixed_texts_repeat_per_epoch_and_truncate_at_last_sampled_word(spark):
    long_text = generate_text(1, 99_996)
    rows = [
        (0, " w1\tw2 \n w3 w4", "small"),
        (1, long_text, "big"),
        (2, None, "big"),
        (3, "", None),
    ]
    weight_fn = named_weights({"small": 11, "big": 99_989})
    mixed_df = mix_texts(
        create_small_df(spark, rows, DOCUMENT_DDL), weight_fn, numbered=True
    )
    assert sorted(mixed_df.select("doc_id", "epoch", "text").collect()) == [
        (0, 0, " w1\tw2 \n w3 w4"),
        (0, 1, " w1\tw2 \n w3 w4"),
        (0, 2, " w1\tw2 \n w3"),
        (1, 0, " ".join(long_text.split()[:99_989])),
    ]


def test_preserves_clashing_columns_and_handles_empty_input(spark):
    weight_fn = round_robin_weights([1])
    size_col = count_words("text")
    docs_df = with_clashing_columns(make_documents(spark, ["a b", "c"]))
    assert_columns_survive(plan_mix(docs_df, weight_fn, size_col), "size", "taken")
    assert_columns_survive(mix_texts(docs_df, weight_fn))
    assert mix_texts(make_documents(spark, []), weight_fn).isEmpty()
