"""Mix data sources according to target weights.

Each source gets a token budget and is repeated for as many full epochs as fit. The final, partial
epoch samples documents in hash order until the budget is met exactly. Only narrow rows are sorted
to find that cutoff; the full documents are then compared against it in place.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.frames import pack_rows, unpack_rows
from nightledger.operators.ordering import running_total
from nightledger.operators.skew import lookup_join
from nightledger.session import create_small_df
from nightledger.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"

# Adds a ``weight`` to a DataFrame that has one row per ``source``, with its ``source_size``.
WeightingStrategy = Callable[[DataFrame], DataFrame]


def count_words(text: str | Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("bigint")


def truncate_to_words(text: Column, count: Column) -> Column:
    """Truncate a text after its first ``count`` words."""
    return F.array_join(
        F.slice(F.split(text, _WORD_END_PATTERN), 1, count.cast("int")), ""
    )


def named_weights(weights: Mapping[str | None, float]) -> WeightingStrategy:
    """Assign weights by source name. Unlisted sources get no weight."""

    def add_weights(sources: DataFrame) -> DataFrame:
        lookup = create_small_df(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        return sources.join(
            lookup, F.col("source").eqNullSafe(F.col("name")), "left"
        ).drop("name")

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> WeightingStrategy:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        order = [F.col("source").asc_nulls_last()]
        numbered = running_total(
            sources.withColumn("all", F.lit(0)), "all", order, F.lit(1)
        )
        index = ((F.col("running") - 1) % len(weights)).cast("int")
        weight = F.get(F.lit([float(value) for value in weights]), index)
        return numbered.select(*sources.columns, weight.alias("weight"))

    return add_weights


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate the token budget by weight, redistributing the excess from capped sources."""
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    per_weight, n_capped = 0.0, None
    while True:
        is_capped = weight * per_weight >= cap
        count, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * share - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if count == n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * per_weight, cap.cast("double"))
            )
        per_weight = max(per_weight, remaining_budget / uncapped_weight)
        n_capped = count


def _with_epoch_cutoffs(sources: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Add each source's number of full ``epochs`` and the cutoff of its partial epoch.

    That epoch ends at the documents with sort key ``cut``, which contribute ``cut_tokens`` each.
    """
    budget = F.round("target").cast("bigint")
    size = F.greatest("source_size", F.lit(1))
    sources = sources.withColumns(
        {"epochs": F.call_function("div", budget, size), "rest": budget % size}
    )
    cumulative = running_total(
        token_counts.filter("tokens > 0"), "key", ["place"], F.col("tokens")
    )
    cutoffs = (
        lookup_join(
            cumulative, sources.select("key", "rest"), "key", profile=token_counts
        )
        .withColumn("wanted", F.col("rest") - (F.col("running") - F.col("tokens")))
        .filter(F.col("wanted").between(1, F.col("tokens")))
        .selectExpr("key", "place AS cut", "wanted div copies AS cut_tokens")
    )
    return sources.join(cutoffs, "key", "left")


def _build_mix_plan(
    docs: DataFrame,
    weighting: WeightingStrategy,
    size: Column,
    share: float,
    max_epochs: int,
    seed: int,
    doc_id: str,
    source: str,
) -> DataFrame:
    if share < 0 or max_epochs < 1:
        raise ValueError("a mix needs a share of at least 0 and at least one epoch")
    rows = pack_rows(
        docs,
        # Wrap the join key in a struct, which is never null, so that null sources also match.
        key=F.struct(F.col(source).alias("source")),
        draw=F.xxhash64(F.lit(seed), doc_id),
        size=F.greatest(size, F.lit(0)).cast("bigint"),
    ).withColumn("place", F.struct("draw", "size"))
    token_counts = materialize(
        rows.groupBy("key", "place").agg(
            F.sum("size").alias("tokens"), F.count("*").alias("copies")
        )
    )
    sources = token_counts.groupBy("key").agg(F.sum("tokens").alias("source_size"))
    sources = weighting(sources.withColumn("source", F.col("key.source")))
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    plans = materialize(
        _with_epoch_cutoffs(_with_targets(sources, share, max_epochs), token_counts)
    )
    partial_epoch_tokens = (
        F.when(F.col("place") < F.col("cut"), F.col("size"))
        .when(F.col("place") == F.col("cut"), F.col("cut_tokens"))
        .otherwise(0)
    )
    planned = lookup_join(rows, plans, "key", profile=token_counts)
    return planned.withColumn(
        "taken", F.col("epochs") * F.col("size") + partial_epoch_tokens
    )


def plan_mix(
    docs: DataFrame,
    weighting: WeightingStrategy,
    size: Column,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add each document's ``size``, ``source_size``, ``target`` and sampled tokens (``taken``).

    The budget is ``share`` times the total token count. Each source is capped at ``max_epochs``,
    and its shortfall is redistributed by weight. Each contributes its rounded target, so one
    document per source may be partly sampled. The result is independent of order and partitioning.

    Null is treated as a regular source. Null or negative sizes and weights count as 0. Rows with
    the same source, id (including null) and size are treated identically; at the cutoff, they split
    the remaining tokens evenly, rounded down. Empty input gives an empty plan.
    """
    planned = _build_mix_plan(
        docs, weighting, size, share, max_epochs, seed, doc_id, source
    )
    plan_columns = ("size", "source_size", "target", "taken")
    return unpack_rows(planned, **{name: F.col(name) for name in plan_columns})


def mix_texts(
    docs: DataFrame,
    weighting: WeightingStrategy,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    numbered: bool = False,
) -> DataFrame:
    """Sample as in ``plan_mix`` by word count, emitting each document once per epoch it is in.

    ``numbered`` adds a zero-based ``epoch`` column. The copy that exhausts a source's budget is
    truncated after the last sampled word. Null texts and texts without words are dropped.
    """
    planned = _build_mix_plan(
        docs, weighting, count_words(text), share, max_epochs, seed, doc_id, source
    )
    last_epoch = F.expr("(taken - 1) div size").cast("int")
    epochs = F.when(F.col("taken") > 0, F.sequence(F.lit(0), last_epoch))
    copies = planned.withColumn("epoch", F.explode(epochs))
    n_words = F.col("taken") - F.col("epoch") * F.col("size")
    full_text = F.col("row")[text]
    output_text = F.when(n_words >= F.col("size"), full_text).otherwise(
        truncate_to_words(full_text, n_words)
    )
    copies = copies.withColumn("row", F.col("row").withField(text, output_text))
    return (
        unpack_rows(copies, epoch=F.col("epoch")) if numbered else unpack_rows(copies)
    )
