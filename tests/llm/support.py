"""Helpers for small test corpora. All texts, names, addresses and numbers in these tests are synthetic."""

import os
import random
from pathlib import Path

import duckdb

from nightledger.session import create_small_df

DOCUMENT_DDL = "doc_id bigint, text string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "I'm sure they've 'tried' it's  not   'S ''s x'll'd'r",
    "tabs\t\tand\n\n newlines \n  trail  ",
    "no break  space　wide line \x1c\x85\x00 end ",
    "Ünïcödé ß 漢字かな ٣٤ ²½ 🙂🙂 é \U0001d4d0\U00031350 ▁_ <unk> <s>",
    "before<|endoftext|>after  <|endoftext|> <|endoftext|><|endoftext",
    "a" * 5_000 + " " * 300 + "1234567890" * 40 + "!?" * 500,
]
# Names that operators use for their output and intermediate columns.
CLASHING_COLUMNS = (
    "row key place draw size taken running overall _range _weight _salt c0 given id a b node"
    " component n_tokens score shard slot epoch kept n_links spans lines host path dotted.name"
).split()


def generate_text(seed, n_words, vocab_size=3_000):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)

    def make_word(word_id):
        syllables = ("an", "er", "th", "ou", "ble", "ing", "st", "re", "on", "ly")
        return "".join(syllables[int(digit)] for digit in str(word_id))

    words = [make_word(rng.randrange(vocab_size)) for _ in range(n_words)]
    sentences = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_documents(spark, texts, source="web"):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_small_df(
        spark, [(n, text, source) for n, text in enumerate(texts)], DOCUMENT_DDL
    )


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"map('mine', 1) AS `{name}`" for name in CLASHING_COLUMNS)
    )


def assert_columns_survive(result_df, *replaced):
    """Assert that each clashing column appears once and exactly those in ``replaced`` have changed."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first()
    assert {name for name in CLASHING_COLUMNS if row[name] != {"mine": 1}} == set(
        replaced
    )


def collect_by_id(df, column, key="doc_id"):
    return dict(df.select(key, column).collect())


def tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def corpus_database(location):
    connection = duckdb.connect()
    for table in ("documents", "labels", "embeddings", "pages"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{location}/{table}.parquet'")
    return connection


def min_reachable_ids(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    component_ids = {node: node for node in ids}
    while pending_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in pending_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
