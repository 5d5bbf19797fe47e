"""Tests that pre-tokens, token IDs and token counts match the reference tokenizer libraries."""

import struct
import sys
from base64 import b64decode
from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nightledger.llm.bpe import ByteBpe, decode_tokens, encode_texts
from nightledger.llm.pretokens import SPLIT_PATTERN, PretokenCache, Pretokenizer
from nightledger.llm.queries import bpe_round_trip, document_token_counts
from nightledger.llm.token_counts import (
    LengthTable,
    TokenCounter,
    count_tokens,
    build_length_table,
)
from nightledger.session import create_small_df
from tests.llm.support import (
    DOCUMENT_DDL,
    EDGE_CASE_TEXTS,
    assert_columns_survive,
    collect_by_id,
    corpus_database,
    make_documents,
    generate_text,
    tokenizer_file,
    with_clashing_columns,
)
from tests.support import to_multiset

# The last text exceeds the slice size.
TEXTS = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 1_000) * 500]
SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
tricky_texts = st.lists(
    st.text("'stredlvmS1é漢🙂.  \n\t 　\x00", max_size=12), min_size=1
)


def make_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    lines = tokenizer_file("byte_bpe_multi_50k.tiktoken").read_bytes().splitlines()
    return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return ByteBpe(ranks, cache_size=500)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return make_encoding(ranks).encode_ordinary


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(tokenizer_file("byte_bpe_50k.json").read_text(), cache_size=500)


@pytest.fixture(scope="module")
def expected_count():
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    return lambda text: len(
        reference_tokenizer.encode(text or "", add_special_tokens=False)
    )


@given(tricky_texts)
@settings(max_examples=1_000, deadline=None)
def test_pretokenizer_matches_split_pattern(texts):
    unique_pretokens, indices, offsets = Pretokenizer().split(
        pa.array(["skipped'", *texts]).slice(1)
    )
    actual = pa.ListArray.from_arrays(
        offsets, unique_pretokens.take(indices).cast(pa.string())
    )
    assert actual.to_pylist() == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_unicode_character_classes_match_tiktoken():
    chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    for prefix, class_pattern in (("a", r"\p{L}"), ("1", r"\p{N}"), ("\n", r"\s")):
        class_encoding = make_encoding(SINGLE_BYTE_RANKS, class_pattern)
        offsets = (
            Pretokenizer()
            .split(pa.array([prefix + char for char in chars]))
            .offsets.tolist()
        )
        class_chars = (
            char
            for char, start, end in zip(chars, offsets, offsets[1:])
            if end - start == 1
        )
        assert "".join(class_chars).encode() == bytes(
            class_encoding.encode_ordinary("".join(chars))
        )


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, expected_ids):
    decoded_df = decode_tokens(
        encode_texts(make_documents(spark, TEXTS), vocabulary), vocabulary
    )
    rows = decoded_df.toArrow().to_pylist()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = expected_ids(row["text"] or "")
        assert (row["token_ids"], row["n_tokens"]) == (ids, len(ids))
        assert row["decoded"] == (row["text"] or "").encode()


def test_ties_merge_leftmost_and_exact_vocabulary_matches_are_not_split():
    small_ranks = SINGLE_BYTE_RANKS | {
        b"aa": 256,
        b"xyz": 257,
        b"bc": 258,
        b"ab": 259,
        b"abc": 260,
    }
    texts = ["aaa", "aaaaa", "xyz", "xyzz", "abcab"]
    actual = ByteBpe(small_ranks).encode(pa.array(texts)).to_pylist()
    assert actual == [
        make_encoding(small_ranks).encode_ordinary(text) for text in texts
    ]
    assert actual[:3] == [[256, 97], [256, 256, 97], [257]]


def test_unknown_and_null_ids_decode_to_null(spark):
    token_ids = [[104, 105], None, [], [104, None], [256], [-1], [0xC3]]
    tokens_df = create_small_df(
        spark, enumerate(token_ids), "doc_id int, token_ids array<int>"
    )
    decoded = collect_by_id(
        decode_tokens(tokens_df, ByteBpe(SINGLE_BYTE_RANKS)), "decoded"
    )
    assert decoded == dict(enumerate([b"hi", None, b"", None, None, None, b"\xc3"]))


@pytest.mark.parametrize("broken", [{b"a": 0}, SINGLE_BYTE_RANKS | {b"ab": 300}])
def test_rejects_incomplete_ranks(broken):
    with pytest.raises(ValueError):
        ByteBpe(broken)


@pytest.mark.parametrize("size", [1, 50_000])
def test_token_counts_match_reference_regardless_of_length_table_size(
    spark, counter, expected_count, size
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 30_000)]
    docs_df = make_documents(spark, texts)
    counts_df = count_tokens(
        docs_df, counter, table=build_length_table(docs_df, counter, size=size)
    )
    assert collect_by_id(counts_df, "n_tokens") == dict(
        enumerate(map(expected_count, texts))
    )


def test_length_table_contains_most_frequent_pretokens(spark, counter, expected_count):
    docs_df = make_documents(spark, [f"{n} qzqzq qzqzq the" for n in range(40)])
    lengths = build_length_table(docs_df, counter, size=2).get(
        pa.array([b" qzqzq", b" the", b"7"])
    )
    assert lengths.tolist() == [expected_count(" qzqzq"), 1, 0]


def test_length_table_returns_stored_lengths_and_zero_for_missing_keys():
    keys = [str(n).encode() for n in range(8_192)]
    table = LengthTable(pa.array(keys[:4_096]), [n % 255 + 1 for n in range(4_096)])
    assert (
        table.get(pa.array(keys)).tolist()
        == [n % 255 + 1 for n in range(4_096)] + [0] * 4_096
    )


def test_cache_computes_only_misses_and_respects_capacity():
    cache_misses = []
    cache = PretokenCache(
        lambda pretokens: cache_misses.append(pretokens) or list(map(len, pretokens)),
        capacity=2,
    )
    assert cache.get([b"a", b"bb"]) == [1, 2]
    assert cache.get([b"bb", b"ccc"]) == [2, 3]
    assert cache.get([b"a", b"ccc"]) == [1, 3]
    assert cache_misses == [[b"a", b"bb"], [b"ccc"], [b"ccc"]]


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter.from_file(tokenizer_file("word_bpe_49k.json"))


def test_handles_column_name_collisions_null_ids_duplicates_and_empty_input(
    spark, vocabulary, counter
):
    docs_df = with_clashing_columns(
        create_small_df(spark, [(None, None, None)] * 2, DOCUMENT_DDL)
    )
    for transform, model in ((encode_texts, vocabulary), (count_tokens, counter)):
        result_df = transform(docs_df, model)
        assert_columns_survive(result_df, "n_tokens")
        assert to_multiset(result_df.select("doc_id", "n_tokens")) == {(None, 0): 2}
        assert transform(make_documents(spark, []), model).isEmpty()


def test_sample_queries_match_reference_tokenizers(
    spark, sample, expected_ids, expected_count
):
    def compute_digests(text):
        ids = expected_ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return len(ids), sha256(packed).hexdigest(), sha256(text.encode()).hexdigest()

    def compute_counts(text):
        return len(text.encode()), (count := expected_count(text)), count > 1_024

    texts = (
        corpus_database(sample).execute("SELECT doc_id, text FROM documents").fetchall()
    )
    assert to_multiset(bpe_round_trip(spark, sample)) == to_multiset(
        (doc_id, *compute_digests(text)) for doc_id, text in texts
    )
    assert to_multiset(document_token_counts(spark, sample)) == to_multiset(
        (doc_id, *compute_counts(text)) for doc_id, text in texts
    )
