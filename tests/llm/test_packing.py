"""Tests for sequence packing: each token appears once, windows have no gaps, and related documents are adjacent."""

import math
import random
import re
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, count_distinct, shiftright
from tokenizers import Tokenizer

from collabgraph.llm.neighbours import K1, B, InvertedIndex
from collabgraph.llm.packing import pack_documents
from collabgraph.llm.queries import (
    END_ID,
    PACKING_TOKENIZER,
    build_packed_sequences,
    get_tokenizer_path,
)
from collabgraph.llm.ragged import Ragged
from collabgraph.llm.word_tokens import TextTokenizer
from tests.brute_force import group_by
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents,
    make_prose,
    read_parquet_rows,
)


@cache
def both_tokenizers(name: str = PACKING_TOKENIZER):
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    return (
        TextTokenizer(get_tokenizer_path(name)),
        lambda text: reference.encode(text or "", add_special_tokens=False).ids,
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_tokenizer_matches_reference_on_edge_cases_and_low_code_points(name):
    tokenizer, reference_encode = both_tokenizers(name)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(f"a{chr(code_point)} {chr(code_point)}B" for code_point in range(0x600)),
    ]
    assert tokenizer.encode(pa.array(texts)).to_lists().to_pylist() == list(
        map(reference_encode, texts)
    )


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.text(
            st.sampled_from("aAtThHeE'sS 12.,!\nÉßΣ́") | st.characters(codec="utf-8")
        )
    )
)
def test_tokenizer_matches_reference_on_arbitrary_text(texts):
    tokenizer, reference_encode = both_tokenizers()
    assert tokenizer.encode(
        pa.array(texts, pa.string())
    ).to_lists().to_pylist() == list(map(reference_encode, texts))


def test_packs_each_token_once_and_pads_at_most_one_sequence(spark, corpus):
    chunks = build_packed_sequences(spark, corpus).collect()
    docs_by_id = group_by(
        read_parquet_rows(corpus, "documents", "doc_id", "text"), lambda doc: doc[0]
    )
    assert {chunk.doc_id for chunk in chunks} == docs_by_id.keys()
    for doc_id, doc_chunks in group_by(chunks, lambda chunk: chunk.doc_id).items():
        encoded = [
            np.array([*both_tokenizers()[1](text), END_ID], "<u4")
            for _, text in docs_by_id[doc_id]
        ]
        position_counts = Counter(
            (c.doc_tokens, pos)
            for c in doc_chunks
            for pos in range(c.start, c.start + c.length)
        )
        assert position_counts == Counter(
            (len(ids), pos) for ids in encoded for pos in range(len(ids))
        )
        assert all(
            c.ids_crc32
            in {zlib.crc32(ids[c.start : c.start + c.length]) for ids in encoded}
            for c in doc_chunks
        )

    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id] and chunk.length > 0
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        max(sequence_lengths.values(), default=0) <= 2048
        and sum(size < 2048 for size in sequence_lengths.values()) <= 1
    )


def test_index_scores_match_bm25():
    rng = random.Random(0)
    passages = [rng.choices(range(30), k=rng.randint(1, 40)) for _ in range(25)]
    idf = np.linspace(0.1, 3, 30, dtype=np.float32)
    terms = [3, 7, 29]
    expected = [
        sum(
            idf[t]
            * p.count(t)
            * (K1 + 1)
            / (p.count(t) + K1 * (1 - B + B * len(p) / 20))
            for t in terms
        )
        for p in passages
    ]
    scores = InvertedIndex(Ragged.of_rows(passages, np.uint16), idf, 20).scores(
        np.array(terms)
    )
    assert scores == pytest.approx(expected, rel=1e-5)


def test_each_window_contains_a_single_topic(spark):
    topics = [
        "cat dog cow sheep goat",
        "red green blue grey pink",
        "oak pine elm birch ash",
        "rain snow hail fog sun",
    ]
    texts = [
        " ".join(random.Random(i).choices(topics[i % 4].split(), k=15))
        for i in range(64)
    ]
    chunks = pack_documents(
        make_documents(spark, enumerate(texts)),
        get_tokenizer_path(PACKING_TOKENIZER),
        END_ID,
        window=64,
    )
    sequence_stats = (
        chunks.groupBy("sequence_id")
        .agg(count_distinct(col("doc_id") % 4), count("*"))
        .drop("sequence_id")
    )
    assert collect_rows(sequence_stats) == [(1, 4)] * 16


def test_duplicates_do_not_skew_shards_regardless_of_partitioning_or_extra_columns(
    spark,
):
    docs = make_documents(
        spark,
        [
            (doc_id, make_prose(0 if doc_id % 3 else doc_id, 25))
            for doc_id in range(600)
        ],
    )
    inputs = docs, with_conflicting_columns(
        docs, "ids", "shard", "start", "length", "size"
    ).repartition(5)
    baseline, repartitioned = (
        pack_documents(df, get_tokenizer_path(PACKING_TOKENIZER), END_ID, 128, 50)
        for df in inputs
    )
    assert_same_rows(baseline, collect_rows(repartitioned))
    shard_sizes = [
        size
        for _, size in baseline.where("start = 0")
        .groupBy(shiftright("sequence_id", 32))
        .count()
        .collect()
    ]
    assert len(shard_sizes) == math.ceil(600 / 50) and max(shard_sizes) < 75


def compute_pairwise_bm25(texts: list[str]) -> np.ndarray:
    term_counts = [Counter([*both_tokenizers()[1](text), END_ID]) for text in texts]
    terms = sorted(set().union(*term_counts))
    tf = np.array([[counts[term] for term in terms] for counts in term_counts])
    doc_freqs = (tf > 0).sum(axis=0)
    doc_lengths = tf.sum(axis=1, keepdims=True)
    idf = np.log1p((len(texts) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return (tf > 0) @ (
        idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * doc_lengths / doc_lengths.mean()))
    ).T


def get_packed_doc_ids(spark, texts: list[str], *sizes: int) -> list[list[int]]:
    """Pack `texts` and return the document IDs of each sequence, ordered by offset."""
    chunks = pack_documents(
        make_documents(spark, enumerate(texts)),
        get_tokenizer_path(PACKING_TOKENIZER),
        END_ID,
        *sizes,
    )
    sequences = group_by(
        chunks.orderBy("sequence_id", "offset").collect(),
        lambda chunk: chunk.sequence_id,
    )
    return [[chunk.doc_id for chunk in sequence] for sequence in sequences.values()]


def test_each_seed_is_packed_with_top_unused_neighbours_across_shards(spark):
    words = "cat dog cow sheep goat red green blue grey pink oak pine elm birch ash rain snow hail fog sun".split()
    texts = [" ".join(random.Random(i).choices(words, k=15)) for i in range(240)]
    scores = compute_pairwise_bm25(texts)
    unused_ids = set(range(len(texts)))
    for seed, *neighbours in get_packed_doc_ids(spark, texts, 64, 16):
        unused_ids.remove(seed)
        for neighbour in neighbours:
            assert scores[seed, neighbour] == pytest.approx(
                scores[seed, list(unused_ids)].max()
            )
            unused_ids.remove(neighbour)
    assert not unused_ids


def test_retrieval_repeats_until_window_is_full_and_breaks_ties_by_lowest_id(spark):
    assert get_packed_doc_ids(spark, [""] * 1500, 1000, 150) == [
        list(range(1000)),
        list(range(1000, 1500)),
    ]


def test_many_common_seed_terms_outweigh_one_rare_term(spark):
    vocabulary = sorted(
        Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER)).get_vocab()
    )
    stems = sorted(
        {match[0] for token in vocabulary if (match := re.search("[a-z]{6,}", token))}
    )
    words = [
        word
        for word in stems[:1000]
        if len(both_tokenizers()[1](f"{word} {word}")) == 2
    ]
    rare = words[:32]
    common = words[32:72]
    unrelated = words[72:111]
    texts = [
        " ".join(doc_words)
        for doc_words in (rare + common, rare[1:], rare[:1] + unrelated, common, common)
    ]
    ranking = np.argsort(-compute_pairwise_bm25(texts)[0], kind="stable").tolist()
    assert ranking[-1] == 2 and get_packed_doc_ids(spark, texts) == [ranking]
