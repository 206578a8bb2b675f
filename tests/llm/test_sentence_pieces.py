"""Test encoding and decoding against the sentencepiece library, and batched merges against sequential merges."""

import hashlib
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from collabgraph.llm import merge_rounds
from collabgraph.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    run_sentencepiece_round_trip,
    get_tokenizer_path,
)
from collabgraph.llm.ragged import Ragged
from collabgraph.llm.sentence_pieces import SentencePieceModel
from tests.helpers import assert_same_rows, make_df
from tests.llm.samples import make_documents, read_parquet_rows


@cache
def both_models():
    return SentencePieceModel(
        get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    ), SentencePieceProcessor(model_file=get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


def test_round_trip_query_matches_sentencepiece(spark, corpus):
    reference, expected = both_models()[1], []
    for doc_id, text in read_parquet_rows(corpus, "documents", "doc_id", "text"):
        ids = reference.encode(text or "")
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), reference.decode(ids))
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(run_sentencepiece_round_trip(spark, corpus), expected)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"ant-=. ▁\n", " " * 7, "----", "anan"])
            | st.characters(codec="utf-8")
        )
    )
)
def test_encode_matches_sentencepiece_for_arbitrary_text(fragments):
    model, reference = both_models()
    texts = list(map("".join, fragments))
    assert model.encode_texts(
        pa.array(texts, pa.string())
    ).to_lists().to_pylist() == list(map(reference.encode, texts))


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 1, 2, 35, 229, 153, 132, 258, 259, 28705])
            | st.integers(0, 31_999)
        )
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(id_lists):
    model, reference = both_models()
    assert model.decode_ids(Ragged.of_rows(id_lists, np.int32)).to_pylist() == [
        reference.decode(ids) or "" for ids in id_lists
    ]


@pytest.mark.parametrize("rounds", [2, 1000])
def test_merge_rounds_match_sequential_merges_for_arbitrary_ranks(monkeypatch, rounds):
    monkeypatch.setattr(merge_rounds, "_ROUNDS", rounds)
    for rng in map(random.Random, range(30)):
        rules = {
            (rng.randrange(6), rng.randrange(6)): (rng.randrange(6), rng.randrange(12))
            for _ in range(14)
        }
        words = [rng.choices(range(4), k=rng.randint(0, 25)) for _ in range(40)]
        table = merge_rounds.MergeTable(
            [(*pair, *id_and_rank) for pair, id_and_rank in rules.items()]
        )
        merged = table.merge(Ragged.of_rows(words, np.int32)).to_lists().to_pylist()
        for word in words:
            while candidates := [
                (rules[pair][1], pos)
                for pos, pair in enumerate(zip(word, word[1:]))
                if pair in rules
            ]:
                pos = min(candidates)[1]
                word[pos : pos + 2] = [rules[word[pos], word[pos + 1]][0]]
        assert merged == words


def test_short_word_fast_path_matches_block_merge(monkeypatch):
    for rng in map(random.Random, range(30)):
        rules = {
            (rng.randrange(6), rng.randrange(6)): (rng.randrange(6), rng.randrange(12))
            for _ in range(14)
        }
        words = Ragged.of_rows(
            [rng.choices(range(4), k=rng.randint(0, 16)) for _ in range(60)], np.int32
        )
        table = merge_rounds.MergeTable(
            [(*pair, *id_and_rank) for pair, id_and_rank in rules.items()]
        )
        expected = table._merge_block(words).to_lists()
        monkeypatch.setattr(
            table,
            "_leftmost",
            lambda *_: pytest.fail("a short word was merged as a long one"),
        )
        assert table.merge(words).to_lists() == expected


def test_encode_and_decode_are_independent_column_functions(spark):
    model, reference = both_models()
    docs = make_documents(spark, [(1, "Zoë 🫠"), (2, None)]).withColumn(
        "ids", lit("mine")
    )
    assert_same_rows(
        docs.select(model.encode("text"), "ids"),
        [(reference.encode("Zoë 🫠"), "mine"), ([], "mine")],
    )
    ids_df = make_df(
        spark, [(None,), ([1, None, *reference.encode("a b"), 2],)], "ids array<int>"
    )
    assert_same_rows(ids_df.select(model.decode("ids")), [("",), ("a b",)])


def test_decode_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError, match="outside"):
        both_models()[0].decode_ids(Ragged.of_rows([[5, -1]], np.int32))
