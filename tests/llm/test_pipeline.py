"""Integration tests for the corpus pipeline stages."""

import zlib

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from collabgraph.llm.queries import END_ID, PACKING_TOKENIZER, get_tokenizer_path
from collabgraph.scratch import materialize
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    write_data_folder,
    make_documents,
    make_prose,
    read_parquet_rows,
)


def test_each_stage_applies_its_transformation(spark, tmp_path):
    long_text = make_prose(1, 5000)
    passage = make_prose(2)
    texts = {
        1: long_text,
        2: f"{long_text} more",
        3: "junk " * 50,
        4: f"{make_prose(3, 200)} {passage}",
        5: f"{passage} {make_prose(4, 200)}",
        6: f"{make_prose(5)} madeup@example.org",
    }
    expected_changes = [
        {3: None},
        {2: None},
        {5: make_prose(4, 200)},
        {6: f"{make_prose(5)} [EMAIL]"},
    ]

    def build_document_rows() -> list[tuple]:
        return [
            (doc_id, text, "en", "web", len(text))
            for doc_id, text in texts.items()
            if text
        ]

    docs = make_documents(spark, build_document_rows())
    folder = write_data_folder(tmp_path)
    for (_, stage), change in zip(corpus_pipeline.STAGES, expected_changes):
        docs, texts = materialize(stage(spark, docs, folder)), texts | change
        assert_same_rows(docs, build_document_rows())
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    fully_packed = chunks.groupBy("doc_id").agg(F.sum("length") == F.max("doc_tokens"))
    assert_same_rows(fully_packed, [(doc_id, True) for doc_id in (1, 4, 5, 6)])


def test_each_stage_handles_edge_case_rows_and_extra_columns(spark, tmp_path):
    base_docs = make_documents(spark, EDGE_CASE_DOCS)
    docs = base_docs.withColumns(
        dict.fromkeys(["key", "row", "removed", "kept", "start"], lit("mine"))
    )
    *results, chunks = (
        stage(spark, docs, write_data_folder(tmp_path))
        for _, stage in corpus_pipeline.STAGES
    )
    assert all(result.dtypes == base_docs.dtypes for result in results)
    n_distinct = len({tuple((text or "").split()) for _, text in EDGE_CASE_DOCS})
    assert [len(result.collect()) for result in results] == [
        8,
        n_distinct,
        len(EDGE_CASE_DOCS),
        len(EDGE_CASE_DOCS),
    ]
    assert chunks.where("start = 0").count() == len(EDGE_CASE_DOCS)


def test_pipeline_packs_subset_of_input_documents(spark, corpus):
    input_ids = {
        doc_id for (doc_id,) in read_parquet_rows(corpus, "documents", "doc_id")
    }
    packed_ids = {
        chunk.doc_id for chunk in corpus_pipeline.run(spark, corpus).collect()
    }
    assert packed_ids <= input_ids and len(packed_ids) >= len(input_ids) / 5


def test_final_stage_returns_training_token_ids(spark, tmp_path):
    text = make_prose(1, 1500)
    chunks = (
        corpus_pipeline.pack_sequences(
            spark, make_documents(spark, [(1, text)]), str(tmp_path)
        )
        .sort("start")
        .collect()
    )
    expected_ids = (
        Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert np.frombuffer(
        b"".join(chunk.token_ids for chunk in chunks), "<u4"
    ).tolist() == [*expected_ids, END_ID]
    assert all(zlib.crc32(chunk.token_ids) == chunk.ids_crc32 for chunk in chunks)
