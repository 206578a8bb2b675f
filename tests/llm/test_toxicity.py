"""Test the toxicity classifier using made-up toxic words."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length

from collabgraph.llm.queries import compute_toxicity_scores
from collabgraph.llm.toxicity import SubwordBags, ToxicityTrainer
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.samples import (
    write_data_folder,
    make_documents,
    get_test_data_folder,
    make_prose,
    read_parquet_rows,
    table,
)

INSULTS = ["grumblewort", "snitchface", "dwibbling"]
DOCS = [
    (
        n,
        (
            f"{make_prose(n, 30)} {random.Random(n).choice(INSULTS)}"
            if n % 4 == 0
            else make_prose(n, 31)
        ),
    )
    for n in range(600)
]
LABELS = [(n, None, int(n % 4 == 0)) for n in range(600)]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_every_row_is_scored(spark, corpus):
    scores = compute_toxicity_scores(spark, corpus).toArrow()
    ids = [doc_id for (doc_id,) in read_parquet_rows(corpus, "documents", "doc_id")]
    assert_same_rows(
        scores.select([0, 1]),
        [(doc_id, None if doc_id is None else is_held_out(doc_id)) for doc_id in ids],
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in collect_rows(scores)
    )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark):
    true_labels = dict(
        read_parquet_rows(get_test_data_folder("sf0.1"), "labels", "doc_id", "toxic")
    )
    scored = (
        compute_toxicity_scores(spark, get_test_data_folder("sf0.1"))
        .where("held_out")
        .collect()
    )
    clean_predictions, toxic_predictions = (
        [row.predicted for row in scored if true_labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(toxic_predictions) > 0.8 and np.mean(clean_predictions) < 0.01


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    flipped_labels = [
        (doc_id, None, toxic ^ is_held_out(doc_id)) for doc_id, _, toxic in LABELS
    ]
    original_dir = write_data_folder(
        tmp_path_factory.mktemp("one"), documents=DOCS, labels=LABELS
    )
    flipped_dir = write_data_folder(
        tmp_path_factory.mktemp("other"), documents=DOCS, labels=flipped_labels
    )
    assert_same_rows(
        compute_toxicity_scores(spark, original_dir),
        collect_rows(compute_toxicity_scores(spark, flipped_dir)),
    )


def test_flags_unseen_misspellings_but_not_empty_texts(spark):
    docs = make_documents(spark, DOCS).withColumns(
        dict.fromkeys(["toxic", "key", "size", "draw"], lit("mine"))
    )
    model = ToxicityTrainer().fit(docs, table(spark, "labels", LABELS))
    cases = [
        (1, f"{make_prose(999, 20)} {word}")
        for word in ("Grumbleworrt!", "snichface", "dwibblers")
    ]
    cases += [(0, make_prose(999, 20)), (0, ""), (0, None)]
    assert_same_rows(
        make_documents(spark, cases).select((model.score() >= 0.5).cast("int"), "text"),
        cases,
    )


def test_sample_respects_row_and_byte_limits(spark):
    docs = make_documents(spark, DOCS + DOCS)
    labels = table(spark, "labels", LABELS)
    row_limited = ToxicityTrainer(max_examples=20).sample(docs, labels).groupBy("toxic")
    byte_limited = ToxicityTrainer(max_bytes=2000).sample(docs, labels).groupBy("toxic")
    assert_same_rows(row_limited.count(), [(0, 20), (1, 20)])
    assert [
        1700 < size <= 2000
        for _, size in byte_limited.agg(F.sum(octet_length("text"))).collect()
    ] == [True, True]


def test_backward_pass_is_transpose_of_average():
    bags = SubwordBags(pa.array([make_prose(1), "", " ... ", make_prose(2)]))
    rng = np.random.default_rng(0)
    row_weights = rng.random(len(bags.rows))
    text_gradients = rng.random(4)
    assert bags.average(row_weights) @ text_gradients == pytest.approx(
        row_weights @ bags.distribute(text_gradients)
    )
