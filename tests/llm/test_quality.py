"""Tests for text quality counts, the binomial test, and the statistical guarantees of calibrated thresholds."""

import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate

from pyspark.sql.functions import avg, col

from collabgraph.llm.quality import RATIO_RULES, QualityRules, compute_max_errors
from collabgraph.llm.queries import get_quality_verdicts
from collabgraph.llm.text_signals import compute_text_counts
from tests.helpers import assert_same_rows, make_df, collect_rows
from tests.llm.samples import (
    with_conflicting_columns,
    make_documents,
    get_test_data_folder,
    make_prose,
    read_parquet_rows,
    table,
)


def compute_reference_counts(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_only_base_rules_apply_with_few_labels(spark, corpus):
    docs = read_parquet_rows(corpus, "documents", "doc_id", "text")
    expected_counts = [
        (doc_id, *compute_reference_counts(text or "")) for doc_id, text in docs
    ]
    assert_same_rows(
        get_quality_verdicts(spark, corpus),
        [(*row, not row[-1], "") for row in expected_counts],
    )


def test_overlapping_repeats_are_counted_once(spark):
    texts = [
        " ".join(random.Random(size).choices("aab", k=size)) for size in range(120)
    ]
    actual = make_documents(spark, enumerate(texts)).select(
        "text", compute_text_counts().n_repeat_words
    )
    assert_same_rows(
        actual, [(text, compute_reference_counts(text)[4]) for text in texts]
    )


def test_max_errors_match_exact_binomial_test(spark):
    error_rate = Fraction(1, 50)
    alpha = Fraction(1, 320)
    sample_sizes = [0, 1, 285, 286, 1000, 1000, 20_000]
    expected = set()
    for n in sample_sizes:
        scaled_pmf = (
            math.comb(n, k) * 49 ** (n - k) for k in range(int(n * error_rate) + 1)
        )
        expected.add(
            (n, sum(total <= alpha * 50**n for total in accumulate(scaled_pmf)) - 1)
        )
    actual = compute_max_errors(
        make_df(spark, [(n,) for n in sample_sizes], "n long"),
        float(error_rate),
        float(alpha),
    )
    assert_same_rows(actual, [row for row in expected if row[1] >= 0])


def test_thresholds_respect_false_rejection_bound_per_stratum(spark):
    def make_text(seed: int, n_symbols: int) -> str:
        return f"{make_prose(seed, 20)} {'#' * n_symbols}"

    # The classes overlap in the null stratum, with enough bad documents that a stricter threshold would improve accuracy.
    doc_specs = (
        [(None, 1, 0, 30)] * 1500
        + [(None, 0, 20, 60)] * 3000
        + [("code", 1, 50, 80)] * 400
    )
    doc_specs += (
        [("code", 0, 300, 400)] * 20
        + [("rare", 1, 0, 1)] * 20
        + [("rare", 0, 300, 400)] * 20
    )
    rng = random.Random(0)
    docs = make_documents(
        spark,
        [
            (n, make_text(n, rng.randint(*bounds)), lang)
            for n, (lang, _, *bounds) in enumerate(doc_specs * 5)
        ],
    )
    labels = table(
        spark,
        "labels",
        [(n, quality) for n, (_, quality, *_) in enumerate(doc_specs * 5)],
    )
    # The bound applies to the true rate, so estimating it accurately requires a large holdout set.
    is_calibration = col("doc_id") < len(doc_specs)
    predictions = (
        QualityRules()
        .judge(docs, labels.where(is_calibration))
        .join(labels.where(~is_calibration), "doc_id")
    )
    rates_df = predictions.groupBy("stratum", "quality").agg(
        avg(1 - col("kept").cast("int"))
    )
    rejection_rates = {
        (stratum, quality): rate for stratum, quality, rate in collect_rows(rates_df)
    }
    assert (
        rejection_rates[None, 1]
        <= QualityRules().max_false_rejection / len(RATIO_RULES)
        and rejection_rates[None, 0] > 0.5
    )
    assert [
        rejection_rates[case]
        for case in [("code", 1), ("code", 0), ("rare", 1), ("rare", 0)]
    ] == [0, 1, 0, 0]


def test_rejects_low_quality_holdout_documents(spark):
    docs, labels = (
        spark.read.parquet(f"{get_test_data_folder('sf0.1')}/{name}.parquet")
        for name in ("documents", "labels")
    )
    labelled_docs = docs.join(labels, "doc_id", "left_semi").repartition(8)
    predictions = QualityRules().judge(labelled_docs, labels.where("doc_id % 10 > 0"))
    holdout = predictions.join(labels.where("doc_id % 10 = 0"), "doc_id")
    retention_rates = dict(
        holdout.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.95 and retention_rates[0] < 0.15


def test_filter_returns_passing_rows_unchanged(spark):
    rows = [
        (1, make_prose(1)),
        (1, make_prose(1)),
        (1, "too short"),
        (None, make_prose(2)),
        (None, None),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "key", "row", "kept", "stratum", "n_words"
    )
    assert_same_rows(
        QualityRules().keep(docs, table(spark, "labels", [])),
        collect_rows(docs.where("length(text) > 20")),
    )
