"""Tests for co-author pair history: shuffle volume per micro-batch and papers redelivered with changed fields."""

import re

from collabgraph.streaming.monitors import PairHistory
from collabgraph.streaming.replay import replay
from tests.helpers import assert_same_rows
from tests.samples import utc_datetime
from tests.test_streaming import StreamingJobHarness


def test_batch_generates_pairs_once_and_preaggregates_before_updating_totals(
    handmade, tmp_path, capsys
):
    query = PairHistory(handmade.spark, str(tmp_path)).start(
        replay(handmade.papers(), n_batches=1)
    )
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and re.search(
        r"ReusedExchange .* hashpartitioning\(paper", plan
    )

    exchange = query._jsq.streamingQuery().lastExecution().executedPlan()
    while exchange.nodeName() != "Exchange":
        exchange = exchange.children().head()
    (dedupe_state,) = (
        state
        for state in query.lastProgress.stateOperators
        if state.operatorName == "dedupe"
    )
    assert (
        0
        < exchange.metrics().apply("shuffleRecordsWritten").value()
        <= dedupe_state.numRowsTotal
    )


def test_paper_redelivered_with_different_authors_or_date_counts_once_per_pair(
    spark, tmp_path
):
    early, middle, late = (utc_datetime(year, 6, 1) for year in (2001, 2002, 2003))
    # Synthetic test data.
    batches = [
        [
            ("p", middle, ["A", "B"]),
            ("p", None, ["C", "A", None, "A"]),
            (None, early, ["A", "C"]),
            ("q", late, None),
        ],
        [
            ("p", early, ["B", "A"]),
            ("p", late, ["B", "A"]),
            ("r", None, ["", "A"]),
            ("s", late, []),
        ],
        [
            ("p", middle, ["B", "C"]),
            ("t", middle, ["A", "B"]),
            ("t", middle, ["A", "B"]),
        ],
    ]
    harness = StreamingJobHarness(tmp_path, "papers")
    for papers in batches:
        harness.deliver(
            [
                (0, paper_id, None, None, published, names, None)
                for paper_id, published, names in papers
            ]
        )
        harness.run(PairHistory(spark, harness.root))
    expected = [
        ("", "A", 1, None, None),
        ("A", "B", 2, early, late),
        ("A", "C", 1, None, None),
        ("B", "C", 1, middle, middle),
    ]
    assert_same_rows(PairHistory(spark, harness.root).result(), expected)
