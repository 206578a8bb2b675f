"""Test message aggregation within the destination vertex's block."""

from collabgraph.operators import inboxes
from collabgraph.operators.frames import union_all
from collabgraph.operators.inboxes import PartitionedArcs
from tests.brute_force import build_adjacency
from tests.costs import N_MEMBERS, TEAMS, run_with_stage_metric
from tests.helpers import assert_same_rows, make_graph


def test_messages_are_delivered_exactly_once_with_limited_shuffle(spark, monkeypatch):
    monkeypatch.setattr(inboxes, "BLOCK_ARCS", N_MEMBERS - 1)
    edges = [*TEAMS, *((N_MEMBERS, member) for member in range(N_MEMBERS))]
    with PartitionedArcs(make_graph(spark, edges).network) as arcs:
        message_dfs = arcs.send(
            spark.range(N_MEMBERS + 1).selectExpr("id", "-id AS note")
        )
        message_counts = union_all(
            df.groupBy("block", "id", "note").count().drop("block")
            for df in message_dfs
        )
        received, n_shuffled = run_with_stage_metric(spark, lambda: message_counts)
    assert_same_rows(
        received,
        [
            (v, -sender, 1)
            for v, neighbours in build_adjacency(edges).items()
            for sender in {v, *neighbours}
        ],
    )
    assert len(message_dfs) == 2 and n_shuffled < received.num_rows / 3
