"""Test queries with exact results against reference SQL or a brute-force implementation."""

from collabgraph.plans import distances, streams
from tests import brute_force
from tests.helpers import parametrize_queries, assert_same_rows, collect_rows


@parametrize_queries(streams.stream_ingest)
def test_ingests_edges_from_first_entry_per_paper(result, data):
    assert_same_rows(
        result.drop_columns(["src", "dest"]), brute_force.ingested_edges(data)
    )
    name_id_pairs = {
        *collect_rows(result.select(["author_1", "src"])),
        *collect_rows(result.select(["author_2", "dest"])),
    }
    assert (
        len(name_id_pairs)
        == len({name for name, _ in name_id_pairs})
        == len({author_id for _, author_id in name_id_pairs})
    )
