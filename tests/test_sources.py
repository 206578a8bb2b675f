"""Tests for page file, graph, batch table and scratch storage I/O. All test data is synthetic."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from collabgraph import Graph, load_graph, save_graph, schemas
from collabgraph.functions.dates import parse_iso_timestamp
from collabgraph.functions.paper_ids import strip_version, extract_version
from collabgraph.jobs.intake import UnreadablePageError, store_entries_from_files
from collabgraph.schemas import INT, LONG, STRING, table
from collabgraph.scratch import discard, materialize, scratch_scope, get_shared_folder
from collabgraph.sources.batch_table import BatchTable
from collabgraph.sources.files import exists
from collabgraph.sources.graph_store import read_graph
from tests.helpers import assert_same_rows, make_df, collect_rows
from tests.samples import (
    TABLES,
    make_entry_xml,
    make_feed_xml,
    utc_datetime,
    write_rows,
)


def test_page_metadata_is_parsed_from_path_or_header(spark, tmp_path):
    (tmp_path / "in/harvest-7").mkdir(parents=True)
    (tmp_path / "in/harvest-7/page-12_start-100.xml").write_text(
        make_feed_xml(make_entry_xml("a", "Zoë"), make_entry_xml("b"), start=5), "utf-8"
    )
    (tmp_path / "in/saved.xml").write_text(
        make_feed_xml(make_entry_xml("c", "Bo", "Cy"), start=5)
    )
    (tmp_path / "in/page-13.xml").write_text("Too many calls.")
    entries_df = store_entries_from_files(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    expected = [(7, 100, "a", ["Zoë"]), (7, 101, "b", []), (0, 5, "c", ["Bo", "Cy"])]
    assert_same_rows(
        entries_df.select("harvest_id", "seq", "paper_id", "authors"), expected
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/rejected_pages")).select(
            "page_id", "reason"
        ),
        [(13, "malformed")],
    )


def test_empty_file_is_quarantined_and_raises_in_strict_mode(spark, tmp_path):
    input_dir = tmp_path / "saved pägés"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "page-1.xml").write_text(make_feed_xml(make_entry_xml("a", "Bo")))
    (input_dir / "page-2.xml").touch()
    with pytest.raises(UnreadablePageError, match="Page 2 .* no_body"):
        store_entries_from_files(spark, str(input_dir), output_dir, strict=True)
    assert store_entries_from_files(spark, str(input_dir), output_dir).count() == 1
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/rejected_pages").select("page_id", "reason"),
        [(2, "no_body")],
    )


def test_parse_iso_timestamp_applies_offsets_and_returns_null_for_invalid_input(spark):
    cases = [
        ("2010-01-02T03:04:05Z", utc_datetime(2010, 1, 2, 3, 4, 5)),
        ("2010-01-02T03:04:05.25+05:30", utc_datetime(2010, 1, 1, 21, 34, 5, 250_000)),
        ("2010-01-02T03:04-0500", utc_datetime(2010, 1, 2, 8, 4)),
        ("2010-01-02T03:04:05", utc_datetime(2010, 1, 2, 3, 4, 5)),
        ("2010-01-02", utc_datetime(2010, 1, 2)),
        *(
            (text, None)
            for text in [
                "2010",
                "today",
                "2010-13-01T00:00:00Z",
                "2010-01-01T25:00:00Z",
                "",
                None,
            ]
        ),
    ]
    assert_same_rows(
        make_df(spark, cases, "text string").select(
            "text", parse_iso_timestamp(col("text"))
        ),
        cases,
    )


def test_paper_ids_split_into_base_id_and_version(spark):
    cases = [
        ("1.2v10", "1.2", 10),
        ("av1v02", "av1", 2),
        ("a", "a", 0),
        ("av", "av", 0),
        ("av1234567890", "av1234567890", 0),
    ]
    assert_same_rows(
        make_df(spark, cases, "id string").select(
            "id", strip_version("id"), extract_version("id")
        ),
        cases,
    )


def test_read_graph_supports_32_bit_ids_and_custom_paper_id_column(spark, tmp_path):
    write_rows(tmp_path / "a", table(id=INT, name=STRING), [(0, "Ann"), (1, "Bo")])
    write_rows(
        tmp_path / "c",
        table(src=INT, dest=INT, eprint=STRING, title=STRING),
        [(1, 0, "p", "t")],
    )
    graph = read_graph(
        spark, str(tmp_path / "a"), str(tmp_path / "c"), paper_id_column="eprint"
    )
    assert (graph.authors.schema, graph.collabs.schema) == (
        schemas.AUTHORS,
        schemas.COLLABS,
    )
    assert_same_rows(graph.collabs.where("src = 1"), [(1, 0, "p", "t")])
    with pytest.raises(ValueError, match="no column paper_id.*eprint"):
        read_graph(spark, str(tmp_path / "a"), str(tmp_path / "c"))


def test_saved_edges_are_sorted_across_files(handmade, tmp_path):
    save_graph(
        Graph(handmade.authors(), handmade.collabs().repartition(3)), str(tmp_path)
    )
    src_ids = pq.read_table(tmp_path / "collabs")["src"].to_pylist()
    assert src_ids == sorted(edge[0] for edge in TABLES["collabs"])


def test_empty_graph_overwrites_saved_graph_and_preserves_schemas(
    spark, handmade, tmp_path
):
    save_graph(handmade.graph(), str(tmp_path))
    graph = save_graph(Graph.empty(spark), str(tmp_path))
    assert (graph.authors.schema, graph.collabs.schema) == (
        schemas.AUTHORS,
        schemas.COLLABS,
    )
    assert graph.authors.isEmpty() and graph.collabs.isEmpty()


def test_save_graph_can_overwrite_its_source_files(spark, handmade, tmp_path):
    graph_dir = str(tmp_path / "my graph")
    save_graph(save_graph(handmade.graph(), graph_dir), graph_dir)
    assert_same_rows(load_graph(spark, graph_dir).collabs, TABLES["collabs"])


def test_batch_table_upserts_ignores_replays_and_compacts(spark, tmp_path):
    batch_table = BatchTable(
        spark, str(tmp_path), table(id=LONG, name=STRING), key=["id"]
    )
    assert batch_table.read().isEmpty()
    batch_table.add(make_df(spark, [(1, "old"), (2, "kept")], batch_table.schema))
    batch_table.add(make_df(spark, [(1, "new")], batch_table.schema))
    assert collect_rows(
        batch_table.add(make_df(spark, [(1, "replayed")], batch_table.schema), batch=1)
    ) == [(1, "new")]
    batch_table.compact()
    assert batch_table.next_batch() == 2 and all(
        "whole" in path for path in batch_table.read().inputFiles()
    )
    batch_table.add(make_df(spark, [(3, "later")], batch_table.schema))
    assert_same_rows(batch_table.read(), [(1, "new"), (2, "kept"), (3, "later")])


def test_batch_table_preserves_null_and_duplicate_keys_in_base_batch(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), schemas.AUTHORS, key=["id"])
    unchanged_rows = [(None, "base"), (1, "twice"), (1, "twice")]
    upsert_rows = [(None, "later"), (2, "new")]
    batch_table.add(make_df(spark, [*unchanged_rows, (2, "old")], batch_table.schema))
    batch_table.add(make_df(spark, 2 * upsert_rows, batch_table.schema))
    assert_same_rows(batch_table.read(), unchanged_rows + upsert_rows)


def test_batch_table_deletes_only_rows_from_earlier_batches(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), schemas.AUTHORS, deleted_by="id")
    base_df = batch_table.add(
        make_df(spark, [(1, "old"), (1, "old too"), (2, "kept")], batch_table.schema)
    )
    batch_table.add(
        make_df(spark, [(1, "with the deletion")], batch_table.schema),
        deleting=base_df.where("id = 1"),
    )
    batch_table.add(make_df(spark, [(1, "after it")], batch_table.schema))
    assert_same_rows(
        batch_table.read(), [(1, "with the deletion"), (1, "after it"), (2, "kept")]
    )


def test_compaction_skips_large_base_batch_and_preserves_deletes(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), schemas.AUTHORS, deleted_by="id")
    expected = dict.fromkeys(range(100), "base")
    base_df = batch_table.add(
        make_df(spark, list(expected.items()), batch_table.schema)
    )
    for step, author_id in enumerate([1, 2, 1, 3]):
        updates_df = make_df(spark, [(author_id, f"step {step}")], batch_table.schema)
        batch_table.add(updates_df, deleting=updates_df)
        batch_table.compact()
        expected[author_id] = f"step {step}"
        assert_same_rows(batch_table.read(), expected.items())
    assert set(base_df.inputFiles()) < set(batch_table.read().inputFiles())
    assert batch_table.next_batch() == 5 and len(list(batch_table.newest_first())) <= 3


def test_batch_table_ignores_uncommitted_batch(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), schemas.AUTHORS)
    batch_table.add(make_df(spark, [(1, "finished")], batch_table.schema))
    (tmp_path / "00000001-part").mkdir()
    write_rows(
        tmp_path / "00000001-part/leftover.parquet",
        schemas.AUTHORS,
        [(2, "unfinished")],
    )
    assert_same_rows(batch_table.read(), [(1, "finished")])
    batch_table.add(make_df(spark, [(2, "retried")], batch_table.schema))
    assert_same_rows(batch_table.read(), [(1, "finished"), (2, "retried")])


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = spark.sparkContext.getCheckpointDir() or get_shared_folder(spark)
    assert all(
        shared_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_df = materialize(outer_df)
    assert outer_df.count() == 3 and not any(
        exists(spark, path) for path in inner_df.inputFiles()
    )


def test_discard_deletes_only_scratch_tables(spark, handmade):
    scratch_df = materialize(spark.range(3))
    source_df = handmade.authors()
    discard(scratch_df, scratch_df, source_df)
    assert not any(
        exists(spark, path) for path in scratch_df.inputFiles()
    ) and source_df.count() == len(TABLES["authors"])


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
