"""Tests for reading directories of many small page files. All input is synthetic."""

import bz2
import gzip

from collabgraph.sources.atom import parse_pages, read_page_files
from tests.costs import run_with_stage_metric
from tests.helpers import assert_same_rows
from tests.samples import make_entry_xml, make_feed_xml


def test_small_files_are_batched_into_tasks_without_listing_paths_in_python(
    spark, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.files.maxPartitionBytes": "8m"})
    monkeypatch.setattr(type(spark.range(0)), "inputFiles", None)
    cores = spark.sparkContext.defaultParallelism
    for page_id in range(40 * cores):
        (tmp_path / f"page-{page_id}.xml").write_text(
            make_feed_xml(make_entry_xml("a", "Bo")) if page_id % 10 else ""
        )
    pages, n_tasks = run_with_stage_metric(
        spark,
        lambda: parse_pages(read_page_files(spark, str(tmp_path))).select(
            "page_id", "reason"
        ),
        "numTasks",
        max,
    )
    assert_same_rows(
        pages,
        [
            (page_id, None if page_id % 10 else "no_body")
            for page_id in range(40 * cores)
        ],
    )
    assert n_tasks <= 5 * cores


def test_compressed_and_uncompressed_files_yield_same_text(spark, tmp_path):
    body = "\ufeff" + make_feed_xml(make_entry_xml("a", "Zoë")) + "\r\n"
    for page_id, (suffix, compress) in enumerate(
        {"": bytes, ".gz": gzip.compress, ".bz2": bz2.compress}.items()
    ):
        (tmp_path / f"page-{page_id}.xml{suffix}").write_bytes(compress(body.encode()))
    pages = read_page_files(spark, str(tmp_path)).select("page_id", "body")
    assert_same_rows(pages, [(page_id, body) for page_id in range(3)])
