"""Test the WARC file format, the archive index and indexed reads."""

import gzip
import re
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import col, lit

from collabgraph.llm.queries import ARCHIVE_ROUND_TRIP_SQL, run_archive_round_trip
from collabgraph.llm.warc import (
    coalesce_ranges,
    read_index,
    read_records,
    write_archives,
)
from tests.helpers import assert_same_rows
from tests.llm.samples import make_prose, run_duckdb_query, table

PAGES = [
    (
        page_id,
        f"http://example.org/{page_id}",
        make_prose(0 if page_id % 3 == 0 else page_id, 300),
    )
    for page_id in range(90)
]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory) -> str:
    archive_dir = str(tmp_path_factory.mktemp("warc") / "my archives")
    extra_columns = dict.fromkeys(
        ["payload", "salt", "original", "refers_to", "file"], lit("mine")
    )
    write_archives(
        table(spark, "pages", PAGES).withColumns(extra_columns),
        archive_dir,
        max_file_bytes=10_000,
    )
    return archive_dir


def test_archive_round_trip_matches_reference_sql(spark, corpus):
    assert_same_rows(
        run_archive_round_trip(spark, corpus),
        run_duckdb_query(corpus, ARCHIVE_ROUND_TRIP_SQL),
    )


def test_archives_can_be_read_sequentially_without_index(archives):
    records = []
    files = list(Path(archives).rglob("*.warc.gz"))
    for path in files:
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            records.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
            remaining = remaining[int(records[-1]["Content-Length"]) :]
            assert header.startswith(b"WARC/1.1\r\n") and remaining.startswith(
                b"\r\n\r\n"
            )
            remaining = remaining[4:]
    records_by_id = {record["WARC-Record-ID"]: record for record in records}
    revisit_targets = [
        records_by_id[record["WARC-Refers-To"]]
        for record in records
        if record["WARC-Type"] == "revisit"
    ]
    assert len(files) > 5 and len(records_by_id) == 90
    assert [
        (record["WARC-Type"], record["WARC-Target-URI"]) for record in revisit_targets
    ] == [("response", PAGES[87][1])] * 29


@pytest.mark.parametrize("max_gap", [0, 1 << 20])
def test_returns_only_selected_records(spark, archives, max_gap):
    selected = read_index(spark, archives).where(
        col("url").endswith("7") & (col("record_type") == "response")
    )
    records = read_records(selected, archives, max_gap).select(
        "page_id", "url", col("payload").cast("string")
    )
    assert_same_rows(
        records, [PAGES[page_id] for page_id in (7, 17, 37, 47, 67, 77, 87)]
    )


def test_coalesces_nearby_ranges_in_same_file():
    locations = [("a", 0), ("a", 10), ("a", 25), ("a", 41), ("b", 51)]
    entries = [
        {"file": name, "offset": offset, "length": 10} for name, offset in locations
    ]
    assert [len(group) for group in coalesce_ranges(entries, max_gap=5)] == [3, 1, 1]


def test_read_fails_on_index_digest_mismatch(spark, archives):
    with pytest.raises(PythonException, match="not the one in the index"):
        read_records(
            read_index(spark, archives).withColumn("payload_digest", lit("00")),
            archives,
        ).collect()


def test_existing_archives_are_never_overwritten(spark, archives):
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(table(spark, "pages", []), archives)
