"""Per-harvest papers, progress, missing ranges and result order drift.

A harvest is one run of a paginated search. These functions take pages from `atom.parse_pages`. Those that read
them more than once expect a materialized DataFrame, so that the XML is parsed only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from collabgraph.operators.ordering import (
    first_per_group,
    with_row_index,
    with_preceding_aggregates,
)
from collabgraph.scratch import materialize
from collabgraph.sources.atom import page_entries


def get_entries_with_id(parsed_pages: DataFrame, *page_columns: str) -> DataFrame:
    """Return the entries with a non-null `paper_id`."""
    return page_entries(parsed_pages, *page_columns).where(col("paper_id").isNotNull())


def get_harvested_papers(parsed_pages: DataFrame, harvests: DataFrame) -> DataFrame:
    """Return the first `requested` distinct papers per harvest (all if negative), with a zero-based `seq`."""
    order_by = ["seq", "page_id"]
    deduplicated = first_per_group(
        get_entries_with_id(parsed_pages), ["harvest_id", "paper_id"], *order_by
    )
    deduplicated = deduplicated.select(
        "harvest_id", *order_by, "paper_id", "title", "authors"
    )
    return (
        with_row_index(deduplicated, "position", order_by, ["harvest_id"])
        .join(harvests.select("harvest_id", "requested"), "harvest_id")
        .where((col("requested") < 0) | (col("position") < col("requested")))
        .select(
            "harvest_id", col("position").alias("seq"), "paper_id", "title", "authors"
        )
    )


def get_first_page_papers(parsed_pages: DataFrame) -> DataFrame:
    """Return the distinct papers on each harvest's largest page at offset 0.

    The earliest page is a one-entry request that only fetches the total, so the largest page is used instead.
    """
    first_pages = parsed_pages.where(col("start_index") == 0)
    largest_pages = first_per_group(
        first_pages, ["harvest_id"], desc("n_entries"), "page_id"
    )
    papers = first_per_group(
        get_entries_with_id(largest_pages), ["harvest_id", "paper_id"], "seq"
    )
    return papers.select("harvest_id", "seq", "paper_id", "title", "authors")


def get_archive_papers(parsed_pages: DataFrame) -> DataFrame:
    """Return each paper's first entry across all harvests. `seq` is the sort key, a (`page_id`, `slot`) struct."""
    entries = get_entries_with_id(parsed_pages).withColumn(
        "seq", struct("page_id", "slot")
    )
    return first_per_group(
        entries.select("seq", "paper_id", "title", "authors"), ["paper_id"], "seq"
    )


def get_latest_entries(parsed_pages: DataFrame) -> DataFrame:
    """Return the most recently fetched entry for each paper."""
    newest_first = map(desc, ["fetched_at", "page_id", "slot"])
    return first_per_group(
        get_entries_with_id(parsed_pages, "fetched_at"), ["paper_id"], *newest_first
    )


def get_expected_counts(parsed_pages: DataFrame, harvests: DataFrame) -> DataFrame:
    """Return `wanted` per harvest: the first reported total, capped at `requested`, or null if none was reported."""
    pages_with_total = parsed_pages.where(col("total_results").isNotNull())
    totals = pages_with_total.groupBy("harvest_id").agg(
        min_by("total_results", "page_id").alias("total")
    )
    expected = when(
        col("requested").between(0, col("total")), col("requested")
    ).otherwise(col("total"))
    return harvests.join(totals, "harvest_id", "left").select(
        "harvest_id", expected.alias("wanted")
    )


def compute_harvest_progress(parsed_pages: DataFrame, harvests: DataFrame) -> DataFrame:
    """Return running counts of entries and distinct papers per page, with the shortfall from the expected count."""
    page_order = ["start_index", "page_id"]
    new_paper_counts = (
        get_entries_with_id(parsed_pages, "start_index")
        .groupBy("harvest_id", "paper_id")
        .agg(F.min(struct(*page_order))["page_id"].alias("page_id"))
        .groupBy("page_id")
        .agg(count("*").alias("n_new"))
    )
    pages = (
        parsed_pages.select("harvest_id", *page_order, "n_entries")
        .join(new_paper_counts, "page_id", "left")
        .fillna(0)
    )
    running_totals = with_preceding_aggregates(
        pages,
        page_order,
        ["harvest_id"],
        sums={"entries_before": "n_entries", "papers_before": "n_new"},
    )
    running_papers = col("papers_before") + col("n_new")
    shortfall = col("wanted") - running_papers
    return running_totals.join(
        materialize(get_expected_counts(parsed_pages, harvests)), "harvest_id"
    ).select(
        "page_id",
        "harvest_id",
        "n_entries",
        (col("entries_before") + col("n_entries")).alias("running_entries"),
        running_papers.alias("running_papers"),
        "wanted",
        when(shortfall < 0, 0).otherwise(shortfall).alias("shortfall"),
    )


def find_harvest_gaps(parsed_pages: DataFrame, harvests: DataFrame) -> DataFrame:
    """Return the ranges of expected positions that no page covers, as `gap_start` and `gap_length`.

    A harvest with no reported total must restart, so it gets a single gap at 0 with unknown (null) length.
    """
    expected = materialize(get_expected_counts(parsed_pages, harvests))
    covered_ranges = parsed_pages.where(col("n_entries") > 0).select(
        "harvest_id",
        col("start_index").alias("start"),
        (col("start_index") + col("n_entries")).alias("end"),
    )
    # Add an empty sentinel range at the expected count to detect a trailing gap.
    sentinels = expected.where(col("wanted").isNotNull()).select(
        "harvest_id", "wanted", "wanted"
    )
    ranges = with_preceding_aggregates(
        covered_ranges.union(sentinels).distinct(),
        ["start", "end"],
        ["harvest_id"],
        maxima={"reached": "end"},
    )
    gap_start = greatest("reached", lit(0))
    gaps = (
        ranges.join(expected, "harvest_id")
        .where((gap_start < col("start")) & (col("start") <= col("wanted")))
        .select(
            "harvest_id",
            gap_start.alias("gap_start"),
            (col("start") - gap_start).alias("gap_length"),
        )
    )
    return gaps.union(
        expected.where(col("wanted").isNull()).select("harvest_id", lit(0), lit(None))
    )


def find_order_drift(parsed_pages: DataFrame) -> DataFrame:
    """Find papers returned at multiple positions in one harvest, which suggests that others were skipped."""
    return (
        get_entries_with_id(parsed_pages)
        .groupBy("harvest_id", "paper_id")
        .agg(
            F.min("seq").alias("first_position"),
            F.max("seq").alias("last_position"),
            count_distinct("page_id").alias("n_pages"),
        )
        .where(col("first_position") < col("last_position"))
    )
