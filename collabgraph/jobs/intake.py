"""Ingestion jobs that quarantine invalid pages and papers and store the valid ones."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit, transform, when

from collabgraph.operators.catalogue import check_papers, drop_null_elements
from collabgraph.scratch import materialize
from collabgraph.sources.atom import page_entries, parse_pages, read_page_files
from collabgraph.sources.files import write_table


class UnreadablePageError(ValueError):
    """Raised in strict mode when a saved response cannot be parsed as a feed page."""


class PageValidationResult(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


def validate_pages(
    pages: DataFrame,
    root: str,
    strict: bool = False,
    keep_bodies: bool = False,
    keep_summaries: bool = False,
) -> PageValidationResult:
    """Parse `pages` once, and write the unreadable ones with body and `reason` to `<root>/rejected_pages`.

    The accepted pages are returned parsed. With `strict`, an unreadable page fails the job before anything is
    written under `root`. Their bodies and abstracts, which no graph needs, are null unless they are to be kept.
    """
    is_unreadable = col("reason").isNotNull()
    parsed = parse_pages(pages)
    if not keep_summaries:
        null_string = lit(None).cast("string")
        parsed = parsed.withColumn(
            "entries",
            transform("entries", lambda entry: entry.withField("summary", null_string)),
        )
    parsed = materialize(
        parsed
        if keep_bodies
        else parsed.withColumn("body", when(is_unreadable, col("body")))
    )
    rejected = parsed.where(is_unreadable).select(*pages.columns, "reason")
    if strict and (
        first := rejected.select("page_id", "harvest_id", "reason")
        .orderBy("page_id")
        .first()
    ):
        raise UnreadablePageError(
            f"Page {first.page_id} of harvest {first.harvest_id} is unreadable: {first.reason}"
        )
    return PageValidationResult(
        parsed.where(~is_unreadable), write_table(rejected, f"{root}/rejected_pages")
    )


def quarantine_pages(
    pages: DataFrame, root: str, strict: bool = False
) -> PageValidationResult:
    """Split `pages` into the tables `<root>/accepted_pages` and `<root>/rejected_pages`."""
    accepted, rejected = validate_pages(pages, root, strict, keep_bodies=True)
    return PageValidationResult(
        write_table(accepted.select(*pages.columns), f"{root}/accepted_pages"), rejected
    )


def store_entries(pages: DataFrame, root: str, strict: bool = False) -> DataFrame:
    """Write one typed row per entry of the valid `pages` to `<root>/entries`, and return that table."""
    valid_pages = validate_pages(pages, root, strict, keep_summaries=True).accepted
    return write_table(page_entries(valid_pages), f"{root}/entries")


def store_entries_from_files(
    spark: SparkSession, folder: str, root: str, strict: bool = False
) -> DataFrame:
    """Run `store_entries` on a folder with one saved page per file."""
    return store_entries(read_page_files(spark, folder), root, strict)


def validate_papers(papers: DataFrame, root: str) -> DataFrame:
    """Write `<root>/accepted_papers` and `<root>/rejected_papers`, and return one row per `seq` and `problem`.

    The accepted table has each id once, no null lists and no null names.
    """
    checked = materialize(check_papers(papers))
    cleaned_columns = {
        "authors": drop_null_elements("authors"),
        "categories": coalesce("categories", array()),
    }
    write_table(
        checked.where(~col("rejected"))
        .withColumns(cleaned_columns)
        .select(*papers.columns),
        f"{root}/accepted_papers",
    )
    write_table(checked.where("rejected").drop("rejected"), f"{root}/rejected_papers")
    return checked.select(
        "seq", explode("problems").alias("problem"), "paper_id", "rejected"
    )
