"""Read and parse saved responses from a paper metadata service: Atom pages with an OpenSearch header.

Pages are parsed in the JVM by `from_xml` with an explicit schema, so a single author or category is still an array.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    from_xml,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    when,
    xxhash64,
)

from collabgraph.functions.dates import parse_iso_timestamp
from collabgraph.functions.paper_ids import extract_paper_id
from collabgraph.operators.frames import evaluate_once
from collabgraph.operators.partitioning import ensure_min_parallelism
from collabgraph.sources.files import count_input_files, input_files

NO_BODY = "no_body"
MALFORMED = "malformed"
NOT_A_FEED = "not_a_feed"

FILES_PER_TASK = 2_000
_COMPRESSED_FILE_PATTERN = (
    r"(?i)\.(br|bz2|deflate|gz|gzip|lz4|lzo|lzo_deflate|snappy|xz|zst|zstd)$"
)

# Read all values as strings and cast them later, so one invalid date does not mark the whole page as corrupt.
_FEED_SCHEMA = """
    updated string,
    `opensearch:totalResults` string,
    entry array<struct<
        id: string, title: string, summary: string, published: string,
        author: array<struct<name: string>>, category: array<struct<_term: string>>
    >>,
    closing_tag string,
    _corrupt_record string
"""

# XML allows whitespace, comments, processing instructions and a doctype outside the root element.
_MISC = r"[ \t\r\n]+|<!--.*?-->|<\?.*?\?>"
_PROLOG = rf"(?s)\A\uFEFF?(?>{_MISC}|<!DOCTYPE[^>\[]*(?:\[.*?\]\s*)?>)*+"
_EPILOG = rf"(?>{_MISC})*+\z"
_CHILDLESS_ROOT = (
    rf"""{_PROLOG}<([^\s<>/]++)(?>[^<>"'/]+|"[^"]*"|'[^']*')*+/>{_EPILOG}"""
)
_FINAL_TAG = rf"(?s)</([^<>]++)>{_EPILOG}"


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file under `folder` as one row with the page table columns and its `path`.

    Ids and offsets are parsed from the path, as in `harvest-7/page-12_start-100.xml` or `harvest_id=7/page_id=12/`.
    If absent, `harvest_id` defaults to 0, `page_id` to a hash of the path and `start_index` to the value in the page
    header. `fetched_at` is the file's modification time. Zero-byte files are included (see `empty_page_files`).
    """
    scan = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    all_paths = input_files(scan)
    n_tasks = _n_tasks(scan)
    text_df = _with_metadata(
        scan.withColumn("value", col("content").cast("string"))
    ).coalesce(n_tasks)
    # Only the text source decompresses files, but it is several times slower to open each one.
    is_compressed = col("path").rlike(_COMPRESSED_FILE_PATTERN)
    if not all_paths.where(is_compressed).isEmpty():
        decompressed_df = _with_metadata(
            spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
        )
        text_df = text_df.where(~is_compressed).union(
            decompressed_df.where(is_compressed).coalesce(n_tasks)
        )
    return _to_pages(text_df).union(_empty_pages(scan, all_paths, n_tasks))


def stream_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the files that arrive under `folder`. Like `read_page_files`, but cannot include zero-byte files."""
    return _to_pages(
        _with_metadata(
            spark.readStream.text(folder, wholetext=True, recursiveFileLookup=True)
        )
    )


def empty_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zero-byte files left by failed downloads as pages with an empty body and a null `fetched_at`.

    Spark lists these files but emits no rows for them, so they are found by subtracting the scanned paths from the
    file listing. No file contents are read.
    """
    scan = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return _empty_pages(scan, input_files(scan), _n_tasks(scan))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse the XML in the `body` column of a batch or streaming DataFrame, preserving all rows and columns.

    Adds `reason` (null for a valid page, otherwise `no_body`, `malformed` or `not_a_feed`), the header values
    `updated` and `total_results`, `n_entries`, and the raw `entries` for `page_entries`. An invalid page has
    no header values and no entries, even if it was truncated after some complete entries.
    """
    body, feed = col("body"), col("feed")
    # The parser does not expose the root element's name and stops at its closing tag, so insert a marker before the
    # final tag. If the marker is parsed, that tag closes the root and there is no trailing content.
    marked_body = regexp_replace(body, _FINAL_TAG, "<closing_tag>$1</closing_tag>$0")
    root_tag = coalesce(feed["closing_tag"], regexp_extract(body, _CHILDLESS_ROOT, 1))
    reason = (
        when(
            feed["_corrupt_record"].isNull() & (root_tag != ""),
            when(root_tag != "feed", NOT_A_FEED),
        )
        .when(body.rlike(r"[^ \t\r\n]"), MALFORMED)
        .otherwise(NO_BODY)
    )
    valid_feed = when(col("reason").isNull(), feed)
    return (
        ensure_min_parallelism(pages)
        .withColumn("feed", evaluate_once(from_xml(marked_body, _FEED_SCHEMA)))
        .withColumn("reason", evaluate_once(reason))
        .select(
            *pages.columns,
            "reason",
            parse_iso_timestamp(valid_feed["updated"]).alias("updated"),
            valid_feed["opensearch:totalResults"]
            .try_cast("long")
            .alias("total_results"),
            coalesce(array_size(valid_feed["entry"]), lit(0))
            .cast("long")
            .alias("n_entries"),
            valid_feed["entry"].alias("entries"),
        )
    )


def page_entries(parsed_pages: DataFrame, *page_columns: str) -> DataFrame:
    """Explode `parsed_pages` into one row per entry, with the paper columns plus `page_id`, `harvest_id` and `slot`.

    `slot` is the entry's position on its page and `seq` its position in the result list. Empty strings become null;
    missing author names and categories are dropped from their arrays. `page_columns` are passed through.
    """
    entry = col("entry")
    return parsed_pages.select(
        "*", posexplode("entries").alias("slot", "entry")
    ).select(
        "page_id",
        "harvest_id",
        *page_columns,
        "slot",
        (col("start_index") + col("slot")).alias("seq"),
        extract_paper_id(_null_if_empty(entry["id"])).alias("paper_id"),
        _null_if_empty(entry["title"]).alias("title"),
        _null_if_empty(entry["summary"]).alias("summary"),
        parse_iso_timestamp(entry["published"]).alias("published"),
        _texts(entry["author"]["name"]).alias("authors"),
        _texts(entry["category"]["_term"]).alias("categories"),
    )


def _n_tasks(scan: DataFrame) -> int:
    """Choose the task count for `scan`. By default Spark starts one task per few dozen files, however small."""
    return max(
        scan.sparkSession.sparkContext.defaultParallelism,
        count_input_files(scan) // FILES_PER_TASK,
    )


def _empty_pages(scan: DataFrame, all_paths: DataFrame, n_tasks: int) -> DataFrame:
    normalized_path = regexp_replace("path", ":///", ":/").alias("path")
    non_empty_paths = scan.select("_metadata.file_path").toDF("path").coalesce(n_tasks)
    empty_paths = all_paths.select(normalized_path).subtract(
        non_empty_paths.select(normalized_path)
    )
    return _to_pages(
        empty_paths.withColumns(
            {"value": lit(""), "modified": lit(None).cast("timestamp")}
        )
    )


def _with_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "value",
        "_metadata.file_path AS path",
        "_metadata.file_modification_time AS modified",
    )


def _to_pages(text_df: DataFrame) -> DataFrame:
    path = col("path")

    def extract_path_number(label_pattern: str) -> Column:
        return regexp_extract(
            path, rf".*[/_]{label_pattern}[-=](\d+)(?:[/_.]|$)", 1
        ).try_cast("long")

    header_start_index = regexp_extract(
        "value", r"<opensearch:startIndex[^>]*>\s*(\d+)", 1
    ).try_cast("long")
    return text_df.select(
        coalesce(extract_path_number("page(?:_id)?"), xxhash64(path)).alias("page_id"),
        coalesce(extract_path_number("harvest(?:_id)?"), lit(0)).alias("harvest_id"),
        coalesce(
            extract_path_number("start(?:_index)?"), header_start_index, lit(0)
        ).alias("start_index"),
        col("modified").alias("fetched_at"),
        col("value").alias("body"),
        path,
    )


def _null_if_empty(value: Column) -> Column:
    return when(value != "", value)


def _texts(values: Column) -> Column:
    return coalesce(F.filter(values, lambda value: value != ""), array())
