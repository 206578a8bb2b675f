"""Predefined corpus queries. Each takes a session and a directory of `<table>.parquet`, and processes a full table.

Tokenizer files are loaded from the directory set in the `TOKENIZER_DIR` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha1,
    sha2,
    size,
    transform,
)

from collabgraph.llm.impact_search import quantise, find_top_inner_products
from collabgraph.llm.packing import pack_documents
from collabgraph.llm.personal_data import find_personal_data
from collabgraph.llm.quality import QualityRules
from collabgraph.llm.repeats import remove_duplicate_spans
from collabgraph.llm.sentence_pieces import SentencePieceModel
from collabgraph.llm.simhash import NearDuplicateDetector
from collabgraph.llm.toxicity import ToxicityTrainer
from collabgraph.llm.url_filter import apply_url_rules, create_rule_table
from collabgraph.llm.warc import read_records, write_archives
from collabgraph.operators.partitioning import ensure_min_parallelism
from collabgraph.scratch import new_scratch_path

URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 1
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BASE_PII_KINDS = ("email", "ip", "card", "phone")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return ensure_min_parallelism(
        spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    )


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def deduplicate_corpus_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages that occur earlier in the corpus, and report each document's removed spans."""
    deduplicated = remove_duplicate_spans(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_removed = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    spans = _format_spans(col("removed"), "start", "end")
    return deduplicated.select(
        "doc_id",
        "text",
        n_removed.alias("n_removed_chars"),
        spans.alias("removed_spans"),
    )


def get_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether `URL_RULES` allow or block each page. Pages that match no rule are allowed."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rule_table(spark, URL_RULES)).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, p.host, p.path, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, r.verdict FROM rules r
    WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    ORDER BY length(r.host || r.path) DESC LIMIT 1) best ON true
"""


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack `docs` into 2,048-token sequences and return each piece's position, `token_ids` and their checksum."""
    pieces = pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER), END_ID)
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def build_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_packed_pieces` on all documents, dropping the token IDs but keeping their checksum."""
    return build_packed_pieces(read_corpus_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def run_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read every record back, recomputing each response's payload size and digest."""
    archive_dir = new_scratch_path(spark, "warc")
    records = read_records(
        write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir),
        archive_dir,
    )
    return records.select(
        "page_id",
        coalesce(length("payload"), "payload_bytes").alias("payload_bytes"),
        coalesce(sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages),
linked AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM linked
"""


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five embeddings by inner product for each `vec_id` divisible by 50, quantized to steps of 1/256."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", 256).alias("vector")
    )
    return find_top_inner_products(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT DISTINCT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def get_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the base rules and its language's certified cutoffs."""
    verdicts = QualityRules().judge(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def get_personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, with counts and a digest of the `BASE_PII_KINDS` spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    doc_spans = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", find_personal_data().alias("spans")
    )
    return doc_spans.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        sha2(
            _format_spans(filter_spans(*BASE_PII_KINDS), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
    )


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% `held_out` split."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_corpus_table(spark, data_dir, "documents")
    model = ToxicityTrainer().fit(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    )
    scores = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score().alias("score")
    )
    return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def run_sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token IDs and the decoded text."""
    model = SentencePieceModel(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    tokenized = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", model.round_trip("text").alias("coded")
    )
    return tokenized.select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("coded.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest ID in its connected component.

    Two documents are linked if their fingerprints are within a Hamming distance of two.
    """
    groups = NearDuplicateDetector().groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format `spans` as a comma-separated string, with each span's `fields` separated by colons."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in fields))
        ),
        ",",
    )
