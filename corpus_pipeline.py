"""Clean, deduplicate and pack raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the last
returns documents. Usage: `spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from collabgraph.llm.personal_data import mask_personal_data
from collabgraph.llm.quality import QualityRules
from collabgraph.llm.queries import read_corpus_table, build_packed_pieces
from collabgraph.llm.repeats import remove_duplicate_spans
from collabgraph.llm.simhash import NearDuplicateDetector
from collabgraph.scratch import discard, materialize
from collabgraph.session import session_builder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with quality rules calibrated on the labels in `sf_dir`. Null and empty texts are dropped."""
    return QualityRules().keep(
        docs.select(DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "labels")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster. All texts without words form one cluster."""
    return NearDuplicateDetector(shingle_words=3, max_distance=2).keep_one(
        docs.select(DOCUMENT_COLUMNS)
    )


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and spans that occur earlier in the corpus. All rows are kept, even if their text becomes empty."""
    return _recompute_n_chars(remove_duplicate_spans(docs.select(DOCUMENT_COLUMNS)))


def mask_private_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders. All rows are kept, and null text remains null."""
    return _recompute_n_chars(docs.withColumn("text", mask_personal_data()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, returning one row per piece with `token_ids`. Null or empty text yields only the EOS id."""
    return build_packed_pieces(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_text),
    ("pii", mask_private_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the documents in `sf_dir`, materializing each result in the shared scratch directory."""
    df = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = materialize(stage(spark, df, sf_dir))
        discard(df)
        df = result
    return df


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the table of packed pieces")
    args = parser.parse_args()
    run(session_builder("corpus-pipeline").getOrCreate(), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
