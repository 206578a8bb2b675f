"""Near-duplicate detection with SimHash. Fingerprints are deduplicated first, so exact copies add no search cost."""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct
from xxhash import xxh64_intdigest

from collabgraph.llm.documents import (
    document_key,
    min_or_max_per_salt,
    sanitize_text,
    with_salt,
)
from collabgraph.llm.hamming_groups import cluster_fingerprints
from collabgraph.llm.ragged import apply_in_slices
from collabgraph.scratch import materialize

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def compute_simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash as a signed long: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than `shingle_words` is a single
    shingle. Returns zero for null text or text with no words.
    """

    def compute_bits(encoded: bytes) -> np.ndarray:
        words = encoded.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            n_shingles += len(batch)
        return 2 * bit_counts > n_shingles

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = np.array(
            [compute_bits(encoded) for encoded in texts.cast(pa.binary()).to_pylist()],
            bool,
        )
        return pa.array(np.packbits(bits).view(np.int64))

    return apply_in_slices(compute_fingerprints, sanitize_text(text), "long")


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Groups documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Texts with no words have fingerprint zero and are linked like any other. Null ids sort last when choosing a group's
    representative. Only the `doc_id` and `text` columns are used.
    """

    shingle_words: int = 3
    max_distance: int = 2

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `fingerprint` and `component_id` (the smallest id in the group) for each row of `docs`."""
        return self._with_first(docs).select(
            "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
        )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Return the row with the smallest id in each group, unchanged and only once even if it is duplicated."""
        is_representative = col("key") == col("first")
        representatives = (
            self._with_first(docs).where(is_representative).select("first").distinct()
        )
        rows = docs.select(struct("*").alias("row"), document_key().alias("key"))
        # Spark knows the join output is partitioned by the materialized key, so the texts are shuffled only once.
        return (
            rows.join(representatives, is_representative)
            .dropDuplicates(["first"])
            .select("row.*")
        )

    def _with_first(self, docs: DataFrame) -> DataFrame:
        """Return each row's document `key` and `fingerprint`, with the key of its group's representative as `first`."""
        hashed = docs.select(
            document_key().alias("key"),
            compute_simhash("text", self.shingle_words).alias("fingerprint"),
        )
        hashed = materialize(with_salt(hashed, "key"))
        sort_key = struct(isnull("key.doc_id").alias("nameless"), "key")
        deduped = materialize(
            hashed.groupBy("fingerprint", "salt").agg(F.min(sort_key).alias("first"))
        )

        labels = cluster_fingerprints(
            deduped.select("fingerprint").distinct(), self.max_distance
        )
        labelled = deduped.join(labels, "fingerprint", "left").withColumn(
            "label", coalesce("label", "fingerprint")
        )
        labelled = materialize(labelled)
        representatives = min_or_max_per_salt(
            labelled, "label", F.min, "first", "leader"
        )
        lookup = labelled.join(representatives, ["label", "salt"]).selectExpr(
            "fingerprint", "salt", "leader.key AS first"
        )
        return hashed.join(lookup, ["fingerprint", "salt"]).select(
            "key", "fingerprint", "first"
        )
