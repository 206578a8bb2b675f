"""A bag-of-subwords toxicity classifier, based on Joulin et al., "Bag of Tricks for Efficient Text Classification".

Each word and its character n-grams are hashed to rows of an embedding table. A text is represented by the mean of its
embeddings, which a linear softmax layer turns into a score. The embeddings and the softmax layer are trained jointly.
An unseen misspelling shares most of its n-grams with the intended word, so it gets a similar vector.
"""

from dataclasses import dataclass
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from collabgraph.llm.documents import document_key, sanitize_text
from collabgraph.llm.ragged import Ragged, apply_in_slices, dictionary_encode_words
from collabgraph.operators.frames import union_all
from collabgraph.scratch import materialize

NGRAM_SIZES = range(3, 6)
ROW_BITS = 20
# The 32-bit golden ratio constant: an odd multiplier that mixes all input bits into the high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class SubwordBags:
    """Stores texts as dictionary-encoded words, and each distinct word as a list of embedding rows."""

    def __init__(self, texts: pa.Array):
        words, self._texts = dictionary_encode_words(texts)
        subwords = _hash_subwords(words)
        codes, self.rows = pd.factorize(subwords.values)
        self._words = Ragged(
            codes.astype(np.min_scalar_type(len(self.rows))), subwords.offsets
        )
        self._sizes = np.maximum(
            self._texts.reduce(np.add, self._words.lengths[self._texts.values]), 1
        )

    def average(self, per_row: np.ndarray) -> np.ndarray:
        """Mean-pool `per_row`, aligned with `rows`, over each text's subwords. Texts with no words get zero."""
        per_word = self._words.reduce(np.add, per_row[self._words.values])
        return self._texts.reduce(np.add, per_word[self._texts.values]) / self._sizes

    def distribute(self, per_text: np.ndarray) -> np.ndarray:
        """Apply the transpose of `average`: split each text's value evenly over its subwords and sum per row."""
        weights = np.repeat(per_text / self._sizes, self._texts.lengths)
        per_word = np.bincount(self._texts.values, weights, len(self._words))
        return np.bincount(
            self._words.values, np.repeat(per_word, self._words.lengths), len(self.rows)
        )

    def holders(self, text_indices: np.ndarray) -> np.ndarray:
        """Return the document frequency of each of `rows` among the given texts."""
        counts = np.zeros(len(self.rows), np.int64)
        for text_index in text_indices:
            counts[self._words.take(np.unique(self._texts[text_index])).values] += 1
        return counts


@dataclass(frozen=True)
class ToxicityModel:
    """Subword `embeddings`, and the softmax `weights` and `bias` for the clean and toxic classes."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null or blank text is scored on the bias alone."""
        # Mean pooling commutes with the linear layer, so tasks only need one scalar per embedding row.
        row_logits = self.embeddings @ np.diff(self.weights).ravel()
        bias = np.diff(self.bias)

        def score_batch(texts: pa.Array) -> pa.Array:
            bags = SubwordBags(texts)
            return pa.array(
                _toxic_probability(
                    bags.average(row_logits[bags.rows].astype(np.float64)) + bias
                )
            )

        return apply_in_slices(score_batch, sanitize_text(text), "double")


@dataclass(frozen=True)
class ToxicityTrainer:
    """Fits a model on a sample of at most `max_examples` full texts and `max_bytes` of text per class."""

    max_examples: int = 4000
    max_bytes: int = 12 << 20
    dimensions: int = 8
    epochs: int = 4
    batch_size: int = 32
    learning_rate: float = 2.0

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Train a model on the output of `sample`. With no labels, the model scores every text as 0.5."""
        examples = self.sample(docs, labels).toArrow().sort_by([("draw", "ascending")])
        return self.fit_texts(
            examples["text"].combine_chunks(), examples["toxic"].to_numpy()
        )

    def sample(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Sample labelled documents in hash order up to the per-class limits, returning `text`, `toxic` and `draw`.

        `labels` has `doc_id` and `toxic` (0 or 1). Null labels are ignored, and conflicting labels resolve to toxic.
        Duplicate rows count as one example. No other columns are read.
        """
        doc_labels = (
            labels.where(col("toxic").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
        )
        keyed = docs.select(
            "doc_id", document_key().alias("key"), sanitize_text().alias("text")
        )
        candidates = (
            keyed.select("doc_id", "key", octet_length("text").alias("size"))
            .distinct()
            .join(doc_labels, "doc_id")
        )
        candidates = materialize(
            candidates.where(col("size") <= self.max_bytes).withColumn(
                "draw", xxhash64("key")
            )
        )

        class_dfs = (candidates.where(col("toxic") == label) for label in (0, 1))
        sampled = union_all(
            class_df.orderBy("draw").limit(self.max_examples) for class_df in class_dfs
        )
        within_budget = (
            F.sum("size").over(Window.partitionBy("toxic").orderBy("draw"))
            <= self.max_bytes
        )
        selected = (
            sampled.withColumn("within", within_budget)
            .where("within")
            .select("key", "toxic", "draw")
        )
        return (
            keyed.join(broadcast(selected), "key")
            .select("text", "toxic", "draw")
            .distinct()
        )

    def fit_texts(self, texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
        """Minimise cross-entropy with AdaGrad, scaling each row's learning rate by how well it separates the classes.

        A few toxic words contribute very little to a mean embedding. Without this scaling, the model would overfit on
        the many benign subwords before learning the toxic ones.
        """
        rng = np.random.default_rng(0)
        batch_indices = np.array_split(
            rng.permutation(len(texts)), len(texts) // self.batch_size + 1
        )
        batches = [
            (SubwordBags(texts.take(indices)), toxic[indices])
            for indices in batch_indices
            if len(indices)
        ]
        learning_rates = self.learning_rate * _compute_log_ratio_weights(batches)

        embeddings = np.zeros((1 << ROW_BITS, self.dimensions), np.float32)
        weights = rng.normal(size=(self.dimensions, 2)).astype(np.float32)
        bias = np.zeros(2)
        row_accumulator = np.full(len(embeddings), 1e-20)
        weight_accumulator = 1e-20
        bias_accumulator = 1e-20
        for _ in range(self.epochs):
            for bags, labels in batches:
                vectors = embeddings[bags.rows]
                weight_diff = np.diff(weights).ravel()
                error = (
                    _toxic_probability(
                        bags.average(vectors @ weight_diff) + np.diff(bias)
                    )
                    - labels
                )
                row_error = bags.distribute(error)
                weight_gradient = np.outer(row_error @ vectors, [-1, 1])

                row_accumulator[bags.rows] += row_error**2 * (weight_diff @ weight_diff)
                weight_accumulator += (weight_gradient**2).sum()
                bias_accumulator += error.sum() ** 2
                row_step = (
                    learning_rates[bags.rows]
                    * row_error
                    / np.sqrt(row_accumulator[bags.rows])
                )
                embeddings[bags.rows] = vectors - np.outer(row_step, weight_diff)
                weights -= (
                    self.learning_rate * weight_gradient / np.sqrt(weight_accumulator)
                )
                bias -= (
                    self.learning_rate
                    * error.sum()
                    / np.sqrt(bias_accumulator)
                    * np.array([-1, 1])
                )
        return ToxicityModel(embeddings, weights, bias)


def _compute_log_ratio_weights(
    batches: list[tuple[SubwordBags, np.ndarray]],
) -> np.ndarray:
    """Return the fourth power of each row's smoothed log ratio of toxic to clean relative document frequency.

    No word makes a text less toxic, so rows that are rarer in toxic texts are clipped to a small minimum weight.
    """
    doc_counts = np.zeros((2, 1 << ROW_BITS))
    totals = np.ones((2, 1))
    for bags, labels in batches:
        for label in (0, 1):
            doc_counts[label, bags.rows] += bags.holders(
                np.flatnonzero(labels == label)
            )
            totals[label] += np.count_nonzero(labels == label)
    clean_log_freq, toxic_log_freq = np.log(doc_counts / totals + 1 / totals.min())
    return np.maximum(toxic_log_freq - clean_log_freq, 0.1) ** 4


def _toxic_probability(margin: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax (sigmoid) from the difference of the logits."""
    return np.exp(-np.logaddexp(0, -margin))


def _hash_subwords(words: pa.Array) -> Ragged:
    """Hash each word and its character n-grams to embedding rows.

    Words are first lowercased, stripped of surrounding punctuation and wrapped in boundary markers.
    """
    wrapped = pc.binary_join_element_wise(
        "<", pc.utf8_trim(pc.utf8_lower(words), punctuation), ">", ""
    )
    code_points = np.frombuffer(
        Ragged.of_bytes(wrapped).values.tobytes().decode().encode("utf-32-le"),
        np.uint32,
    )
    chars = Ragged.of_lengths(code_points, pc.utf8_length(wrapped).to_numpy())
    remaining = (
        np.repeat(chars.offsets[1:], chars.lengths) - np.arange(len(code_points))
    ).astype(np.uint32)

    hashes = np.zeros((len(code_points), len(NGRAM_SIZES) + 1), np.uint32)
    is_valid = np.zeros(hashes.shape, bool)
    rolling = np.zeros_like(code_points)
    for size in range(1, NGRAM_SIZES.stop):
        rolling = (
            rolling ^ rolling >> 15 ^ np.roll(code_points, 1 - size)
        ) * _HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            (
                hashes[:, size - NGRAM_SIZES.start],
                is_valid[:, size - NGRAM_SIZES.start],
            ) = (rolling, remaining >= size)
    char_hashes = (code_points ^ remaining << 21) * _HASH_MULTIPLIER
    hashes[chars.offsets[:-1], -1] = chars.reduce(
        np.add, (char_hashes ^ char_hashes >> 15) * _HASH_MULTIPLIER
    )
    is_valid[chars.offsets[:-1], -1] = True
    n_rows = 1 + sum(np.maximum(chars.lengths - size + 1, 0) for size in NGRAM_SIZES)
    return Ragged.of_lengths(hashes[is_valid] >> 32 - ROW_BITS, n_rows)
