"""Pack documents into training sequences together with their lexical neighbours.

Documents are tokenised once and split into passages of at most one window. Each sequence starts with a seed passage
and is filled with the seed's top unused BM25 neighbours from the whole corpus. The passage that overflows is split,
and its remainder seeds a new sequence.

Seeds are searched in batches on the executors. The results are then processed sequentially so that no passage is
assigned twice, and a seed that exhausts its neighbours is retried at a greater depth. This state lives on the driver
and takes about 50 bytes per passage. Search time is quadratic in corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    floor,
    monotonically_increasing_id,
    shiftleft,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from collabgraph.llm.documents import sanitize_text
from collabgraph.llm.neighbours import CorpusIndex, count_terms
from collabgraph.llm.ragged import (
    SLICE_SIZE,
    Ragged,
    apply_in_slices,
    concat_ranges,
    iter_slices,
)
from collabgraph.llm.word_tokens import TextTokenizer
from collabgraph.operators.frames import union_all
from collabgraph.scratch import materialize, materialize_with_metrics

# These bound memory per search. Seeds over the limits, or with too few results, are deferred to the next search.
_SEEDS_PER_SEARCH = 8192
_HITS_PER_SEARCH = 1 << 21
_FIRST_DEPTH = 128
_PLACEMENTS_PER_TABLE = 1 << 20

# Each row is either a passage, or a term with its document frequency (`holders`) over one task's passages.
_TOKENISED_SCHEMA = pa.schema(
    dict.fromkeys(
        ["doc_id", "start", "doc_tokens", "length", "term", "holders"], pa.int64()
    )
    | {"ids": pa.binary()}
)
_PLACEMENT_COLUMNS = "key", "skipped", "length", "sequence", "offset"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window: int = 2048,
    shard_size: int = 2048,
) -> DataFrame:
    """Pack all tokens in `docs` into sequences of `window` tokens. Only the last sequence can be shorter.

    Returns one row per span: `doc_id`, `start` in the document, `length`, `doc_tokens`, `sequence_id`, `offset` in
    the sequence and `token_ids` (little-endian unsigned 32-bit). The result does not depend on partitioning.

    `eos_id` is appended to every document, so null or empty text produces only that token. Long documents fill whole
    sequences first. Duplicate rows are each packed, null ids are preserved, and other columns are ignored. A seed's
    query uses all terms in its passage. Ties go to the smaller id.

    Each task scores `shard_size` passages at a time, and the upper 32 bits of `sequence_id` group the sequences
    into shards of that many passages on average. The shard size does not affect sequence contents.
    """
    spark = docs.sparkSession
    tokenizer = TextTokenizer(tokenizer_path)
    vocab_size = max(tokenizer.n_ids, eos_id + 1)
    id_type = np.min_scalar_type(vocab_size - 1)
    tokenised = _tokenize_documents(docs, tokenizer, eos_id, window, vocab_size)
    tokenised = tokenised.withColumns(
        {"key": monotonically_increasing_id(), "digest": xxhash64("ids")}
    )
    tokenised, metrics = materialize_with_metrics(
        tokenised, n_passages=count("length"), n_tokens=F.sum("length")
    )
    idf = _rarity(tokenised, metrics.n_passages, vocab_size)
    n_tokens = metrics.n_tokens or 0
    passages = tokenised.where(col("length").isNotNull())

    sorted_passages = passages.orderBy(
        asc_nulls_last("doc_id"), "start", "doc_tokens", "digest"
    )
    keys, lengths = (
        column.to_numpy()
        for column in sorted_passages.select("key", "length").toArrow().columns
    )
    short_passages = passages.where(col("length") < window)
    index = CorpusIndex(short_passages, keys, lengths, idf, shard_size)
    placements = _SequencePacker(lengths, window).placements(index)
    placement_dfs = [
        spark.range(0).select(*(col("id").alias(name) for name in _PLACEMENT_COLUMNS))
    ]
    while len(
        batch := np.fromiter(
            islice(placements, _PLACEMENTS_PER_TABLE),
            (np.int64, len(_PLACEMENT_COLUMNS)),
        )
    ):
        batch[:, 0] = keys[batch[:, 0]]
        placement_dfs.append(
            materialize(
                spark.createDataFrame(pa.table(dict(zip(_PLACEMENT_COLUMNS, batch.T))))
            )
        )
    index.release()

    def cast_to_uint32(ids: pa.Array) -> pa.Array:
        tokens = Ragged.of_bytes(ids, id_type)
        return Ragged(tokens.values.astype("<u4"), tokens.offsets).to_binary()

    n_shards = -(-len(keys) // shard_size)
    n_sequences = max(-(-n_tokens // window), 1)
    shard = floor(col("sequence") * n_shards / n_sequences)
    span_tokens = col("ids").substr(
        col("skipped") * id_type.itemsize + 1, col("length") * id_type.itemsize
    )
    spans = passages.drop("length").join(
        union_all(placement_dfs).hint("shuffle_hash"), "key"
    )
    return spans.select(
        "doc_id",
        (col("start") + col("skipped")).alias("start"),
        "length",
        "doc_tokens",
        (shiftleft(shard, 32) + col("sequence")).alias("sequence_id"),
        "offset",
        apply_in_slices(cast_to_uint32, span_tokens, "binary").alias("token_ids"),
    )


@dataclass
class _SequenceBuffer:
    """State of a sequence being packed. `sequence` is None until its seed is placed."""

    seed: int
    sequence: int | None = None
    filled: int = 0
    room: int = 0
    depth: int = _FIRST_DEPTH


class _SequencePacker:
    """Assigns passages of the given `lengths` to the minimum number of sequences that fits their tokens.

    Once all sequences are open, a split passage's remainder cannot seed a new one and stays a neighbour candidate.
    """

    def __init__(self, lengths: np.ndarray, window: int):
        self._lengths = lengths
        self._left = lengths.copy()
        self._window = window
        self._without_window = int(lengths.sum())
        self._n_opened = 0
        self._waiting: list[_SequenceBuffer] = []

    def placements(self, index: CorpusIndex) -> Iterator[tuple]:
        """Yield (passage id, offset in passage, length, sequence number, offset in sequence) for each span."""
        for passage_id in np.flatnonzero(self._lengths == self._window):
            yield self._open(_SequenceBuffer(passage_id))
        # Opening most sequences at once would leave too few for the remainders of split passages.
        n_seeds = min(-(-self._without_window // (8 * self._window)), _SEEDS_PER_SEARCH)
        while (unused := self._left > 0).any():
            batch = self._next_to_ask(n_seeds, unused)
            seeds, depths = np.array(
                [(window.seed, window.depth) for window in batch]
            ).T
            for window, neighbours in zip(batch, index.best(seeds, depths, unused)):
                if (
                    window.sequence is None
                    and self._left[window.seed]
                    and self._without_window
                ):
                    yield self._open(window)
                if window.room:
                    yield from self._fill(window, neighbours)

    def _next_to_ask(self, n_seeds: int, unused: np.ndarray) -> list[_SequenceBuffer]:
        """Select the next batch within the per-search limits: pending sequences, then unused passages in id order."""
        candidates = np.flatnonzero(unused)
        n_new_seeds = min(
            n_seeds - len(self._waiting), -(-self._without_window // self._window)
        )
        windows = [
            *self._waiting,
            *map(_SequenceBuffer, candidates[:n_new_seeds].tolist()),
        ]
        cumulative_hits = np.cumsum(
            [min(window.depth, len(candidates)) for window in windows]
        )
        batch_size = cumulative_hits.searchsorted(_HITS_PER_SEARCH, "right")
        self._waiting = self._waiting[batch_size:]
        # Process short neighbour lists first, since other sequences exhaust them soonest.
        return sorted(windows[:batch_size], key=lambda window: window.depth)

    def _fill(self, window: _SequenceBuffer, neighbours: np.ndarray) -> Iterator[tuple]:
        for neighbour in neighbours[self._left[neighbours] > 0]:
            yield self._place(window, neighbour)
            if self._left[neighbour] and self._without_window:
                yield self._open(next_window := _SequenceBuffer(neighbour))
                if next_window.room:
                    self._waiting.append(next_window)
            if not window.room:
                return
        window.depth = min(4 * window.depth, _HITS_PER_SEARCH)
        self._waiting.append(window)

    def _open(self, window: _SequenceBuffer) -> tuple:
        window.sequence, window.room = self._n_opened, min(
            self._window, self._without_window
        )
        self._n_opened += 1
        self._without_window -= window.room
        return self._place(window, window.seed)

    def _place(self, window: _SequenceBuffer, passage_id: int) -> tuple:
        remaining = int(self._left[passage_id])
        offset = window.filled
        length = min(remaining, window.room)
        self._left[passage_id], window.filled, window.room = (
            remaining - length,
            offset + length,
            window.room - length,
        )
        return (
            passage_id,
            self._lengths[passage_id] - remaining,
            length,
            window.sequence,
            offset,
        )


def _tokenize_documents(
    docs: DataFrame, tokenizer: TextTokenizer, eos_id: int, window: int, vocab_size: int
) -> DataFrame:
    """Tokenise `docs` into passages and compute per-task document frequencies in the same pass."""

    def make_batch(n_rows: int, **columns) -> pa.RecordBatch:
        return pa.record_batch(
            [columns.get(name, pa.nulls(n_rows)) for name in _TOKENISED_SCHEMA.names],
            schema=_TOKENISED_SCHEMA,
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(vocab_size, np.int64)
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch["text"], 2 * SLICE_SIZE)
        ):
            encoded = tokenizer.encode(chunk["text"])
            ids = np.insert(
                encoded.values.astype(np.min_scalar_type(vocab_size - 1)),
                encoded.offsets[1:],
                eos_id,
            )
            doc_tokens = encoded.lengths + 1
            n_passages = -(-doc_tokens // window)
            doc_idx = np.repeat(np.arange(len(encoded)), n_passages)
            start = concat_ranges(np.zeros_like(n_passages), n_passages) * window
            passages = Ragged.of_lengths(
                ids, np.minimum(window, doc_tokens[doc_idx] - start)
            )
            doc_freq += np.bincount(
                count_terms(passages, vocab_size)[0].values, minlength=vocab_size
            )
            yield make_batch(
                len(passages),
                doc_id=chunk["doc_id"].take(doc_idx),
                start=start,
                doc_tokens=doc_tokens[doc_idx],
                length=passages.lengths,
                ids=passages.to_binary(),
            )
        terms = np.flatnonzero(doc_freq)
        yield make_batch(len(terms), term=terms, holders=doc_freq[terms])

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(tokenize_partition, from_arrow_schema(_TOKENISED_SCHEMA))


def _rarity(tokenised: DataFrame, n_passages: int, vocab_size: int) -> np.ndarray:
    """Compute the inverse document frequency (IDF) of every token id in the vocabulary, over all passages."""
    totals = (
        tokenised.dropna(subset=["term"])
        .groupBy("term")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freq = np.bincount(
        totals["term"].to_numpy(), totals["holders"].to_numpy(), vocab_size
    )
    return np.log1p((n_passages - doc_freq + 0.5) / (doc_freq + 0.5)).astype(np.float32)
