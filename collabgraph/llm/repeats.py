"""Corpus-wide exact deduplication of text spans, by hashing lines and sentence windows.

Each dedup unit is normalised (NFKC, case folding, collapsed whitespace) and hashed to 128 bits. Units are grouped by
digest across the corpus, and only the first occurrence is kept. Lines are often whole paragraphs, and a copied passage
rarely starts at a line break, so by default sufficiently long sentence windows are units too. Lines too short to be
units are deduplicated in the same way once they appear in enough documents.
"""

import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    lit,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from collabgraph.llm.documents import document_key, sanitize_text
from collabgraph.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

# Words end at whitespace or full-width punctuation, which needs no trailing space. All are below code point 65,535.
_LETTER, _WIDE_MARK, _SPACE, _LINE_BREAK = range(4)
_CHAR_CLASSES = np.array(
    [_SPACE if chr(code_point).isspace() else _LETTER for code_point in range(1 << 16)],
    np.int8,
)
_CHAR_CLASSES[list(map(ord, "，；。！？"))], _CHAR_CLASSES[ord("\n")] = (
    _WIDE_MARK,
    _LINE_BREAK,
)
# Split priority of a word boundary, by the word's last byte. Lower wins, and the sum of byte hashes breaks ties.
_SENTENCE_END, _CLAUSE_END, _WORD_END = range(3)
_BOUNDARY_TYPES = np.full(256, _WORD_END, np.int64)
_BOUNDARY_TYPES[list(b".!?")], _BOUNDARY_TYPES[list(b",;:")] = (
    _SENTENCE_END,
    _CLAUSE_END,
)
_BYTE_HASHES = np.random.RandomState(0).randint(1 << 32, size=256, dtype=np.uint32)
# In unspaced scripts, a word is about two Han or kana characters, or four of Thai, Lao, Tibetan, Burmese or Khmer.
_HAN_AND_KANA = "\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_UNSPACED_LETTERS = "\u0e00-\u109f\u1780-\u17ff"
_WORD = re.compile(
    f"[{_HAN_AND_KANA}]{{1,2}}|[{_UNSPACED_LETTERS}]{{1,4}}|[^{_HAN_AND_KANA}{_UNSPACED_LETTERS}]+"
)

DedupUnit = tuple[int, int, bytes]
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_LOCATION_SCHEMA = "rank double, doc_id long, text_hash long, start int, end int"
_OCCURRENCES_SCHEMA = f"{_LOCATION_SCHEMA}, high long, low long, outranked boolean"
_SHORT_LINES_SCHEMA = f"{_LOCATION_SCHEMA}, digest binary"


@dataclass(frozen=True)
class TextSegmenter:
    """Splits text into units for deduplication.

    Short units repeat by chance, so a line needs at least `min_line_words` to be a unit, and `sentences` are compared
    in windows of at least `min_run_words`. This preserves common phrases within prose. Sentences longer than
    `max_piece_words` are split at commas, or failing that at words selected by hash.

    Split points are content-defined: they depend only on nearby words, not on line breaks. Two copies of a passage of
    `sure_words` words therefore always share a unit, with or without punctuation.

    A shorter line counts as a duplicate if it appears in at least `min_short_line_docs` documents. In scripts without
    spaces, a line's word count is estimated from its characters.
    """

    min_line_words: int = 4
    min_run_words: int = 24
    max_piece_words: int = 13
    sentences: bool = True
    min_short_line_docs: int = 10

    @property
    def sure_words(self) -> int:
        return self.min_run_words + 2 * self.max_piece_words

    def of(self, text: str) -> Iterator[DedupUnit]:
        """Yield (start, end, normalised text) per unit. Lines include their newline, windows their trailing space."""
        yield from self._lines(text, short=False)
        if self.sentences:
            yield from self._runs(text)

    def short_lines(self, text: str) -> Iterator[DedupUnit]:
        """Yield (start, end, normalised text) for each non-blank line that is too short to be a unit."""
        return self._lines(text, short=True)

    def _lines(self, text: str, short: bool) -> Iterator[DedupUnit]:
        end = 0
        for line in text.split("\n"):
            start = end
            end = min(end + len(line) + 1, len(text))
            # Normalisation never merges words, so most long lines can be skipped without normalising them.
            if (
                short
                and len(line.split(maxsplit=self.min_line_words)) >= self.min_line_words
            ):
                continue
            if (words := _normalise_text(line).split()) and self._is_short(
                words
            ) == short:
                yield start, end, f"{' '.join(words)}\n".encode()

    def _is_short(self, words: list[str]) -> bool:
        word_counts = (
            1 if word.isascii() else len(_WORD.findall(word)) for word in words
        )
        return (
            len(words) < self.min_line_words and sum(word_counts) < self.min_line_words
        )

    def _runs(self, text: str) -> Iterable[DedupUnit]:
        starts, ends, normalised = _words(text)
        if len(starts) < max(self.min_run_words, 1):
            return ()
        text_bytes = np.frombuffer(normalised, np.uint8)
        offsets = np.concatenate([[0], np.flatnonzero(text_bytes == ord("\n")) + 1])
        word_hashes = np.add.reduceat(
            _BYTE_HASHES.take(text_bytes), offsets[:-1], dtype=np.uint32
        )
        first, last = self._run_bounds(
            _BOUNDARY_TYPES[text_bytes[offsets[1:] - 2]], word_hashes
        )
        unit_texts = [
            normalised[low:high]
            for low, high in zip(offsets[first].tolist(), offsets[last].tolist())
        ]
        units = zip(starts[first].tolist(), ends[last - 1].tolist(), unit_texts)
        return (
            units
            if len(set(unit_texts)) == len(unit_texts)
            else _drop_overlapping_duplicates(units)
        )

    def _run_bounds(
        self, priorities: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted word offsets of the shortest window from each split point and up to each sentence end."""
        n_words = len(priorities)
        min_words = max(self.min_run_words, 1)
        is_split = np.concatenate([[True], priorities[:-1] == _SENTENCE_END, [True]])
        ends = np.flatnonzero(is_split[min_words:]) + min_words
        windows = np.lib.stride_tricks.sliding_window_view(
            priorities << 32 | hashes, min(self.max_piece_words, n_words)
        )
        is_split[windows.argmin(axis=1) + np.arange(1, len(windows) + 1)] = True

        splits = np.flatnonzero(is_split)
        starts = splits[splits + min_words <= n_words]
        forward = starts << 32 | splits[splits.searchsorted(starts + min_words)]
        backward = (
            splits[splits.searchsorted(ends - min_words, "right") - 1] << 32 | ends
        )
        return np.divmod(np.union1d(forward, backward), 1 << 32)


def find_duplicate_spans(
    docs: DataFrame,
    segmenter: TextSegmenter = TextSegmenter(),
    rank: Column | str | None = None,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `start` and `end` of each unit or frequent short line with an earlier occurrence.

    Documents are ordered by ascending numeric `rank` and then by id, with nulls last in both. All rows of the same
    document must have the same rank.
    """

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_extract_occurrences(batch, segmenter) for batch in batches)

    ranked = docs.select(
        coalesce(lit(0) if rank is None else rank, lit(float("inf")))
        .cast("double")
        .alias("rank"),
        document_key().alias("key"),
        sanitize_text().alias("text"),
    )
    order = "rank", asc_nulls_last("doc_id"), "text_hash"
    # Sort within partitions so that a retried task gets the same batches and produces the same rows.
    occurrences = (
        ranked.select("rank", "key.*", "text")
        .sortWithinPartitions(*order)
        .mapInArrow(extract_occurrences, _OCCURRENCES_SCHEMA)
    )
    # Only the first occurrence in each batch needs ranking. The rest are known duplicates, salted to avoid skew.
    salt = when(col("outranked"), F.hash("text_hash", "doc_id", "start"))
    digest_window = Window.partitionBy("high", "low", salt).orderBy(*order, "start")
    numbered = occurrences.withColumn("place", F.rank().over(digest_window))
    duplicates = numbered.where(col("outranked") | (col("place") > 1)).select(
        "doc_id", "text_hash", "start", "end"
    )
    return duplicates.unionByName(
        _find_duplicate_short_lines(ranked.select("rank", "key.*", "text"), segmenter)
    )


def remove_duplicate_spans(
    docs: DataFrame,
    segmenter: TextSegmenter = TextSegmenter(),
    rank: Column | str | None = None,
) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from `text`, including duplicates within a document.

    Returns all rows of `docs` and adds or replaces the `removed` column: the merged spans that were removed, as
    end-exclusive code point offsets into the original text. Null and empty texts are unchanged. Duplicate rows count
    as one document and are not deduplicated against each other.
    """
    key = struct("doc_id", "text_hash").alias("key")
    spans = (
        find_duplicate_spans(docs, segmenter, rank)
        .groupBy(key)
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )
    joined = docs.select(struct("*").alias("row"), document_key().alias("key")).join(
        spans, "key", "left"
    )

    has_spans = col("spans").isNotNull()
    cleaned = arrow_udf(_remove_spans, f"text string, removed {_SPANS_TYPE}")(
        when(has_spans, sanitize_text("row.text")), "spans"
    )
    row = col("row").withField(
        "text", when(has_spans, col("cut.text")).otherwise(col("row.text"))
    )
    row = row.withField("removed", col("cut.removed"))
    return joined.withColumn("cut", cleaned).select(row.alias("row")).select("row.*")


def _find_duplicate_short_lines(
    ranked: DataFrame, segmenter: TextSegmenter
) -> DataFrame:
    """Return all but the first occurrence of each short line found in at least `min_short_line_docs` documents."""

    def extract_short_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [
                (row, *line)
                for row, text in enumerate(batch["text"])
                for line in segmenter.short_lines(text.as_py())
            ]
            if records:
                *positions, line_texts = zip(*records)
                row, start, end = np.array(positions, np.int32)
                doc_cols = {
                    name: batch[name].take(row)
                    for name in ("rank", "doc_id", "text_hash")
                }
                yield pa.record_batch(
                    doc_cols
                    | {
                        "start": start,
                        "end": end,
                        "digest": [*map(xxh3_128_digest, line_texts)],
                    }
                )

    lines = materialize(ranked.mapInArrow(extract_short_lines, _SHORT_LINES_SCHEMA))
    sort_key = struct(
        "rank", isnull("doc_id").alias("no_id"), "doc_id", "text_hash", "start"
    )
    by_document = lines.groupBy("digest", "doc_id", "text_hash").agg(
        F.min(sort_key).alias("first")
    )
    doc_counts = by_document.groupBy("digest").agg(
        F.min("first").alias("first"), count("*").alias("n_docs")
    )
    frequent, metrics = materialize_with_metrics(
        doc_counts.where(col("n_docs") >= segmenter.min_short_line_docs)
    )
    duplicates = lines.join(
        broadcast_if_small(frequent, metrics.n_rows), "digest"
    ).where(sort_key > col("first"))
    return duplicates.select("doc_id", "text_hash", "start", "end")


def _normalise_text(text: str) -> str:
    return unicodedata.normalize("NFKC", text).casefold()


def _words(text: str) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Return word start offsets, end offsets including a trailing space, and the newline-delimited normalised words."""
    padded = np.frombuffer(f"\n{text}\n".encode("utf-32-le"), np.uint32)
    classes = _CHAR_CLASSES.take(padded, mode="clip")
    in_word = classes < _SPACE
    wide_break = (classes[:-1] == _WIDE_MARK) & (classes[1:] == _LETTER)
    starts = np.flatnonzero(in_word[1:] & ~in_word[:-1] | wide_break)
    ends = np.flatnonzero(in_word[:-1] & ~in_word[1:] | wide_break)

    chars = np.where(in_word, padded, ord("\n"))[1:]
    keep_mask = in_word[1:] | in_word[:-1]
    if len(break_offsets := np.flatnonzero(wide_break)):
        chars = np.insert(chars, break_offsets, ord("\n"))
        keep_mask = np.insert(keep_mask, break_offsets, True)
    normalised = _normalise_text(
        chars[keep_mask].tobytes().decode("utf-32-le")
    ).replace("。", ".")
    return starts, ends + (classes[ends + 1] == _SPACE), normalised.encode()


def _drop_overlapping_duplicates(units: Iterable[DedupUnit]) -> Iterator[DedupUnit]:
    """Skip windows that overlap an earlier copy, as in periodic text. Removing them would truncate that copy."""
    last_end_by_text = {}
    for start, end, normalised in units:
        if start >= last_end_by_text.get(normalised, 0):
            last_end_by_text[normalised] = end
            yield start, end, normalised


def _extract_occurrences(
    batch: pa.RecordBatch, segmenter: TextSegmenter
) -> pa.RecordBatch:
    """Extract and hash the units of rank-ordered documents, flagging duplicates within the batch as `outranked`."""
    keys = zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist())
    seen = set()
    rows = array("i")
    starts = array("i")
    ends = array("i")
    digests = bytearray()
    for row, (key, text) in enumerate(zip(keys, batch["text"])):
        if key not in seen and (units := list(segmenter.of(text.as_py()))):
            unit_starts, unit_ends, unit_texts = zip(*units)
            rows.extend([row] * len(units))
            starts.extend(unit_starts)
            ends.extend(unit_ends)
            digests += b"".join(map(xxh3_128_digest, unit_texts))
        seen.add(key)

    # Dictionary indices are assigned in order of first occurrence, so only a new digest raises the running maximum.
    indices = (
        pa.Array.from_buffers(pa.binary(16), len(rows), [None, pa.py_buffer(digests)])
        .dictionary_encode()
        .indices
    )
    is_duplicate = np.diff(np.maximum.accumulate(indices.to_numpy()), prepend=-1) == 0
    row, start, end = map(np.asarray, (rows, starts, ends))
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    doc_cols = {name: batch[name].take(row) for name in ("rank", "doc_id", "text_hash")}
    return pa.record_batch(
        doc_cols
        | {
            "start": start,
            "end": end,
            "high": high,
            "low": low,
            "outranked": is_duplicate,
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(
        text: str | None, text_spans: list[dict] | None
    ) -> tuple[str | None, list[tuple[int, int]]]:
        if text_spans is None:
            return None, []
        merged = []
        for start, end in sorted((span["start"], span["end"]) for span in text_spans):
            if merged and start <= merged[-1][1]:
                start = merged[-1][0]
                end = max(merged.pop()[1], end)
            merged.append((start, end))
        starts, ends = zip(*merged)
        return (
            "".join(
                text[first:last] for first, last in zip([0, *ends], [*starts, None])
            ),
            merged,
        )

    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    results = [
        remove_from_text(text.as_py(), text_spans.as_py())
        for text, text_spans in zip(texts, spans)
    ]
    return pa.array(
        results, pa.struct({"text": pa.string(), "removed": pa.list_(span_type)})
    )
