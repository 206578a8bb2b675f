"""Document-level text quality signals, computed using only native Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    btrim,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from collabgraph.llm.documents import sanitize_text

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 8


def compute_text_counts(text: Column | str = "text") -> Column:
    """Return a struct of counts, all zero for null or blank text. Runs in O(n log n) in the number of words.

    * `n_words` and `word_chars`: words, and their total length in code points
    * `n_symbols` and `n_capitals`: characters matching `SYMBOL_PATTERN`, and uppercase letters
    * `n_lines` and `n_dup_lines`: non-blank lines, and those that duplicate an earlier line
    * `n_stutters`: words equal to the previous word
    * `n_repeat_words`: words covered by a repeated n-gram of `WINDOW_WORDS` words, including its first occurrence
    """

    def build_counts(sanitized: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(sanitized, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(sanitized, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def split_and_count(sanitized: Column) -> Column:
        parts = struct(
            regexp_extract_all(sanitized, lit(WORD_PATTERN), 0).alias("words"),
            F.filter(
                F.split(sanitized, "\n"),
                lambda line: btrim(line, lit(" \t\v\f\r")) != "",
            ).alias("lines"),
        )
        return _bind_once(
            parts, lambda split: build_counts(sanitized, split.words, split.lines)
        )

    return _bind_once(sanitize_text(text), split_and_count)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams to make duplicates adjacent.

    Most texts have no duplicates, so a cheaper hash check runs first.
    """

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, WINDOW_WORDS)).alias("window"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.window.isin(
                get(sorted_ngrams, i - 1).window, get(sorted_ngrams, i + 1).window
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(sorted_starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(sorted_starts, i - 1), lit(WINDOW_WORDS))

        return aggregate(
            transform(sorted_starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    n_ngrams = size(words) - WINDOW_WORDS + 1
    starts = sequence(lit(1), n_ngrams)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, WINDOW_WORDS))
    )
    count = _bind_once(
        _bind_once(sort_array(transform(starts, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(count)
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Used directly in a lambda, it would be evaluated per element."""
    return transform(array(value), func)[0]
