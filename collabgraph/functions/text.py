"""Tokenization and phrase matching. A token is a maximal run of Unicode letters and numbers in lowercased text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

# Matches any separator between two tokens, unless it is already a single space.
_TOKEN_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]++(?<![\p{L}\p{N}] )"


def token_line(text: Column | str) -> Column:
    """Normalize `text` to tokens separated and surrounded by single spaces: "Bi-LSTM" becomes " bi lstm ".

    A phrase occurs in a text if and only if the normalized phrase is a substring of the normalized text.
    """
    return regexp_replace(
        concat(lit(" "), lower(text), lit(" ")), _TOKEN_SEPARATOR_PATTERN, " "
    )


def tokenize(text: Column | str) -> Column:
    """Return the tokens of `text`, in order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def first_token(text: Column | str) -> Column:
    """Return the first token of `text`, or null if it has none."""
    return get(tokenize(text), 0)


def has_phrase(text: Column | str, phrase: str) -> Column:
    """Check whether the tokens of `phrase` occur consecutively in `text`. False for null text or an empty phrase."""
    # The substring test rules out most rows before they are tokenized.
    may_occur = lower(text).contains(first_token(lit(phrase)))
    return coalesce(
        may_occur & token_line(text).contains(token_line(lit(phrase))), lit(False)
    )
