"""Author name normalization for matching spelling variants."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    get,
    java_method,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring,
    try_element_at,
)


def tokenize_name(name: Column | str) -> Column:
    """Split `name` on whitespace into lowercase tokens with accents removed."""
    # Spark has no Unicode normalization function, so call the ICU library bundled with it.
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"),
        lit("decompose"),
        concat_ws("", name),
        lit(False),
    )
    normalized = lower(regexp_replace(decomposed, r"\p{M}+", ""))
    return regexp_extract_all(normalized, lit(r"[^ \t\r\n]+"), 0)


def initial(words: Column | str) -> Column:
    """Return the first character of the first token in `words`."""
    return substring(get(words, 0), 1, 1)


def family_name(words: Column | str) -> Column:
    """Return the last token in `words`."""
    return try_element_at(words, lit(-1))
