"""Search predicates on papers, for use in `papers.where(...)`.

Predicates never evaluate to null, so they combine with `&`, `|` and `& ~` as AND, OR and ANDNOT:

    papers.where(title_has("graph") & ~in_category("stat.TH"))

Words and phrases match whole tokens case-insensitively, without stemming or accent folding.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, arrays_overlap, coalesce, exists, lit

from collabgraph.functions.text import has_phrase

# Category codes for the statistics subject area.
STATISTICS_CATEGORIES = (
    "stat.ML",
    "stat.AP",
    "stat.CO",
    "stat.ME",
    "stat.OT",
    "stat.TH",
)


def title_has(phrase: str) -> Column:
    """Match papers whose title contains the word or phrase."""
    return has_phrase("title", phrase)


def text_has(phrase: str) -> Column:
    """Match papers whose title or abstract contains the word or phrase."""
    return has_phrase("title", phrase) | has_phrase("summary", phrase)


def by_author(phrase: str) -> Column:
    """Match papers where any author's name contains the word or phrase. A phrase never spans two names."""
    return coalesce(
        exists("authors", lambda name: has_phrase(name, phrase)), lit(False)
    )


def in_category(*codes: str) -> Column:
    """Match papers listed or cross-listed under any of `codes`, compared exactly."""
    return coalesce(arrays_overlap("categories", array(*map(lit, codes))), lit(False))
