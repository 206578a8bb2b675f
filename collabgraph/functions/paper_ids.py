"""Parsing of paper ids such as `1405.0604v2`: a base id, usually followed by `v` and a version number."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
)

_VERSION_SUFFIX = r"v([0-9]{1,9})\z"


def extract_paper_id(url: Column) -> Column:
    """Extract the id, including its version, after the last `/abs/` in `url`; return `url` if it has no `/abs/`."""
    return substring_index(url, "/abs/", -1)


def strip_version(paper_id: Column | str) -> Column:
    """Remove the version suffix, leaving the base id shared by all versions of a paper."""
    return regexp_replace(paper_id, _VERSION_SUFFIX, "")


def extract_version(paper_id: Column | str) -> Column:
    """Return the version number, or 0 for an unversioned id."""
    return coalesce(
        regexp_extract(paper_id, _VERSION_SUFFIX, 1).try_cast("int"), lit(0)
    )
