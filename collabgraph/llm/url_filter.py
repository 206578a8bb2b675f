"""URL filtering with blocklists and allowlists, using native Spark expressions and no join between pages and rules.

A rule is a host and a path prefix. Each URL yields a few candidate rule keys, and each list is encoded as a Bloom
filter cascade over the universe of candidate keys in the corpus. Pages are then classified without being shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    greatest,
    inline,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    to_json,
    transform,
)

from collabgraph.llm.bloom_cascade import Cascade
from collabgraph.llm.documents import ascii_lower
from collabgraph.scratch import materialize, materialize_with_metrics

VERDICTS = ("allow", "block")
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of (verdict, host, path) tuples."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1).select(
        inline(
            rule_array.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            )
        )
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_pass: int = 500_000,
) -> DataFrame:
    """Return all rows of `pages` with the `host` and `path` parsed from `url`, the matching `rule` and its `verdict`.

    `rules` has `verdict` (allow or block), `host`, and `path` (empty or starting with a slash). A rule matches its host
    and all subdomains when its path is a prefix of the URL's path. The longest match wins, and block wins ties. If no
    rule matches, `rule` is null and the verdict is `default`. A null URL, or one without `://`, has an empty host and
    path. Rules without a host or a known verdict are ignored. The four output columns are replaced if they exist.

    Cascades are serialised with the tasks, so lists longer than `rules_per_pass` (about 3 MB) take multiple passes.
    """
    host = ascii_lower("host")
    path = coalesce("path", lit(""))
    keyed_rules = rules.where(col("verdict").isin(*VERDICTS) & (host != "")).select(
        "verdict",
        concat(host, path).alias("key"),
        struct(
            size(split(host, r"\.")).alias("n_labels"), length(path).alias("n_chars")
        ).alias("shape"),
    )
    keyed_rules, rule_metrics = materialize_with_metrics(
        keyed_rules, shapes=to_json(collect_set("shape"))
    )
    keys = _candidate_keys(
        from_json(
            lit(rule_metrics.shapes), "array<struct<n_labels: int, n_chars: int>>"
        )
    )

    url = coalesce("url", lit(""))
    parsed = pages.select(
        struct("*").alias("row"),
        ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        lit(None)
        .cast("struct<length: int, verdict: string, rule: string>")
        .alias("best"),
    )
    universe, key_metrics = materialize_with_metrics(
        parsed.select(explode(keys).alias("key")).distinct()
    )

    n_passes = math.ceil(rule_metrics.n_rows / rules_per_pass)
    for pass_index in range(n_passes):
        batch = keyed_rules.where(pmod(F.hash("key"), lit(n_passes)) == pass_index)
        cascades = {
            name: Cascade.of(
                batch.where(batch.verdict == name), universe, key_metrics.n_rows
            )
            for name in VERDICTS
        }
        matches = (
            _longest_match(keys, cascade, verdict)
            for verdict, cascade in cascades.items()
        )
        parsed = (materialize(parsed) if pass_index else parsed).withColumn(
            "best", greatest("best", *matches)
        )

    row = col("row").withField("host", col("host")).withField("path", col("path"))
    row = row.withField("rule", col("best.rule")).withField(
        "verdict", coalesce("best.verdict", lit(default))
    )
    return parsed.select(row.alias("row")).select("row.*")


def _candidate_keys(shapes: Column) -> Column:
    """Build distinct keys from a `host` suffix and a `path` prefix for each rule shape (label count, path length)."""

    def build_key(shape: Column) -> Column:
        domain = call_function(
            "substring_index", col("host"), lit("."), -shape.n_labels
        )
        return concat(domain, left(col("path"), shape.n_chars))

    return array_distinct(transform(shapes, build_key))


def _longest_match(keys: Column, cascade: Cascade, verdict: str) -> Column:
    def build_match(key: Column) -> Column:
        return struct(
            length(key).alias("length"),
            lit(verdict).alias("verdict"),
            key.alias("rule"),
        )

    return array_max(transform(F.filter(keys, cascade.contains), build_match))
