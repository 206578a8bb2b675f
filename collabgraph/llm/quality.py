"""Quality filters with a statistical guarantee on the false rejection rate, using only Spark expressions.

Each rule rejects a document when a ratio of its text counts exceeds a cutoff. The rules and the cutoff grid are fixed
in advance, so all labelled documents are held-out data. Within each stratum, a cutoff is certified if an exact
binomial test on the good documents rules out a false rejection rate above the rule's share of the error budget.

The significance level is split across all rules and strata (Bonferroni correction). A rule's cutoffs need no further
correction, because a stricter one can only be certified after all looser ones (fixed-sequence testing). All guarantees
therefore hold simultaneously, and the same labels can be used to select the best certified cutoff. See Angelopoulos
et al., "Learn then Test".
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    map_from_entries,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from collabgraph.llm.documents import document_key
from collabgraph.llm.text_signals import compute_text_counts
from collabgraph.operators.frames import evaluate_once
from collabgraph.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

# Maps each rule to the (numerator, denominator) columns of the ratio it limits.
RATIO_RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "stutter": ("n_stutters", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}
GRID_STEPS = 200


@dataclass(frozen=True)
class QualityRules:
    """Apply two fixed base rules, then the calibrated `RATIO_RULES` to the documents that pass them.

    With probability `confidence`, the calibrated rules together reject at most `max_false_rejection` of the good
    documents that pass the base rules, in all strata simultaneously. A stratum with too few labels to certify this
    uses only the base rules. Null is treated as its own stratum.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.08
    confidence: float = 0.95
    min_words: int = 20
    max_repeat_percent: int = 30

    def judge(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return `doc_id`, `stratum`, the text counts, `base_failed`, `failed_rules` and `kept` for each row of `docs`.

        `labels` has columns `doc_id` and `quality` (1 good, 0 bad). Null labels are ignored, conflicting labels resolve
        to bad, and duplicate texts count as one example. Null or empty text fails the base rules. Duplicate rows get
        the same verdict, a ratio equal to its cutoff passes, and other columns are ignored.
        """
        return self._verdicts(docs, labels).drop("key")

    def keep(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the rows of `docs` that `judge` marks as `kept`, unchanged."""
        join_key = struct("key", "stratum").alias("identity")
        rejected_keys = (
            self._verdicts(docs, labels).where(~col("kept")).select(join_key)
        )
        keyed_docs = docs.select(struct("*"), document_key(), self.stratum).toDF(
            "row", "key", "stratum"
        )
        return (
            keyed_docs.select("row", join_key)
            .join(rejected_keys, "identity", "left_anti")
            .select("row.*")
        )

    def measure(self, docs: DataFrame) -> DataFrame:
        """Compute and materialize each document's `key`, `stratum`, text counts and `base_failed` flag."""
        text_counts = docs.select(
            document_key(), self.stratum, evaluate_once(compute_text_counts())
        )
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        doc_stats = text_counts.toDF("key", "stratum", "counts").select(
            "key", "key.doc_id", "stratum", "counts.*"
        )
        return materialize(
            doc_stats.withColumn(
                "base_failed", (col("n_words") < self.min_words) | is_repetitive
            )
        )

    def calibrate(self, doc_stats: DataFrame, labels: DataFrame) -> DataFrame:
        """Select a `cutoff` per `stratum` and `rule`, with its `n_good`, `good_rejected` and `bad_rejected` counts.

        Picks the certified cutoff that maximizes the gain (bad minus good documents rejected), taking the middle
        cutoff on ties. A rule with no positive gain in a stratum has no row.
        """
        valid_labels = labels.where(col("quality").isin(0, 1)).select(
            "doc_id", "quality"
        )
        examples = (
            doc_stats.where(~col("base_failed"))
            .join(valid_labels, "doc_id")
            .withColumn("steps", _min_passing_steps())
        )
        examples = examples.groupBy("stratum", "key.text_hash", "steps").agg(
            F.min("quality").alias("good")
        )
        histogram = examples.select("stratum", "good", inline("steps")).groupBy(
            "stratum", "rule", "step"
        )
        histogram = materialize(
            histogram.agg(
                F.sum("good").alias("good"), F.sum(1 - col("good")).alias("bad")
            )
        )

        sample_sizes = histogram.groupBy("stratum").agg(
            (F.sum("good") / len(RATIO_RULES)).cast("long").alias("n")
        )
        sample_sizes, metrics = materialize_with_metrics(sample_sizes)
        alpha = (1 - self.confidence) / (len(RATIO_RULES) * max(metrics.n_rows, 1))
        error_limits = compute_max_errors(
            sample_sizes, self.max_false_rejection / len(RATIO_RULES), alpha
        )

        rule_window = Window.partitionBy("stratum", "rule")
        higher_steps_window = rule_window.orderBy(desc("step")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        step_range = sequence(
            "step", coalesce(F.min("step").over(higher_steps_window) - 1, "step")
        )
        candidates = histogram.select(
            "stratum",
            "rule",
            step_range.alias("cutoffs"),
            F.sum("good").over(rule_window).alias("n"),
            zeroifnull(F.sum("good").over(higher_steps_window)).alias("good_rejected"),
            zeroifnull(F.sum("bad").over(higher_steps_window)).alias("bad_rejected"),
        ).withColumn("step", explode("cutoffs"))

        gain = col("bad_rejected") - col("good_rejected")
        certified = candidates.join(
            broadcast_if_small(error_limits, metrics.n_rows), "n"
        )
        certified = certified.where(
            (col("good_rejected") <= col("max_errors")) & (gain > 0)
        )
        best = certified.withColumn(
            "is_best", gain == F.max(gain).over(rule_window)
        ).where("is_best")
        best = best.withColumns(
            {"cutoff": col("step") / GRID_STEPS, "n_good": col("n")}
        )
        ties = sort_array(
            collect_list(struct("cutoff", "n_good", "good_rejected", "bad_rejected"))
        )
        selected = best.groupBy("stratum", "rule").agg(
            ties[shiftright(size(ties), 1)].alias("middle")
        )
        return selected.select("stratum", "rule", "middle.*")

    def _verdicts(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        doc_stats = self.measure(docs)
        cutoff_map = map_from_entries(collect_list(struct("rule", "cutoff"))).alias(
            "cutoffs"
        )
        cutoffs = (
            self.calibrate(doc_stats, labels)
            .groupBy(col("stratum").alias("calibrated"))
            .agg(cutoff_map)
        )
        cutoffs, metrics = materialize_with_metrics(cutoffs)
        same_stratum = col("stratum").eqNullSafe(col("calibrated"))
        verdicts = doc_stats.join(
            broadcast_if_small(cutoffs, metrics.n_rows), same_stratum, "left"
        )
        failed_rules = F.filter(
            _min_passing_steps(), lambda x: x.step / GRID_STEPS > col("cutoffs")[x.rule]
        ).rule
        verdicts = verdicts.select(
            *doc_stats.columns, failed_rules.alias("failed_rules")
        )
        return verdicts.withColumn(
            "kept", ~col("base_failed") & (size("failed_rules") == 0)
        )


def compute_max_errors(sample_sizes: DataFrame, rate: float, alpha: float) -> DataFrame:
    """Return the largest `max_errors` with P(Binomial(n, `rate`) <= max_errors) <= `alpha` for each sample size `n`.

    Sample sizes too small to satisfy the bound are omitted. Probabilities are computed from the exact ratios of
    consecutive terms, over a range around the mean that excludes less than 1e-25 of the probability mass. The cost is
    therefore O(sqrt(n)).
    """
    n, errors = col("n"), col("errors")
    margin = 12 * sqrt(n * rate) + 60
    lower = greatest(floor(n * rate - margin), lit(0))
    upper = least(ceil(n * rate + margin), n)
    outcomes = (
        sample_sizes.select("n")
        .distinct()
        .withColumn("errors", explode(sequence(lower, upper)))
    )

    full_window = Window.partitionBy("n")
    cumulative_window = full_window.orderBy("errors")
    log_ratio = when(
        errors > lower, log((n - errors + 1) / errors) + math.log(rate / (1 - rate))
    ).otherwise(0)
    outcomes = outcomes.withColumn("log_mass", F.sum(log_ratio).over(cumulative_window))
    outcomes = outcomes.withColumn(
        "mass", exp(col("log_mass") - F.max("log_mass").over(full_window))
    )
    outcomes = outcomes.withColumn(
        "p_value",
        F.sum("mass").over(cumulative_window) / F.sum("mass").over(full_window),
    )
    return (
        outcomes.where(col("p_value") <= alpha)
        .groupBy("n")
        .agg(F.max("errors").alias("max_errors"))
    )


def _min_passing_steps() -> Column:
    """Return an array of structs pairing each `rule` with the lowest grid `step` at which the document passes it."""
    steps = (
        ceil(GRID_STEPS * col(numer) / greatest(denom, lit(1)))
        for numer, denom in RATIO_RULES.values()
    )
    return array(
        *(
            struct(lit(rule).alias("rule"), step.alias("step"))
            for rule, step in zip(RATIO_RULES, steps)
        )
    )
