"""Quality filters with statistically calibrated cutoffs (Learn then Test; Angelopoulos et al., 2021).

Each rule rejects a text when one ratio exceeds its cutoff: symbols, capitals, duplicate lines or
repeated words. Labelled documents are split into training and held-out sets by text hash.

1. On the training set, propose the cutoff that minimises misclassifications for each rule.
2. Relax all proposed cutoffs together, step by step, until they reject nothing.
3. On the held-out set, test the steps in each stratum from most to least lenient, using an exact
   binomial test on the number of false rejections, and select the strictest step that passes.
   The steps are nested, so fixed-sequence testing needs no correction. The significance level
   is split equally across strata (Bonferroni correction).

Uses only built-in DataFrame functions and never collects rows to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.quality_signals import text_counts
from cinelake.llm.tables import read_table, sanitize_text
from cinelake.operators.joins import lookup, lookup_summary
from cinelake.sources.scratch import materialise, save

# The (numerator, denominator) count fields of each rule's ratio.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Ratios and cutoffs are integer per-mille values, which bounds the size of the histograms below.
_PER_MILLE = 1000
_N_STEPS = 200
_N_SPLIT_FOLDS = 3


@dataclass(frozen=True)
class FalseRejectionBound:
    """Upper bound on the false rejection rate of the calibrated rules.

    With probability ``confidence``, the rules reject at most ``max_false_rejection`` of the good
    documents that pass the fixed base rules, simultaneously for every value of column ``stratum``.
    Assumes that each stratum's distinct labelled texts are a random sample of its texts.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95


class QualityRules:
    """Quality rules calibrated on ``docs`` and their ``labels`` (``doc_id``, ``quality`` 0 or 1).

    A text fails the base rules if it has fewer than 50 words (including null or empty text) or if
    more than half of its words are repeated. A ratio equal to its cutoff passes.

    Null is treated as a regular stratum. Strata with too few labels to establish the bound use
    only the base rules. Calibration ignores null ids and null labels, deduplicates texts within
    each stratum, and treats a text with conflicting labels as good.

    Every row is evaluated, including duplicates, and empty input produces empty output. ``carry``
    selects the columns of ``docs`` to pass through unchanged, regardless of their names.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        bound: FalseRejectionBound = FalseRejectionBound(),
        carry: tuple[str, ...] = ("*",),
    ):
        self._measured = materialise(
            docs.select(
                "doc_id",
                F.col(bound.stratum).alias("stratum"),
                F.xxhash64(sanitize_text()).alias("text_hash"),
                text_counts().alias("counts"),
                F.struct(*carry).alias("row"),
            )
        )
        examples = materialise(_build_calibration_examples(self._measured, labels))
        is_training = F.pmod("text_hash", F.lit(_N_SPLIT_FOLDS)) == 0
        proposals = materialise(_propose_cutoffs(examples.where(is_training)))
        held_out = examples.where(~is_training & (F.col("quality") == 1))
        self.cutoffs = _validate_cutoffs(held_out, proposals, bound)

    def verdicts(self) -> DataFrame:
        """Return each row's ``doc_id``, counts, ``base_failed``, ``broken_rules`` and ``kept``."""
        return self._judged().select(
            "doc_id", "counts.*", "base_failed", "broken_rules", "kept"
        )

    def kept_rows(self) -> DataFrame:
        """Return the pass-through columns of the rows that satisfy all rules."""
        return self._judged().where("kept").select("row.*")

    def _judged(self) -> DataFrame:
        cutoffs = self.cutoffs.select("stratum", "cutoffs")
        violations = F.map_filter(
            _rule_ratios(), lambda rule, ratio: ratio > F.col("cutoffs")[rule]
        )
        rows = lookup_summary(self._measured, cutoffs, "stratum", "left").withColumns(
            {"base_failed": _fails_base_rules(), "broken_rules": F.map_keys(violations)}
        )
        return rows.withColumn(
            "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
        )


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """Return the probability of at most ``k`` successes in ``n`` trials, to double precision.

    Sums the terms within 40 standard deviations of the mean in log space, deriving each term from
    the previous one. The omitted tails are far smaller than the rounding error.
    """
    half_width = 40 * F.sqrt(n * p * (1 - p)) + 40
    lower = F.greatest(F.floor(n * p - half_width), F.lit(0))
    upper = F.least(F.ceil(n * p + half_width), n)

    def build_state(term: Column, total: Column, up_to_k: Column) -> Column:
        return F.struct(
            term.alias("term"), total.alias("total"), up_to_k.alias("up_to_k")
        )

    def add_term(acc: Column, j: Column) -> Column:
        term = acc["term"] + F.log((n - j + 1) / j * (p / (1 - p)))
        total = F.greatest(term, acc["total"]) + F.log1p(
            F.exp(-F.abs(term - acc["total"]))
        )
        return build_state(term, total, F.when(j <= k, total).otherwise(acc["up_to_k"]))

    initial = build_state(
        F.lit(0.0), F.lit(0.0), F.when(lower <= k, 0.0).otherwise(float("-inf"))
    )
    remaining = F.array_remove(F.sequence(lower, upper), lower)
    return F.aggregate(
        remaining, initial, add_term, lambda acc: F.exp(acc["up_to_k"] - acc["total"])
    )


def _fails_base_rules() -> Column:
    n_words = F.col("counts.n_words")
    n_repeated = F.col("counts.n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)


def _rule_ratios() -> Column:
    """Return a map from each rule to its per-mille ratio, rounded up."""
    counts = F.col("counts")
    ratios = [
        F.ceil(
            _PER_MILLE * counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        )
        for numerator, denominator in RULES.values()
    ]
    return F.map_from_arrays(F.lit(list(RULES)), F.array(*ratios))


def _build_calibration_examples(doc_metrics: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a row per ``rule``, stratum and distinct labelled text that passes the base rules."""
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    is_good = F.max("quality").alias("quality")
    doc_labels = valid_labels.groupBy("doc_id").agg(is_good)
    labelled = lookup(
        doc_metrics.where(~_fails_base_rules()).drop("row"), doc_labels, "doc_id"
    )
    texts = labelled.groupBy("stratum", "text_hash", "counts").agg(is_good)
    exploded_ratios = F.explode(_rule_ratios()).alias("rule", "share")
    return texts.select("stratum", "text_hash", "quality", exploded_ratios)


def _propose_cutoffs(examples: DataFrame) -> DataFrame:
    """Return the best cutoff (``proposal``) for each rule that can reject more bad texts than good.

    The cutoff is the midpoint between the lowest rejected ratio and the next lower observed ratio.
    """
    net_bad_count = F.sum(1 - 2 * F.col("quality")).alias("net_junk")
    desc_window = Window.partitionBy("rule").orderBy(F.desc("share"))
    candidates = (
        examples.groupBy("rule", "share")
        .agg(net_bad_count)
        .select(
            "rule",
            "share",
            F.sum("net_junk").over(desc_window).alias("gain"),
            F.floor(
                (F.col("share") + F.lead("share", 1, 0).over(desc_window)) / 2
            ).alias("proposal"),
        )
    )
    eligible = candidates.where((F.col("gain") > 0) & (F.col("share") > 0))
    best_cutoff = F.max(F.struct("gain", "proposal"))["proposal"]
    return eligible.groupBy("rule").agg(best_cutoff.alias("proposal"))


def _validate_cutoffs(
    held_out: DataFrame, proposals: DataFrame, bound: FalseRejectionBound
) -> DataFrame:
    """Return the per-mille ``cutoffs`` by rule for each ``stratum`` that passes the binomial test.

    ``n_good``, ``n_rejected`` and ``p_value`` report the test results on the held-out good texts.
    """
    headroom = _PER_MILLE - F.col("proposal")
    required_step = F.ceil(_N_STEPS * (F.col("share") - F.col("proposal")) / headroom)
    # Safe to broadcast: there is at most one proposal per rule.
    per_text = held_out.join(F.broadcast(proposals), "rule").groupBy(
        "stratum", "text_hash"
    )
    steps = per_text.agg(F.greatest(F.max(required_step), F.lit(0)).alias("step"))

    window = Window.partitionBy("stratum")
    n_good = F.sum("count").over(window)
    n_passing = F.sum("count").over(window.orderBy("step"))
    histogram = steps.groupBy("stratum", "step").count()
    tests = save(
        histogram.withColumns({"n_good": n_good, "n_rejected": n_good - n_passing}),
        n_strata=F.count_if(F.col("n_rejected") == 0),
    )
    p_value = binomial_cdf(
        F.col("n_rejected"), F.col("n_good"), bound.max_false_rejection
    )
    alpha = (1 - bound.confidence) / max(tests.metrics["n_strata"] or 0, 1)
    passed = tests.rows.withColumn("p_value", p_value).where(F.col("p_value") <= alpha)
    test_result = F.min(F.struct("step", "n_good", "n_rejected", "p_value")).alias(
        "evidence"
    )
    strictest = (
        passed.groupBy("stratum").agg(test_result).select("stratum", "evidence.*")
    )

    proposal_map = proposals.agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "proposal")))
    )
    cutoffs = F.transform_values(
        F.col("proposals"),
        lambda _, base: base + F.floor((_PER_MILLE - base) * F.col("step") / _N_STEPS),
    )
    with_proposals = strictest.withColumn("proposals", proposal_map.scalar())
    return with_proposals.withColumn("cutoffs", cutoffs).drop("proposals", "step")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules calibrated for its language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    verdicts = QualityRules(docs, labels, carry=("doc_id",)).verdicts()
    return verdicts.select(*leading_cols, "base_failed", "kept", "broken_rules")
