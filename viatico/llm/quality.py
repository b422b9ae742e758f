"""Document quality filters with cutoffs calibrated to bound the false rejection rate.

Calibration follows Learn then Test (Angelopoulos et al., 2021). Labeled documents are split by text hash:

1. The tuning set proposes, for each rule, the cutoff that best separates bad documents from good ones.
2. A slack parameter in [0, 1] relaxes all cutoffs together towards 1, where nothing is rejected. Within each stratum,
   slack values are tested on the good holdout documents from loosest to strictest, using an exact binomial test of
   the null hypothesis that the rejection rate exceeds ``max_false_rejection``. The last value that passes is used.

Fixed-sequence testing and a Bonferroni correction across strata make the guarantee hold for all rules and strata
simultaneously. The implementation uses only built-in Spark SQL functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    arrays_zip,
    avg,
    ceil,
    coalesce,
    col,
    concat_ws,
    desc,
    exp,
    flatten,
    floor,
    greatest,
    inline,
    lead,
    length,
    lit,
    log,
    log1p,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from viatico.llm.corpus import bind_once, text_or_empty
from viatico.operators.joins import prepare_for_skew_join
from viatico.storage.scratch import ScratchFolder

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Maps each rule name to the (numerator, denominator) columns of a ratio that is high in low-quality text.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Ratios and slacks are quantized to multiples of 1 / _SLACK_STEPS, so calibration runs on fixed-size histograms.
_SLACK_STEPS = 1000


def compute_text_metrics(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return ``doc_id``, the ``passthrough_cols``, the counts used by the rules and ``base_failed`` for each row.

    A text fails the base rules if it has fewer than 50 words, or if repeated word trigrams cover more than half of
    its words. Null text is treated as empty.
    """
    tokenized_df = docs.select(
        "doc_id",
        struct(*passthrough_cols).alias("carried"),
        text_or_empty().alias("text"),
    ).withColumns(
        {
            "words": regexp_extract_all("text", lit(_WORD_PATTERN), 0),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_non_letters": regexp_count("text", lit(r"[^\p{L}\p{M}\s]")),
    }
    metrics_df = tokenized_df.select(
        "doc_id",
        "carried.*",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    n_words = col("n_words")
    return metrics_df.withColumn(
        "base_failed",
        (n_words < MIN_WORDS)
        | (100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting the trigrams so that duplicates are adjacent."""
    n_trigrams = size(words) - 2
    trigrams = transform(
        sequence(lit(0), n_trigrams - 1),
        lambda pos: struct(
            concat_ws(" ", words[pos], words[pos + 1], words[pos + 2]).alias("words"),
            pos.alias("at"),
        ),
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        duplicate_indices = F.filter(
            sequence(lit(1), n_trigrams - 1),
            lambda i: sorted_trigrams[i]["words"] == sorted_trigrams[i - 1]["words"],
        )
        word_positions = transform(
            duplicate_indices,
            lambda i: array(
                *(sorted_trigrams[j]["at"] + k for j in (i - 1, i) for k in range(3))
            ),
        )
        return size(array_distinct(flatten(word_positions)))

    return when(
        n_trigrams >= 2, bind_once(sort_array(trigrams), count_covered_words)
    ).otherwise(0)


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    tuning_percent: int = 30,
) -> DataFrame:
    """Compute quality metrics for each row of ``docs`` and flag the rows that pass as ``kept``.

    ``labels`` has columns ``doc_id`` and ``quality`` (1 good, 0 bad). With probability ``confidence``, the cutoffs in
    every stratum reject at most ``max_false_rejection`` of the distinct good texts that pass the base rules. The
    result also includes the ``stratum``, its per-rule ``cutoffs`` and the ``failed_rules``.

    Null is treated as its own stratum. Null and conflicting labels are ignored, and texts are deduplicated for
    calibration. A stratum with too few labels to support the guarantee gets no cutoffs, so only the base rules apply.
    Duplicate rows are preserved, extra columns are ignored, and empty input produces empty output.
    """
    if not (0 < max_false_rejection < 1 and 0.5 <= confidence < 1):
        raise ValueError(
            "max_false_rejection must lie between 0 and 1, and confidence from 0.5 to under 1"
        )
    scratch = ScratchFolder(docs.sparkSession)
    # Wrap the stratum in a struct to make the join key null-safe.
    stratum_key = struct(col(stratum).alias("value")).alias("stratum")
    metrics_df = scratch.save(
        compute_text_metrics(
            docs, stratum_key, xxhash64(text_or_empty()).alias("text_hash")
        )
    )
    labeled_df = scratch.save(_join_labels(metrics_df, labels))
    is_tuning = pmod("text_hash", lit(100)) < tuning_percent
    proposed_cutoffs = propose_cutoffs(labeled_df.filter(is_tuning))
    slacks_df = certify_slacks(
        labeled_df.filter(~is_tuning & col("good")),
        proposed_cutoffs,
        max_false_rejection,
        1 - confidence,
    )

    slack = coalesce("slack", lit(_SLACK_STEPS))
    rules = _cutoffs_with_required_slack(proposed_cutoffs)
    active_rules = F.filter(rules, lambda _: slack < _SLACK_STEPS)
    cutoffs = transform(
        active_rules,
        lambda rule: rule["cutoff"] + (1 - rule["cutoff"]) * slack / _SLACK_STEPS,
    )
    failed_rules = F.filter(rules, lambda rule: rule["needs"] > slack)["rule"]
    return metrics_df.join(scratch.save(slacks_df), "stratum", "left").select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        (~col("base_failed") & (size(failed_rules) == 0)).alias("kept"),
        col("stratum.value").alias("stratum"),
        failed_rules.alias("failed_rules"),
        arrays_zip(active_rules["rule"].alias("rule"), cutoffs.alias("cutoff")).alias(
            "cutoffs"
        ),
    )


def _join_labels(metrics_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the distinct labeled texts that pass the base rules, with a boolean ``good`` column."""
    avg_labels_df = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    consistent_labels_df = avg_labels_df.filter(col("quality").isin(0, 1)).select(
        "doc_id", (col("quality") == 1).alias("good")
    )
    return (
        metrics_df.filter("NOT base_failed")
        .join(prepare_for_skew_join(consistent_labels_df, "doc_id"), "doc_id")
        .drop("doc_id")
        .distinct()
    )


def _rule_ratio(rule: str) -> Column:
    return coalesce(try_divide(*RULES[rule]), lit(0.0))


def propose_cutoffs(tuning_df: DataFrame) -> dict[str, float]:
    """Return the cutoff for each rule that maximizes the gain (bad texts rejected minus good texts rejected).

    Cutoffs lie midway between adjacent non-empty histogram bins. Rules with no positive gain are omitted.
    """
    binned_ratios = [
        struct(
            lit(rule).alias("rule"),
            ceil(_rule_ratio(rule) * _SLACK_STEPS).alias("step"),
        )
        for rule in RULES
    ]
    histogram_df = (
        tuning_df.select("good", inline(array(*binned_ratios)))
        .groupBy("rule", "step")
        .agg(F.sum(when(col("good"), -1).otherwise(1)).alias("gain"))
    )
    descending_window = Window.partitionBy("rule").orderBy(desc("step"))
    midpoint = (col("step") - 1 + lead("step").over(descending_window)) / (
        2 * _SLACK_STEPS
    )
    candidates_df = histogram_df.select(
        "rule",
        F.sum("gain").over(descending_window).alias("gain"),
        midpoint.alias("cutoff"),
    )
    positive_gain_df = candidates_df.filter("gain > 0 AND cutoff IS NOT NULL")
    return dict(
        sorted(
            positive_gain_df.groupBy("rule")
            .agg(F.max(struct("gain", "cutoff"))["cutoff"])
            .collect()
        )
    )


def _cutoffs_with_required_slack(cutoffs: dict[str, float]) -> Column:
    """Return each rule's proposed cutoff and the minimum slack, in steps, that the row needs to pass it."""
    rules = [
        struct(
            lit(rule),
            lit(cutoff),
            ceil((_rule_ratio(rule) - cutoff) / (1 - cutoff) * _SLACK_STEPS),
        )
        for rule, cutoff in cutoffs.items()
    ]
    return array(*rules).cast(
        "array<struct<rule: string, cutoff: double, needs: long>>"
    )


def certify_slacks(
    good_holdout_df: DataFrame,
    cutoffs: dict[str, float],
    risk: float,
    familywise_alpha: float,
) -> DataFrame:
    """Return the minimum certified ``slack``, in steps, per ``stratum``, omitting strata where no slack passes."""
    required_slack = greatest(
        array_max(_cutoffs_with_required_slack(cutoffs)["needs"]), lit(0)
    )
    histogram_df = good_holdout_df.groupBy(
        "stratum", required_slack.alias("slack")
    ).count()
    stratum_alpha = familywise_alpha / max(
        good_holdout_df.select("stratum").distinct().count(), 1
    )
    limits_df = histogram_df.groupBy("stratum").agg(F.sum("count").alias("n"))
    limits_df = limits_df.select(
        "stratum", max_allowed_failures(col("n"), risk, stratum_alpha).alias("allowed")
    )
    # Rejections grow monotonically as slack decreases, so the fixed-sequence test stops once they exceed the limit.
    n_rejected = F.sum("count").over(
        Window.partitionBy("stratum").orderBy(desc("slack"))
    ) - col("count")
    candidates_df = histogram_df.withColumn("rejected", n_rejected).join(
        limits_df, "stratum"
    )
    return (
        candidates_df.filter("rejected <= allowed")
        .groupBy("stratum")
        .agg(F.min("slack").alias("slack"))
    )


def max_allowed_failures(trials: Column, risk: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, risk) <= k) <= alpha, or -1 if none. Assumes alpha <= 0.5.

    With at most k failures, the Clopper-Pearson upper bound on the failure rate is at most ``risk``. Terms are
    summed in log space because the first ones underflow for large samples.
    """

    def make_state(log_pmf: Column, log_cdf: Column, allowed: Column) -> Column:
        return struct(
            log_pmf.alias("term"),
            log_cdf.alias("total"),
            allowed.cast("long").alias("allowed"),
        )

    def update_state(acc: Column, k: Column) -> Column:
        log_pmf = acc["term"] + log((trials - k) / (k + 1) * (risk / (1 - risk)))
        log_cdf = greatest(acc["total"], log_pmf) + log1p(
            exp(-F.abs(acc["total"] - log_pmf))
        )
        return make_state(
            log_pmf,
            log_cdf,
            when(acc["total"] <= log(lit(alpha)), k).otherwise(acc["allowed"]),
        )

    log_pmf_zero = trials * log1p(lit(-risk))
    failure_counts = sequence(lit(0), floor(trials * risk))
    return aggregate(
        failure_counts, make_state(log_pmf_zero, log_pmf_zero, lit(-1)), update_state
    )["allowed"]
