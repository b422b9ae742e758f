"""License notice detection with prioritized signature rules, using only built-in Spark SQL functions.

Each text is normalized to words, and a signature's regex runs only if its keyword is among them. A match contained
in another match is suppressed, so "cc by" does not match inside "cc by sa". Any remaining match that overlaps a
higher-priority match is also suppressed.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    flatten,
    from_json,
    inline,
    lit,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from viatico.llm.corpus import ascii_lower, bind_once, text_or_empty
from viatico.llm.license_signatures import BASE_PHRASES, SIGNATURES, Signature
from viatico.operators.joins import prepare_for_skew_join
from viatico.storage.scratch import ScratchFolder

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_SCHEMA = "struct<priority: int, label: string, regex: string, confidence: double, is_base: boolean>"


def scan_licenses(
    docs: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    phrases: Sequence[Signature] = BASE_PHRASES,
) -> DataFrame:
    """Detect licenses and return ``doc_id``, ``n_words``, ``labels``, ``score`` and ``detections`` for each row.

    Words are runs of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased, and are indexed from 0.
    Earlier ``signatures`` take priority. An unlabeled signature only suppresses other matches, which is how
    negations are expressed. The base ``phrases`` are excluded from overlap suppression; ``n_base``, ``first_word``,
    ``last_word`` and ``base_labels`` describe only their matches. Labels are deduplicated, sorted and
    comma-separated. The score is the maximum confidence across detections, or 0 if there are none.

    Null text is treated as empty. Duplicate rows are preserved, extra columns are ignored, and empty input produces
    empty output.
    """
    # Materialize the generated row IDs so they stay stable across task retries.
    scanned_df = ScratchFolder(docs.sparkSession).save(
        _match_rules(docs, signatures, phrases).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    matches_df = _locate_matches(scanned_df)
    detections_df = (
        matches_df.filter("is_base")
        .unionByName(_suppress_overlaps(matches_df.filter("NOT is_base")))
        .filter("label IS NOT NULL")
    )

    def concat_labels(label: Column) -> Column:
        return array_join(sort_array(collect_set(label)), ",")

    base_start = when(col("is_base"), col("start"))
    summary_df = detections_df.groupBy("row").agg(
        count(base_start).alias("n_base"),
        F.min(base_start).alias("first_word"),
        F.max(base_start).alias("last_word"),
        concat_labels(when(col("is_base"), col("label"))).alias("base_labels"),
        concat_labels(col("label")).alias("labels"),
        F.max("confidence").alias("score"),
        sort_array(collect_set(struct("start", "end", "label"))).alias("detections"),
    )
    result_df = (
        scanned_df.select("row", "doc_id", "n_words")
        .join(prepare_for_skew_join(summary_df, "row"), "row", "left")
        .drop("row")
    )
    result_df = result_df.fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )
    return result_df.withColumn("detections", coalesce("detections", array()))


def _rules_by_keyword(
    signatures: Sequence[Signature], phrases: Sequence[Signature]
) -> Column:
    rules: dict[str, list[dict]] = {}
    for priority, (label, keyword, pattern, confidence) in enumerate(
        [*signatures, *phrases]
    ):
        rule = {
            "priority": priority,
            "label": label,
            "regex": f" (?:{pattern})(?= )",
            "confidence": confidence,
        }
        rules.setdefault(keyword, []).append(
            {**rule, "is_base": priority >= len(signatures)}
        )
    # Spark constant-folds this into a single literal; nested literals would add thousands of expressions to the plan.
    return from_json(lit(json.dumps(rules)), f"map<string, array<{_RULE_SCHEMA}>>")


def _match_rules(
    docs: DataFrame, signatures: Sequence[Signature], phrases: Sequence[Signature]
) -> DataFrame:
    """For each rule that matches a row, return the word counts of every match and of the gap preceding it."""
    rules = _rules_by_keyword(signatures, phrases)
    padded_text = concat(lit(" "), ascii_lower(text_or_empty()), lit(" "))
    # Exactly one space precedes each word in the normalized text, matches and gaps, so counting spaces counts words.
    normalized_text = col("spaced")

    def count_words(segment: Column) -> Column:
        return (octet_length(segment) - octet_length(replace(segment, lit(" ")))).cast(
            "long"
        )

    def apply_rule(rule: Column) -> Column:
        def measure_matches(matches: Column) -> Column:
            gaps = transform(
                F.slice(split(normalized_text, rule["regex"]), 1, size(matches)),
                count_words,
            )
            pairs = arrays_zip(
                gaps.alias("gap"), transform(matches, count_words).alias("length")
            )
            return when(
                size(matches) > 0, struct(rule.alias("rule"), pairs.alias("pairs"))
            )

        return bind_once(
            regexp_extract_all(normalized_text, rule["regex"], 0), measure_matches
        )

    keywords = array_intersect(split(normalized_text, " "), map_keys(rules))
    candidate_rules = flatten(transform(keywords, lambda keyword: rules[keyword]))
    return docs.select(
        "doc_id", regexp_replace(padded_text, _SEPARATORS, " ").alias("spaced")
    ).select(
        "doc_id",
        (count_words(normalized_text) - 1).alias("n_words"),
        array_compact(transform(candidate_rules, apply_rule)).alias("matches"),
    )


def _locate_matches(scanned_df: DataFrame) -> DataFrame:
    """Return one row per match, with its rule and word offsets ``start`` (inclusive) and ``end`` (exclusive)."""
    pairs_df = scanned_df.select("row", inline("matches")).select(
        "row", "rule.*", posexplode("pairs")
    )
    cumulative_window = Window.partitionBy("row", "priority").orderBy("pos")
    offsets_df = pairs_df.withColumn(
        "end", F.sum(col("col.gap") + col("col.length")).over(cumulative_window)
    )
    start = col("end") - col("col.length")
    return offsets_df.select(
        "row", "priority", "label", "confidence", "is_base", start.alias("start"), "end"
    )


def _suppress_overlaps(matches_df: DataFrame) -> DataFrame:
    span_window = Window.partitionBy("row").orderBy("start", desc("end"), "priority")
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    outermost_df = matches_df.withColumn("reached", max_previous_end).filter(
        "reached IS NULL OR reached < end"
    )
    words_df = outermost_df.withColumn(
        "word", explode(sequence("start", col("end") - 1))
    )
    words_df = words_df.withColumn(
        "winner", F.min("priority").over(Window.partitionBy("row", "word"))
    )
    top_priority_df = words_df.groupBy(matches_df.columns).agg(
        F.min("winner").alias("winner")
    )
    return top_priority_df.filter("winner = priority").drop("winner")
