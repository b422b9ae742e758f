import random
import re
from collections import Counter
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql.functions import col

from tests.helpers import (
    assert_rows_equal,
    collect_dicts,
    create_df,
    get_physical_plan,
    read_records,
    collect_tuples,
)
from tests.llm.corpora import documents, generate_text, with_edge_case_rows
from viatico.llm import queries
from viatico.llm.quality import (
    max_allowed_failures,
    evaluate_quality,
    compute_text_metrics,
)

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int"
BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_metrics(text: str | None) -> tuple:
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def test_base_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, n, 8) for n in (3, 4, 5, 49, 50, 300)]
    texts += [generate_text(rng, 60_000), "a #|\n\n \n \na #|\r\na #|"]
    rows = with_edge_case_rows(texts)
    result = evaluate_quality(
        documents(spark, [(*row, None) for row in rows], DOCS),
        create_df(spark, LABELS, []),
    )
    assert_rows_equal(
        result.select(BASE_COLUMNS),
        [(doc_id, *reference_base_metrics(text)) for doc_id, text in rows],
    )
    assert result.where("kept = base_failed").isEmpty()
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(compute_text_metrics(documents(spark, rows))),
    )


@pytest.mark.parametrize("risk, level", [("0.05", "0.0125"), ("0.3", "0.45")])
def test_max_allowed_failures_matches_exact_binomial_cdf(spark, risk, level):
    def reference_max_failures(n: int, p: Fraction) -> int:
        cdf = Fraction(0)
        for k in range(n + 1):
            cdf += comb(n, k) * p**k * (1 - p) ** (n - k)
            if cdf > Fraction(level):
                return k - 1

    sample_sizes = [1, 2, 85, 86, 200, 3000]
    trials_df = create_df(spark, "n long", [(n,) for n in sample_sizes])
    result = trials_df.select(
        "n", max_allowed_failures(col("n"), float(risk), float(level))
    )
    assert_rows_equal(
        result, [(n, reference_max_failures(n, Fraction(risk))) for n in sample_sizes]
    )


def test_per_stratum_cutoffs_bound_false_rejection_rate(spark):
    rng = random.Random(2)
    rows = []
    labels = []
    ground_truth = {}
    # Good texts in the "code" stratum have so many symbols that a global cutoff would reject many of them.
    for lang, size, max_symbols in [
        ("en", 3000, 4),
        (None, 1000, 4),
        ("code", 1000, 70),
        ("rare", 30, 4),
    ]:
        for _ in range(size):
            doc_id, is_good = len(rows), rng.random() < 0.7
            n_symbols = rng.randint(0, max_symbols) if is_good else rng.randint(30, 150)
            rows.append((doc_id, f"{generate_text(rng, 60)} {'#' * n_symbols}", lang))
            ground_truth[doc_id] = is_good
            labels += [(doc_id, int(is_good))] * (doc_id % 2) * rng.randint(1, 2)
    labels += [(None, 1), (0, None), (2, 0), (2, 1)]
    result = collect_dicts(
        evaluate_quality(documents(spark, rows, DOCS), create_df(spark, LABELS, labels))
    )

    def rejection_rate(lang: str | None, is_good: bool) -> float:
        kept_flags = [
            row["kept"]
            for row in result
            if (row["stratum"], ground_truth[row["doc_id"]]) == (lang, is_good)
        ]
        return 1 - sum(kept_flags) / len(kept_flags)

    assert all(rejection_rate(lang, True) <= 0.05 for lang in ("en", None, "code"))
    assert (
        rejection_rate("en", False) > 0.85
        and rejection_rate(None, False) > 0.85
        and rejection_rate("code", False) > 0.5
    )
    assert rejection_rate("rare", False) == 0
    cutoffs = {
        row["stratum"]: {rule["rule"]: rule["cutoff"] for rule in row["cutoffs"]}
        for row in result
    }
    assert cutoffs["code"]["symbols"] > cutoffs["en"]["symbols"] and not cutoffs["rare"]


def test_empty_input_returns_no_rows(spark):
    assert not collect_tuples(
        evaluate_quality(documents(spark, [], DOCS), create_df(spark, LABELS, [(1, 1)]))
    )


def test_query_matches_reference(spark, sample_dir):
    result = queries.quality_verdicts(spark, sample_dir)
    expected = [
        (row["doc_id"], *reference_base_metrics(row["text"]))
        for row in read_records(sample_dir, "documents")
    ]
    assert_rows_equal(result.select(BASE_COLUMNS), expected)
    assert not result.where("NOT kept AND NOT base_failed").isEmpty()
