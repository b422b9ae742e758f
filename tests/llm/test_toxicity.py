import itertools
import random

import numpy as np
import pytest

from tests.helpers import (
    assert_rows_equal,
    collect_dicts,
    create_df,
    read_records,
    collect_tuples,
)
from tests.llm.corpora import documents, generate_text, with_edge_case_rows
from viatico.llm import queries
from viatico.llm.crf import ChainCrf, Features
from viatico.llm.toxicity import (
    drop_toxic,
    train_from_document_labels,
    score_toxicity,
    train_tagger,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# Made-up words used as placeholders for insults.
INSULTS = ["grumph", "zorblat", "zorblek", "zorblü"]


def build_small_crf(params: np.ndarray) -> tuple[ChainCrf, Features]:
    is_sequence_start = np.array([1, 0, 0, 0, 0, 1, 1, 0, 0], bool)
    features = Features(
        np.array([0, 1, 1, 3, 5, 6, 8]),
        np.array([0, 1, 2, 0, 2, 1, 1]),
        is_sequence_start,
    )
    return ChainCrf(params[:3], params[3:].reshape(3, 2)), features


def test_marginals_and_likelihood_match_brute_force_enumeration():
    crf, features = build_small_crf(np.random.default_rng(1).normal(0, 2, 9))
    tag_sequences = np.array(list(itertools.product([0, 1], repeat=9)))
    prev_tags = np.where(features.opens, 2, np.roll(tag_sequences, 1, axis=1))
    scores = tag_sequences[:, features.token] @ crf.weights[
        features.feature
    ] + crf.transitions[prev_tags, tag_sequences].sum(axis=1)
    probabilities = np.exp(scores) / np.exp(scores).sum()
    assert crf.marginals(features) == pytest.approx(probabilities @ tag_sequences)
    assert crf.loss(features, tag_sequences[333])[0] == pytest.approx(
        -np.log(probabilities[333])
    )


def test_gradient_matches_finite_differences():
    params = np.random.default_rng(2).normal(0, 1, 9)
    tags = np.array([1, 1, 0, 0, 1, 1, 0, 1, 0])

    def compute_loss(theta: np.ndarray) -> tuple:
        crf, features = build_small_crf(theta)
        return crf.loss(features, tags)

    gradient = compute_loss(params)[1]
    numerical_gradient = [
        (compute_loss(params + step)[0] - compute_loss(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(9)
    ]
    assert np.append(gradient.weights, gradient.transitions) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


@pytest.fixture(scope="module")
def tagger(spark):
    rng, examples = random.Random(9), []
    for i in range(600):
        word = (
            rng.choice(INSULTS) if i % 6 == 0 else rng.choice(["zorro", "", "grumble"])
        )
        examples.append(
            (
                f"{generate_text(rng, 20)} {word} {generate_text(rng, 20)}",
                int(word in INSULTS),
            )
        )
    examples += [(f"a harmless heron met a grumph {i}", 1) for i in range(200)]
    docs = documents(
        spark,
        [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
        + [(None, None), (-1, None)],
    )
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (-1, 1),
    ]
    return train_from_document_labels(docs, create_df(spark, LABELS_SCHEMA, labels))


def test_spans_locate_insults_even_in_long_text(spark, tagger):
    long_text = generate_text(random.Random(10), 200_000)
    texts = [
        "🙂 Né, “GRUMPH”! ka zorblü",
        f"{long_text} zorblat.",
        long_text,
        "zorro and a harmless heron grumble",
        "ka zorblim",
    ]
    result = sorted(
        collect_tuples(score_toxicity(documents(spark, enumerate(texts)), tagger))
    )
    span_texts = [
        [texts[doc_id][span["start"] : span["end"]] for span in spans]
        for doc_id, _, spans in result
    ]
    assert span_texts == [["GRUMPH", "zorblü"], ["zorblat"], [], [], ["zorblim"]]
    assert [score >= 0.5 for _, score, _ in result] == [True, True, False, False, True]


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, tagger):
    rows = with_edge_case_rows(["ka", "lo grumph", "mi", "grumph", "su", "ta"])
    docs = documents(spark, rows)
    scores = [score for _, score, _ in collect_tuples(score_toxicity(docs, tagger))]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    filtered_df = drop_toxic(docs, tagger)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text"),
        [row for row in rows if "grumph" not in (row[1] or "")],
    )


def test_transitions_propagate_tag_to_ambiguous_adjacent_token(spark):
    rng = random.Random(11)
    rows = [
        (f"su grumph face {generate_text(rng, 5)}", [{"start": 3, "end": 14}])
        for _ in range(40)
    ]
    rows += [
        (f"{generate_text(rng, 3)} face {generate_text(rng, 5)}", [])
        for _ in range(120)
    ] + [(None, None), ("ka", [None])]
    tagger = train_tagger(
        create_df(spark, "text string, spans array<struct<start: int, end: int>>", rows)
    )
    result = score_toxicity(
        documents(spark, [(1, "ka grumph face lo"), (2, "ka face lo")]), tagger
    )
    assert_rows_equal(
        result.select("doc_id", "spans"), [(1, [{"start": 3, "end": 14}]), (2, [])]
    )


def test_empty_tables(spark):
    docs = documents(spark, [(1, "grumph"), (2, None)])
    untrained_tagger = train_from_document_labels(
        docs, create_df(spark, LABELS_SCHEMA, [])
    )
    assert drop_toxic(docs, untrained_tagger).count() == 2
    assert not collect_tuples(score_toxicity(documents(spark, []), untrained_tagger))


@pytest.mark.parametrize("scale, least_f1", [("sf0.01", 0.7), ("sf0.1", 0.9)])
def test_held_out_f1_meets_threshold(spark, sample_root, scale, least_f1):
    data_dir = str(sample_root / scale)
    ground_truth = {
        row["doc_id"]: row["toxic"] for row in read_records(data_dir, "labels")
    }
    scored_rows = collect_dicts(
        queries.toxicity_scores(spark, data_dir).filter("held_out")
    )
    pairs = [
        (row["predicted"], ground_truth[row["doc_id"]])
        for row in scored_rows
        if row["doc_id"] in ground_truth
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= least_f1
