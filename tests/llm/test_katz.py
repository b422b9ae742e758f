import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache
from math import log10

import pytest

from tests.helpers import assert_rows_equal, read_records, collect_tuples
from tests.llm.corpora import (
    documents,
    split_lowercase_words,
    generate_text,
    with_edge_case_rows,
)
from viatico.llm import katz, queries
from viatico.llm.katz import good_turing_discounts, score_texts, train_katz
from viatico.llm.ngram_counts import Layout
from viatico.llm.runtime import CheckpointStore


class ReferenceKatzModel:
    """Dictionary-based reference implementation of Katz backoff. None is the text boundary token."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for ngram in (ngram for text in texts for ngram in self.ngrams(text)):
            for start in range(order):
                self.followers[ngram[start:-1]][ngram[-1]] += 1
        self.n = Counter(
            (len(history), count)
            for history, counts in self.followers.items()
            for count in counts.values()
        )
        self.seen_after = cache(self.seen_after)

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = [None] * (self.order - 1) + split_lowercase_words(text) + [None]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def discount(self, history_length: int, count: int) -> float:
        n_singletons = self.n[history_length, 1]
        cutoff_mass = 6 * self.n[history_length, 6]
        if count > 5 or n_singletons <= cutoff_mass:
            return 1
        adjusted_count = (
            (count + 1)
            * self.n[history_length, count + 1]
            / self.n[history_length, count]
        )
        factor = (adjusted_count / count - cutoff_mass / n_singletons) / (
            1 - cutoff_mass / n_singletons
        )
        return factor if 0 < factor < 1 else 1

    def seen_after(self, history: tuple) -> tuple[dict, float]:
        counts = self.followers[history]
        discounted = {
            word: count * self.discount(len(history), count)
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == dict(counts))
        lower_order_mass = (
            sum(self.probability(history[1:], word) for word in discounted)
            if history
            else 0
        )
        return {word: mass / total for word, mass in discounted.items()}, (
            1 - sum(discounted.values()) / total
        ) / (1 - lower_order_mass)

    def probability(self, history: tuple, word: str | None) -> float:
        seen_probs, backoff_weight = self.seen_after(history)
        return seen_probs.get(word) or backoff_weight * (
            self.probability(history[1:], word) if history else 1
        )

    def scores(self, text: str | None) -> tuple:
        unigrams = self.followers[()]
        ngrams = self.ngrams(text)
        counts = [unigrams[ngram[-1]] for ngram in ngrams]
        smoothed_total = unigrams.total() + 0.1 * (len(unigrams) + 1)
        katz_score = sum(
            log10(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            sum(log10((count + 0.1) / smoothed_total) for count in counts),
            katz_score,
        )


def test_discounts_follow_good_turing_formula_when_in_range():
    discounts = good_turing_discounts({1: 1000, 2: 300, 3: 150, 4: 120, 6: 50})
    assert discounts.tolist() == pytest.approx([1, 3 / 7, 4.5 / 7, 1, 1, 1, 1])
    assert good_turing_discounts({}).tolist() == [1] * 7


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_when_histories_span_many_shards(spark, order):
    rng = random.Random(order)
    texts = [f"Lo né {generate_text(rng, rng.randint(0, 60))}" for _ in range(200)] + [
        generate_text(rng, 5000)
    ]
    train_rows = with_edge_case_rows(texts)
    rows = (
        train_rows[::3]
        + train_rows[-6:]
        + [
            (1000 + n, f"{generate_text(rng, n, 9000)} unheard lo né")
            for n in range(40)
        ]
    )
    with CheckpointStore(spark) as checkpoints:
        model = train_katz(
            documents(spark, train_rows),
            checkpoints,
            order,
            shard_text_bytes=2000,
            broadcast_ngrams=20,
        )
        result = score_texts(documents(spark, rows), model)
    reference = ReferenceKatzModel([text for _, text in train_rows], order)
    assert_rows_equal(
        result, [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    )

    vocabulary = [*reference.followers[()], "unheard"]
    for ngram in reference.ngrams("lo né lo unheard la la la"):
        assert sum(
            reference.probability(ngram[:-1], word) for word in vocabulary
        ) == pytest.approx(1, abs=1e-12)


def test_small_model_scores_larger_corpus_with_multi_stage_shuffle(spark, monkeypatch):
    monkeypatch.setattr(
        katz,
        "Layout",
        lambda exchange, load: Layout(replace(exchange, fan_out=2), load),
    )
    rng = random.Random(5)
    rows = [(doc_id, generate_text(rng, 40)) for doc_id in range(120)]
    with CheckpointStore(spark) as checkpoints:
        model = train_katz(
            documents(spark, rows[:20]),
            checkpoints,
            order=2,
            shard_text_bytes=1000,
            broadcast_ngrams=5,
        )
        result = score_texts(documents(spark, rows).repartition(7), model)
    reference = ReferenceKatzModel([text for _, text in rows[:20]], 2)
    assert_rows_equal(
        result, [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    )


def test_scores_are_independent_of_shard_layout_sample(spark, monkeypatch):
    monkeypatch.setattr(katz, "_SIGHTINGS", 3)
    rng = random.Random(6)
    rows = [(doc_id, f"lo né {generate_text(rng, 30)}") for doc_id in range(150)]
    with CheckpointStore(spark) as checkpoints:
        model = train_katz(
            documents(spark, rows),
            checkpoints,
            order=3,
            shard_text_bytes=2000,
            broadcast_ngrams=20,
        )
        result = score_texts(documents(spark, rows), model)
    reference = ReferenceKatzModel([text for _, text in rows], 3)
    assert_rows_equal(
        result, [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    )


def test_empty_tables(spark):
    with CheckpointStore(spark) as checkpoints:
        model = train_katz(documents(spark, []), checkpoints, order=2)
        assert_rows_equal(
            score_texts(documents(spark, [(1, "a b")]), model), [(1, 3, 0, 0.0, 0.0)]
        )
        assert not collect_tuples(score_texts(documents(spark, []), model))


def test_query_trains_on_90_percent_split(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in read_records(data_dir, "documents")]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids], 3
    )
    result = queries.language_model_scores(spark, data_dir)
    assert_rows_equal(
        result.select(
            "doc_id",
            "held_out",
            "train_tokens",
            "n_tokens",
            "n_known",
            "base_score",
            "score",
        ),
        [
            (
                doc_id,
                doc_id in held_out_ids,
                reference.followers[()].total(),
                *reference.scores(text),
            )
            for doc_id, text in rows
        ],
    )
