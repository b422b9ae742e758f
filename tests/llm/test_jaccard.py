import itertools
import random

import pytest

from tests.helpers import assert_rows_equal, read_records, collect_tuples
from tests.llm.corpora import (
    documents,
    split_lowercase_words,
    generate_text,
    with_edge_case_rows,
    make_word,
)
from viatico.llm import queries
from viatico.llm.jaccard import drop_near_duplicates, similarity_classes


def reference_similarity_classes(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    tokenized = [split_lowercase_words(text) for _, text in rows]
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in tokenized
    ]
    components = [{row} for row in range(len(rows))]
    n_links = [0] * len(rows)
    for a, b in itertools.combinations(range(len(rows)), 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            for row in (merged := components[a] | components[b]):
                components[row] = merged
    min_doc_ids = [
        min(
            (rows[row][0] for row in component if rows[row][0] is not None),
            default=None,
        )
        for component in components
    ]
    return list(
        zip((doc_id for doc_id, _ in rows), map(len, shingles), min_doc_ids, n_links)
    )


def apply_word_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            make_word(rng.randrange(9999))
        ] * rng.randint(0, 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def families() -> list[tuple]:
    rng = random.Random(3)
    texts = [generate_text(rng, rng.randint(1, 150)) for _ in range(60)]
    for size, n_copies in [(100, 90), (40, 12), (12, 12), (9000, 3)]:
        original = generate_text(rng, size)
        texts += [
            apply_word_edits(rng, original, rng.randint(0, 4)) for _ in range(n_copies)
        ]
    edit_chain = itertools.accumulate(
        range(25),
        lambda text, _: apply_word_edits(rng, text, 2),
        initial=generate_text(rng, 160),
    )
    texts += [
        *edit_chain,
        *(f"{texts[0]} {generate_text(rng, n)}" for n in range(30)),
        "Ka Lo",
        "ka\tlo",
        "ka lo mi",
    ]
    rng.shuffle(texts)
    return with_edge_case_rows(texts)


@pytest.mark.parametrize(
    "width, percent, group_sets", [(4, 85, 7), (5, 80, 256), (1, 50, 2)]
)
def test_classes_and_links_match_all_pairs_reference(
    spark, families, width, percent, group_sets
):
    result = similarity_classes(documents(spark, families), width, percent, group_sets)
    assert_rows_equal(result, reference_similarity_classes(families, width, percent))


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (size, " ".join(f"{prefix}{n}" for n in range(size)))
        for prefix, size in zip("aabb", (17, 20, 84, 100))
    ]
    expected = [(17, 17, 17, 1), (20, 20, 17, 1), (84, 84, 84, 0), (100, 100, 100, 0)]
    assert_rows_equal(similarity_classes(documents(spark, rows), 1, 85), expected)


def test_dedup_keeps_one_row_per_class_and_preserves_columns(spark):
    text, other_text = (generate_text(random.Random(seed), 200) for seed in (1, 2))
    rows = [
        (7, text),
        *[(3, f"{text} ka")] * 2,
        (None, text),
        (3, other_text),
        (8, None),
        (9, None),
        (None, "x"),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(deduped_df.select("doc_id", "text"), [rows[1], *rows[4:]])


def test_empty_input_returns_no_rows(spark):
    assert not collect_tuples(similarity_classes(documents(spark, [])))


def test_query_matches_reference(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_records(sample_dir, "documents")
    ]
    assert_rows_equal(
        queries.similar_documents(spark, sample_dir),
        reference_similarity_classes(rows, 4, 85),
    )
