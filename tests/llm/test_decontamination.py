import random
import re

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, create_df, read_records, collect_tuples
from tests.llm.corpora import documents, generate_text, with_edge_case_rows
from viatico.llm import queries
from viatico.llm.decontamination import MatchRule, drop_contaminated, find_leaks

ITEMS_SCHEMA = "item_id long, text string"

# Synthetic benchmark question.
QUESTION = "A ferry leaves the harbour at nine and sails twelve miles an hour; when does it reach the lighthouse?"


def normalize_text(text: str | None) -> str:
    return re.sub(r"[\W_]+", " ", (text or "").lower()).lstrip()


def min_edit_distances(passages: set[str], text: str) -> list[int]:
    """Return each passage's minimum edit distance to any substring of ``text``, using full semi-global alignment.

    All passages must have the same length.
    """
    text_chars = np.array([ord(character) for character in text])
    offsets = np.arange(len(text) + 1, dtype=np.int32)
    distances = np.zeros((len(passages), len(text) + 1), np.int32)
    for passage_chars in np.array(
        [[ord(character) for character in passage] for passage in passages]
    ).T:
        costs = distances + 1
        costs[:, 1:] = np.minimum(
            costs[:, 1:], distances[:, :-1] + (text_chars != passage_chars[:, None])
        )
        distances = np.minimum.accumulate(costs - offsets, axis=1) + offsets
    return distances.min(axis=1).tolist()


def reference_leaks(
    text: str | None, items: list[tuple], rule: MatchRule
) -> list[tuple]:
    leaks, size = [], rule.passage_chars
    for item_id, item in (
        (item_id, normalize_text(item).rstrip()) for item_id, item in items
    ):
        passages = {
            item[start : start + size] for start in range(max(len(item) - size, 0) + 1)
        }
        if len(item) >= rule.min_chars:
            distances = min_edit_distances(passages, normalize_text(text))
        else:
            distances = (
                [0] if item and f" {item} " in f" {normalize_text(text)} " else []
            )
        if within_budget := [
            n for n in distances if n <= rule.edit_budget(min(len(item), size))
        ]:
            leaks.append((item_id, len(within_budget), min(within_budget)))
    return leaks


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    edit_ops = rng.choice(
        [[(0, "z")], [(1, "")], [(1, "z")], [(0, "z"), (1, ""), (1, "z")]]
    )
    for _ in range(n_edits):
        pos, (n_deleted, inserted) = rng.randrange(len(text) + 1), rng.choice(edit_ops)
        text = text[:pos] + inserted + text[pos + n_deleted :]
    return text


@pytest.mark.parametrize(
    "rule, block_passages", [(MatchRule(), 1000), (MatchRule(40, 15, 4, 12), 10)]
)
def test_leaks_match_full_alignment(spark, rule, block_passages):
    rng = random.Random(6)
    items = [
        (n, generate_text(rng, size)) for n, size in enumerate([2, 8, 12, 17, 18, 40])
    ] + [(8, "la " * 30), (9, None)]
    texts = [
        f"{generate_text(rng, rng.choice([0, 9]))} {apply_random_edits(rng, item, n_edits)} {generate_text(rng, n_edits % 3)}"
        for _, item in items[:6]
        for n_edits in [*range(14), *range(6, 10)]
    ]
    rows = with_edge_case_rows(
        [
            *texts,
            items[4][1][:45],
            items[4][1][45:],
            items[5][1].upper().replace(" ", " -\n"),
        ]
    )
    result = find_leaks(
        documents(spark, rows),
        create_df(spark, ITEMS_SCHEMA, items * 2),
        rule,
        block_passages,
    )
    actual = [
        (doc_id, [tuple(leak.values())[:3] for leak in leaks])
        for doc_id, leaks in collect_tuples(result)
    ]
    assert_rows_equal(
        actual, [(doc_id, reference_leaks(text, items, rule)) for doc_id, text in rows]
    )
    assert 30 < sum(bool(leaks) for _, leaks in actual) < len(rows) - 30


@pytest.mark.parametrize("n_edits", [0, 8])
def test_finds_excerpts_at_every_offset(spark, n_edits):
    # The item and its deliberately corrupted excerpts are synthetic.
    rng = random.Random(8)
    item = generate_text(rng, 80).replace(" ", "x")[:230]
    rows = [
        (
            offset,
            f"{'9' * (offset % 11)}{apply_random_edits(rng, item[offset : offset + 80], n_edits)}77",
        )
        for offset in range(151)
    ]
    result = find_leaks(
        documents(spark, rows), create_df(spark, ITEMS_SCHEMA, [(1, item)])
    )
    actual = [
        (doc_id, [tuple(leak.values())[:3] for leak in leaks])
        for doc_id, leaks in collect_tuples(result)
    ]
    assert sum(bool(leaks) for _, leaks in actual) == len(rows)
    assert_rows_equal(
        actual,
        [
            (doc_id, reference_leaks(text, [(1, item)], MatchRule()))
            for doc_id, text in rows
        ],
    )


def test_long_item_matches_every_passage_and_counts_duplicates_once(spark):
    base_text = generate_text(random.Random(9), 400).replace(" ", "x")[:1500]
    item = base_text + base_text[:700]
    rows = [
        (-1, item),
        *((offset, item[offset : offset + 80]) for offset in range(len(item) - 79)),
    ]
    leaks_by_doc = dict(
        collect_tuples(
            find_leaks(
                documents(spark, rows),
                create_df(spark, ITEMS_SCHEMA, [(1, item)]),
                block_passages=15,
            )
        )
    )
    assert leaks_by_doc.pop(-1) == [
        {
            "item_id": 1,
            "n_passages": len(base_text),
            "edits": 0,
            "start": 0,
            "end": len(base_text) + 79,
        }
    ]
    assert all(
        [leak["edits"] for leak in leaks] == [0] for leaks in leaks_by_doc.values()
    )


def test_short_items_require_exact_whole_word_match(spark):
    # The questions and texts are synthetic.
    items = [
        (1, "Who rang the bell?"),
        (2, "Pi?"),
        (3, "灯台はどこですか。"),
        (4, "?!"),
        (5, "who rang"),
        (6, "PI"),
    ]
    spans_by_text = {
        "So: WHO rang -- the bell? Who rang?": [(1, 4, 24), (5, 4, 12)],
        "who rang the bells": [(5, 0, 8)],
        "who sang the bell": [],
        "ask who ": [],
        "rang the bell": [],
        "pi": [(2, 0, 2), (6, 0, 2)],
        "spin a pipe, api ?!": [],
        "pie, pi, pi": [(2, 5, 7), (6, 5, 7)],
        "すみません灯台はどこですかと聞いた": [(3, 5, 13)],
        "灯台はここですか": [],
        "圆周率pi是": [(2, 3, 5), (6, 3, 5)],
        "": [],
    }
    docs = documents(spark, list(enumerate(spans_by_text)))
    benchmark = create_df(spark, ITEMS_SCHEMA, items)
    actual = {
        doc_id: [tuple(leak.values()) for leak in leaks]
        for doc_id, leaks in collect_tuples(find_leaks(docs, benchmark))
    }
    assert actual == {
        doc_id: [(item_id, 1, 0, *span) for item_id, *span in spans]
        for doc_id, spans in enumerate(spans_by_text.values())
    }
    assert_rows_equal(
        drop_contaminated(docs, benchmark).select("text"),
        [(text,) for text in spans_by_text if not spans_by_text[text]],
    )


def test_reports_correct_offsets_in_very_long_text(spark):
    prefix = "🙂 " + generate_text(random.Random(7), 300_000) + " ... "
    result = find_leaks(
        documents(spark, [(1, f"{prefix}{QUESTION} ka")]),
        create_df(spark, ITEMS_SCHEMA, [(None, QUESTION)]),
    )
    expected_leak = {
        "item_id": None,
        "n_passages": 20,
        "edits": 0,
        "start": len(prefix),
        "end": len(prefix + QUESTION) - 1,
    }
    assert collect_tuples(result) == [(1, [expected_leak])]


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    docs = documents(
        spark,
        [
            (1, QUESTION),
            (1, QUESTION[:50]),
            (None, QUESTION),
            (None, None),
            (None, None),
        ],
    )
    clean_df = drop_contaminated(docs, create_df(spark, ITEMS_SCHEMA, [(1, QUESTION)]))
    assert clean_df.columns == docs.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [(1, QUESTION[:50]), (None, None), (None, None)],
    )


def test_handles_empty_tables(spark):
    assert collect_tuples(
        find_leaks(
            documents(spark, [(1, QUESTION), (2, "")]),
            create_df(spark, ITEMS_SCHEMA, []),
        )
    ) == [(1, []), (2, [])]
    assert not collect_tuples(
        find_leaks(
            documents(spark, []), create_df(spark, ITEMS_SCHEMA, [(1, QUESTION)])
        )
    )


def test_rejects_edit_budget_exceeding_qgram_lemma_bound():
    with pytest.raises(ValueError, match="smaller q"):
        MatchRule(edit_percent=20)


def test_query_flags_all_verbatim_matches_with_few_extras(spark, sample_dir):
    items = [item["text"] for item in read_records(sample_dir, "benchmark")]
    verbatim_ids = {
        row["doc_id"]
        for row in read_records(sample_dir, "documents")
        if any(x in row["text"] for x in items)
    }
    flagged_ids = {
        row[0]
        for row in collect_tuples(
            queries.benchmark_leaks(spark, sample_dir).filter("contaminated")
        )
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.3 * len(verbatim_ids)
    )
