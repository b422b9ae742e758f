import random
import re

from tests.helpers import assert_rows_equal, read_records, collect_tuples
from tests.llm.corpora import ascii_lower, documents, with_edge_case_rows
from viatico.llm import queries
from viatico.llm.license_signatures import SIGNATURES, parse_signatures
from viatico.llm.licenses import scan_licenses

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache-2",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
    "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1": "lgpl-2.1",
    "GNU Affero General Public License": "agpl",
    "// SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    "SPDX-License-Identifier: MIT-0": "mit-0",
    "Photo: CC BY-SA 4.0": "cc-by-sa",
    "CC BY-NC-ND": "cc-by-nc,cc-by-nc-nd",
    "Creative Commons Attribution-NonCommercial-ShareAlike": "cc-by-nc-sa",
    "see https://creativecommons.org/licenses/by-nd/4.0/": "cc-by-nd",
    "Tous droits réservés.": "all-rights-reserved",
    "Dual: MPL 2.0, or GPLv2": "gpl-2,mpl-2",
    "This is not released under the GNU GPL v3.": "",
    "The map is not in the public domain.": "",
    "Kaffee mit Milch, submit license": "",
}


def scan_without_prefilter(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    base_matches = [
        (pos, label)
        for pos in range(len(words))
        for tokens, label in phrases
        if words[pos : pos + len(tokens)] == tokens
    ]
    padded = f" {' '.join(words)} "
    matches = [
        (
            set(
                range(
                    padded.count(" ", 0, match.start()),
                    padded.count(" ", 0, match.end()),
                )
            ),
            rank,
            signature,
        )
        for rank, signature in enumerate(SIGNATURES)
        for match in re.finditer(f" (?:{signature.pattern})(?= )", padded)
    ]
    outermost = [
        a
        for a in matches
        if not any(a[0] < b[0] or a[0] == b[0] and b[1] < a[1] for b in matches)
    ]
    selected = [
        a[2]
        for a in outermost
        if a[2].label and not any(a[0] & b[0] and b[1] < a[1] for b in outermost)
    ]
    starts = [pos for pos, _ in base_matches]
    base_labels = {label for _, label in base_matches}
    return (
        *(
            len(words),
            len(base_matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(sorted(base_labels)),
        ),
        ",".join(sorted(base_labels | {signature.label for signature in selected})),
        max(
            [
                0.8 * bool(base_matches),
                *(signature.confidence for signature in selected),
            ]
        ),
    )


def test_notices_get_expected_labels(spark):
    result = scan_licenses(documents(spark, enumerate(NOTICES)))
    assert_rows_equal(result.select("doc_id", "labels"), enumerate(NOTICES.values()))


def test_prefiltered_window_scan_matches_reference_on_edge_cases(spark):
    rng = random.Random(8)
    fragments = [
        " ".join(notice.split()[start:]) for notice in NOTICES for start in range(3)
    ] + ["écc by nc", "cc\n\nby_NC"]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(200)]
    rows = with_edge_case_rows(
        [*texts, "cc by nc " * 500, "ka " * 100_000 + "under the MIT license"]
    )
    result = scan_licenses(documents(spark, rows)).drop("detections")
    assert_rows_equal(
        result, [(doc_id, *scan_without_prefilter(text)) for doc_id, text in rows]
    )


def test_containment_takes_precedence_over_priority(spark):
    signatures = parse_signatures(
        "inner <b>\n first <c> d\n second a <b> c\n same a b <c>", 0.5
    )
    result = scan_licenses(
        documents(spark, [(1, "a b c"), (2, "a b c d"), (3, "b, a b c")]),
        signatures,
        [],
    )
    actual = [
        (doc_id, [tuple(hit.values()) for hit in hits])
        for doc_id, *_, hits in collect_tuples(result)
    ]
    assert_rows_equal(
        actual,
        [
            (1, [(0, 3, "second")]),
            (2, [(2, 4, "first")]),
            (3, [(0, 1, "inner"), (1, 4, "second")]),
        ],
    )


def test_every_keyword_is_a_required_whole_word():
    assert len(SIGNATURES) >= 250
    for _, keyword, pattern, _ in SIGNATURES:
        while "(" in pattern:
            pattern = re.sub(r"\([^()]*\)(\?|\{[\d,]+\})?", " ", pattern)
        assert keyword in pattern.split() and "|" not in pattern


def test_empty_input_returns_no_rows(spark):
    assert not collect_tuples(scan_licenses(documents(spark, [])))


def test_query_matches_reference(spark, sample_dir):
    expected = [
        (row["doc_id"], *scan_without_prefilter(row["text"]))
        for row in read_records(sample_dir, "documents")
    ]
    assert_rows_equal(
        queries.license_notices(spark, sample_dir).drop("detections"), expected
    )
