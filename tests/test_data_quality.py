"""Tests for name repair and document profiling against hand-computed results. The misspellings are synthetic."""

from tests import six_countries
from tests.helpers import assert_rows_equal, create_df, collect_tuples
from viatico.plans import country_names
from viatico.plans.document_profiles import document_schema_profile
from viatico.plans.extracts import extract

COMBINING_ACCENT = "\N{COMBINING ACUTE ACCENT}"


def create_extracts(spark, spellings):
    """Build extracts from one (costs, prices, ageing) tuple of name spellings per country."""
    cost_names, price_names, ageing_names = zip(*spellings)
    documents = [{"país": name} for name in cost_names]
    return extract(
        six_countries.create_source_frames(
            spark,
            documents,
            dict.fromkeys(price_names, 1.0),
            dict.fromkeys(ageing_names, 2.0),
        )
    )


def test_normalization_matches_names_unless_ambiguous_or_empty(spark):
    spellings = [
        ("Perú", "PERU", "peru"),
        ("Chile",) * 3,
        ("Malí",) * 3,
        ("Mali", "x", "y"),
        (COMBINING_ACCENT,) * 3,
    ]
    aligned = country_names.align_by_normalized_name(create_extracts(spark, spellings))
    assert_rows_equal(
        country_names.integrate_normalized_matches(aligned).select("pais", "recovered"),
        [("Perú", True), ("Chile", False)],
    )
    assert_rows_equal(country_names.find_ambiguous_names(aligned), [("mali", 2, 1, 1)])


def test_repair_does_not_merge_similar_names_that_already_join(spark):
    spellings = [
        ("Irán",) * 3,
        ("Irak",) * 3,
        ("Bolivia", "Bolibia", "Bolibiá "),
        ("Nauru", "Naura", "Tonga"),
    ]
    repaired_df = country_names.integrate_repaired_names(
        create_extracts(spark, spellings)
    )
    assert_rows_equal(
        repaired_df.select("pais", "recovered"),
        [("Irán", False), ("Irak", False), ("Bolivia", True)],
    )


def test_name_clusters_are_transitive_and_compare_long_names_in_full(spark):
    long_name = "Larga" * 12_000
    names_df = create_df(
        spark,
        "pais string",
        [
            (name,)
            for name in [
                "abc",
                " ABD",
                "xbd",
                "ba",
                None,
                " ",
                long_name,
                long_name + "s",
            ]
        ],
    )
    clusters = [["ABD", "abc", "xbd"], ["ba"], [long_name, long_name + "s"]]
    expected = [
        (name, cluster[0], len(cluster)) for cluster in clusters for name in cluster
    ]
    assert_rows_equal(country_names.name_clusters([names_df]), expected)


def test_match_suggestions_handle_very_long_names(spark):
    long_name = "".join(f"ñ{index}" for index in range(12_000))
    typo = long_name[:30_000] + long_name[30_001:]
    suggestions_df = country_names.name_match_suggestions(
        create_extracts(spark, [(long_name, typo, long_name)])
    )
    assert collect_tuples(suggestions_df) == [(long_name, "prices", typo, 1, 1)]


def test_schema_profile_handles_wide_and_deeply_nested_documents(spark):
    wide_doc = {f"member {index:03}": index for index in range(300)}
    nested_doc = None
    for _ in range(150):
        nested_doc = {"d": nested_doc}
    docs_df = six_countries.documents(
        spark,
        "asia",
        [
            {**wide_doc, "z": 1},
            {**wide_doc, "z": "1"},
            {**wide_doc, "Z": 1.5},
            nested_doc,
        ],
    )
    profile = {
        (path, json_type): count
        for _, path, json_type, count in collect_tuples(
            document_schema_profile(docs_df)
        )
    }
    assert len(profile) == 300 + 3 + 150 and profile["member 299", "number"] == 3
    assert (
        profile["z", "string"]
        == profile["Z", "number"]
        == profile[".".join("d" * 150), "null"]
        == 1
    )
