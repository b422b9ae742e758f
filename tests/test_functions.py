import sys
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from tests.helpers import create_df, collect_tuples
from viatico.functions.costs import daily_total, tier_columns
from viatico.functions.json_values import JsonValue, resolve_field, with_parsed_json
from viatico.functions.numbers import (
    parse_double,
    parse_long,
    round_half_even,
    round_measure,
)
from viatico.functions.statistics import correlation, weighted_mean
from viatico.functions.text import (
    WHITE_SPACE,
    fold_name,
    header_name,
    null_if_missing,
    strip_key,
)
from viatico.functions.times import load_timestamp, utc_date, utc_stamp


def assert_maps_values(spark, function, data_type: str, cases: dict) -> None:
    """Assert that ``function`` maps each key of ``cases`` to its expected value."""
    input_df = create_df(spark, f"x {data_type}", [(value,) for value in cases])
    assert (
        dict(
            zip(
                cases,
                (
                    value
                    for (value,) in collect_tuples(input_df.select(function(col("x"))))
                ),
            )
        )
        == cases
    )


def test_whitespace_matches_python_isspace():
    assert set(WHITE_SPACE) == {
        char for char in map(chr, range(sys.maxunicode + 1)) if char.isspace()
    }


def test_strip_key_trims_only_leading_and_trailing_whitespace(spark):
    cases = {
        f"{WHITE_SPACE}Perú{WHITE_SPACE}": "Perú",
        "a \t b": "a \t b",
        "\u200ba": "\u200ba",
        " ": "",
        None: None,
    }
    assert_maps_values(spark, strip_key, "string", cases)


def test_header_name_preserves_accents_and_replaces_each_inner_space(spark):
    cases = {
        " Nombre Pais ": "nombre_pais",
        "a  b": "a__b",
        "POBLACIÓN": "población",
        "a\tb": "a\tb",
    }
    assert_maps_values(spark, header_name, "string", cases)


def test_null_if_missing_requires_exact_token_match(spark):
    assert_maps_values(
        spark,
        null_if_missing,
        "string",
        {"NA": None, "": None, "#N/A N/A": None, " NA": " NA", "na": "na"},
    )


def test_fold_name_normalizes_case_accents_and_unicode_form(spark):
    cases = {
        "PERÚ": "peru",
        "Perú": "peru",
        "İÑ ø": "in ø",
        "\u0301": "",
        "": "",
        None: None,
    }
    assert_maps_values(spark, fold_name, "string", cases)


def test_parse_double_accepts_only_decimal_literals(spark):
    valid_cases = {"12": 12.0, "-.5": -0.5, "+3.": 3.0, "2.900e+01": 29.0, "1E-2": 0.01}
    invalid_inputs = [
        "",
        ".",
        "e1",
        "1e",
        "12,5",
        "NaN",
        "Infinity",
        "inf",
        "1d",
        "1f",
        "0x1p3",
        "1_0",
        " 1",
        "1\n",
        "١",
    ]
    assert_maps_values(
        spark, parse_double, "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_long_accepts_only_64_bit_integers(spark):
    valid_cases = {
        "12.0": 12,
        "+012": 12,
        "1200e-2": 12,
        "-1.5e1": -15,
        "0e99": 0,
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
    }
    invalid_inputs = [
        "12.5",
        "0.1",
        "0.99",
        "1e-400",
        "12." + "0" * 40 + "1",
        "9223372036854775808",
        "1e19",
        "s/d",
    ]
    invalid_inputs += ["1e999999999", "1e-999999999", "1e-99999999", "1e99999999999"]
    assert_maps_values(
        spark, parse_long, "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_rounding_tolerates_floating_point_error(spark):
    cases = {
        1.005: 1.01,
        0.285: 0.29,
        -10.075: -10.08,
        1.00499999999999: 1.01,
        1.0049: 1.0,
        1e300: 1e300,
        None: None,
    }
    assert_maps_values(spark, round_measure, "double", cases)
    assert_maps_values(
        spark,
        round_half_even,
        "double",
        {0.125: 0.12, 0.135: 0.14, 0.12500000000001: 0.12, -2.675: -2.68},
    )


def test_daily_total_is_null_if_any_category_is_null(spark):
    schema = ", ".join(f"{name} double" for name in tier_columns("bajo"))
    df = create_df(spark, schema, [(1.0, 2.0, 3.0, 4.0), (1.0, None, 3.0, 4.0)])
    assert collect_tuples(df.select(daily_total("bajo"))) == [(10.0,), (None,)]


def test_dates_and_timestamps_are_in_utc(spark):
    # 02:30 on this date falls in a daylight saving gap in the session time zone.
    in_dst_gap = datetime(2026, 3, 8, 2, 30, 5, 999_999, tzinfo=timezone.utc)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 1, tzinfo=timezone.utc)
    timestamp_cases = {
        in_dst_gap: "2026-03-08 02:30:05",
        before_epoch: "1969-12-31 23:59:59",
    }
    assert_maps_values(spark, utc_stamp, "timestamp", timestamp_cases)
    assert_maps_values(
        spark,
        utc_date,
        "timestamp",
        {in_dst_gap: date(2026, 3, 8), before_epoch: date(1969, 12, 31)},
    )


@pytest.mark.parametrize(
    "run_time",
    [
        datetime(2026, 3, 1, 0, 30),
        datetime(2026, 2, 28, 18, 30, tzinfo=timezone(timedelta(hours=-6))),
    ],
)
def test_load_timestamp_is_in_utc(spark, run_time):
    assert (
        spark.range(1).select(load_timestamp(run_time)).first()[0]
        == "2026-03-01 00:30:00"
    )


def test_undefined_statistics_are_null(spark):
    df = create_df(
        spark,
        "x double, y double, z double",
        [(0.1, 1.0, None), (0.1, 2.0, None), (0.1, 4.0, None)],
    )
    undefined_stats = [correlation("x", "y"), weighted_mean(col("z"), col("y"))]
    assert tuple(df.agg(*undefined_stats, correlation("y", "y")).first()) == (
        None,
        None,
        pytest.approx(1),
    )


def test_json_parsing_requires_exactly_one_complete_value(spark):
    # Synthetic inputs, most of them intentionally malformed.
    cases = {
        "{}": True,
        " null\n": True,
        "": False,
        "{} x": False,
        "{},{}": False,
        "[]]": False,
        "{'a':1}": False,
    }
    df, root = with_parsed_json(
        create_df(spark, "text string", [(text,) for text in cases]), "text"
    )
    assert dict(collect_tuples(df.select("text", root.is_present()))) == cases


def test_resolve_field_uses_first_present_alias_even_if_null(spark):
    cases = {
        '{"región": "a", "region": "b"}': "a",
        '{"region": "b", "regi\\u00f3n": null}': None,
        '{"region": {"z": 1.0, "a": [true]}}': '{"z":1.0,"a":[true]}',
        '{"Region": "c"}': "absent",
    }
    df, doc = with_parsed_json(
        create_df(spark, "text string", [(text,) for text in cases]), "text"
    )
    resolved = resolve_field(
        doc, ["región", "region"], JsonValue.any_text, default="absent"
    )
    assert dict(collect_tuples(df.select("text", resolved))) == cases


def test_json_accessors_return_null_on_type_mismatch(spark):
    texts = ["5", '"5"', "true", '"{}"', "{}", "null"]
    df, value = with_parsed_json(
        create_df(spark, "text string", [(text,) for text in texts]), "text"
    )
    assert collect_tuples(
        df.select(value.string(), value.number(), value.member_names())
    ) == [
        (None, 5.0, None),
        ("5", None, None),
        (None, None, None),
        ("{}", None, None),
        (None, None, []),
        (None, None, None),
    ]
