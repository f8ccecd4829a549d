from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from tablecraft.functions import columns, dates, lists, network, numbers, text
from tablecraft.functions.json_fields import (
    DUPLICATE_KEYS_SETTING,
    JsonField,
    JsonSchema,
    extract_json_path,
    with_parsed_json,
)
from tablecraft.session import settings
from tests.support import NAN, make_df

NBSP = "\N{NO-BREAK SPACE}"


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression over column ``x`` maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases, data_type="string"):
        rows = (
            make_df(spark, [(value,) for value in cases], f"x {data_type}")
            .select(expression)
            .collect()
        )
        assert [row[0] for row in rows] == list(cases.values())

    return assert_cases


def test_ipv4_to_number(check):
    valid = {
        "1.2.3.4": 16909060,
        "0.0.0.0": 0,
        "255.255.255.255": 2**32 - 1,
        "001.02.3.4": 16909060,
    }
    invalid = [
        "1.2.3",
        "1.2.3.4.5",
        "1.2.3.256",
        "1.2.3.0004",
        "1.2.3.4\n",
        "1.2.3.٤",
        "-1.2.3.4",
        "",
        None,
    ]
    check(network.ipv4_to_number("x"), valid | dict.fromkeys(invalid))


def test_dialling_prefix_requires_full_match_and_accepts_numeric_columns(check):
    is_domestic = network.has_dialling_prefix("x", ["73", "79"])
    check(
        is_domestic,
        {
            "791": True,
            "79": False,
            "+791": False,
            "791\n": False,
            "79 1": False,
            None: False,
        },
    )
    check(is_domestic, {7312: True, 4412: False}, "bigint")


def test_parses_month_first_dates(check):
    valid = {"6/9/2015": date(2015, 6, 9), "02/29/2012": date(2012, 2, 29)}
    invalid = [
        "2/29/2013",
        "13/1/2015",
        "0/1/2015",
        "6/9/15",
        "2015-06-09",
        "6/9/2015 ",
        "1/1/0000",
        "TBA",
        None,
    ]
    check(dates.month_first_date("x"), valid | dict.fromkeys(invalid))


def test_seasons_and_month_names(check):
    check(
        dates.season("x"),
        {12: "winter", 2: "winter", 3: "spring", 8: "summer", 11: "autumn", None: None},
        "int",
    )
    check(dates.month_name("x"), {6: "June", 13: None}, "int")


def test_month_truncation_ignores_session_time_zone(spark, check):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        cases = {
            datetime(2018, 3, 31, 23, 59, 59): "2018-03",
            datetime(2018, 4, 1): "2018-04",
        }
        check(dates.month_label(dates.month_start("x")), cases, "timestamp_ntz")


def test_months_since_purchase(check):
    months_owned = dates.months_since(col("x.year"), col("x.month"), date(2021, 1, 1))
    check(
        months_owned,
        {(2018, 7): 30, (2020, None): 13, (0, 3): 0, (None, 3): 0},
        "struct<year int, month int>",
    )


def test_parse_duration_distinguishes_year_and_month_units(check):
    cases = {
        "3 года и 2 месяца": 38,
        f"8{NBSP}месяцев": 8,
        "11 лет": 132,
        "3года": 0,
        None: 0,
    }
    check(dates.parse_duration_months("x", "год|лет", "месяц"), cases)


def test_splits_delimited_names(check):
    check(
        lists.split_names("x"),
        {"b|a|b|": ["b", "a"], " a|A": [" a", "A"], "": [], None: []},
    )
    check(lists.split_names("x", ".", distinct=False), {"b.a.b": ["b", "a", "b"]})


def test_parses_list_strings(check):
    valid = {
        "['A', 'B b', 'A']": ["A", "B b", "A"],
        "['', 'A']": ["A"],
        "['A', 'B": ["A"],
        "it's": ["it's"],
    }
    check(
        lists.parse_list_string("x"),
        valid
        | dict.fromkeys(["[]", "['']", "['', '']", "['A", "nan", "empty", "", None]),
    )


def test_word_count_and_tokenization(check):
    check(
        text.word_count("x"),
        {"well-known it's a_1": 5, "Привет, café": 2, "": 0, None: None},
    )
    check(text.first_word("x"), {f" 2.0{NBSP}AT": "2.0", " ": None})
    check(text.last_word("x"), {f"a b{NBSP}c\n": "c", "": None})
    check(text.space_tokens("x"), {"É  b": ["é", "", "b"]})
    check(
        text.word_tokens("x", "[a-z]{3,}", ["the"]),
        {"The there, ok there": ["there", "there"], None: []},
    )


def test_text_extraction_matching_and_formatting(check):
    check(text.part_at("x", ", ", -2), {"a, b,c, d": "b,c", "a": None})
    check(
        text.contains_any("x", ["a.c", "(z"]),
        {"xa.cx": True, "abc": False, "(z)": True},
    )
    check(
        text.extract_number("x", "([0-9]+)"),
        {"150 N12": 150, "9" * 30: None, "none": None},
    )
    check(
        text.append_parenthetical("x", lit("m1")), {"Title": "Title (m1)", None: None}
    )


def test_recodes_values_and_replaces_aliases_and_nan(check):
    check(
        columns.recode("x", {True: "yes"}),
        {True: "yes", False: None, None: None},
        "boolean",
    )
    check(
        columns.replace_aliases("x", {"Oporto": "Porto"}),
        {"Oporto": "Porto", "oporto": "oporto", None: None},
    )
    check(columns.nan_to_null("x"), {NAN: None, 1.5: 1.5}, "double")


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash\\", "${env:HOME}", "\\u0041 \\% \n", "😀"]
)
def test_string_literal_round_trips_through_sql(spark, value):
    assert spark.range(1).selectExpr(columns.string_literal(value)).first()[0] == value


def test_rounds_half_to_even(check):
    check(
        numbers.round_half_even("x", -3),
        {2500.0: 2000, 3500.0: 4000, 2500.1: 3000},
        "double",
    )
    check(numbers.percent("x", lit(2000)), {1: 0.0, 3: 0.2, 5: 0.2}, "int")


def test_binning_and_scaling(check):
    check(
        numbers.bin_number("x", lit(0), lit(8), 4),
        {0.0: 1, 1.99: 1, 2.0: 2, 8.0: 4},
        "double",
    )
    check(numbers.bin_number("x", "x", "x", 4), {3.0: 1}, "double")
    check(numbers.rescale("x", lit(1), lit(0)), {1.0: 0.0, None: None}, "double")
    check(numbers.shifted_log("x", lit(-2.5)), {-3.0: 0.0}, "double")
    check(numbers.shifted_log("x", lit(7.0)), {0.0: 0.0}, "double")


def test_json_type_mismatch_nulls_only_the_affected_field(spark):
    schema = JsonSchema(
        {
            "name": JsonField("name"),
            "size": JsonField("box.size", "int"),
            "box": JsonField("box", "object"),
            "cost": JsonField("price.net", "double"),
        }
    )
    cases = {
        '{"r": {"name": "a", "box": {"z": 1, "size": 2}, "price": {"net": 1e2}}}': (
            "a",
            2,
            '{"size":2,"z":1}',
            100.0,
        ),
        '{"r": {"name": 5, "box": {"size": "2"}, "price": {"net": 3}}}': (
            None,
            None,
            '{"size":"2"}',
            3.0,
        ),
        '{"r": {"name": "", "box": [], "price": "3"}}': ("", None, None, None),
        '{"r": {"name": "a"}} and more': (None, None, None, None),
    }
    parsed_df = with_parsed_json(
        make_df(spark, [(case,) for case in cases], "x string"), "x", "document"
    )
    records_df = parsed_df.select(
        extract_json_path("document", "r", schema.data_type()).alias("record")
    )
    assert records_df.select(*schema.columns("record")).collect() == list(
        cases.values()
    )


@pytest.mark.parametrize("session_allows", ["false", "true"])
def test_parses_duplicate_json_keys_under_either_setting_and_preserves_session_conf(
    spark, session_allows
):
    # The malformed JSON values are synthetic test data.
    malformed_values = [
        "'x'",
        "NaN",
        "-Infinity",
        "01",
        "+1",
        ".5",
        '"\t"',
        r'"\q"',
        r'"\u12"',
        "[1,]",
        "/* x */ 1",
        "tru",
    ]
    cases = {
        '{"a": 1}': 1,
        '{"a": 1, "a": 2}': 2,
        '{"a": 3, "b": [{"c": 1, "c": 1e400}]}': 3,
        '{"a": 1, "a": 2} and more': None,
        '{"a": 1, "a": 2}, "x"]': None,
        '{"a": 1, "a": 2': None,
        "": None,
        None: None,
        **{
            f'{{"a": 1, "a": 2, "b": {value}}}': None
            for value in [*malformed_values, "[" * 1100 + "]" * 1100, "1" * 1100]
        },
    }
    with settings(spark, {DUPLICATE_KEYS_SETTING: session_allows}):
        parsed_df = with_parsed_json(
            make_df(spark, [(case,) for case in cases], "x string").repartition(2),
            "x",
            "document",
        )
        assert spark.conf.get(DUPLICATE_KEYS_SETTING) == session_allows
        assert (
            dict(
                parsed_df.select(
                    "x", extract_json_path("document", "a", "int")
                ).collect()
            )
            == cases
        )
