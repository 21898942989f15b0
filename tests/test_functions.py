"""Tests for row-level SQL expressions and their edge cases."""

import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest

from spokewatch.functions import classify, parsing
from spokewatch.functions.measures import percent, ratio
from spokewatch.functions.sql import identifier, literal
from spokewatch.functions.text import WHITE_SPACE, column_name, normalize_name, strip


def evaluate(spark, expression, values):
    """Evaluate ``expression`` on column ``v`` and map each input value to its result."""
    df = spark.createDataFrame(pa.table({"v": list(values)}))
    return dict(df.selectExpr("v", expression).collect())


def test_parses_only_supported_date_formats(spark):
    valid = {
        "2020-02-29": datetime(2020, 2, 29),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2020-01-02t03:04:05": datetime(2020, 1, 2, 3, 4, 5),
        "2020/12/31 23:59:59": datetime(2020, 12, 31, 23, 59, 59),
        "0987-06-05": datetime(987, 6, 5),
        "2/3/2020": datetime(2020, 2, 3),
        "13/02/2020": datetime(2020, 2, 13),
        "1/2/2020 12:00:01 AM": datetime(2020, 1, 2, 0, 0, 1),
        "1/2/2020 12:12:12 pm": datetime(2020, 1, 2, 12, 12, 12),
        "12/12/2020 01:12:00 Pm": datetime(2020, 12, 12, 13, 12),
        "1/2/2020 11:59:59 am": datetime(2020, 1, 2, 11, 59, 59),
    }
    invalid = [None, "", "2017", "Feb 2015", "2019-02-30", "13/13/2020"]
    invalid += ["2020-1-2", "2020/01/02"]
    invalid += ["2020-01-02 24:00:00", "2020-01-02 00:00:60", "2020-01-02T03:04:05Z"]
    invalid += [
        "13/2/2020 1:00:00 PM",
        "1/2/2020 0:00:00 AM",
        "1/2/2020 13:00:00 PM",
        "1/2/20",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, parsing.timestamp("v"), expected) == expected


def test_parse_double_accepts_only_finite_decimals(spark):
    valid = {"+300": 300.0, ".5": 0.5, "5.": 5.0, "-1.25E3": -1250.0, "0.125": 0.125}
    invalid = [None, "", *". 5d 1f nan inf 1e999 0x1A 1,200 $4 1e ٣".split()]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, parsing.parse_double("v"), expected) == expected


def test_parse_integer_rejects_fractions_and_overflow(spark):
    valid = {
        "7": 7,
        "+007": 7,
        "-7.00": -7,
        "7.": 7,
        ".7e1": 7,
        "1.25E3": 1250,
        ".0": 0,
    }
    invalid = [
        None,
        "",
        "7.5",
        "1e-30",
        "1e-999999999",
        "2147483648",
        "3e10",
        "7d",
        "--",
    ]
    valid |= {"0e100": 0, "-0.0e-99999999999": 0, "7" + "0" * 120 + "e-120": 7}
    valid |= {"0." + "0" * 199 + "5e200": 5, "-21474836.48e2": -(2**31), "100e-2": 1}
    invalid += ["7.0000000000000000001", "1e99999999999", "e5"]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, parsing.parse_integer("v", "int"), expected) == expected


def test_parse_integer_preserves_bigints_beyond_double_precision(spark):
    expected = {
        "9007199254740993": 2**53 + 1,
        "9.007199254740993e15": 2**53 + 1,
        "9007199254740993.5": None,
        "9223372036854775807.0": 2**63 - 1,
        "9223372036854775808": None,
    }
    assert evaluate(spark, parsing.parse_integer("v", "bigint"), expected) == expected


def test_parse_json_map_requires_single_well_formed_object(spark):
    mixed_json = ' {"a": 1, "b": [true], "c": null}\n'
    valid = {"{}": {}, mixed_json: {"a": "1", "b": "[true]", "c": None}}
    invalid = [
        None,
        "",
        "null",
        "[]",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
    ]
    invalid += ["{}]", "{'a': 1}", '{"a": NaN}', '{"a": 1,}', '{"a": "b"},null] junk']
    invalid += [
        '{"a": 01}',
        '{"a": 1.}',
        '{"a": -}',
        '{"a": 1 2}',
        "{1: 2}",
        '{"a": 1},{}] x',
    ]
    numeric_json = r'{"a":1.50, "b": 1e3, "c": "x\": 1.0,", "d": [-0.10], "e": 9007199254740993.0 }'
    expected_values = ["1.50", "1e3", 'x": 1.0,', "[-0.10]", "9007199254740993.0"]
    valid[numeric_json] = dict(zip("abcde", expected_values))
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, parsing.parse_json_map("v"), expected) == expected


def test_strips_only_leading_and_trailing_unicode_whitespace(spark):
    spaces = {chr(code) for code in range(0x3100) if chr(code).isspace()} - set(
        "\x1c\x1d\x1e\x1f"
    )
    assert set(WHITE_SPACE) == spaces
    expected = {None: None, "": "", WHITE_SPACE: "", "à": "à", "\x00a\x00": "\x00a\x00"}
    for space in spaces:
        expected |= {f"{space}a{space}b": f"a{space}b", f"é🚲{space}{space}": "é🚲"}
    assert evaluate(spark, strip("v"), expected) == expected


def test_column_name_normalization_matches_in_spark_and_python(spark):
    expected = {
        " _ID": "_id",
        "Occ  Date\t": "occ__date",
        "\xa0Status ": "status",
        "a\tB": "a\tb",
    }
    assert evaluate(spark, column_name("v"), expected) == expected
    assert {name: normalize_name(name) for name in expected} == expected


@pytest.mark.parametrize(
    ("rule", "labels"),
    [
        (classify.time_of_day, "NNMMAAEEENNNN"),
        (classify.time_period, "NNMMAAAEEENNN"),
        (classify.day_or_night, "EEDDDDDEEEEEE"),
    ],
)
def test_hour_bucket_boundaries(spark, rule, labels):
    hours = [-1, 5, 6, 11, 12, 16, 17, 18, 20, 21, 22, 99, None]
    assert evaluate(spark, f"left({rule('v')}, 1)", hours) == dict(zip(hours, labels))


@pytest.mark.parametrize("otherwise", ["Unknown", "Fall"])
def test_season_ignores_case_and_surrounding_spaces(spark, otherwise):
    expected = {
        "DECEMBER": "Winter",
        " may ": "Spring",
        "August": "Summer",
        "november": "Fall",
    }
    expected |= dict.fromkeys(["SEPT", "\tMAY", "", None], otherwise)
    assert evaluate(spark, classify.season("v", otherwise), expected) == expected


def test_normalizes_brand_names(spark):
    expected = {
        "gi": "GIANT",
        " Trek Bicycle ": "TREK",
        "SC": "SCHWINN",
        " Kona": "KONA",
    }
    expected |= dict.fromkeys(
        ["OT", "uk", "Other", "unknown make", "?", "", "  ", None], "UNKNOWN"
    )
    assert evaluate(spark, classify.brand("v"), expected) == expected


def test_price_bands_include_their_upper_bound(spark):
    expected = {
        250.0: "up to 250",
        250.01: "up to 500",
        2000.0: "up to 2000",
        2000.5: "over 2000",
    }
    expected |= dict.fromkeys([None, 0.0, -1.0], "unknown")
    assert evaluate(spark, classify.price_band("v"), expected) == expected


def test_ratio_and_percent_round_half_away_from_zero(spark):
    rng = random.Random(1)
    pairs = [
        (201, 20000),
        (-201, 20000),
        (1, 8),
        (-1, 8),
        (10**15 * 201 - 1, 10**15 * 200),
    ]
    pairs += [
        (rng.randint(-9999, 9999), rng.choice([8, 40, 200, 777])) for _ in range(500)
    ]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")

    def round_half_up(value):
        return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))

    result_df = df.selectExpr("*", ratio("n", "d"), percent("n", "d"))
    for n, d, quotient, pct in result_df.collect():
        assert (quotient, pct) == (
            round_half_up(Decimal(n) / d),
            round_half_up(Decimal(100 * n) / d),
        )
    assert evaluate(spark, ratio("1", "v"), [0, None]) == {0: None, None: None}


def test_escapes_sql_literals_and_identifiers(spark):
    text = "it's a `back\\slash`"
    result_df = spark.sql(f"SELECT {literal(text)} AS {identifier(text)}")
    assert result_df.first().asDict() == {text: text}
