import math
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listing_lake.functions import amounts, geo, text
from listing_lake.functions.documents import line_payload, with_document
from listing_lake.operators.flags import (
    SEA_VIEW_PHRASES,
    with_curated_flags,
    with_keyword_flags,
)
from tests.support import listings, create_df


def apply(spark, column_fn, inputs):
    df = create_df(spark, "x string", [(value,) for value in inputs])
    return dict(df.select("x", column_fn("x")).collect())


def test_amount_parses_positive_integers_up_to_twelve_ascii_digits(spark):
    expected = {"70": 70, "007": 7, "9" * 12: 10**12 - 1}
    expected |= dict.fromkeys(
        [None, "", "0", "00", "9" * 13, "-1", "+1", " 1", "1\n", "1.0", "٧"]
    )
    assert apply(spark, amounts.amount, expected) == expected


def test_written_decimal_parses_brazilian_notation(spark):
    expected = {
        "72,5": Decimal("72.50"),
        "72.55 m²": Decimal("72.55"),
        "450.000": Decimal(450_000),
        " R$ 1.450.000,09 ": Decimal("1450000.09"),
        "0": Decimal(0),
        "0" * 40 + "7": Decimal(7),
        **dict.fromkeys(
            [None, "", "R$", "1,234", "1.2345", "1234.567", "-5", "1e3", str(10**12)]
        ),
    }
    assert apply(spark, amounts.written_decimal, expected) == expected


def test_text_folding_is_consistent_for_columns_and_python_strings(spark):
    expected = {
        " São  VICENTE\n": "sao vicente",
        "Boqueirão": "boqueirao",
        "İÇÁ-Ñ ø 🌊": "ica-n ø 🌊",
        "": "",
    }
    assert apply(spark, text.fold, [*expected, None]) == {**expected, None: None}
    assert {phrase: text.fold_phrase(phrase) for phrase in expected} == expected


def test_text_folding_matches_unicode_decomposition_for_every_character(spark):
    def normalize_with_icu(col_name: str):
        normalizer = F.lit("com.ibm.icu.text.Normalizer")
        decomposed = F.java_method(
            normalizer, F.lit("decompose"), F.lower(col_name), F.lit(False)
        )
        return F.regexp_replace(decomposed, r"\p{M}+", "")

    chars = [
        c for c in map(chr, range(0x30000)) if unicodedata.category(c)[0] not in "CZ"
    ]
    phrases = [
        "-".join(chars[start : start + 100]) for start in range(0, len(chars), 100)
    ]
    assert apply(spark, text.fold, phrases) == apply(spark, normalize_with_icu, phrases)


def test_words_returns_distinct_alphanumeric_tokens(spark):
    expected = {"Mar, MÁR e 2º-andar!": ["mar", "e", "2º", "andar"], "?!": [], None: []}
    assert apply(spark, text.words, expected) == expected


def test_folder_names_are_unescaped_once(spark):
    expected = {
        "A%2fB": "A/B",
        "%252F": "%2F",
        "a+b%zz%2": "a+b%zz%2",
        "S%E3o": "São",
        "07": "07",
    }
    assert apply(spark, text.unescape_folder_name, expected) == expected


def test_sea_view_flag_matches_literally_and_keyword_flags_normalize_text(spark):
    expected = {
        "De frente para o mar": (1, 1),
        "Sala de frente pro mar": (1, 1),
        "Varanda com vista pro mar.": (1, 1),
        "Com vista ao mar": (1, 1),
        "Longe do mar e do centro": (1, 0),
        "Com vista para o marco zero": (1, 0),
        "VISTA  PARA\nO MÁR": (0, 1),
        "Fica perto do mar.": (0, 0),
        "x" * 40_000 + " vista para o mar": (1, 1),
        "": (0, 0),
        None: (0, 0),
    }
    flagged = with_curated_flags(
        listings(spark, *({"description": description} for description in expected))
    )
    phrases = [phrase.title() for phrase in SEA_VIEW_PHRASES]
    flagged = with_keyword_flags(flagged, {"view": phrases}).collect()
    assert {row.description: (row.oceanView, row.view) for row in flagged} == expected


@pytest.mark.parametrize(
    ("points", "metres"),
    [
        ((0, 0, 0, 1), 111125.11),
        ((60, 0, 60, 1), 55562.03),
        ((0, 179.5, 0, -179.5), 111125.11),
        ((0, 0, 90, 0), 10001260.21),
        ((0, 0, 0, 180), 20002520.43),
        ((-23.97, -46.33, -23.97, -46.33), 0.0),
    ],
)
def test_haversine(spark, points, metres):
    distance = geo.haversine_m(*(F.lit(float(degrees)) for degrees in points))
    assert spark.range(1).select(F.round(distance, 2)).first()[0] == metres


def test_valid_and_finite_points(spark):
    lats = [90.0, 90.1, math.inf, math.nan, None]
    df = create_df(spark, "lat double, lon double", [(lat, -180.0) for lat in lats])
    actual = df.select(geo.is_valid_point(), geo.is_finite_point()).collect()
    assert actual == [(True, True), (False, True), *[(False, False)] * 3]


def test_line_payload_strips_whitespace_and_one_trailing_comma(spark):
    expected = {
        '{"é":1},': '{"é":1}',
        "{}": "{}",
        "\v {é}, \t": "{é}",
        "{},,": "{},",
        " , ": "",
    }
    assert apply(spark, line_payload, expected) == expected


def test_with_document_rejects_malformed_json_and_nulls_only_mistyped_fields(spark):
    # The malformed JSON strings are synthetic.
    expected = {
        '{"a": "x", "b": ["1"], "other": {"b": 5}}': (True, ("x", ["1"])),
        '{"a": 72, "b": [72, null]}': (True, ("72", ["72", None])),
        '{"b": "no list", "a": "kept"}': (True, ("kept", None)),
        '{"a": "first", "b": 5, "a": "last"}': (True, ("last", None)),
        "{}": (True, (None, None)),
        **dict.fromkeys(["null", "7", '"a"', '[{"a": "x"}]'], (True, None)),
        **dict.fromkeys(
            [
                None,
                "",
                '{"a": "x"',
                "{}<html>",
                "{},{}",
                "{}]}",
                "{'a': 'x'}",
                '{"c": NaN}',
            ],
            (False, None),
        ),
        **dict.fromkeys(
            ['{"c": tru, "a": "x"}', '{"a": "x",}', '{"c": 01}'], (False, None)
        ),
    }
    df = create_df(spark, "x string", [(raw_json,) for raw_json in expected])
    parsed_df = with_document(
        df, F.col("x"), StructType.fromDDL("a string, b array<string>")
    )
    assert {
        x: (is_json, document) for x, is_json, document in parsed_df.collect()
    } == expected
