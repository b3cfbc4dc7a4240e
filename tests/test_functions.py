import csv
import json
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col

from riskloom import schemas
from riskloom.config import Costs
from riskloom.functions import decisions, labels, money, parsing
from tests.made_up import INF


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, schema, rows):
        df = spark.createDataFrame(
            [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_cost_rounds_half_away_from_zero_and_does_not_overflow(evaluate):
    amounts = map(Decimal, ["0.000150", "-0.000150", "999999999999.999999"])
    costs = evaluate(money.cost_if_fraud(), "amount decimal(18,6)", amounts)
    assert costs == list(
        map(Decimal, ["0.000629", "-0.000629", "4189999999999.999996"])
    )


def test_high_value_threshold_is_inclusive_and_configurable(evaluate):
    amounts = [Decimal("49999.999999"), Decimal(50_000)]
    assert evaluate(money.is_high_value(), "amount decimal(18,6)", amounts) == [
        False,
        True,
    ]
    assert evaluate(
        money.is_high_value(Costs(high_value_amount=100)),
        "amount decimal(18,6)",
        amounts,
    ) == [True, True]


def test_ratio_is_rounded_only_once(evaluate):
    rows = [
        (Decimal("49999999999.999999"), 10**13),
        (Decimal("0.01"), 2),
        (Decimal(1), 0),
    ]
    ratios = evaluate(
        money.rounded_ratio(col("total"), col("n"), 2),
        "total decimal(38,6), n bigint",
        rows,
    )
    assert ratios == [Decimal("0.00"), Decimal("0.01"), None]


def test_parse_csv_line_matches_stdlib(evaluate):
    rng = random.Random(1)
    fields = [
        "",
        "a",
        " b ",
        "\\",
        '""',
        '"x,y"',
        '""""',
        '"a""b"',
        'c"d',
        '"' + 'z""' * 20_000 + '"',
    ]
    lines = [",".join(rng.choices(fields, k=rng.randint(2, 5))) for _ in range(200)]
    assert evaluate(parsing.parse_csv_line(col("line")), "line string", lines) == list(
        csv.reader(lines)
    )


def test_unclosed_quote_parses_rest_of_line_as_one_field(evaluate):
    assert evaluate(parsing.parse_csv_line(col("line")), "line string", ['1,"a,2']) == [
        ["1", '"a,2']
    ]


@pytest.mark.parametrize(
    ("kind", "parsed"),
    [
        (
            schemas.SMALLINT,
            {
                " +01 ": 1,
                "-32768": -32768,
                "32768": None,
                "1.0": None,
                "1e0": None,
                "١": None,
            },
        ),
        (
            schemas.DOUBLE,
            {
                "1.": 1.0,
                " -.5E1": -5.0,
                "-Infinity": -INF,
                "1e999": None,
                "1f": None,
                "\t1": None,
            },
        ),
        (
            schemas.AMOUNT,
            {
                "-0.0000005": Decimal("-0.000001"),
                "0." + "3" * 60: Decimal("0.333333"),
                "1e-999999999": 0,
                "0e999": 0,
                "999999999999.999999": Decimal("999999999999.999999"),
                "1e12": None,
                "NaN": None,
            },
        ),
        (schemas.STRING, {"": None, " ": " ", "NA": "NA"}),
    ],
)
def test_parsing_is_strict(evaluate, kind, parsed):
    assert evaluate(parsing.parse_as(col("text"), kind), "text string", parsed) == list(
        parsed.values()
    )


def test_is_json_matches_stdlib(evaluate):
    def is_strict_json(text: str) -> bool:
        try:
            json.loads(text, parse_constant=int)
        except ValueError:
            return False
        return True

    rng = random.Random(2)
    tokens = [
        *"{}[],: \n\t\f",
        '"a"',
        '"a":',
        "1",
        "-",
        ".5",
        "e3",
        "0",
        "null",
        "true",
        "NaN",
        "'a'",
        '"\\q"',
        '"\t"',
    ]
    tokens += ["[]", "{}", '{"a":1,"a":2}', "//", "\ufeff", "\0"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(20_000)]
    actual = evaluate(parsing.is_json(col("text")), "text string", texts)
    assert [
        text
        for text, is_valid in zip(texts, actual)
        if is_valid != is_strict_json(text)
    ] == []


def test_is_json_has_no_depth_or_length_limit(evaluate):
    valid = [
        "[" * 20_000 + '{"a": [1, {}], "b": null}' + "]" * 20_000,
        "1" * 1_001,
        f'{{"{"k" * 60_000}": 1}} ',
    ]
    texts = valid + [text + "," for text in valid] + [valid[0][:-1], None]
    assert evaluate(parsing.is_json(col("text")), "text string", texts) == [
        True
    ] * 3 + [False] * 4 + [None]


def test_flag_label_normalises_boolean_strings(evaluate):
    expected = {
        " TRUE\t": "T",
        "f": "F",
        "1": "T",
        "1.0": "1.0",
        " Yes": " Yes",
        None: "nan",
    }
    assert evaluate(labels.flag_label(col("flag")), "flag string", expected) == list(
        expected.values()
    )


def test_labels_format_nulls_and_unit_suffixes(evaluate):
    schema = "geo_area_name string, transaction_type string, is_3ds boolean, is_tokenized boolean"
    assert evaluate(labels.segment_label(), schema, [(None, "B2B", True, None)]) == [
        "nan | B2B | 3DS=T | TOK=nan"
    ]
    formatted = array(
        labels.format_millions(col("x")), labels.format_thousands(col("x"))
    )
    assert evaluate(formatted, "x double", [12.26]) == [["12.3M", "12k"]]


def test_anomaly_flags_apply_only_to_non_null_amounts_below_high_value_threshold(
    evaluate,
):
    rows = [
        (0.01, 49_999, True, None),
        (0.01, 50_000, True, True),
        (0.01, None, True, True),
        (0.2, None, None, None),
    ]
    schema = "risk_score double, amount int, iforest_flag boolean, lof_flag boolean"
    assert evaluate(decisions.ensemble_flag(), schema, rows) == [
        True,
        False,
        False,
        True,
    ]


def test_routes_by_risk_score_and_amount(evaluate):
    rows = [(None, 50_000), (None, 1), (0.1621, None), (0.162, 1)]
    routes = evaluate(decisions.route(), "risk_score double, amount int", rows)
    assert routes == ["manual_review", "unscored", "flagged", "predicted_legit"]
