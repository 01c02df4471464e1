import json
import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import product

from pyspark.sql.functions import explode, from_json, lit

from highseason.functions import cells, months
from highseason.settings import DEFAULTS


def apply_to_cells(spark, function, texts) -> dict:
    df = spark.range(1).select(
        explode(from_json(lit(json.dumps(texts)), "array<string>")).alias("cell")
    )
    return dict(df.select("cell", function("cell")).collect())


def generate_all_strings(tokens, max_tokens) -> list[str]:
    return [
        "".join(parts)
        for size in range(max_tokens + 1)
        for parts in product(tokens, repeat=size)
    ]


def reference_parse_number(text):
    digits = text.strip().replace(".", "")
    if not re.fullmatch(r"[+-]?[0-9]*,?[0-9]*", digits) or not re.search(
        "[0-9]", digits
    ):
        return None
    value = Decimal(digits.replace(",", ".")).quantize(
        Decimal("1e-8"), ROUND_HALF_UP, Context(prec=1000)
    )
    return value if abs(value) < 10**12 else None


def test_parse_number_handles_dot_thousands_separator_and_decimal_comma(spark):
    expected = {
        "1.234.567": 1234567,
        "1.234,56": Decimal("1234.56"),
        "-3,5": Decimal("-3.5"),
        "1.5": 15,
        "\t12\xa0": 12,
        "0,000000005": Decimal("1e-8"),
        "999.999.999.999,99999999": Decimal("999999999999.99999999"),
        "0" * 100 + "7": 7,
        "0," + "6" * 100: Decimal("0.66666667"),
    }
    invalid = [
        "..",
        ".",
        "",
        "nan",
        "1,2,3",
        "12 345",
        "1d",
        "1e3",
        "٣",
        "9" * 100,
        "999999999999,999999995",
        None,
    ]
    assert apply_to_cells(
        spark, cells.parse_number, [*expected, *invalid]
    ) == expected | dict.fromkeys(invalid)


def test_parse_number_matches_python_reference_on_short_strings(spark):
    texts = generate_all_strings(["7", "05", ".", ",", "-", "+", "\xa0", "\n", "e"], 4)
    assert apply_to_cells(spark, cells.parse_number, texts) == {
        text: reference_parse_number(text) for text in texts
    }


def test_parse_period_returns_first_month(spark):
    expected = {
        "2024M07": 202407,
        "2024T3": 202407,
        "2024": 202401,
        " 2024M12\xa0": 202412,
        "0001M02": 102,
    }
    invalid = [
        "2024M7",
        "2024m07",
        "2024Q3",
        "2024M13",
        "2024M00",
        "2024T0",
        "2024T5",
        "0000",
        "２０２４",
        "",
        None,
    ]
    assert apply_to_cells(
        spark, cells.parse_period, [*expected, *invalid]
    ) == expected | dict.fromkeys(invalid)


def test_label_cleaning_strips_whitespace_and_one_two_digit_code(spark):
    texts = generate_all_strings(
        ["5", "05", " ", "\N{IDEOGRAPHIC SPACE}", "\n", "Á", "🏝"], 4
    )
    assert apply_to_cells(spark, cells.trim, texts) == {
        text: text.strip() for text in texts
    }
    assert apply_to_cells(spark, cells.strip_code, texts) == {
        text: re.sub(r"^\d\d\s+", "", text.strip()) for text in texts
    }


def test_very_long_cells_are_not_truncated(spark):
    padded = " " * 200_000 + "1" + "." * 200_000 + "2" + " " * 200_000
    spaced = "a" + " " * 200_000 + "b"
    assert apply_to_cells(spark, cells.parse_number, [padded, spaced]) == {
        padded: 12,
        spaced: None,
    }
    assert apply_to_cells(spark, cells.strip_code, [spaced]) == {spaced: spaced}


def test_date_attributes_are_derived_from_date_key(spark):
    keys_df = spark.range(1).select(
        explode(lit([202002, 202003, 202110, 202112, 202201])).alias("date_key")
    )
    rows = keys_df.select(
        *(months.date_attribute(name, DEFAULTS) for name in months.DATE_ATTRIBUTES)
    ).collect()
    assert tuple(rows[2]) == (
        202110,
        date(2021, 10, 1),
        2021,
        10,
        4,
        "Oct",
        "Shoulder (Apr-May, Oct)",
        True,
    )
    assert [row.is_covid_period for row in rows] == [False, True, True, True, False]
