"""Edge-case tests for the column expressions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from tillhouse.functions import money, sql_text, text, times
from tillhouse.operators.frames import create_literal_df


def evaluate(spark, schema: str, rows, column) -> list:
    df = create_literal_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return df.select(column).toArrow().column(0).to_pylist()


def assert_maps(spark, schema: str, column, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, schema, cases, column))) == cases


def test_title_case(spark):
    cases = {
        " jean-luc O'BRIEN ": "Jean-Luc O'brien",
        "two  spaces": "Two  Spaces",
        "\ttab\nline\t": "\tTab\nLine\t",
        "no\xa0break 3rd": "No\xa0break 3rd",
        "ÉCOLE élan ЖУК": "École Élan Жук",
        "😀a b": "😀a B",
        "--": "--",
        "   ": "",
        None: None,
    }
    assert_maps(spark, "s string", text.title_case("s"), cases)


def test_title_case_splits_words_only_on_delimiters_and_whitespace(spark):
    delimiters = sql_text.WORD_DELIMITERS + " \t\n\v\f\r"
    non_letters = [chr(code) for code in range(1, 128) if not chr(code).isalpha()]
    cases = {
        f"A{char}B": f"A{char}{'B' if char in delimiters else 'b'}"
        for char in non_letters
    }
    assert_maps(spark, "s string", text.title_case("s"), cases)


def test_gender_name(spark):
    cases = {
        "f": "Female",
        " M ": "Male",
        "female": "N/A",
        "\tF": "N/A",
        "": "N/A",
        None: "N/A",
    }
    assert_maps(spark, "s string", text.gender_name("s"), cases)


def test_full_name(spark):
    cases = {
        ("Ann", "B", "Lee"): "Ann B Lee",
        ("Ann", None, "Lee"): "Ann Lee",
        ("Ann", "", "Lee"): "Ann  Lee",
        (None, "B", "Lee"): None,
        ("Ann", "B", None): None,
    }
    assert_maps(
        spark,
        "first_name string, middle_initial string, last_name string",
        text.full_name(),
        cases,
    )


@pytest.mark.parametrize("value", ["it's", "back\\slash", "${spark.master}", '"', ""])
def test_string_literal_round_trips(spark, value):
    assert spark.sql(f"SELECT {sql_text.string_literal(value)}").first()[0] == value


def test_null_if_future_nulls_only_timestamps_after_reference_time(spark):
    now = datetime(2026, 6, 4)
    cases = {now: now, now.replace(microsecond=1): None, None: None}
    assert_maps(
        spark, "t timestamp_ntz", F.expr(sql_text.null_if_future("t", now)), cases
    )


def test_null_if_future_defaults_to_current_time(spark):
    cases = {datetime(2020, 1, 1): datetime(2020, 1, 1), datetime(2999, 1, 1): None}
    assert_maps(spark, "t timestamp_ntz", F.expr(sql_text.null_if_future("t")), cases)


def test_time_text_truncates_to_milliseconds_and_ignores_time_zone(spark):
    cases = {
        datetime(2023, 10, 1, 0, 30): "2023-10-01 00:30:00.000",
        datetime(2024, 2, 29, 23, 59, 59, 999999): "2024-02-29 23:59:59.999",
        datetime(2024, 1, 1, 0, 0, 0, 500000): "2024-01-01 00:00:00.500",
        datetime(2024, 1, 1, 0, 0, 0, 9): "2024-01-01 00:00:00.000",
        datetime(1200, 1, 1): "1200-01-01 00:00:00.000",
        None: None,
    }
    assert_maps(spark, "t timestamp_ntz", times.time_text("t"), cases)


def test_month_starts_at_midnight_even_in_dst_gap(spark):
    month_start = times.month_of("t").cast("timestamp_ntz")
    assert evaluate(
        spark, "t timestamp_ntz", [datetime(2023, 10, 20)], month_start
    ) == [datetime(2023, 10, 1)]
    assert evaluate(spark, "x int", [0], times.timestamp_lit(date(2023, 10, 1))) == [
        datetime(2023, 10, 1)
    ]


def test_completed_years_increments_on_anniversary(spark):
    now = datetime(2026, 6, 4)
    cases = {
        datetime(1996, 6, 4, 23): 30,
        datetime(1996, 6, 5): 29,
        now: 0,
        datetime(2026, 6, 5): None,
    }
    assert_maps(spark, "t timestamp_ntz", times.completed_years("t", now), cases)


def test_net_revenue_is_exact_and_propagates_nulls(spark):
    cases = {
        (Decimal("0.0001"), 3, Decimal("0.3333")): Decimal("0.00020001"),
        (Decimal("99999999999999.9999"), 1000, Decimal("-0.0001")): Decimal(
            "100009999999999999.89999"
        ),
        (Decimal("2.5"), 2, None): None,
        (None, 2, Decimal(0)): None,
    }
    assert_maps(
        spark,
        "price decimal(18,4), quantity int, discount decimal(5,4)",
        money.net_revenue(),
        cases,
    )


def test_amounts_keep_eight_decimal_places_or_raise_on_overflow(spark):
    schema = "a decimal(38,8), n bigint"
    rows = [(Decimal("123456789012.00000001"), 3)]
    assert evaluate(spark, schema, rows, money.subtract_amounts("a", "n")) == [
        Decimal("123456789009.00000001")
    ]
    multiply_cases = {
        rows[0]: Decimal("370370367036.00000003"),
        (Decimal(f"-{10**25}.99999999"), 3): Decimal(f"-{3 * 10**25 + 2}.99999997"),
        (Decimal("-0.00000001"), 10**18 + 1): Decimal(f"-{10**10}.00000001"),
    }
    assert_maps(spark, schema, money.multiply_amount("a", "n"), multiply_cases)
    with pytest.raises(ArithmeticException):
        evaluate(
            spark, schema, [(Decimal(10**25), 10**6)], money.multiply_amount("a", "n")
        )


def test_safe_divide(spark):
    assert_maps(
        spark,
        "a int, b int",
        money.safe_divide("a", "b"),
        {(1, 4): 0.25, (1, 0): None, (1, None): None},
    )
