import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from fxtally import schemas
from fxtally.functions.json_text import get_json_field, parse_object
from fxtally.functions.money import converted, rounded_quotient
from fxtally.functions.parsing import parse_date, parse_integer, parse_number
from fxtally.functions.periods import as_date, epoch_seconds, time_literal
from tests.support import create_df, settings

# The malformed strings in this module are synthetic test data.


def assert_parses(spark, parser, expected: dict):
    df = create_df(spark, "text string", [(text,) for text in expected])
    assert dict(df.select("text", parser(F.col("text"))).collect()) == expected


def test_parse_date_accepts_only_valid_iso_dates(spark):
    leap_day = ["2024-02-29", "  2024-02-29 ", "2024-02-29T", "2024-02-29 any\nthing"]
    invalid = [
        None,
        "",
        "2023-02-29",
        "2024-2-9",
        "2024",
        "0000-01-01",
        "2024-02-29\n",
        "\t2024-02-29",
    ]
    assert_parses(
        spark,
        parse_date,
        dict.fromkeys(leap_day, dt.date(2024, 2, 29)) | dict.fromkeys(invalid),
    )


def test_parse_number_accepts_only_plain_decimals_without_precision_loss(spark):
    valid = {
        text: Decimal(text)
        for text in ["7", " +7.50 ", "-0.000001", "999999999999.999999"]
    }
    invalid = [
        None,
        "",
        ".5",
        "5.",
        "1e3",
        "NaN",
        "1,5",
        "٣",
        "5\n",
        "0.1234567",
        "1234567890123",
    ]
    assert_parses(spark, parse_number, valid | dict.fromkeys(invalid))


def test_parse_integer_enforces_type_range(spark):
    boundary_cases = {
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        str(2**63): None,
    }
    assert_parses(
        spark,
        parse_integer,
        boundary_cases | {" +" + "0" * 30 + "7 ": 7, "7.0": None, "7\t": None},
    )
    assert_parses(
        spark,
        lambda text: parse_integer(text, schemas.INT),
        {str(2**31): None, "-1": -1},
    )


BODY_SCHEMA = schemas.build_schema(id=schemas.BIGINT, name=schemas.TEXT)


def make_json_field_parser(field_name: str):
    return lambda text: get_json_field(
        parse_object(text, BODY_SCHEMA), BODY_SCHEMA[field_name]
    )


def test_json_must_be_exactly_one_object(spark):
    valid = [
        ' {"id":1}\n',
        '{"id":1,"id":1}',
        '{"x":{"id":2},"id":1,"y":[{}]}',
        '{"\\u0069d":1}',
    ]
    trailing = [
        '{"id":1} x',
        '{"id":1}{"id":1}',
        '{"id":1}]',
        '{"id":1},{"end":true}',
        '{"id":1},{"',
    ]
    invalid = [
        None,
        "",
        "null",
        '[{"id":1}]',
        "{'id':1}",
        '{"id":1,}',
        '{"id":1,"x":NaN}',
        '{"id":01}',
    ]
    truncated = ['{"id":1,"name":"a","x":{"y":[1]}}'[:length] for length in range(33)]
    assert_parses(
        spark,
        make_json_field_parser("id"),
        dict.fromkeys(valid, 1) | dict.fromkeys(trailing + invalid + truncated),
    )


def test_json_fields_are_not_coerced(spark):
    non_integers = [
        f'{{"id":{value}}}' for value in ('"1"', "1.0", "1e0", "true", "[1]", 2**63)
    ]
    assert_parses(
        spark,
        make_json_field_parser("id"),
        dict.fromkeys([*non_integers, '{"ID":1}', '{"@id":1}']),
    )
    non_strings = [
        f'{{"name":{value}}}' for value in ("1", "true", "null", '["a"]', '{"a":"b"}')
    ]
    strings = {
        '{"name":""}': "",
        '{"id":"x","name":"@\\":\\"\\\\"}': '@":"\\',
        '{"name":"[1]"}': "[1]",
    }
    assert_parses(
        spark, make_json_field_parser("name"), dict.fromkeys(non_strings) | strings
    )


def test_parses_json_with_long_string_field(spark):
    text = '{"memo":"' + 'a\\"' * 300_000 + '","id":1}'
    assert_parses(spark, make_json_field_parser("id"), {text: 1, text[:-20]: None})


def round_half_up(value: Decimal, decimals: int = 3) -> Decimal:
    return value.quantize(Decimal(1).scaleb(-decimals), ROUND_HALF_UP)


def test_rates_and_amounts_are_exact_across_decimal_range(spark):
    rng = random.Random(1)

    def generate_decimal() -> Decimal:
        unscaled = rng.randrange(1, 10 ** rng.randint(1, 18))
        return Decimal(rng.choice([-1, 1]) * unscaled).scaleb(-6)

    largest = Decimal("999999999999.999999")
    smallest = Decimal("0.000001")
    cases = [
        (generate_decimal(), generate_decimal(), generate_decimal())
        for _ in range(3000)
    ] + [
        (largest, smallest, largest),
        (Decimal("0.0005"), Decimal(1), Decimal("0.5")),
        (Decimal("-0.0005"), Decimal(1), Decimal("0.499999")),
        (Decimal("450000000"), Decimal("900000000000.000001"), largest),
    ]
    df = create_df(
        spark, "top decimal(18,6), bottom decimal(18,6), amount decimal(18,6)", cases
    )
    rate_columns = {
        "rate": rounded_quotient("top", "bottom"),
        "fine_rate": rounded_quotient("top", "bottom", 12),
    }
    results = (
        df.withColumns(rate_columns).select("*", converted("amount", "rate")).collect()
    )
    with localcontext(prec=80):
        for numerator, denominator, amount, *actual in results:
            quotient = numerator / denominator
            assert actual == [
                round_half_up(quotient),
                round_half_up(quotient, 12),
                round_half_up(amount * round_half_up(quotient)),
            ]


@pytest.mark.parametrize(
    "argument", ["2023-02-30", "2023", "soon", 2021, None, "2023-01-01' OR 1=1"]
)
def test_as_date_rejects_invalid_arguments(argument):
    with pytest.raises(ValueError, match="not a date"):
        as_date(argument)


def test_epoch_seconds_ignores_daylight_saving(spark):
    dst_gap_time = dt.datetime(2023, 3, 26, 2, 30, 0, 500_000, dt.UTC)
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        seconds = (
            spark.range(1).select(epoch_seconds(time_literal(dst_gap_time))).first()[0]
        )
    assert seconds == dst_gap_time.timestamp()
