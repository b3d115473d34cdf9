import math
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, DoubleType, IntegerType

from tests.helpers import make_column_df, table, values
from threshery.functions.columns import column, case_when, level_ordinal
from threshery.functions.numeric import Measure, ratio, round_half_even
from threshery.functions.parsing import parse_as
from threshery.functions.student_t import t_critical
from threshery.functions.text import fold_spelling, normalise_column_names


def evaluate(spark, inputs, data_type, expression):
    result = make_column_df(spark, inputs, data_type).select(
        expression(F.col("x")).alias("y")
    )
    return values(result, "y")


def test_column_escapes_dots_and_backticks(spark):
    df = spark.range(1).toDF("Fat (g.) `raw`")
    assert df.select(column("Fat (g.) `raw`")).first()[0] == 0


def test_case_when_returns_first_match(spark):
    def size_label(x):
        return case_when([(x > 10, "large"), (x > 1, "medium")], "small")

    sizes = evaluate(spark, [20, 5, 0, None], "double", size_label)
    assert sizes == ["large", "medium", "small", "small"]


def test_level_ordinal_follows_declared_order(spark):
    ordinal = partial(level_ordinal, levels=["z", "a"])
    assert evaluate(spark, ["z", "a", "A", None], "string", ordinal) == [
        1,
        2,
        None,
        None,
    ]


def test_division_by_zero_returns_signed_infinity_or_null(spark):
    pairs = [
        (1.0, 4.0),
        (3.0, 0.0),
        (-3.0, 0.0),
        (3.0, -0.0),
        (0.0, 0.0),
        (math.nan, 1.0),
    ]
    df = table(spark, pairs, "a double, b double")
    result = df.select(
        ratio(df.a, df.b).alias("signed"), ratio(df.a, df.b, "null").alias("nulled")
    )
    assert values(result, "signed") == [0.25, math.inf, -math.inf, math.inf, None, None]
    assert values(result, "nulled") == [0.25, None, None, None, None, None]


def test_round_half_even_tolerates_floating_point_error(spark):
    inputs = [0.125, 0.135, 2.675, 1.005, -0.125, 0.1 + 0.025 + 2e-17, 0.12501]
    rounded = evaluate(spark, inputs, "double", lambda x: round_half_even(x, 2))
    assert rounded == [0.12, 0.14, 2.68, 1.0, -0.12, 0.12, 0.13]


def test_measure_ignores_non_finite_values(spark):
    df = make_column_df(spark, [1, 3, None, math.nan, math.inf, -math.inf])
    x = Measure.of(df, "x")
    assert df.agg(x.count(), x.mean(), x.max(), x.population_sd()).first() == (
        2,
        2.0,
        3.0,
        1.0,
    )


def test_integer_sum_does_not_overflow_64_bits(spark):
    df = make_column_df(spark, [2**63 - 1] * 3, "bigint")
    assert df.agg(Measure.of(df, "x").total()).first()[0] == 3 * (2**63 - 1)


def test_constant_column_has_zero_stddev_across_partitions(spark):
    df = make_column_df(spark, [0.1] * 50).repartition(7)
    assert df.agg(Measure.of(df, "x").sample_sd()).first()[0] == 0


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            IntegerType(),
            {" 12 ": 12, "+3": 3, "1.0": None, "2147483648": None, "\t4": None},
        ),
        (
            DoubleType(),
            {".5": 0.5, "1e2": 100, "1d": None, "NaN": None, "1e999": None, "": None},
        ),
        (BooleanType(), {"TRUE": True, "false": False, "yes": None, "1": None}),
        (
            DecimalType(4, 2),
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "99.995": None,
                "1,0": None,
            },
        ),
    ],
    ids=str,
)
def test_parse_as_is_strict(spark, data_type, expected):
    parsed = evaluate(spark, expected, "string", lambda x: parse_as(x, data_type))
    assert parsed == list(expected.values())


def test_normalise_column_names_preserves_repeated_underscores():
    headers = ["Total Fat", "Iron (% DV)", "Caffeine (mg/cup)"]
    assert normalise_column_names(headers) == [
        "total_fat",
        "iron__dv",
        "caffeine_mgcup",
    ]


def test_normalise_column_names_rejects_collisions():
    with pytest.raises(ValueError, match="same column name"):
        normalise_column_names(["Fat", "(fat)"])


def test_fold_spelling_normalises_case_and_whitespace_but_keeps_accents(spark):
    spellings = ["\tLate\N{NO-BREAK SPACE} WET ", "PÉA", None]
    assert evaluate(spark, spellings, "string", fold_spelling) == [
        "late wet",
        "péa",
        None,
    ]


@pytest.mark.parametrize(
    ("level", "degrees", "tabulated"),
    [
        (0.95, 1, 12.706204736),
        (0.95, 2, 4.302652730),
        (0.95, 5, 2.570581836),
        (0.99, 10, 3.169272673),
        (0.95, 120, 1.979930405),
        (0.95, 1000, 1.962339081),
        (0.95, 10_000, 1.960201240),
        (0.95, 10**12, 1.959963985),
    ],
)
def test_t_critical_matches_published_tables(level, degrees, tabulated):
    assert t_critical(level, degrees) == pytest.approx(tabulated, abs=1e-8)
