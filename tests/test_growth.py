"""Reference lists and numbers of any size: nothing is capped, cut or rounded twice."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.numbers import mean_rounded, money, zero_filled_grouped
from ledgerline.operators.brackets import check_brackets, overlapping_brackets, with_bracket_rate
from ledgerline.operators.lookup import with_label


def test_mean_is_rounded_once(spark):
    amounts = spark.range(20_001).select(F.when(F.col("id") == 0, 100).otherwise(0).cast("decimal(18,2)").alias("x"))
    row = amounts.agg(mean_rounded("x").alias("mean"), mean_rounded(-F.col("x")).alias("below")).first()
    assert row["mean"] == Decimal("0.00") and row["below"] == Decimal("0.00")
    some = spark.createDataFrame([(Decimal("0.01"),), (Decimal("0.00"),), (None,)], "x decimal(18,2)")
    assert some.agg(mean_rounded("x")).first()[0] == Decimal("0.01")
    assert some.agg(mean_rounded(-F.col("x"))).first()[0] == Decimal("-0.01")
    assert some.where("x is null").agg(mean_rounded("x")).first()[0] is None


def test_long_numbers_keep_their_digits(spark):
    row = spark.range(1).select(zero_filled_grouped(F.lit(123456789)), zero_filled_grouped(F.lit(4018955)), money(F.lit(1234567890), width=5)).first()
    assert tuple(row) == ("123,456,789", "04,018,955", "$1,234,567,890")


def test_long_lists_join_whole(spark):
    codes = spark.range(100_001).select(
        F.lit("unit").alias("list_name"), F.col("id").alias("code"), F.col("id").cast("string").alias("label")
    )
    rows = with_label(spark.range(99_990, 100_010).toDF("unit_code"), codes, "unit", "unit_code", "unit")
    assert rows.where("unit is not null").count() == 11
    low = (F.col("id") * 10).cast("decimal(18,2)")
    brackets = spark.range(10_001).select(
        F.col("id").alias("code"), low.alias("low_value"), (low + 9).cast("decimal(18,2)").alias("high_value"), F.col("id").alias("rate")
    )
    check_brackets(brackets)
    rated = with_bracket_rate(spark.createDataFrame([(0,), (9,), (95,), (100_005,), (100_010,), (None,)], "x long"), "x", brackets)
    assert {(r["x"], r["rate"]) for r in rated.collect()} == {(0, 0), (9, 0), (95, 9), (100_005, 10_000), (100_010, None), (None, None)}


def test_overlaps_across_digits_are_found(spark):
    rows = spark.createDataFrame([(1, 5, 200, 1), (2, 150, 300, 2), (3, 301, 302, 3)], "code long, low_value long, high_value long, rate long")
    assert [(r["code"], r["overlaps_code"]) for r in overlapping_brackets(rows).collect()] == [(2, 1)]
