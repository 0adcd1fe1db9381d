"""Payroll of contracted professionals: the load, its formatted statement,
a preview and a fixed-width export for printing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import DEFAULT_AS_OF
from ledgerline.functions.numbers import money, round_whole, shortest_decimal
from ledgerline.functions.schema import conform
from ledgerline.functions.text import join_text, rut_text
from ledgerline.operators.lookup import with_label
from ledgerline.sources.parts import read_parts, write_parts
from ledgerline.sources.store import job_store, lasting_folder
from ledgerline.sources.tables import Tables

# Fee percent applied to the whole salary: (salary up to, percent); above the
# last bound the top percent applies.
FEE_STEPS = ((1_000_000, 5), (2_000_000, 7), (3_000_000, 10), (5_000_000, 12))
FEE_TOP = 15
# Travel bonus by contract type label; other contracts get none.
TRAVEL_BONUS = {"Tiempo completo": 150_000, "Part time": 120_000, "Plazo fijo": 60_000, "Honorarios": 50_000}

PAYROLL_COLUMNS = (
    "staff_id bigint, rut_text string, full_name string, profession string, base_salary decimal(12,2), "
    "health_insurer string, commission_pct decimal(5,2), commission bigint, fee_pct bigint, fee bigint, "
    "travel_bonus bigint, total_pay bigint, generated_on date"
)
STATEMENT_COLUMNS = (
    "staff_id bigint, rut_text string, full_name string, profession string, salary_text string, "
    "commission_pct_text string, total_text string"
)


def fee_pct(salary: Column) -> Column:
    rule = None
    for bound, pct in FEE_STEPS:
        rule = F.when(salary <= bound, pct) if rule is None else rule.when(salary <= bound, pct)
    return rule.otherwise(FEE_TOP)


def travel_bonus(contract: Column) -> Column:
    rule = F.lit(0)
    for label, amount in TRAVEL_BONUS.items():
        rule = F.when(contract == label, amount).otherwise(rule)
    return rule


def payroll_load(staff: DataFrame, ref: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One payroll row per contracted professional. Commission and fee are
    shown rounded, but the total rounds once over the unrounded parts."""
    rows = with_label(staff, ref, "contract_type", "contract_type_code", "contract", how="inner")
    rows = with_label(rows, ref, "profession", "profession_code", "profession")
    rows = with_label(rows, ref, "health", "health_code", "health_insurer")
    salary = F.col("base_salary")
    commission = F.coalesce(salary * F.col("commission_pct") / 100, F.lit(0))
    pct = fee_pct(salary)
    fee = salary * pct / 100
    bonus = travel_bonus(F.col("contract"))
    out = rows.select(
        "staff_id",
        rut_text().alias("rut_text"),
        join_text(F.col("first_name"), " ", F.col("surname")).alias("full_name"),
        "profession",
        "base_salary",
        "health_insurer",
        "commission_pct",
        round_whole(commission).alias("commission"),
        pct.alias("fee_pct"),
        round_whole(fee).alias("fee"),
        bonus.alias("travel_bonus"),
        round_whole(salary + commission + fee + bonus).alias("total_pay"),
        F.lit(as_of).alias("generated_on"),
    )
    return conform(out, PAYROLL_COLUMNS)


PAYROLL_LOAD_SQL = """
SELECT s.staff_id, coalesce(CAST(s.run AS VARCHAR), '') || '-' || coalesce(s.dv, '') AS rut_text,
       coalesce(s.first_name, '') || ' ' || coalesce(s.surname, '') AS full_name,
       p.label AS profession, s.base_salary, h.label AS health_insurer, s.commission_pct,
       CAST(round(coalesce(s.base_salary * s.commission_pct / 100, 0), 0) AS BIGINT) AS commission,
       f.pct AS fee_pct,
       CAST(round(s.base_salary * f.pct / 100, 0) AS BIGINT) AS fee,
       b.bonus AS travel_bonus,
       CAST(round(s.base_salary + coalesce(s.base_salary * s.commission_pct / 100, 0) + s.base_salary * f.pct / 100 + b.bonus, 0) AS BIGINT) AS total_pay,
       DATE '2026-07-01' AS generated_on
FROM staff s
JOIN (SELECT DISTINCT code, label FROM ref_codes WHERE list_name = 'contract_type') c ON c.code = s.contract_type_code
LEFT JOIN (SELECT DISTINCT code, label FROM ref_codes WHERE list_name = 'profession') p ON p.code = s.profession_code
LEFT JOIN (SELECT DISTINCT code, label FROM ref_codes WHERE list_name = 'health') h ON h.code = s.health_code
CROSS JOIN LATERAL (SELECT CASE WHEN s.base_salary <= 1000000 THEN 5 WHEN s.base_salary <= 2000000 THEN 7
                                WHEN s.base_salary <= 3000000 THEN 10 WHEN s.base_salary <= 5000000 THEN 12
                                ELSE 15 END AS pct) f
CROSS JOIN LATERAL (SELECT CASE c.label WHEN 'Tiempo completo' THEN 150000 WHEN 'Part time' THEN 120000
                                WHEN 'Plazo fijo' THEN 60000 WHEN 'Honorarios' THEN 50000 ELSE 0 END AS bonus) b
"""


def statement_order(df: DataFrame) -> DataFrame:
    return df.orderBy(
        F.col("profession").asc_nulls_last(),
        F.col("base_salary").desc(),
        F.col("commission_pct").desc_nulls_first(),
        F.col("staff_id").asc(),
    )


def payroll_statement_rows(payroll: DataFrame) -> DataFrame:
    """The statement with its sort keys, in statement order."""
    rows = payroll.select(
        "staff_id",
        "rut_text",
        "full_name",
        "profession",
        "base_salary",
        "commission_pct",
        money("base_salary").alias("salary_text"),
        F.concat(shortest_decimal("commission_pct"), F.lit("%")).alias("commission_pct_text"),
        money("total_pay").alias("total_text"),
    )
    return statement_order(rows)


def payroll_statement(payroll: DataFrame) -> DataFrame:
    return conform(payroll_statement_rows(payroll), STATEMENT_COLUMNS)


PAYROLL_STATEMENT_SQL = f"""
SELECT staff_id, rut_text, full_name, profession,
       '$' || format('{{:,}}', CAST(round(base_salary, 0) AS BIGINT)) AS salary_text,
       CASE WHEN commission_pct IS NULL THEN NULL
            ELSE regexp_replace(regexp_replace(regexp_replace(CAST(commission_pct AS VARCHAR), '0+$', ''), '\\.$', ''), '^(-?)0\\.', '\\1.') || '%' END
         AS commission_pct_text,
       '$' || format('{{:,}}', total_pay) AS total_text
FROM ({PAYROLL_LOAD_SQL}) t
"""


def payroll_preview(payroll: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` statement rows in statement order (a top-n report)."""
    return conform(payroll_statement_rows(payroll).limit(n), STATEMENT_COLUMNS)


# Column widths of the printed payroll line.
LINE_WIDTHS = (("rut_text", 12, "left"), ("full_name", 30, "left"), ("profession", 20, "left"), ("total_text", 14, "right"))


def fixed_width_line(widths=LINE_WIDTHS) -> Column:
    """Fields padded with spaces and cut to their widths; a null field is blank."""
    parts = []
    for name, width, align in widths:
        value = F.coalesce(F.col(name), F.lit(""))
        parts.append(F.rpad(value, width, " ") if align == "left" else F.lpad(value, width, " "))
    return F.concat(*parts)


def payroll_fixed_width_lines(payroll: DataFrame) -> DataFrame:
    rows = payroll_statement_rows(payroll).withColumn("line", fixed_width_line())
    return conform(rows, "staff_id bigint, line string")


def export_fixed_width(lines: DataFrame, path: str) -> None:
    """Writes one text line per row. The rows are range-sorted, so the part
    files, read in name order, hold the lines in statement order."""
    lines.select("line").write.mode("errorifexists").text(path)


def store_payroll(payroll: DataFrame, path: str) -> None:
    """Inserts the statement into the payroll table in ``path``, which has a part for
    each day: a rerun replaces its own day and no run reads another day."""
    write_parts(payroll, path, "generated_on")


def stored_payroll(spark: SparkSession, path: str) -> DataFrame:
    """The payroll table: all statements stored so far."""
    return conform(read_parts(spark, path, PAYROLL_COLUMNS, "generated_on"), PAYROLL_COLUMNS)


def run_payroll_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores the statement in the lasting payroll table; returns the day's rows."""
    t = Tables(spark, base_dir)
    path = lasting_folder(spark, "payroll_load", base_dir)
    store_payroll(payroll_load(t.staff, t.ref_codes), path)
    return stored_payroll(spark, path).where(F.col("generated_on") == F.lit(DEFAULT_AS_OF))


def run_payroll_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return payroll_statement(payroll_load(t.staff, t.ref_codes))


def run_payroll_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return payroll_preview(payroll_load(t.staff, t.ref_codes))


def run_payroll_fixed_width_export(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    lines = payroll_fixed_width_lines(payroll_load(t.staff, t.ref_codes))
    store = job_store(spark, "payroll_fixed_width_export")
    export_fixed_width(lines, f"{store.root}/payroll_lines")
    return lines


PAYROLL_PREVIEW_SQL = f"""
SELECT staff_id, rut_text, full_name, profession, salary_text, commission_pct_text, total_text FROM (
  SELECT s.*, t.base_salary, t.commission_pct FROM ({PAYROLL_STATEMENT_SQL}) s
  JOIN ({PAYROLL_LOAD_SQL}) t USING (staff_id)
  ORDER BY s.profession ASC NULLS LAST, t.base_salary DESC, t.commission_pct DESC NULLS FIRST, s.staff_id
  LIMIT 10)
"""
