"""Card and loan customer reports: credit usage, income tiers, listings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import duck
from ledgerline.functions.dates import DEFAULT_AS_OF, years_truncated
from ledgerline.functions.numbers import grouped, mean_rounded, money, plain_whole, right_aligned, zero_filled_grouped
from ledgerline.functions.schema import conform
from ledgerline.functions.text import after_first, initcap_words, join_text, join_words, rut_text
from ledgerline.operators.lookup import code_list, with_label
from ledgerline.sources.tables import Tables

# E-mail shape accepted by the credit report (whole value must match).
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"

CUSTOMER_CREDIT_RISK_COLUMNS = (
    "person_id bigint, rut_text string, phone string, commune string, email_checked string, "
    "domain string, credit_limit decimal(18,2), balance decimal(18,2), credit_class string, "
    "risk string"
)


def customer_credit_risk(people: DataFrame, ref: DataFrame) -> DataFrame:
    """Active customers with credit: usage class, risk flag, e-mail check and
    defaults for missing phone and commune."""
    active = people.where((F.col("state") == "A") & (F.col("credit_limit") > 0))
    rows = with_label(active, ref, "commune", "commune_code", "commune_label")
    limit, balance = F.col("credit_limit"), F.col("balance")
    r = balance / limit
    email = F.col("email")
    # Java's '$' also matches before a final line break; '\z' is the true end.
    whole_match = EMAIL_PATTERN[:-1] + r"\z"
    out = rows.select(
        "person_id",
        F.rpad(rut_text(), 10, "*").alias("rut_text"),
        F.coalesce(F.col("mobile").cast("string"), F.lit("Sin teléfono")).alias("phone"),
        F.coalesce(F.col("commune_label"), F.lit("Sin comuna")).alias("commune"),
        F.when(email.isNull(), "Correo no registrado")
        .when(email.rlike(whole_match), email)
        .otherwise("Formato de correo inválido")
        .alias("email_checked"),
        F.when(email.contains("@"), F.nullif(after_first(email, "@"), F.lit(""))).otherwise("Sin dominio").alias("domain"),
        "credit_limit",
        "balance",
        F.when(r < 0.5, join_text("Bueno: Dif ", plain_whole(limit - balance)))
        .when(r <= 0.8, join_text("Regular: Saldo ", plain_whole(balance)))
        .otherwise(join_text("Crítico: ", plain_whole(r * 100), "% usado"))
        .alias("credit_class"),
        F.when(balance > limit, "SOBREPASA LÍMITE")
        .when(r > 0.9, "ALTO RIESGO")
        .otherwise("DENTRO DE LÍMITES")
        .alias("risk"),
    )
    return conform(out, CUSTOMER_CREDIT_RISK_COLUMNS)


_B = "CAST(round(p.balance * 100, 0) AS HUGEINT)"
_L = "CAST(round(p.credit_limit * 100, 0) AS HUGEINT)"
CUSTOMER_CREDIT_RISK_SQL = f"""
SELECT p.person_id,
       rpad({duck.nz('p.run')} || '-' || {duck.nz('p.dv')}, 10, '*') AS rut_text,
       coalesce(CAST(p.mobile AS VARCHAR), 'Sin teléfono') AS phone,
       coalesce(c.label, 'Sin comuna') AS commune,
       CASE WHEN p.email IS NULL THEN 'Correo no registrado'
            WHEN regexp_full_match(p.email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}') THEN p.email
            ELSE 'Formato de correo inválido' END AS email_checked,
       CASE WHEN p.email IS NOT NULL AND instr(p.email, '@') > 0 THEN nullif(substr(p.email, instr(p.email, '@') + 1), '')
            ELSE 'Sin dominio' END AS domain,
       p.credit_limit, p.balance,
       CASE WHEN {_B} * 2 < {_L} THEN 'Bueno: Dif ' || CAST(round(p.credit_limit - p.balance, 0) AS BIGINT)
            WHEN {_B} * 10 <= {_L} * 8 THEN 'Regular: Saldo ' || CAST(round(p.balance, 0) AS BIGINT)
            ELSE 'Crítico: ' || coalesce(CAST({duck.rounded_ratio(_B + ' * 100', _L)} AS VARCHAR), '') || '% usado' END
         AS credit_class,
       CASE WHEN p.balance > p.credit_limit THEN 'SOBREPASA LÍMITE'
            WHEN {_B} * 10 > {_L} * 9 THEN 'ALTO RIESGO' ELSE 'DENTRO DE LÍMITES' END AS risk
FROM people p
LEFT JOIN (SELECT DISTINCT code, label FROM ref_codes WHERE list_name = 'commune') c ON c.code = p.commune_code
WHERE p.state = 'A' AND p.credit_limit > 0
"""


CREDIT_CLASS_SUMMARY_COLUMNS = (
    "credit_class string, customers bigint, avg_balance decimal(20,2), "
    "avg_credit decimal(20,2), total_balance decimal(28,2)"
)


def credit_class_summary(people: DataFrame) -> DataFrame:
    """Active customers per credit usage class, customers without credit included."""
    limit, balance = F.col("credit_limit"), F.col("balance")
    r = balance / limit
    cls = (
        F.when(limit.isNull() | (limit == 0), "Sin crédito asignado")
        .when(r < 0.5, "Bueno")
        .when(r <= 0.8, "Regular")
        .otherwise("Crítico")
    )
    zero = F.lit(0).cast("decimal(18,2)")
    out = (
        people.where(F.col("state") == "A")
        .groupBy(cls.alias("credit_class"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            mean_rounded(F.coalesce(balance, zero)).alias("avg_balance"),
            mean_rounded(F.coalesce(limit, zero)).alias("avg_credit"),
            F.sum(F.coalesce(balance, zero)).alias("total_balance"),
        )
        .orderBy(F.col("customers").desc())
    )
    return conform(out, CREDIT_CLASS_SUMMARY_COLUMNS)


CREDIT_CLASS_SUMMARY_SQL = """
SELECT credit_class, count(*) AS customers,
       CAST(round(avg(coalesce(balance, 0)), 2) AS DECIMAL(20,2)) AS avg_balance,
       CAST(round(avg(coalesce(credit_limit, 0)), 2) AS DECIMAL(20,2)) AS avg_credit,
       CAST(sum(coalesce(balance, 0)) AS DECIMAL(28,2)) AS total_balance
FROM (SELECT *, CASE WHEN credit_limit IS NULL OR credit_limit = 0 THEN 'Sin crédito asignado'
                     WHEN balance * 2 < credit_limit AND credit_limit > 0 THEN 'Bueno'
                     WHEN credit_limit < 0 AND balance * 2 > credit_limit THEN 'Bueno'
                     WHEN credit_limit > 0 AND balance * 10 <= credit_limit * 8 THEN 'Regular'
                     WHEN credit_limit < 0 AND balance * 10 >= credit_limit * 8 THEN 'Regular'
                     ELSE 'Crítico' END AS credit_class
      FROM people WHERE state = 'A') t
GROUP BY credit_class
"""


INCOME_BRACKETS_COLUMNS = (
    "person_id bigint, rut_text string, full_name string, income decimal(18,2), tier string"
)


def income_brackets(
    people: DataFrame, min_income: int = 100_000, max_income: int = 700_000
) -> DataFrame:
    """Customers with a mobile and income in range, in four income tiers."""
    income = F.col("income")
    out = (
        people.where(income.between(min_income, max_income) & F.col("mobile").isNotNull())
        .select(
            "person_id",
            join_text(right_aligned(grouped("run"), 11), "-", F.col("dv")).alias("rut_text"),
            join_words(
                initcap_words("first_name"), initcap_words("surname"), initcap_words("second_surname")
            ).alias("full_name"),
            "income",
            F.when(income > 500_000, "TRAMO 1")
            .when(income.between(400_000, 500_000), "TRAMO 2")
            .when(income.between(200_000, 399_999), "TRAMO 3")
            .otherwise("TRAMO 4")
            .alias("tier"),
        )
        .orderBy("full_name")
    )
    return conform(out, INCOME_BRACKETS_COLUMNS)


INCOME_BRACKETS_SQL = f"""
SELECT person_id,
       lpad(coalesce(format('{{:,}}', run), ''), 11, ' ') || '-' || {duck.nz('dv')} AS rut_text,
       {duck.nz(duck.initcap('first_name'))} || ' ' || {duck.nz(duck.initcap('surname'))} || ' '
         || {duck.nz(duck.initcap('second_surname'))} AS full_name,
       income,
       CASE WHEN income > 500000 THEN 'TRAMO 1' WHEN income BETWEEN 400000 AND 500000 THEN 'TRAMO 2'
            WHEN income BETWEEN 200000 AND 399999 THEN 'TRAMO 3' ELSE 'TRAMO 4' END AS tier
FROM people
WHERE income BETWEEN 100000 AND 700000 AND mobile IS NOT NULL
"""


COLLECTION_CANDIDATES_COLUMNS = (
    "person_id bigint, run_text string, full_name string, profession string, "
    "enrolled_text string, address string"
)


def collection_candidates(
    people: DataFrame,
    ref: DataFrame,
    client_type: str = "Trabajadores dependientes",
    professions: tuple[str, ...] = ("CONTADOR", "VENDEDOR"),
) -> DataFrame:
    """Salaried accountants and salespeople enrolled after the average
    enrolment year of all customers."""
    avg_year = (
        people.where(F.col("enrolled_on").isNotNull())
        .select(F.round(F.avg(F.year("enrolled_on")), 0))
        .scalar()
    )
    types = code_list(ref, "client_type").where(F.col("label") == client_type).select(
        F.col("code").alias("__type_code")
    )
    profs = code_list(ref, "profession").select(
        F.col("code").alias("__prof_code"), F.upper("label").alias("profession")
    ).where(F.col("profession").isin(list(professions)))
    rows = people.where(F.year("enrolled_on") > avg_year)
    rows = rows.join(types, rows.client_type_code == types.__type_code, "inner")
    rows = rows.join(profs, rows.profession_code == profs.__prof_code, "inner")
    out = rows.select(
        "person_id",
        "run",
        zero_filled_grouped("run", 8).alias("run_text"),
        initcap_words(
            join_words("first_name", "middle_name", "surname", "second_surname")
        ).alias("full_name"),
        "profession",
        F.date_format("enrolled_on", "dd-MM-yyyy").alias("enrolled_text"),
        "address",
    ).orderBy("run")
    return conform(out, COLLECTION_CANDIDATES_COLUMNS)


_FULL4 = (
    f"{duck.nz('first_name')} || ' ' || {duck.nz('middle_name')} || ' ' || "
    f"{duck.nz('surname')} || ' ' || {duck.nz('second_surname')}"
)
COLLECTION_CANDIDATES_SQL = f"""
SELECT p.person_id,
       CASE WHEN p.run IS NULL THEN NULL
            ELSE substr(lpad(CAST(p.run AS VARCHAR), 8, '0'), 1, 2) || ',' ||
                 substr(lpad(CAST(p.run AS VARCHAR), 8, '0'), 3, 3) || ',' ||
                 substr(lpad(CAST(p.run AS VARCHAR), 8, '0'), 6, 3) END AS run_text,
       {duck.initcap(_FULL4)} AS full_name,
       upper(pr.label) AS profession,
       strftime(p.enrolled_on, '%d-%m-%Y') AS enrolled_text,
       p.address
FROM people p
JOIN (SELECT DISTINCT code, label FROM ref_codes WHERE list_name = 'client_type') ct ON ct.code = p.client_type_code
JOIN (SELECT DISTINCT code, label FROM ref_codes WHERE list_name = 'profession') pr ON pr.code = p.profession_code
WHERE ct.label = 'Trabajadores dependientes' AND upper(pr.label) IN ('CONTADOR', 'VENDEDOR')
  AND year(p.enrolled_on) > (SELECT round(avg(year(enrolled_on))) FROM people WHERE enrolled_on IS NOT NULL)
"""


CREDIT_LIMIT_LISTING_COLUMNS = (
    "person_id bigint, rut_text string, age int, client_type string, limit_text string, "
    "prev_limit_text string"
)


def credit_limit_listing(
    people: DataFrame, ref: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Every customer's current and previous-year limits, youngest first."""
    rows = with_label(people, ref, "client_type", "client_type_code", "client_type")
    out = rows.select(
        "person_id",
        rut_text().alias("rut_text"),
        years_truncated(F.lit(as_of), "birth_date").alias("age"),
        "client_type",
        money("credit_limit").alias("limit_text"),
        money("prev_credit_limit").alias("prev_limit_text"),
    ).orderBy(F.col("age").asc_nulls_last())
    return conform(out, CREDIT_LIMIT_LISTING_COLUMNS)


CREDIT_LIMIT_LISTING_SQL = f"""
SELECT p.person_id, {duck.nz('p.run')} || '-' || {duck.nz('p.dv')} AS rut_text,
       CAST(trunc((date_diff('month', p.birth_date, DATE '2026-07-01')
             - CASE WHEN day(DATE '2026-07-01') < day(p.birth_date)
                         AND NOT (DATE '2026-07-01' = last_day(DATE '2026-07-01')
                                  AND p.birth_date = last_day(p.birth_date)) THEN 1 ELSE 0 END) / 12) AS INTEGER) AS age,
       ct.label AS client_type,
       '$' || {duck.grouped_whole('p.credit_limit')} AS limit_text,
       '$' || {duck.grouped_whole('p.prev_credit_limit')} AS prev_limit_text
FROM people p
LEFT JOIN (SELECT DISTINCT code, label FROM ref_codes WHERE list_name = 'client_type') ct ON ct.code = p.client_type_code
"""


def run_customer_credit_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customer_credit_risk(t.people, t.ref_codes)


def run_credit_class_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return credit_class_summary(Tables(spark, base_dir).people)


def run_income_brackets(spark: SparkSession, base_dir: str) -> DataFrame:
    return income_brackets(Tables(spark, base_dir).people)


def run_collection_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return collection_candidates(t.people, t.ref_codes)


def run_credit_limit_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return credit_limit_listing(t.people, t.ref_codes)
