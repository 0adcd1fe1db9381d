import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.functions.text import initcap_words
from ledgerline.plans import customers
from ledgerline.sources.tables import SCHEMAS
from tests.compare import assert_same

CASES = [
    (customers.run_customer_credit_risk, customers.CUSTOMER_CREDIT_RISK_SQL),
    (customers.run_credit_class_summary, customers.CREDIT_CLASS_SUMMARY_SQL),
    (customers.run_income_brackets, customers.INCOME_BRACKETS_SQL),
    (customers.run_collection_candidates, customers.COLLECTION_CANDIDATES_SQL),
    (customers.run_credit_limit_listing, customers.CREDIT_LIMIT_LISTING_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, duck, sf_dir, run, sql):
    assert_same(run(spark, sf_dir), duck, sql)


def test_initcap_words(spark):
    df = spark.createDataFrame(
        [("ana-luz o'neil",), ("  JOSÉ  ",), ("x",), ("",), (None,), ("mc3donald 2x",)], "s string"
    )
    got = [r[0] for r in df.select(initcap_words("s")).collect()]
    assert got == ["Ana-Luz O'Neil", "  José  ", "X", "", None, "Mc3donald 2x"]


def person(pid, **kw):
    base = dict.fromkeys([f.split()[0] for f in SCHEMAS["people"].split(", ")])
    base.update(person_id=pid, run=1000 + pid, dv="K", first_name="ana", surname="diaz", state="A")
    base.update(kw)
    return tuple(base.values())


def test_credit_risk_boundaries(spark):
    rows = [
        person(1, credit_limit=Decimal("100.00"), balance=Decimal("49.99")),
        person(2, credit_limit=Decimal("100.00"), balance=Decimal("50.00")),
        person(3, credit_limit=Decimal("100.00"), balance=Decimal("80.00")),
        person(4, credit_limit=Decimal("100.00"), balance=Decimal("80.50")),
        person(5, credit_limit=Decimal("100.00"), balance=None),
        person(6, credit_limit=Decimal("100.00"), balance=Decimal("120.00"), email="a@b.cl"),
        person(7, credit_limit=Decimal("0.00"), balance=Decimal("1.00")),
        person(8, credit_limit=Decimal("100.00"), balance=Decimal("95.00"), email="bad@", state="a"),
        person(9, credit_limit=Decimal("100.00"), balance=Decimal("91.00"), email="x@y.com\n"),
    ]
    people = spark.createDataFrame(rows, SCHEMAS["people"])
    ref = spark.createDataFrame([], SCHEMAS["ref_codes"])
    out = {r.person_id: r for r in customers.customer_credit_risk(people, ref).collect()}
    assert set(out) == {1, 2, 3, 4, 5, 6, 9}
    assert out[1].credit_class == "Bueno: Dif 50"
    assert out[2].credit_class == "Regular: Saldo 50"
    assert out[3].credit_class == "Regular: Saldo 80"
    assert out[4].credit_class == "Crítico: 81% usado"
    assert out[5].credit_class == "Crítico: % usado" and out[5].risk == "DENTRO DE LÍMITES"
    assert out[6].risk == "SOBREPASA LÍMITE" and out[6].email_checked == "a@b.cl" and out[6].domain == "b.cl"
    assert out[9].risk == "ALTO RIESGO" and out[9].email_checked == "Formato de correo inválido"
    assert out[1].email_checked == "Correo no registrado" and out[1].domain == "Sin dominio"
    assert out[1].phone == "Sin teléfono" and out[1].commune == "Sin comuna"
    assert out[1].rut_text == "1001-K****"


def test_income_tier_gap(spark):
    rows = [
        person(1, income=Decimal("399999.50"), mobile=9),
        person(2, income=Decimal("400000.00"), mobile=9),
        person(3, income=Decimal("500000.01"), mobile=9, second_surname=None),
        person(4, income=Decimal("700000.00"), mobile=None),
    ]
    people = spark.createDataFrame(rows, SCHEMAS["people"])
    out = {r.person_id: r for r in customers.income_brackets(people).collect()}
    assert out[1].tier == "TRAMO 4" and out[2].tier == "TRAMO 2" and out[3].tier == "TRAMO 1"
    assert 4 not in out
    assert out[3].full_name == "Ana Diaz " and out[1].rut_text == "      1,001-K"
