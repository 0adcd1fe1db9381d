"""Each customer's position across the group's store, cards, loans and clinic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.schema import conform
from ledgerline.functions.text import national_id_key
from ledgerline.operators.dedup import latest_per_key, one_row_per_key
from ledgerline.sources.tables import Tables

POSITION_COLUMNS = (
    "person_id bigint, store_documents bigint, store_total decimal(28,2), card_transactions bigint, "
    "card_total decimal(28,2), loan_balance decimal(28,5), clinic_unpaid decimal(28,2)"
)


def _summed(column: str, name: str) -> Column:
    return F.sum(column).alias(name)


def customer_group_position(
    people: DataFrame,
    invoices: DataFrame,
    cards: DataFrame,
    card_txns: DataFrame,
    loan_requests: DataFrame,
    loan_instalments: DataFrame,
    medical_visits: DataFrame,
) -> DataFrame:
    """One row per customer: store purchases, card spending, outstanding loan balance
    and unpaid clinic visits, 0 where there is nothing.

    Every feed is summed by its own key (national id, card, loan, patient) before it
    meets the customers, so a busy card or a shared id is one row in each join.
    Invoices name customers by national ids in several spellings; people who share an
    id each get its invoices.
    """
    customers = people.select("person_id", national_id_key(F.concat("run", F.coalesce("dv", F.lit("")))).alias("id_key"))
    store = (
        invoices.where(F.col("customer_rut").isNotNull())
        .groupBy(national_id_key(F.col("customer_rut")).alias("id_key"))
        .agg(F.count(F.lit(1)).alias("store_documents"), _summed("net_amount", "store_total"))
    )
    deliveries = card_txns.select("card_no", "txn_no", "ingested_at", "amount")
    per_card = latest_per_key(deliveries, ["card_no", "txn_no"], "ingested_at").groupBy("card_no").agg(F.count(F.lit(1)).alias("n"), _summed("amount", "total"))
    card = (
        cards.select("card_no", "person_id")
        .join(per_card, "card_no")
        .groupBy("person_id")
        .agg(_summed("n", "card_transactions"), _summed("total", "card_total"))
    )
    per_loan = one_row_per_key(loan_instalments, ["loan_no", "instalment_no"]).groupBy("loan_no").agg(_summed("balance", "balance"))
    loan = loan_requests.select("loan_no", "person_id").join(per_loan, "loan_no").groupBy("person_id").agg(_summed("balance", "loan_balance"))
    clinic = (
        medical_visits.where(F.col("paid_at").isNull())
        .groupBy(F.col("patient_id").alias("person_id"))
        .agg(_summed("amount", "clinic_unpaid"))
    )
    rows = customers.join(store, "id_key", "left")
    for feed in (card, loan, clinic):
        rows = rows.join(feed, "person_id", "left")
    return conform(rows.na.fill(0), POSITION_COLUMNS)


_ID_KEY_SQL = "ltrim(regexp_replace(upper({}), '[^0-9K]', '', 'g'), '0')"

CUSTOMER_GROUP_POSITION_SQL = f"""
WITH s AS (SELECT {_ID_KEY_SQL.format("customer_rut")} AS k, count(*) AS n, sum(net_amount) AS t
           FROM invoices WHERE customer_rut IS NOT NULL GROUP BY k),
x AS (SELECT card_no, txn_no, arg_max(struct_pack(a := amount), ingested_at).a AS amount FROM card_txns GROUP BY card_no, txn_no),
c AS (SELECT person_id, count(*) AS n, sum(amount) AS t FROM x JOIN cards USING (card_no) GROUP BY person_id),
i AS (SELECT loan_no, instalment_no, any_value(balance) AS balance FROM loan_instalments GROUP BY loan_no, instalment_no),
l AS (SELECT person_id, sum(balance) AS t FROM i JOIN loan_requests USING (loan_no) GROUP BY person_id),
v AS (SELECT patient_id, sum(amount) AS t FROM medical_visits WHERE paid_at IS NULL GROUP BY patient_id)
SELECT p.person_id, coalesce(s.n, 0) AS store_documents, CAST(coalesce(s.t, 0) AS DECIMAL(28,2)) AS store_total,
       coalesce(c.n, 0) AS card_transactions, CAST(coalesce(c.t, 0) AS DECIMAL(28,2)) AS card_total,
       CAST(coalesce(l.t, 0) AS DECIMAL(28,5)) AS loan_balance, CAST(coalesce(v.t, 0) AS DECIMAL(28,2)) AS clinic_unpaid
FROM people p
LEFT JOIN s ON s.k = {_ID_KEY_SQL.format("CAST(p.run AS VARCHAR) || coalesce(p.dv, '')")}
LEFT JOIN c ON c.person_id = p.person_id
LEFT JOIN l ON l.person_id = p.person_id
LEFT JOIN v ON v.patient_id = p.person_id
"""


def run_customer_group_position(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customer_group_position(
        t.people, t.invoices, t.cards, t.card_txns, t.loan_requests, t.loan_instalments, t.medical_visits
    )
