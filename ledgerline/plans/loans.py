"""Loan jobs: loyalty rewards, instalment deferral, statements and activity.

Requests arrive as a table of any size and are validated together; a bad
request becomes a reject row with its reason code instead of aborting the
batch. Mutations never touch the input: the next version of a table is
written to a new location and published.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import DEFAULT_AS_OF, add_months_keep_end, in_previous_year
from ledgerline.functions.numbers import round_whole
from ledgerline.functions.schema import conform
from ledgerline.functions.text import join_text, rut_text
from ledgerline.operators.dedup import one_row_per_key
from ledgerline.operators.lookup import with_label
from ledgerline.operators.mutate import upsert
from ledgerline.sources.store import TableStore, job_store, lasting_store, new_run_id
from ledgerline.sources.tables import SCHEMAS, Tables

INSTALMENT_COLUMNS = SCHEMAS["loan_instalments"]
INSTALMENT_KEYS = ["loan_no", "instalment_no"]

# Deferral interest by (credit_type, number of instalments deferred).
DEFERRAL_RATES = {(1, 1): Decimal("0"), (1, 2): Decimal("0.005"), (2, 1): Decimal("0.01"), (3, 1): Decimal("0.02")}
# Reject code when a credit type is asked for a count it does not allow.
BAD_COUNT_REASON = {1: "-20002", 2: "-20003", 3: "-20004"}
UNKNOWN_TYPE_REASON = "-20005"
NOT_OWNER_REASON = "-20001"
WAIVER_PAY_METHOD = 2
LOYALTY_RATE = Decimal("0.03")

# ------------------------------------------------------------ loyalty


def person_full_name() -> Column:
    """first, middle, surname, second surname with single spaces; a null part
    is empty, so a missing middle name leaves two spaces."""
    return join_text(
        F.col("first_name"), " ", F.col("middle_name"), " ", F.col("surname"), " ", F.col("second_surname")
    )


def loyalty_request_match(service_requests: DataFrame, people: DataFrame) -> DataFrame:
    """Each loyalty request's typed name matched to exactly one customer."""
    requests = service_requests.where(F.col("kind") == "loyalty").select(
        "request_id", "customer_name", F.upper("customer_name").alias("name_key")
    )
    named = people.select("person_id", F.upper(person_full_name()).alias("name_key"))
    # Only names that were asked for are counted; a name shared by many people
    # is combined map-side by the aggregate.
    wanted = requests.select("name_key").where(F.col("name_key").isNotNull()).distinct()
    matches = (
        named.join(wanted, "name_key", "left_semi")
        .groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("__n"), F.min("person_id").alias("__pid"))
    )
    out = requests.join(matches, "name_key", "left").select(
        "request_id",
        "customer_name",
        F.when(F.col("__n") == 1, "ok")
        .when(F.col("__n") > 1, "ambiguous")
        .otherwise("not_found")
        .alias("status"),
        F.when(F.col("__n") == 1, F.col("__pid")).alias("person_id"),
    )
    return conform(out, "request_id bigint, customer_name string, status string, person_id bigint")


def _duck_full4(alias: str) -> str:
    parts = [f"coalesce({alias}.{c}, '')" for c in ("first_name", "middle_name", "surname", "second_surname")]
    return " || ' ' || ".join(parts)


LOYALTY_REQUEST_MATCH_SQL = f"""
WITH r AS (SELECT request_id, customer_name FROM service_requests WHERE kind = 'loyalty'),
m AS (SELECT r.request_id, count(p.person_id) AS n, min(p.person_id) AS pid
      FROM r LEFT JOIN people p ON upper(r.customer_name) = upper({_duck_full4('p')})
      GROUP BY r.request_id)
SELECT r.request_id, r.customer_name,
       CASE WHEN m.n = 1 THEN 'ok' WHEN m.n > 1 THEN 'ambiguous' ELSE 'not_found' END AS status,
       CASE WHEN m.n = 1 THEN m.pid END AS person_id
FROM r JOIN m ON m.request_id = r.request_id
"""

LOYALTY_REWARD_COLUMNS = (
    "person_id bigint, run_text string, full_name string, client_type string, "
    "loans_total decimal(28,2), reward bigint"
)


def loyalty_rewards(matches: DataFrame, people: DataFrame, loan_requests: DataFrame, ref: DataFrame) -> DataFrame:
    """One reward row per matched customer: 3% of all their requested loans."""
    matched = matches.where(F.col("status") == "ok").select("person_id").distinct()
    customers = people.join(matched, "person_id", "left_semi")
    customers = with_label(customers, ref, "client_type", "client_type_code", "client_type")
    totals = (
        loan_requests.join(matched, "person_id", "left_semi")
        .groupBy("person_id")
        .agg(F.sum("amount").alias("__total"))
    )
    total = F.coalesce(F.col("__total"), F.lit(0).cast("decimal(28,2)"))
    out = customers.join(totals, "person_id", "left").select(
        "person_id",
        rut_text().alias("run_text"),
        person_full_name().alias("full_name"),
        "client_type",
        total.alias("loans_total"),
        F.when(total > 0, round_whole(total * F.lit(LOYALTY_RATE))).otherwise(F.lit(0)).alias("reward"),
    )
    return conform(out, LOYALTY_REWARD_COLUMNS)


LOAN_LOYALTY_UPSERT_SQL = f"""
WITH m AS ({LOYALTY_REQUEST_MATCH_SQL}),
t AS (SELECT person_id, sum(amount) AS total FROM loan_requests GROUP BY person_id)
SELECT p.person_id, coalesce(CAST(p.run AS VARCHAR), '') || '-' || coalesce(p.dv, '') AS run_text,
       {_duck_full4('p')} AS full_name,
       ct.label AS client_type, CAST(coalesce(t.total, 0) AS DECIMAL(28,2)) AS loans_total,
       CASE WHEN coalesce(t.total, 0) > 0 THEN CAST(round(t.total * 0.03, 0) AS BIGINT) ELSE 0 END AS reward
FROM people p
LEFT JOIN (SELECT DISTINCT code, label FROM ref_codes WHERE list_name = 'client_type') ct ON ct.code = p.client_type_code
LEFT JOIN t ON t.person_id = p.person_id
WHERE p.person_id IN (SELECT person_id FROM m WHERE status = 'ok')
"""

REWARD_TABLE = "loyalty_rewards"
LOYALTY_REJECT_TABLE = "loyalty_rejects"


def write_loyalty(tables: Tables, store: TableStore, run_id: str) -> dict[str, str]:
    """Writes the reward table with this batch's rewards upserted by person_id, and
    unmatched and ambiguous requests as rejects; returns the versions to publish."""
    matches = loyalty_request_match(tables.service_requests, tables.people)
    rewards = loyalty_rewards(matches, tables.people, tables.loan_requests, tables.ref_codes)
    current = store.current_path(REWARD_TABLE)
    target = (
        store.read_version(current)
        if current
        else tables.spark.createDataFrame([], LOYALTY_REWARD_COLUMNS)
    )
    reward_path = store.write(upsert(target, rewards, ["person_id"]), REWARD_TABLE, run_id)
    rejects = matches.where(F.col("status") != "ok")
    reject_path = store.write(rejects, LOYALTY_REJECT_TABLE, run_id)
    return {REWARD_TABLE: reward_path, LOYALTY_REJECT_TABLE: reject_path}


def loan_loyalty_upsert(tables: Tables, store: TableStore) -> DataFrame:
    """Writes and publishes the loyalty tables; returns the reward table."""
    run_id = new_run_id()
    versions = write_loyalty(tables, store, run_id)
    store.publish(versions, run_id)
    return conform(store.read_version(versions[REWARD_TABLE]), LOYALTY_REWARD_COLUMNS)


# ------------------------------------------------------------ instalments


def distinct_instalments(loan_instalments: DataFrame) -> DataFrame:
    """One row per (loan_no, instalment_no); exact repeats count once."""
    return one_row_per_key(loan_instalments, INSTALMENT_KEYS)


def last_instalment_per_loan(loan_instalments: DataFrame) -> DataFrame:
    """Highest instalment number, latest due date (independently) and the
    value of the highest-numbered instalment, per loan."""
    out = loan_instalments.groupBy("loan_no").agg(
        F.max("instalment_no").alias("last_no"),
        F.max("due_date").alias("last_due"),
        F.max_by("value", "instalment_no").alias("last_value"),
    )
    return conform(out, "loan_no bigint, last_no bigint, last_due date, last_value decimal(18,5)")


LAST_INSTALMENT_PER_LOAN_SQL = """
SELECT loan_no, max(instalment_no) AS last_no, max(due_date) AS last_due,
       arg_max(value, instalment_no) AS last_value
FROM loan_instalments GROUP BY loan_no
"""


def _chosen(df: DataFrame, loans: DataFrame | list[int] | None) -> DataFrame:
    if loans is None:
        return df
    if isinstance(loans, DataFrame):
        return df.join(loans.select("loan_no").distinct(), "loan_no", "left_semi")
    return df.where(F.col("loan_no").isin(list(loans)))


def instalment_statement(loan_instalments: DataFrame, loans: DataFrame | list[int] | None = None) -> DataFrame:
    """Every instalment of the chosen loans with its payment state."""
    rows = distinct_instalments(_chosen(loan_instalments, loans))
    out = rows.withColumn(
        "paid_text", F.coalesce(F.date_format("paid_date", "dd/MM/yyyy"), F.lit("PENDIENTE"))
    )
    return conform(
        out,
        "loan_no bigint, instalment_no bigint, due_date date, value decimal(18,5), paid_text string, "
        "paid_amount decimal(18,5), balance decimal(18,5)",
    )


INSTALMENT_STATEMENT_SQL = """
SELECT DISTINCT loan_no, instalment_no, due_date, value,
       coalesce(strftime(paid_date, '%d/%m/%Y'), 'PENDIENTE') AS paid_text, paid_amount, balance
FROM loan_instalments
"""


def instalment_statement_totals(
    loan_instalments: DataFrame, loans: DataFrame | list[int] | None = None
) -> DataFrame:
    """Per loan: instalments, pending ones, and totals of value, paid and balance."""
    rows = distinct_instalments(_chosen(loan_instalments, loans))
    zero = F.lit(0).cast("decimal(18,5)")
    out = rows.groupBy("loan_no").agg(
        F.count(F.lit(1)).alias("instalments"),
        F.count_if(F.col("paid_date").isNull()).alias("pending"),
        F.sum(F.coalesce("value", zero)).alias("value_total"),
        F.sum(F.coalesce("paid_amount", zero)).alias("paid_total"),
        F.sum(F.coalesce("balance", zero)).alias("balance_total"),
    )
    return conform(
        out,
        "loan_no bigint, instalments bigint, pending bigint, value_total decimal(28,5), "
        "paid_total decimal(28,5), balance_total decimal(28,5)",
    )


INSTALMENT_STATEMENT_TOTALS_SQL = """
SELECT loan_no, count(*) AS instalments, count(*) FILTER (WHERE paid_date IS NULL) AS pending,
       CAST(sum(coalesce(value, 0)) AS DECIMAL(28,5)) AS value_total,
       CAST(sum(coalesce(paid_amount, 0)) AS DECIMAL(28,5)) AS paid_total,
       CAST(sum(coalesce(balance, 0)) AS DECIMAL(28,5)) AS balance_total
FROM (SELECT DISTINCT * FROM loan_instalments) GROUP BY loan_no
"""


def customer_loan_activity(
    people: DataFrame, loan_requests: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Per customer: loans requested last year and the total ever requested."""
    per_person = loan_requests.groupBy("person_id").agg(
        F.count_if(in_previous_year("requested_on", as_of)).alias("__last_year"),
        F.sum("amount").alias("__total"),
    )
    out = people.select("person_id").join(per_person, "person_id", "left").select(
        "person_id",
        F.coalesce("__last_year", F.lit(0)).alias("loans_last_year"),
        F.coalesce("__total", F.lit(0)).alias("loans_total"),
    )
    return conform(out, "person_id bigint, loans_last_year bigint, loans_total decimal(28,2)")


CUSTOMER_LOAN_ACTIVITY_SQL = """
SELECT p.person_id,
       count(l.loan_no) FILTER (WHERE l.requested_on >= DATE '2025-01-01' AND l.requested_on < DATE '2026-01-01') AS loans_last_year,
       CAST(coalesce(sum(l.amount), 0) AS DECIMAL(28,2)) AS loans_total
FROM people p LEFT JOIN loan_requests l ON l.person_id = p.person_id
GROUP BY p.person_id
"""

# ------------------------------------------------------------ deferral

REJECT_COLUMNS = "request_id bigint, loan_no bigint, reason string"


def _rate_expr(credit_type: Column, n: Column) -> Column:
    rate = F.lit(None).cast("decimal(6,5)")
    for (ct, count), r in DEFERRAL_RATES.items():
        rate = F.when((credit_type == ct) & (n == count), F.lit(r).cast("decimal(6,5)")).otherwise(rate)
    return rate


def _type_reason(credit_type: Column, n: Column) -> Column:
    allowed: dict[int, list[int]] = {}
    for ct, count in DEFERRAL_RATES:
        allowed.setdefault(ct, []).append(count)
    reason = F.lit(UNKNOWN_TYPE_REASON)
    for ct in sorted(allowed, reverse=True):
        reason = F.when(
            credit_type == ct,
            F.when(n.isin(*allowed[ct]), F.lit(None).cast("string")).otherwise(F.lit(BAD_COUNT_REASON[ct])),
        ).otherwise(reason)
    return reason


def checked_requests(requests: DataFrame, loan_requests: DataFrame, as_of: dt.date) -> DataFrame:
    """Deferral requests with their loan's owner and type, the static part of
    the validation, the rate, and whether the owner borrowed more than once
    last year (which waives the last instalment)."""
    requests = requests.select(
        "request_id", "received_at", "person_id", "loan_no", F.col("n_instalments").alias("n")
    )
    loans = loan_requests.select(
        "loan_no", F.col("person_id").alias("owner_id"), "credit_type"
    )
    last_year = (
        loan_requests.where(in_previous_year("requested_on", as_of))
        .groupBy(F.col("person_id").alias("__pid"))
        .agg(F.count(F.lit(1)).alias("__loans_last_year"))
    )
    rows = requests.join(loans, "loan_no", "left")
    rows = rows.join(last_year, rows.person_id == last_year.__pid, "left")
    owner_ok = (
        F.col("owner_id").isNotNull() & F.col("person_id").isNotNull() & (F.col("owner_id") == F.col("person_id"))
    )
    return rows.select(
        "request_id",
        "received_at",
        "person_id",
        "loan_no",
        "n",
        "credit_type",
        F.when(~F.coalesce(owner_ok, F.lit(False)), F.lit(NOT_OWNER_REASON))
        .otherwise(_type_reason(F.col("credit_type"), F.col("n")))
        .alias("static_reason"),
        _rate_expr(F.col("credit_type"), F.col("n")).alias("rate"),
        (F.coalesce(F.col("__loans_last_year"), F.lit(0)) > 1).alias("waive"),
    )


def deferral_outcomes(
    service_requests: DataFrame, loan_requests: DataFrame, loan_instalments: DataFrame, as_of: dt.date
) -> DataFrame:
    """Every deferral request with ``reason`` (null when accepted)."""
    reqs = checked_requests(service_requests.where(F.col("kind") == "deferral"), loan_requests, as_of)
    per_loan = reqs.where(F.col("loan_no").isNotNull()).groupBy(F.col("loan_no").alias("__dup_loan")).agg(
        F.count(F.lit(1)).alias("__requests")
    )
    has_instalments = loan_instalments.select(F.col("loan_no").alias("__inst_loan")).distinct()
    rows = reqs.join(per_loan, reqs.loan_no == per_loan.__dup_loan, "left").join(
        has_instalments, reqs.loan_no == has_instalments.__inst_loan, "left"
    )
    reason = (
        F.when(F.col("__requests") > 1, F.lit("duplicate"))
        .when(F.col("static_reason").isNotNull(), F.col("static_reason"))
        .when(F.col("__inst_loan").isNull(), F.lit("no_instalments"))
    )
    return rows.withColumn("reason", reason).drop("__dup_loan", "__requests", "__inst_loan")


def instalment_deferral_rejects(
    service_requests: DataFrame,
    loan_requests: DataFrame,
    loan_instalments: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Deferral requests that cannot be applied, with the first failing reason."""
    outcomes = deferral_outcomes(service_requests, loan_requests, loan_instalments, as_of)
    return conform(outcomes.where(F.col("reason").isNotNull()), REJECT_COLUMNS)


INSTALMENT_DEFERRAL_REJECTS_SQL = """
WITH r AS (SELECT * FROM service_requests WHERE kind = 'deferral'),
d AS (SELECT loan_no FROM r WHERE loan_no IS NOT NULL GROUP BY loan_no HAVING count(*) > 1),
x AS (
  SELECT r.request_id, r.loan_no,
    CASE WHEN r.loan_no IN (SELECT loan_no FROM d) THEN 'duplicate'
         WHEN l.loan_no IS NULL OR r.person_id IS NULL OR l.person_id IS NULL OR l.person_id <> r.person_id THEN '-20001'
         WHEN l.credit_type = 1 AND (r.n_instalments IS NULL OR r.n_instalments NOT IN (1, 2)) THEN '-20002'
         WHEN l.credit_type = 2 AND (r.n_instalments IS NULL OR r.n_instalments <> 1) THEN '-20003'
         WHEN l.credit_type = 3 AND (r.n_instalments IS NULL OR r.n_instalments <> 1) THEN '-20004'
         WHEN l.credit_type IS NULL OR l.credit_type NOT IN (1, 2, 3) THEN '-20005'
         WHEN r.loan_no NOT IN (SELECT loan_no FROM loan_instalments) THEN 'no_instalments'
    END AS reason
  FROM r LEFT JOIN loan_requests l ON l.loan_no = r.loan_no)
SELECT * FROM x WHERE reason IS NOT NULL
"""


def _new_instalments(accepted: DataFrame) -> DataFrame:
    """The appended instalments: number L+i, due D plus i months, value and
    balance V x (1 + rate) rounded half up to 5 decimals."""
    grown = F.round(F.col("last_value") * (F.lit(1) + F.col("rate")), 5)
    rows = accepted.select(
        "loan_no", "last_no", "last_due", "n", grown.alias("new_value")
    ).withColumn("i", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n"))))
    return rows.select(
        "loan_no",
        (F.col("last_no") + F.col("i")).alias("instalment_no"),
        add_months_keep_end("last_due", F.col("i").cast("int")).alias("due_date"),
        F.col("new_value").alias("value"),
        F.lit(None).cast("date").alias("paid_date"),
        F.lit(None).cast("decimal(18,5)").alias("paid_amount"),
        F.col("new_value").alias("balance"),
        F.lit(None).cast("bigint").alias("pay_method"),
    )


def apply_accepted(current: DataFrame, accepted: DataFrame) -> DataFrame:
    """Applies accepted requests, at most one per loan, to distinct instalments:
    waives the last instalment where due and appends the deferred ones."""
    accepted = accepted.where(F.col("n") >= 1).join(last_instalment_per_loan(current), "loan_no", "inner")
    waived = accepted.where(F.col("waive")).select(
        "loan_no", F.col("last_no").alias("instalment_no"), F.lit(True).alias("__waive")
    )
    updated = current.join(waived, INSTALMENT_KEYS, "left")
    w = F.coalesce(F.col("__waive"), F.lit(False))
    updated = updated.select(
        "loan_no",
        "instalment_no",
        "due_date",
        "value",
        F.when(w, F.col("due_date")).otherwise(F.col("paid_date")).alias("paid_date"),
        F.when(w, F.col("value")).otherwise(F.col("paid_amount")).alias("paid_amount"),
        F.when(w, F.lit(0).cast("decimal(18,5)")).otherwise(F.col("balance")).alias("balance"),
        F.when(w, F.lit(WAIVER_PAY_METHOD).cast("bigint")).otherwise(F.col("pay_method")).alias("pay_method"),
    )
    return conform(updated.unionByName(_new_instalments(accepted)), INSTALMENT_COLUMNS)


def instalment_deferral(
    service_requests: DataFrame,
    loan_requests: DataFrame,
    loan_instalments: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """The next loan_instalments after applying every accepted deferral."""
    current = distinct_instalments(loan_instalments)
    outcomes = deferral_outcomes(service_requests, loan_requests, current, as_of)
    return apply_accepted(current, outcomes.where(F.col("reason").isNull()))


INSTALMENT_DEFERRAL_SQL = f"""
WITH cur AS (SELECT DISTINCT * FROM loan_instalments),
rej AS ({INSTALMENT_DEFERRAL_REJECTS_SQL}),
ly AS (SELECT person_id, count(*) AS n FROM loan_requests
       WHERE requested_on >= DATE '2025-01-01' AND requested_on < DATE '2026-01-01' GROUP BY person_id),
acc AS (
  SELECT r.loan_no, r.n_instalments AS n, coalesce(ly.n, 0) > 1 AS waive,
         CASE WHEN l.credit_type = 1 AND r.n_instalments = 1 THEN 0
              WHEN l.credit_type = 1 THEN 0.005 WHEN l.credit_type = 2 THEN 0.01 ELSE 0.02 END AS rate,
         li.last_no, li.last_due, li.last_value
  FROM service_requests r
  JOIN loan_requests l ON l.loan_no = r.loan_no
  LEFT JOIN ly ON ly.person_id = r.person_id
  JOIN ({LAST_INSTALMENT_PER_LOAN_SQL.replace('loan_instalments', 'cur')}) li ON li.loan_no = r.loan_no
  WHERE r.kind = 'deferral' AND r.request_id NOT IN (SELECT request_id FROM rej))
SELECT c.loan_no, c.instalment_no, c.due_date, c.value,
       CASE WHEN a.loan_no IS NOT NULL THEN c.due_date ELSE c.paid_date END AS paid_date,
       CASE WHEN a.loan_no IS NOT NULL THEN c.value ELSE c.paid_amount END AS paid_amount,
       CASE WHEN a.loan_no IS NOT NULL THEN 0 ELSE c.balance END AS balance,
       CASE WHEN a.loan_no IS NOT NULL THEN 2 ELSE c.pay_method END AS pay_method
FROM cur c LEFT JOIN acc a ON a.loan_no = c.loan_no AND a.last_no = c.instalment_no AND a.waive
UNION ALL
SELECT a.loan_no, a.last_no + i AS instalment_no,
       CASE WHEN a.last_due = last_day(a.last_due) THEN last_day(a.last_due + to_months(CAST(i AS INTEGER)))
            ELSE CAST(a.last_due + to_months(CAST(i AS INTEGER)) AS DATE) END AS due_date,
       CAST(round(a.last_value * (1 + a.rate), 5) AS DECIMAL(18,5)) AS value,
       NULL AS paid_date, NULL AS paid_amount,
       CAST(round(a.last_value * (1 + a.rate), 5) AS DECIMAL(18,5)) AS balance, NULL AS pay_method
FROM (SELECT *, unnest(range(1, n + 1)) AS i FROM acc) a
"""

DEFERRED_TABLE = "loan_instalments"
DEFERRAL_REJECT_TABLE = "deferral_rejects"


def write_deferrals(tables: Tables, store: TableStore, as_of: dt.date, run_id: str) -> dict[str, str]:
    """Validates the whole batch, then writes the next instalments and the
    rejects as new versions; returns the versions to publish."""
    nxt = instalment_deferral(tables.service_requests, tables.loan_requests, tables.loan_instalments, as_of)
    rejects = instalment_deferral_rejects(tables.service_requests, tables.loan_requests, tables.loan_instalments, as_of)
    inst_path = store.write(nxt, DEFERRED_TABLE, run_id)
    written = store.read_version(inst_path)
    if written.groupBy(*INSTALMENT_KEYS).count().where(F.col("count") > 1).limit(1).count():
        raise ValueError("deferral produced repeated instalment keys; nothing published")
    reject_path = store.write(rejects, DEFERRAL_REJECT_TABLE, run_id)
    return {DEFERRED_TABLE: inst_path, DEFERRAL_REJECT_TABLE: reject_path}


def apply_deferrals(tables: Tables, store: TableStore, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Writes and publishes the deferral tables; returns the new instalments."""
    run_id = new_run_id()
    versions = write_deferrals(tables, store, as_of, run_id)
    store.publish(versions, run_id)
    return conform(store.read_version(versions[DEFERRED_TABLE]), INSTALMENT_COLUMNS)


# ------------------------------------------------------------ in sequence


SEQUENCE_COLUMNS = INSTALMENT_COLUMNS + ", added_by bigint, waived_by bigint"
# An accepted request and what it found: the loan's last number and latest due date,
# and the value of the instalments that it adds.
_STEP = "struct<request_id:bigint,n:bigint,waive:boolean,last_no:bigint,last_due:date,value:decimal(18,5)>"
_STATE = f"struct<last_no:bigint,last_due:date,value:decimal(18,5),steps:array<{_STEP}>>"


def sequence_outcomes(requests: DataFrame, loan_requests: DataFrame, loan_instalments: DataFrame, as_of: dt.date) -> DataFrame:
    """Every deferral request with ``reason`` (null when accepted), where several
    requests may name one loan. No request can make another one valid or invalid."""
    has_instalments = loan_instalments.select("loan_no").distinct().withColumn("__found", F.lit(True))
    rows = checked_requests(requests, loan_requests, as_of).join(has_instalments, "loan_no", "left")
    missing = F.when(F.col("__found").isNull(), F.lit("no_instalments"))
    return rows.withColumn("reason", F.coalesce("static_reason", missing)).drop("__found")


def _apply_request(state: Column, request: Column) -> Column:
    """What a loan's instalments end with after one more request."""
    value = F.round(state["value"] * (F.lit(1) + request["rate"]), 5)
    found = F.struct(request["request_id"], request["n"], request["waive"], state["last_no"], state["last_due"], value)
    return F.struct(
        state["last_no"] + request["n"],
        add_months_keep_end(state["last_due"], request["n"].cast("int")),
        value,
        F.concat(state["steps"], F.array(found.cast(_STEP))),
    ).cast(_STATE)


def instalments_in_sequence(
    requests: DataFrame, loan_requests: DataFrame, loan_instalments: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """The instalments after all deferral requests, applied in order of arrival, each to
    what the earlier ones left; with the request that added and the one that waived each.

    A request needs only the last number, the latest due date and the last value of its
    loan, so one loan's requests are folded over these three, and the instalments
    themselves are joined once. Requests on different loans never interact.
    """
    current = distinct_instalments(loan_instalments)
    accepted = sequence_outcomes(requests, loan_requests, current, as_of).where(F.col("reason").isNull())
    arrived = F.struct("received_at", "request_id", F.col("n"), "rate", "waive")
    per_loan = accepted.groupBy("loan_no").agg(F.array_sort(F.collect_list(arrived)).alias("requests"))
    start = F.struct("last_no", "last_due", "last_value", F.array()).cast(_STATE)
    folded = per_loan.join(last_instalment_per_loan(current), "loan_no").select(
        "loan_no", "last_no", F.aggregate("requests", start, _apply_request)["steps"].alias("steps")
    )
    first = F.col("steps")[0]
    waived = folded.select(
        "loan_no", F.col("last_no").alias("instalment_no"), F.when(first["waive"], first["request_id"]).alias("waived_by")
    )
    kept = current.join(waived, INSTALMENT_KEYS, "left").withColumn("added_by", F.lit(None).cast("bigint"))

    with_next = F.transform("steps", lambda step, i: F.struct(step.alias("step"), F.get("steps", i + 1).alias("next")))
    steps = folded.select("loan_no", F.explode(with_next).alias("s")).select("loan_no", "s.step.*", "s.next")
    steps = steps.withColumn("i", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n"))))
    added = steps.select(
        "loan_no",
        (F.col("last_no") + F.col("i")).alias("instalment_no"),
        add_months_keep_end("last_due", F.col("i").cast("int")).alias("due_date"),
        "value",
        F.col("value").alias("balance"),
        F.col("request_id").alias("added_by"),
        F.when((F.col("i") == F.col("n")) & F.col("next.waive"), F.col("next.request_id")).alias("waived_by"),
    )
    rows = kept.unionByName(added, allowMissingColumns=True)
    is_waived = F.col("waived_by").isNotNull()
    paid = {"paid_date": F.col("due_date"), "paid_amount": F.col("value"), "balance": F.lit(0), "pay_method": F.lit(WAIVER_PAY_METHOD)}
    return conform(rows.withColumns({c: F.when(is_waived, v).otherwise(F.col(c)) for c, v in paid.items()}), SEQUENCE_COLUMNS)


def deferral_requests_in_sequence(
    service_requests: DataFrame,
    loan_requests: DataFrame,
    loan_instalments: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """The instalments after the deferrals among all service requests, in order of arrival."""
    requests = service_requests.where(F.col("kind") == "deferral")
    return conform(instalments_in_sequence(requests, loan_requests, loan_instalments, as_of), INSTALMENT_COLUMNS)


# ------------------------------------------------------------ loan batch


def loan_batch_run(tables: Tables, store: TableStore, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Applies the loyalty and deferral requests of the batch, writing the
    reward table, the next instalments and the rejects; returns outcome counts.
    All tables are published together, after every check has passed."""
    run_id = new_run_id()
    versions = write_loyalty(tables, store, run_id)
    versions |= write_deferrals(tables, store, as_of, run_id)
    store.publish(versions, run_id)
    loyalty = loyalty_request_match(tables.service_requests, tables.people).select(
        F.lit("loyalty").alias("kind"),
        F.when(F.col("status") == "ok", "accepted").otherwise(F.col("status")).alias("status"),
    )
    deferral = deferral_outcomes(tables.service_requests, tables.loan_requests, tables.loan_instalments, as_of).select(
        F.lit("deferral").alias("kind"), F.coalesce(F.col("reason"), F.lit("accepted")).alias("status")
    )
    out = loyalty.unionByName(deferral).groupBy("kind", "status").agg(F.count(F.lit(1)).alias("requests"))
    return conform(out, "kind string, status string, requests bigint")


# ------------------------------------------------------------ runners


def run_loyalty_request_match(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return loyalty_request_match(t.service_requests, t.people)


def run_loan_loyalty_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    return loan_loyalty_upsert(Tables(spark, base_dir), lasting_store(spark, "loan_loyalty_upsert", base_dir))


def run_instalment_deferral(spark: SparkSession, base_dir: str) -> DataFrame:
    return apply_deferrals(Tables(spark, base_dir), job_store(spark, "instalment_deferral"))


def run_instalment_deferral_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return instalment_deferral_rejects(t.service_requests, t.loan_requests, t.loan_instalments)


def run_deferral_requests_in_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    out = deferral_requests_in_sequence(t.service_requests, t.loan_requests, t.loan_instalments)
    store = job_store(spark, "deferral_requests_in_sequence")
    run_id = new_run_id()
    path = store.write(out, DEFERRED_TABLE, run_id)
    store.publish({DEFERRED_TABLE: path}, run_id)
    return conform(store.read_version(path), INSTALMENT_COLUMNS)


def run_instalments_in_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies the table of deferral requests; writes the next instalments and the
    rejected requests with their reasons, and returns the instalments."""
    t = Tables(spark, base_dir)
    feeds = t.deferral_requests, t.loan_requests, t.loan_instalments
    store, run_id = job_store(spark, "instalments_in_sequence"), new_run_id()
    rejects = sequence_outcomes(*feeds, DEFAULT_AS_OF).where(F.col("reason").isNotNull())
    versions = {
        DEFERRED_TABLE: store.write(instalments_in_sequence(*feeds), DEFERRED_TABLE, run_id),
        DEFERRAL_REJECT_TABLE: store.write(conform(rejects, REJECT_COLUMNS), DEFERRAL_REJECT_TABLE, run_id),
    }
    store.publish(versions, run_id)
    return conform(store.read(DEFERRED_TABLE), SEQUENCE_COLUMNS)


def run_instalment_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    return instalment_statement(Tables(spark, base_dir).loan_instalments)


def run_instalment_statement_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return instalment_statement_totals(Tables(spark, base_dir).loan_instalments)


def run_last_instalment_per_loan(spark: SparkSession, base_dir: str) -> DataFrame:
    return last_instalment_per_loan(Tables(spark, base_dir).loan_instalments)


def run_customer_loan_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customer_loan_activity(t.people, t.loan_requests)


def run_loan_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return loan_batch_run(Tables(spark, base_dir), job_store(spark, "loan_batch_run"))
