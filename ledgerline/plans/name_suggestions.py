"""Suggests customers for loyalty requests whose typed name matches nobody."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.schema import conform
from ledgerline.plans.loans import LOYALTY_REQUEST_MATCH_SQL, loyalty_request_match
from ledgerline.sources.tables import Tables

MAX_EDITS = 2
SUGGESTION_COLUMNS = "request_id bigint, person_id bigint, edits int"


def _plain_letters() -> tuple[str, str]:
    """Every character that is one letter with marks, and these letters without them."""
    marked, plain = [], []
    for char in map(chr, range(0xC0, sys.maxunicode + 1)):
        kept = [c for c in unicodedata.normalize("NFD", char) if not unicodedata.category(c).startswith("M")]
        if len(kept) == 1 and kept[0] != char:
            marked.append(char)
            plain.append(kept[0])
    return "".join(marked), "".join(plain)


def clean_name(name: Column) -> Column:
    """``name`` in upper case, without marks on its letters, outer white space or runs of
    inner white space. Syllables of Korean script stay whole."""
    bare = F.regexp_replace(F.translate(name, *_plain_letters()), r"\p{M}+", "")
    spaced = F.regexp_replace(F.upper(bare), r"\p{IsWhite_Space}+", " ")
    return F.trim(spaced)


def _names_within(wanted: DataFrame, known: DataFrame, max_edits: int) -> DataFrame:
    """All pairs of a ``wanted`` and a ``known`` name that at most ``max_edits`` edits turn
    into each other.

    Known names are cut into one part more than there are edits, so one part stays whole.
    It then stands in the wanted name, shifted by no more than the edits before and after
    it allow. Names meet on their length and such a part; only these are compared.
    """
    parts = max_edits + 1
    n = F.length("known")
    cuts = [F.floor(n * i / parts).cast("int") for i in range(parts + 1)]
    pieces = F.array(*[F.struct(F.lit(i).alias("part"), F.substring("known", cuts[i] + 1, cuts[i + 1] - cuts[i]).alias("piece")) for i in range(parts)])
    known = known.select("known", n.alias("n"), F.inline(pieces))

    edits = range(-max_edits, max_edits + 1)
    places = [
        F.struct(F.lit(part).alias("part"), F.lit(longer).alias("longer"), F.lit(shift).alias("shift"))
        for part in range(parts)
        for longer in edits
        for shift in edits
        if abs(shift) + abs(longer - shift) <= max_edits
    ]
    size = F.length("wanted")
    begin = F.floor(F.col("n") * F.col("part") / parts).cast("int")
    end = F.floor(F.col("n") * (F.col("part") + 1) / parts).cast("int")
    wanted = (
        wanted.select("wanted", F.inline(F.array(*places)))
        .withColumn("n", size - F.col("longer"))
        .withColumns({"from": begin + F.col("shift"), "size": end - begin})
        .where((F.col("n") >= 0) & (F.col("from") >= 0) & (F.col("from") + F.col("size") <= size))
        .select("wanted", "n", "part", F.substring("wanted", F.col("from") + 1, F.col("size")).alias("piece"))
        .distinct()
    )
    near = wanted.join(known, ["n", "part", "piece"]).withColumn("edits", F.levenshtein("wanted", "known", max_edits))
    return near.where("edits >= 0").select("wanted", "known", "edits").distinct()


def loyalty_request_suggestions(service_requests: DataFrame, people: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """For each loyalty request that matched nobody, all customers whose full name is at most
    ``max_edits`` single characters away, whatever the case, accents and stray spaces.

    Each different name is compared once, however many requests or customers bear it.
    A request without a name has no suggestion.
    """
    unmatched = loyalty_request_match(service_requests, people).where("status = 'not_found'")
    requests = unmatched.select("request_id", clean_name(F.col("customer_name")).alias("wanted")).where("wanted != ''")
    full_name = F.concat_ws(" ", "first_name", "middle_name", "surname", "second_surname")
    named = people.select("person_id", clean_name(full_name).alias("known"))
    near = _names_within(requests.select("wanted").distinct(), named.select("known").distinct(), max_edits)
    return conform(near.join(requests, "wanted").join(named, "known"), SUGGESTION_COLUMNS)


def _clean_sql(name: str) -> str:
    return f"trim(regexp_replace(upper(strip_accents({name})), '[\\s\\p{{Z}}]+', ' ', 'g'))"


LOYALTY_REQUEST_SUGGESTIONS_SQL = f"""
WITH m AS ({LOYALTY_REQUEST_MATCH_SQL}),
r AS (SELECT request_id, {_clean_sql("customer_name")} AS wanted FROM m WHERE status = 'not_found'),
p AS (SELECT person_id, {_clean_sql("concat_ws(' ', first_name, middle_name, surname, second_surname)")} AS known FROM people)
SELECT request_id, person_id, levenshtein(wanted, known) AS edits FROM r CROSS JOIN p
WHERE wanted != '' AND levenshtein(wanted, known) <= {MAX_EDITS}
"""


def run_loyalty_request_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return loyalty_request_suggestions(t.service_requests, t.people)
