"""One register of persons across the group, whose keys never change.

Customers bring their own keys. Everybody else gets the next free key when first
loaded, and keeps it in all later loads. The register is a Parquet folder that lasts
between runs: a load appends the persons it adds and the next free key after them,
and neither reads nor rewrites anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.quality import dense_keys
from ledgerline.sources.store import lasting_folder
from ledgerline.sources.tables import Tables

PERSON_COLUMNS = "person_id bigint, run bigint, source string"
NEXT_KEY_COLUMNS = "source string, next_key bigint"


class PersonRegister:
    """The register kept under ``folder``, empty at first."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.persons_path, self.next_key_path = f"{folder}/persons", f"{folder}/next_key"
        for path, columns in ((self.persons_path, PERSON_COLUMNS), (self.next_key_path, NEXT_KEY_COLUMNS)):
            spark.createDataFrame([], columns).write.mode("ignore").parquet(path)

    def persons(self) -> DataFrame:
        return self.spark.read.schema(PERSON_COLUMNS).parquet(self.persons_path)

    def next_key(self) -> int:
        """The recorded next free key, or the one after the largest key in use where
        that is further on, as after a load that was stopped before it was recorded."""
        recorded = self.spark.read.schema(NEXT_KEY_COLUMNS).parquet(self.next_key_path).agg(F.max("next_key")).first()[0]
        used = self.persons().agg(F.max("person_id")).first()[0]
        return max(recorded or 1, (used or 0) + 1)

    def load_with_keys(self, persons: DataFrame, source: str) -> None:
        """Adds ``persons`` (``person_id``, ``run``) whose key is new, under that key."""
        supplied = persons.select("person_id", "run")
        given = self.persons().where(F.col("source") != source)
        if not given.join(supplied, "person_id", "left_semi").isEmpty():
            raise ValueError(f"the {source} load supplies keys that other persons hold; nothing loaded")
        self._append(supplied.join(self.persons().select("person_id"), "person_id", "left_anti"), source)

    def load_without_keys(self, runs: DataFrame, source: str) -> None:
        """Adds each national id of ``runs`` (``run``) that the register lacks, once, and
        gives the next free keys in ascending order of the ids. Nulls add nothing."""
        new = runs.select("run").join(self.persons().select("run"), "run", "left_anti")
        self._append(dense_keys(new, "run", self.next_key(), 1).withColumnRenamed("key", "person_id"), source)

    def _append(self, added: DataFrame, source: str) -> None:
        rows = added.select("person_id", "run", F.lit(source).alias("source"))
        rows.write.mode("append").parquet(self.persons_path)
        record = self.spark.createDataFrame([(source, self.next_key())], NEXT_KEY_COLUMNS)
        record.coalesce(1).write.mode("append").parquet(self.next_key_path)


def person_register(people: DataFrame, staff: DataFrame, register: PersonRegister) -> DataFrame:
    """Loads customers, then staff, then their dependants; returns the register."""
    register.load_with_keys(people, "people")
    register.load_without_keys(staff, "staff")
    register.load_without_keys(staff.select(F.explode("dependant_runs").alias("run")), "dependant")
    return register.persons()


PERSON_REGISTER_SQL = """
WITH s AS (SELECT DISTINCT run FROM staff WHERE run IS NOT NULL AND run NOT IN (SELECT run FROM people)),
d AS (SELECT DISTINCT run FROM (SELECT unnest(dependant_runs) AS run FROM staff)
      WHERE run IS NOT NULL AND run NOT IN (SELECT run FROM people) AND run NOT IN (SELECT run FROM s)),
added AS (SELECT run, 'staff' AS source, 1 AS load FROM s UNION ALL SELECT run, 'dependant', 2 FROM d)
SELECT person_id, run, 'people' AS source FROM people
UNION ALL
SELECT (SELECT coalesce(max(person_id), 0) FROM people) + row_number() OVER (ORDER BY load, run), run, source FROM added
"""


def run_person_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """The register of the tables of ``base_dir``, kept from run to run."""
    tables = Tables(spark, base_dir)
    return person_register(tables.people, tables.staff, PersonRegister(spark, lasting_folder(spark, "person_register", base_dir)))
