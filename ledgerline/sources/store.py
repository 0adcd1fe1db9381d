"""Versioned table storage with all-or-nothing publishing.

Parquet files cannot be updated in place, and overwriting a path that the
same plan reads deletes its input before it is read. So every write goes to a
new version folder under the table's root, and a table only becomes current
when a row naming that version is appended to the store's publish log. A job
that writes several tables publishes them in one append after its checks
pass: a failed or stopped run leaves unpublished versions that no reader sees,
and a rerun simply writes and publishes fresh versions.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLISH_LOG = "_published"


def new_run_id() -> str:
    """Sortable, unique id of one run: UTC time to microseconds plus a nonce."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is the ``spark.checkpoint.dir`` setting, else the folder already given
    to ``SparkContext.setCheckpointDir``, else a folder under the session's
    warehouse directory (shared storage on a cluster). Never a machine-local
    temporary folder, which would be lost with its executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_ledgerline"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the shared folder and cuts its lineage, so a lost
    executor does not force a recomputation from the sources. The checkpoint
    folder is set from :func:`shared_dir` only when none is set yet."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(df.sparkSession)}/checkpoints")
    return df.checkpoint()


class TableStore:
    """Tables under ``root``: ``root/<table>/run=<run_id>/`` plus a publish log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version_path(self, table: str, run_id: str) -> str:
        return f"{self.root}/{table}/run={run_id}"

    def write(
        self,
        df: DataFrame,
        table: str,
        run_id: str,
        partition_by: list[str] | None = None,
    ) -> str:
        """Writes ``df`` as a new, unpublished version of ``table``. A version that
        exists is never written again, so no write can destroy what a plan reads."""
        path = self.version_path(table, run_id)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        try:
            writer.parquet(path)
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_ALREADY_EXISTS":
                raise ValueError(f"refusing to write {path}: this version exists") from exc
            raise
        return path

    def publish(self, versions: dict[str, str], run_id: str) -> None:
        """Makes all ``versions`` (table -> path) current in a single append."""
        rows = [(t, p, run_id) for t, p in sorted(versions.items())]
        log = self.spark.createDataFrame(rows, "table_name string, path string, run_id string")
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/{PUBLISH_LOG}")

    def current_path(self, table: str) -> str | None:
        log_path = f"{self.root}/{PUBLISH_LOG}"
        try:
            log = self.spark.read.schema("table_name string, path string, run_id string").parquet(log_path)
            row = (
                log.where(F.col("table_name") == table)
                .orderBy(F.col("run_id").desc())
                .select("path")
                .first()
            )
        except Exception as exc:  # the log does not exist before the first publish
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return row["path"] if row else None

    def read(self, table: str) -> DataFrame:
        path = self.current_path(table)
        if path is None:
            raise FileNotFoundError(f"table {table} has no published version under {self.root}")
        return self.spark.read.parquet(path)

    def read_version(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)


def job_store(spark: SparkSession, job: str, root: str | None = None) -> TableStore:
    """The store of one job: under ``root`` when given, else a new folder in
    the shared checkpoint folder."""
    if root is None:
        root = f"{shared_dir(spark)}/ledgerline/{job}/{new_run_id()}"
    return TableStore(spark, root)


def lasting_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder in the shared one where ``job`` keeps the tables that it builds from
    the feeds in ``source`` and continues in later runs."""
    return f"{shared_dir(spark)}/ledgerline/{job}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def lasting_store(spark: SparkSession, job: str, source: str) -> TableStore:
    """The store in which ``job`` refreshes the tables that it builds from ``source``."""
    return TableStore(spark, lasting_folder(spark, job, source))
