"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.store import new_run_id, shared_dir


def new_folder(df: DataFrame, name: str) -> str:
    """A folder of its own for this run, under the shared checkpoint folder."""
    return f"{shared_dir(df.sparkSession)}/ledgerline/{name}/{new_run_id()}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read back: later steps
    neither repeat its work nor lose it with an executor. The files stay until
    the folder's owner clears it, as the result may be read at any later time."""
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_rows(documents: DataFrame) -> DataFrame:
    """Each document packed in the one column ``row``. Decisions can then be joined to it
    under any names, and ``select("row.*")`` gives the document back as it was."""
    return documents.select(F.struct("*").alias("row"))


def replace_tags(html: Column, tags: str, by: str, others: str = "") -> Column:
    """``html`` with everything that matches ``tags``, a pattern that ends with ``[^>]*>``, or
    ``others`` replaced. What follows the last ``>`` holds no tag and is left out of the
    search, which would take quadratic time on a long page of ``<``.

    The page is an argument of a lambda, so that ``html`` is computed once, however often
    it is used here and however many of these calls are nested."""

    def replaced(page: Column) -> Column:
        rest = F.substring_index(page, ">", -1)
        head = F.left(page, F.length(page) - F.length(rest))
        return F.concat(F.regexp_replace(head, f"{tags}|{others}" if others else tags, by), F.regexp_replace(rest, others, by) if others else rest)

    return F.transform(F.array(html), replaced)[0]
