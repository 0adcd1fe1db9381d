"""Gives a job's result its declared output columns and types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def parse_columns(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Selects the columns named in ``ddl``, in order, cast to their types."""
    schema = parse_columns(ddl)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
