"""Code-to-label lookups against the ``ref_codes`` reference list.

Spark picks the join from the list's real size: a short list is broadcast and the
large side is not shuffled for a label, a long one is merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def code_list(ref: DataFrame, list_name: str, *extra: str) -> DataFrame:
    """``(code, label, *extra)`` of one list.

    The reference list holds one row per ``(list_name, code)``, so a lookup
    adds no rows; it is filtered, not deduplicated, to keep lookups free of
    an extra shuffle stage.
    """
    return ref.where(F.col("list_name") == list_name).select("code", "label", *extra)


def with_label(
    df: DataFrame,
    ref: DataFrame,
    list_name: str,
    code_col: str | Column,
    label_col: str,
    how: str = "left",
) -> DataFrame:
    """Adds ``label_col``, the label of ``code_col`` in ``list_name``.

    ``how="inner"`` keeps only rows whose code is listed; ``"left"`` keeps all
    rows, with a null label when the code is null or unlisted.
    """
    codes = code_list(ref, list_name).select(
        F.col("code").alias(f"__{label_col}_code"), F.col("label").alias(label_col)
    )
    key = F.col(code_col) if isinstance(code_col, str) else code_col
    joined = df.join(codes, key == F.col(f"__{label_col}_code"), how)
    return joined.drop(f"__{label_col}_code")
