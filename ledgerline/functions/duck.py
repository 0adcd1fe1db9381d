"""DuckDB SQL fragments used by the reference SQL that checks each job.

DuckDB lacks some of the dialect functions the jobs rely on, so the checking
SQL spells them out from primitives.
"""

from __future__ import annotations


def initcap(expr: str) -> str:
    """Capitalise a letter that starts the text or follows a non letter/digit;
    lower-case every other letter."""
    s = f"lower({expr})"
    return (
        f"CASE WHEN {expr} IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length({s}) + 1), "
        f"lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr({s}, i - 1, 1), '[\\p{{L}}\\p{{N}}]') "
        f"THEN upper(substr({s}, i, 1)) ELSE substr({s}, i, 1) END), '') END"
    )


def nz(expr: str) -> str:
    """Null as empty text."""
    return f"coalesce(CAST({expr} AS VARCHAR), '')"


def grouped_whole(expr: str) -> str:
    """Whole number rounded half away from zero with ',' between thousands."""
    return f"format('{{:,}}', CAST(round({expr}, 0) AS BIGINT))"


def rounded_ratio(num_cents: str, den_cents: str) -> str:
    """round(num / den) half away from zero in exact integer arithmetic (den > 0)."""
    n = f"CAST({num_cents} AS HUGEINT)"
    d = f"CAST({den_cents} AS HUGEINT)"
    return f"(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})))"
