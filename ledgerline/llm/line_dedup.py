"""Drops lines that a site repeats on many of its pages.

The pages of a host are counted, and for each line the pages that contain it. A
line on more than ``MOST_PAGES`` of its host's pages is boilerplate there, such as
menus, notices and footers, and goes from all of them; the same line may stay on
another site. A page with L lines adds L to these counts, so a host can have at most
L / ``MOST_PAGES`` boilerplate lines for an average L: a short list that travels to
the pages, whatever the size of the host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.shared import replace_tags
from ledgerline.llm.url_reputation import url_parts

MOST_PAGES = 0.1
#: A line on one page alone repeats nothing, however small its site.
LEAST_REPEATS = 2

#: As in browsers, what is never closed hides the rest of the page.
HIDDEN = r"(?is)<(?:(script|style|title)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z))"
BREAKS = r"(?i)</?(p|br|div|li|ul|ol|nav|h\d|tr|td|table|article|section|header|footer|main|body)\b[^>]*>"
TAGS = r"<[^>]*>"


def page_lines(html: Column) -> Column:
    """The lines of a page's visible text, trimmed, without blank ones; null for null."""
    text = replace_tags(replace_tags(F.regexp_replace(html, HIDDEN, ""), BREAKS, "\n"), TAGS, "")
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&nbsp;", " "), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.filter(F.transform(F.split(text, "\n"), lambda x: F.trim(x)), lambda x: x != "")


def line_key(line: Column) -> Column:
    """Lines that differ only in case or white space are the same."""
    return F.xxhash64(F.lower(F.regexp_replace(line, r"\s+", " ")))


def site_boilerplate(pages: DataFrame) -> DataFrame:
    """``host`` and ``boilerplate``, the keys of its boilerplate lines, from pages with
    ``host`` and ``keys`` (of their lines)."""
    on_pages = (
        pages.select("host", F.explode(F.array_distinct("keys")).alias("key"))
        .groupBy("host", "key")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= LEAST_REPEATS)
    )
    totals = pages.groupBy("host").agg(F.count("*").alias("total"))
    frequent = on_pages.join(totals, "host").where(F.col("n") > F.col("total") * MOST_PAGES)
    return frequent.groupBy("host").agg(F.collect_list("key").alias("boilerplate"))


def without_boilerplate(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``, ``html``): ``page_id``, ``host``,
    ``text`` (the lines that stay, one below the other), ``n_lines`` and ``n_dropped``.

    A null page has a null text and no lines; it still counts as a page of its host. Null
    urls share the empty host. Repeated rows count as pages of their own.
    """
    lines = pages.select("page_id", url_parts(F.col("url"))[0].alias("host"), page_lines(F.col("html")).alias("lines"))
    keys = F.transform(F.coalesce("lines", F.array().cast("array<string>")), line_key)
    frequent = site_boilerplate(lines.select("host", keys.alias("keys")))
    kept = F.when(F.col("boilerplate").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda x: ~F.array_contains("boilerplate", line_key(x)))
    )
    n_lines = F.coalesce(F.size("lines"), F.lit(0))
    return (
        lines.join(frequent, "host", "left")
        .withColumn("kept", kept)
        .select(
            "page_id",
            "host",
            F.when(F.col("lines").isNotNull(), F.array_join("kept", "\n")).alias("text"),
            F.greatest(n_lines, F.lit(0)).alias("n_lines"),
            F.greatest(n_lines - F.coalesce(F.size("kept"), F.lit(0)), F.lit(0)).alias("n_dropped"),
        )
    )


def run_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The text of every page without the boilerplate of its site."""
    return without_boilerplate(spark.read.parquet(f"{sf_dir}/pages.parquet"))
