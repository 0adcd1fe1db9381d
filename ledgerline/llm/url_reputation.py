"""Judges urls by rules and, where none fits, by the reputation of their host.

Labelled documents teach which kinds of characters bad texts are made of. Each page's
text then has an outcome, good or bad, that counts by its certainty: a page with hardly
any text counts for hardly anything. A host's share of bad pages is shrunk towards that
of its registered domain, the domain's towards that of its suffix, and the suffix's
towards the share of all pages. Each step is a beta-binomial model whose prior strength
is estimated from how much the shares at that level differ. A url is blocked when the
lower bound of its host's share is above ``MOST_BAD``: few pages prove little, so a new
host takes on the standing of its domain.
"""

from __future__ import annotations

from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.shared import replace_tags, stored


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


#: Rules kept by hand. A rule fits its host and all subdomains where the url's path starts with the rule's.
RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
MOST_BAD = 0.3
#: The chance that a host's share of bad pages is below its lower bound, and the steps in which the bound is sought.
CAUTION = 0.05
STEPS = 128
#: Labelled documents to learn from, at most: the seven rates of each outcome hardly change with more.
EXAMPLES = 20_000
#: The share of bad pages where nothing is known, which counts as one page.
PRESUMED = 0.05
#: Kinds of characters; all others are one more kind.
KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:", "!?", "'\"()-/", "#$%&*+<=>@[\\]^_`{|}~")
#: Characters are not independent, so a text proves no more than this number of them would.
PROOF = 100
#: Second-level suffixes such as co.uk: a general word before a country's code.
SUFFIX = r"((?:^|\.)(?:(?:co|com|org|net|ac|gov|edu)\.[a-z]{2}|[^.]+))$"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case, with any port) and path of a url; both
    empty when it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.regexp_extract(url, pattern, 1)
    path = F.regexp_extract(url, pattern, 2)
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def rule_for(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as text such as ``net/es/``, and its verdict; null if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, F.lit(rule.host + rule.path)).otherwise(name)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``bad`` (labelled as of low quality) of up to ``EXAMPLES`` labelled
    documents, chosen by a hash of their id."""
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", (F.col("quality") == 0).alias("bad"))
    some = known.orderBy(F.xxhash64("doc_id"), "doc_id", "bad").limit(EXAMPLES)
    return documents.select("doc_id", "text").join(some, "doc_id").select("text", "bad")


def _kinds(texts: DataFrame) -> DataFrame:
    """Replaces ``text`` by ``n``, its length, and ``kinds``, how many characters are of each kind."""
    n = F.length("text")
    sizes = texts.withColumns({"n": n, "counts": F.array(*[n - F.length(F.translate("text", kind, "")) for kind in KINDS])})
    rest = F.col("n") - F.aggregate("counts", F.lit(0), lambda total, count: total + count)
    return sizes.withColumn("kinds", F.concat("counts", F.array(rest))).drop("text", "counts")


def kind_weights(examples: DataFrame) -> list[float]:
    """For each kind of character, how much more of it bad texts hold than good ones (the
    logarithm of the ratio). All are 0 unless ``examples`` has both sorts."""
    texts = _kinds(examples.select("bad", F.regexp_replace("text", r"\s+", " ").alias("text"))).where("n > 0 AND bad IS NOT NULL")
    places = range(len(KINDS) + 1)
    shares = [F.sum(F.col("kinds")[i] / F.col("n")).alias(f"share{i}") for i in places]
    rates = {r["bad"]: [(r[f"share{i}"] + 0.01) / (r["texts"] + 0.01 * len(places)) for i in places] for r in texts.groupBy("bad").agg(F.count("*").alias("texts"), *shares).collect()}
    if len(rates) < 2:
        return [0.0 for _ in places]
    return [log(bad / good) for bad, good in zip(rates[True], rates[False])]


def page_outcomes(pages: DataFrame, weights: list[float]) -> DataFrame:
    """``host``, ``n`` (how certain the page's outcome is, 0 to 1) and ``bad`` (the same if
    the outcome is bad, else 0)."""
    text = F.replace(replace_tags(F.col("html"), r"<[^>]*>", " ", others=r"\s+"), F.lit("&amp;"), F.lit("&"))
    texts = _kinds(pages.select(url_parts(F.col("url"))[0].alias("host"), F.coalesce(text, F.lit("")).alias("text")))
    evidence = sum((F.col("kinds")[i] * weight for i, weight in enumerate(weights)), F.lit(0.0)) * PROOF / (F.col("n") + PROOF)
    sure = F.abs(F.tanh(evidence / 2))
    return texts.select("host", sure.alias("n"), F.when(evidence > 0, sure).otherwise(0.0).alias("bad"))


def _strength(groups: DataFrame) -> float:
    """How many pages the prior of a level counts for: the moment estimate from the
    spread of ``bad / n`` around ``prior``, between 1 and 1000."""
    var = F.col("prior") * (1 - F.col("prior"))
    off = F.try_divide(F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2), F.col("n") * var)
    spread, count, pages = groups.where("n > 0").agg(F.sum(off), F.count("*"), F.sum("n")).first()
    if not count or spread is None or pages <= count:
        return 1000.0
    alike = (spread - count) / (pages - count)
    return min(1000.0, max(1.0, 1 / alike - 1)) if alike > 0 else 1000.0


def _shrunk(groups: DataFrame) -> DataFrame:
    """Adds the posterior of each group: its mean ``share`` and its ``weight`` in pages."""
    strength = _strength(groups)
    weight = F.col("n") + strength
    return groups.withColumns({"share": (F.col("bad") + F.col("prior") * strength) / weight, "weight": weight})


def lower_bound(share: Column, weight: Column) -> Column:
    """The ``CAUTION`` quantile of the beta distribution with mean ``share`` and parameters
    that add up to ``weight``, rounded down to one of ``STEPS`` steps around the mean."""
    a, b = share * weight, (1 - share) * weight
    reach = 8 * F.sqrt(share * (1 - share) / (weight + 1))
    low, high = F.greatest(share - reach, F.lit(0.0)), F.least(share + reach, F.lit(1.0))
    width = (high - low) / STEPS

    def pole(x: Column, power: Column) -> Column:
        """How much larger x^(power - 1) is on average over a step than in its middle ``x``,
        where it grows without bound towards 0."""
        half = width / 2 / x
        mean = (F.pow(1 + half, power) - F.pow(F.greatest(1 - half, F.lit(0.0)), power)) / (2 * half * power)
        return F.when(power < 1, mean).otherwise(1.0)

    def density(step: Column) -> Column:
        x = low + (step + 0.5) * width
        middle = F.exp((a - 1) * F.ln(x / share) + (b - 1) * F.ln((1 - x) / (1 - share)))
        return middle * pole(x, a) * pole(1 - x, b)

    densities = F.transform(F.sequence(F.lit(0), F.lit(STEPS - 1)), density)
    total = F.aggregate(densities, F.lit(0.0), lambda done, d: done + d)
    start = F.struct(F.lit(0.0).alias("done"), F.lit(0).alias("steps"))
    below = F.aggregate(
        densities,
        start,
        lambda s, d: F.struct((s["done"] + d).alias("done"), (s["steps"] + (s["done"] + d <= CAUTION * total).cast("int")).alias("steps")),
    )
    return low + below["steps"] * width


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``host``, ``share`` (of bad pages) and ``least`` (its lower bound) for every host
    in ``outcomes`` (``host``, ``n``, ``bad``, as from :func:`page_outcomes`)."""
    name = F.regexp_replace("host", r":\d*$", "")
    suffix = F.regexp_replace(F.regexp_extract(name, SUFFIX, 1), r"^\.", "")
    domain = F.regexp_extract(name, r"([^.]*\.?)" + SUFFIX, 0)
    address = name.rlike(r"^[\d.]+$|^\[")
    hosts = (
        outcomes.groupBy("host")
        .agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        .withColumn("domain", F.when(address, name).otherwise(domain))
        .withColumn("suffix", F.when(address, F.lit("")).otherwise(suffix))
    )
    hosts = stored(hosts, "host-outcomes")
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    bad, n = suffixes.agg(F.sum("bad"), F.sum("n")).first()
    suffixes = _shrunk(suffixes.withColumn("prior", F.lit(((bad or 0) + PRESUMED) / ((n or 0) + 1))))
    domains = _shrunk(domains.join(suffixes.select("suffix", F.col("share").alias("prior")), "suffix"))
    hosts = _shrunk(hosts.join(domains.select("suffix", "domain", F.col("share").alias("prior")), ["suffix", "domain"]))
    return hosts.select("host", "share", lower_bound(F.col("share"), F.col("weight")).alias("least"))


def judge_urls(pages: DataFrame, examples: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or
    ``block``: the rule's, else by reputation), ``bad_share`` and ``bad_share_least`` of the host.
    ``examples`` are texts with their outcome (``text``, ``bad``).

    Null urls and urls without ``://`` share the empty host. Null or empty pages have no
    outcome but are judged like all others. Repeated rows are judged each. Without examples
    of both sorts no page has an outcome, and only rules block. No pages give no rows.
    """
    host, path = url_parts(F.col("url"))
    reputation = host_reputation(page_outcomes(pages, kind_weights(examples)))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = rule_for(F.col("host"), F.col("path"))
    by_host = F.when(F.col("least") > MOST_BAD, "block").otherwise("allow")
    return urls.join(reputation, "host").select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        F.coalesce(verdict, by_host).alias("verdict"),
        F.col("share").alias("bad_share"),
        F.col("least").alias("bad_share_least"),
    )


def run_judge_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on the url of every page, learned from the labelled documents."""
    pages, documents, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("pages", "documents", "labels"))
    return judge_urls(pages, labelled_texts(documents, labels))
