"""Secrets in texts: certain ones by their form, weak ones by what stands beside them.

A credential has up to three parts: who asks (an access id or a login), a secret, and
the endpoint that accepts them. Some parts are certain by their form alone. A login, a
random-looking string or an address is none: such weak candidates count only when a
part that completes them stands in the same paragraph, at most ``REACH`` characters away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters between two parts of one credential, at most.
REACH = 300
LOGIN, SECRET, ENDPOINT = range(3)

#: Kind of part, its role, and its form. The first three are certain.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
KINDS = {
    "assign": (SECRET, ASSIGN),
    "access": (LOGIN, re.compile(r"AKIA[A-Z0-9]{16,}")),
    "hex": (SECRET, re.compile(r"[0-9a-f]{24,}")),
    "login": (LOGIN, re.compile(r"""\b(?:user(?:_?name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[\w.@+-]{2,}""", re.I | re.A)),
    "random": (SECRET, re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")),
    "endpoint": (ENDPOINT, re.compile(r"""\b(?:https?|ftps?|ssh|s3|jdbc:[a-z]+|postgres(?:ql)?|mysql|redis|amqps?|mongodb(?:\+srv)?)://[^\s"'<>]+""")),
}
CERTAIN = ("assign", "access", "hex")
PART = "struct<kind:string,start:int,end:int,paragraph:int>"
_PARAGRAPH = re.compile(r"\n[ \t\r]*\n")
_RANDOM = re.compile(r"(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])")


def _spans(kind: str, text: str) -> np.ndarray:
    """Start and end of every match, as two columns."""
    found = KINDS[kind][1].finditer(text)
    if kind == "assign":
        found = (m for m in found if m.end(2) - m.start(2) >= 6)
    elif kind == "random":
        found = (m for m in found if _RANDOM.match(m[0]))
    return np.array([m.span() for m in found], np.int64).reshape(-1, 2)


def _meets(spans: np.ndarray, others: list[np.ndarray], reach: int) -> np.ndarray:
    """Whether each span comes within ``reach`` of any of the others.

    An interval join by sorted bounds: of all intervals that begin before a span's end,
    those that ended before its start do not meet it.
    """
    other = np.concatenate(others)
    begun = np.searchsorted(np.sort(other[:, 0]), spans[:, 1] + reach)
    return begun > np.searchsorted(np.sort(other[:, 1]), spans[:, 0] - reach, side="right")


def credential_parts(text: str) -> list[tuple[str, int, int, int]]:
    """Kind, start, end (not included) and paragraph of every part, by start, then kind."""
    found = {kind: _spans(kind, text) for kind in CERTAIN}
    weak = {kind: _spans(kind, text) for kind in KINDS if kind not in CERTAIN}
    breaks = np.zeros(0, np.int64)
    if any(map(len, weak.values())):
        breaks = np.array([m.end() for m in _PARAGRAPH.finditer(text)], np.int64)
        weak["random"] = weak["random"][~_meets(weak["random"], [*found.values(), weak["endpoint"]], 0)]
        # parts of different paragraphs are moved out of each other's reach
        apart = lambda spans: spans + np.searchsorted(breaks, spans[:, :1], side="right") * 2 * REACH
        near = lambda kind, others: weak[kind][_meets(apart(weak[kind]), [apart(x) for x in others], REACH)]
        found["random"] = near("random", [found["access"], weak["login"]])
        secrets = [found["assign"], found["hex"], found["random"]]
        found |= {kind: near(kind, secrets) for kind in ("login", "endpoint")}
    elif any(map(len, found.values())):
        breaks = np.array([m.end() for m in _PARAGRAPH.finditer(text)], np.int64)
    order = {kind: i for i, kind in enumerate(KINDS)}
    parts = [(kind, *span, int(np.searchsorted(breaks, span[0], side="right"))) for kind, x in found.items() for span in x.tolist()]
    return sorted(parts, key=lambda p: (p[1], order[p[0]]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("kind", "start", "end", "paragraph")
    kind = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "paragraph": pa.int32()})
    for batch in batches:
        parts = [[dict(zip(names, p)) for p in credential_parts(text.as_py() or "")] for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(parts, pa.list_(kind))], ["doc_id", "parts"])


def find_credentials(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``parts`` of every row: the kind, the place in characters and the
    paragraph of each part of a credential.

    Texts are read whole and in place, without a shuffle. A null or empty text has no
    parts, repeated rows stay repeated, an empty table gives an empty one.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_scan, f"doc_id long, parts array<{PART}>")


def _listed(parts: Column) -> Column:
    return F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p["kind"], p["start"], p["end"])), ",")


def credential_digest(found: DataFrame) -> DataFrame:
    """Per document the number of certain parts by kind, a hash of their places, and the
    places of all parts, weak ones included."""
    certain = F.filter("parts", lambda p: p["kind"].isin(*CERTAIN))
    counts = [F.expr(f"CAST(size(filter(parts, p -> p.kind = '{kind}')) AS BIGINT) AS n_{kind}") for kind in CERTAIN]
    return found.select("doc_id", *counts, F.sha2(_listed(certain), 256).alias("base_sha256"), _listed(F.col("parts")).alias("spans"))


def run_find_credentials(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The credentials in all ``documents``."""
    return credential_digest(find_credentials(spark.read.parquet(f"{sf_dir}/documents.parquet")))
