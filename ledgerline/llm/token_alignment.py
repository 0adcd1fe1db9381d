"""Which tokens of one tokenizer stand for which tokens of another.

Two tokenizers cut the same text at different places. Where tokens of both end at the
same byte, the text falls into groups of tokens that cover the same bytes; two tokens
are linked when their bytes overlap. How often an id of one is linked with an id of the
other, over the whole corpus, is what carries embeddings or labels from one vocabulary
to the other.

Neither tokenizer joins a word with what lies before the space in front of it, so both
have a token that ends there, and words recur all the time: each is encoded and aligned
once and remembered. The new words of a text are aligned together, as arrays.

Documents are dealt into chunks. The counts of a chunk's links are summed over the
corpus and come back to that chunk alone, so neither a frequent link nor the whole
table of counts ever meets one task.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import stored

#: Characters of text in a chunk.
CHUNK = 32 << 20
#: Characters of the words whose alignment a task remembers.
WORDS = 2 << 20
ALIGNED = "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"
COUNTED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"

#: Where byte-level vocabularies cut a text before they join bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Neither tokenizer joins what lies on both sides of a single space after a word.
_SPACE = re.compile(r" (?<=[^ ▁] )(?=\S)")


class Vocabulary:
    """The bytes that each id of a tokenizer stands for, and the ids of texts."""

    def __init__(self, tokens: list[bytes], encode: Callable[[str], list[int]]):
        self.tokens, self.encode = tokens, encode
        self.length = np.array([len(t) for t in tokens], np.int64)

    def ids(self, text: str) -> np.ndarray | None:
        """The ids of a space and ``text``, or None if they do not spell them."""
        ids = self.encode(text)
        return np.array(ids, np.int32) if b"".join(map(self.tokens.__getitem__, ids)) == b" " + text.encode() else None


def byte_level(tokenizer: str) -> Vocabulary:
    """A byte-level vocabulary, from the text of its JSON file.

    Its ids must follow the order of its merges, so that ids alone say which pair of
    neighbours joins first. Special tokens within a text are ordinary text.
    """
    from tiktoken import Encoding

    model = json.loads(tokenizer)["model"]
    # such vocabularies write printable bytes as themselves and all others from U+0100 on
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    byte = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this vocabulary do not follow the order of its merges")
    own = {*range(256), *merged}
    ranks = {bytes(byte[c] for c in t): i for t, i in model["vocab"].items() if i in own}
    encode = Encoding("", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    tokens = {i: t for t, i in ranks.items()}
    return Vocabulary([tokens.get(i, b"") for i in range(max(tokens) + 1)], lambda text: encode(" " + text))


def sentence_pieces(model: bytes) -> Vocabulary:
    """A vocabulary of sentence pieces, which puts a space before each text, from its file."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    written = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    tokens = [bytes([int(t[3:5], 16)]) if pieces.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(written)]
    return Vocabulary(tokens, pieces.encode)


class Aligner:
    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.a, self.b = a, b
        #: By word: its ids in both vocabularies, groups and links, or None if it is not spelled.
        self.known: dict[str, tuple[bytes, bytes, str, bytes] | None] = {}
        self.older: dict[str, tuple[bytes, bytes, str, bytes] | None] = {}
        self.size = 0
        # ids of a within a group and at its end, then those of b, each with the sign that follows
        self.names = [f"{i}{sign}" for v, signs in ((a, ",|"), (b, ",;")) for sign in signs for i in range(len(v.tokens))]

    def encode(self, text: str) -> tuple[bytes, bytes] | None:
        """The ids of a space and the text in both vocabularies, if both spell it."""
        found = self._parts(text)
        return found and found[:2]

    def align(self, text: str) -> tuple[int, int, int, str, np.ndarray]:
        """Number of tokens in both, number of groups, the groups, and all links."""
        found = self._parts(text) if text else None
        if found is None:
            return 0, 0, 0, "", np.zeros(0, np.int64)
        a, b, groups, links = found
        return len(a) // 4, len(b) // 4, groups.count(";"), groups[:-1], np.frombuffer(links, np.int64)

    def _parts(self, text: str) -> tuple[bytes, bytes, str, bytes] | None:
        """What is known of the words of a text, joined; None if one of them is not spelled."""
        words = _SPACE.split(text)
        new = set(words).difference(self.known)
        if new:
            self._learn(new, words)
        found = [*map(self.known.__getitem__, words)]
        if not all(found):
            return None
        a, b, groups, links = zip(*found)
        return b"".join(a), b"".join(b), "".join(groups), b"".join(links)

    def _learn(self, new: set[str], words: list[str]) -> None:
        if self.size > WORDS:  # words not met since the last time are forgotten
            self.older, self.known, self.size, new = self.known, {}, 0, set(words)
        self.size += sum(map(len, new))
        self.known.update((w, self.older[w]) for w in new if w in self.older)
        new = new.difference(self.older)
        # white space around a text would change what a space next to it joins
        edges = {w for w in {words[0], words[-1]} & new if w[0].isspace() or w[-1] in " ▁"}
        for together in ([*(new - edges)], *([w] for w in edges)):
            self.known.update(zip(together, self._align(together)))

    def _align(self, words: list[str]) -> list[tuple[bytes, bytes, str, bytes] | None]:
        """Encodes and aligns words, with a space before each."""
        if not words:
            return []
        text = " ".join(words)
        a, b = self.a.ids(text), self.b.ids(text)
        if a is None or b is None:
            half = len(words) // 2
            return self._align(words[:half]) + self._align(words[half:]) if half else [None]
        spelled = np.cumsum(self.a.length[a]), np.cumsum(self.b.length[b])
        sides = np.zeros(int(spelled[0][-1]) + 1, np.int8)  # whose tokens end at each byte: 1 a, 2 b, 3 both
        sides[spelled[0]] = 1
        sides[spelled[1]] += 2
        ends = np.flatnonzero(sides)
        sides = sides[ends]
        # between two neighbouring ends lies one token of each side, and these two are linked
        done_a, done_b = np.cumsum(sides & 1), np.cumsum(sides >> 1)
        links = (a[done_a - (sides & 1)].astype(np.int64) << 32 | b[done_b - (sides >> 1)]).tobytes()
        shared = sides == 3
        names = self._names(a, b, done_a[shared], done_b[shared])
        last = np.searchsorted(ends, np.cumsum([len(w.encode()) + 1 for w in words]))
        cuts = [[0, *x.tolist()] for x in (done_a[last] * 4, done_b[last] * 4, done_a[last] + done_b[last], (last + 1) * 8)]
        parts = [[x[i:k] for i, k in zip(cut, cut[1:])] for x, cut in zip((a.tobytes(), b.tobytes(), names, links), cuts)]
        return [*zip(parts[0], parts[1], map("".join, parts[2]), parts[3])]

    def _names(self, a: np.ndarray, b: np.ndarray, until_a: np.ndarray, until_b: np.ndarray) -> list[str]:
        """The ids group by group, each with the sign that follows it, from the number of
        tokens on each side up to the end of every group."""
        size_a, size_b = np.diff(until_a, prepend=0), np.diff(until_b, prepend=0)
        named = np.empty(len(a) + len(b), np.int64)
        named[np.arange(len(a)) + np.repeat(until_b - size_b, size_a)] = a
        named[np.arange(len(b)) + np.repeat(until_a, size_b)] = b + 2 * len(self.a.tokens)
        named[until_a + until_b - size_b - 1] += len(self.a.tokens)
        named[until_a + until_b - 1] += len(self.b.tokens)
        return [*map(self.names.__getitem__, named.tolist())]


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    bounds = np.concatenate(([0], np.cumsum([len(v) for v in values])))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(np.concatenate(values), kind))


def align_tokens(documents: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """A row per document: ``chunk``, ``doc_id``, the number of tokens in both
    vocabularies, of groups and of links, ``groups`` (``a1,a2|b1;a3|b2,b3``: ids of both
    by group), and its different links: ``pairs`` (id of a times 2**32 plus id of b) with
    the ``times`` each occurs.

    A space is put before each text. Null and empty texts, and texts that the tokens of
    either side do not spell byte for byte, have no tokens. Repeated rows stay repeated.
    """
    with open(byte_level_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        files = f.read(), g.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level(files[0]), sentence_pieces(files[1]))
        chunk, size = TaskContext.get().partitionId() << 32, 0
        rows = []

        def made() -> pa.RecordBatch:
            *plain, links = zip(*rows)
            pairs, times = zip(*(np.unique(x, return_counts=True) for x in links))
            chunks, ids, n_a, n_b, n_groups, groups = plain
            numbers = [pa.array(x, pa.int64()) for x in (chunks, ids, n_a, n_b, n_groups, map(len, links))]
            return pa.RecordBatch.from_arrays([*numbers, pa.array(groups), _lists(pairs, pa.int64()), _lists(times, pa.int32())], names)

        names = ["chunk", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text.as_py() or ""
                rows.append((chunk + size // CHUNK, doc_id.as_py(), *aligner.align(text)))
                size, held = size + len(text), held + len(text)
                if held > 1 << 20:
                    yield made()
                    rows, held = [], 0
        if rows:
            yield made()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED)


def _with_counts(aligned: pa.Table, counts: pa.Table) -> pa.Table:
    """``n_best`` and ``count_sum`` of a chunk's documents, from the counts of its links."""
    order = np.argsort(counts["pair"].to_numpy())
    pair, count, best = (counts[x].to_numpy()[order] for x in ("pair", "count", "best"))
    lists = aligned["pairs"].combine_chunks(), aligned["times"].combine_chunks()
    times = lists[1].flatten().to_numpy().astype(np.int64)
    at = np.searchsorted(pair, lists[0].flatten().to_numpy())
    bounds = np.concatenate(([0], np.cumsum(lists[0].value_lengths().to_numpy())))
    sums = [np.concatenate(([0], np.cumsum(times * x[at])))[bounds] for x in (best, count)]
    columns = [aligned[x] for x in ("doc_id", "n_a", "n_b", "n_groups", "n_links")] + [pa.array(np.diff(x)) for x in sums]
    return pa.Table.from_arrays([*columns, aligned["groups_sha256"]], [x.split()[0] for x in COUNTED.split(", ")])


def link_counts(aligned: DataFrame) -> DataFrame:
    """For every chunk and each of its links (``chunk``, ``pair``): ``count``, how often the
    link occurs in the whole corpus, and ``best``, whether no id is linked more often
    with the same id of the second vocabulary."""
    one = aligned.select("chunk", F.inline(F.arrays_zip("pairs", "times")))
    own = stored(one.groupBy("chunk", F.col("pairs").alias("pair")).agg(F.sum("times").alias("n")), "token-links")
    counts = own.groupBy("pair").agg(F.sum("n").alias("count"))
    rivals = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))  # at most as many as the first vocabulary has ids
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(rivals))
    return own.select("chunk", "pair").join(counts, "pair").select("chunk", "pair", "count", F.col("best").cast("long").alias("best"))


def alignment_digest(documents: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Per document the size of its alignment, how common its links are in all
    ``documents`` (``count_sum``), how many are the most common ones of their second id
    (``n_best``), and a hash of its groups, which is empty without tokens."""
    aligned = align_tokens(documents, byte_level_file, piece_file)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "token-alignment")
    return aligned.groupBy("chunk").cogroup(link_counts(aligned).groupBy("chunk")).applyInArrow(_with_counts, COUNTED)


def run_align_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` aligned between the two vocabularies of ``$TOKENIZER_DIR``."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment_digest(spark.read.parquet(f"{sf_dir}/documents.parquet"), *files)
