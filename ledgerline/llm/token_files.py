"""Token-id files: documents encoded once, stored so that parts can be read alone.

A folder holds ``tokens/`` and ``files/``. ``tokens/`` has a row per document in
ascending id order: ``doc_id``, ``file`` (number of its file), ``file_start``
(token ids before it in that file), ``n_tokens`` and ``ids``. Ids of a vocabulary
repeat, so ``ids`` is dictionary encoded; the ascending number columns are delta
encoded. Row groups and pages are small and every page has its bounds in the page
index, so a reader of one document, of a range of token positions or of the
number columns alone skips the rest. ``files/`` has a row per file with the
number of ids before it, which turns places within files into places in the whole
collection without a pass that renumbers everything.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from itertools import chain, islice
from unicodedata import is_normalized, normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import new_folder
from ledgerline.llm.words import text_bytes

#: Bytes of text that one output file covers.
FILE_BYTES = 64 << 20
#: Characters encoded at once.
CHUNK = 1 << 20
#: Words after which a task begins to forget those that do not recur.
REMEMBERED = 500_000
WRITER_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#file_start": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "compression": "zstd",
}
TOKENS = "doc_id long, file int, file_start long, n_tokens long, ids array<int>"
FILES = "file int, start long, n_tokens long, n_documents long"

#: Words never span white space before a letter, so a long text can be cut there.
_CUT = re.compile(r"\s(?=[A-Za-z])")


def _chunks(text: str) -> Iterator[str]:
    at = 0
    while len(text) - at > CHUNK:
        cut = _CUT.search(text, at + CHUNK)
        if not cut:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


#: What byte-level vocabularies write for each byte: printable ones for themselves, others from U+0100 on.
_PRINTED = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
_BYTES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words, most of which recur.

    For a tokenizer that lower-cases, drops white space and never joins words. Words of
    letters alone go straight to its vocabulary model, all others through all its steps.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.marks = {mark: self._whole(mark) for mark in ".,"}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as 32-bit numbers."""
        words = [self._words(text) for text in texts]
        every = set(chain.from_iterable(w for w in words if w is not None))
        new = every.difference(self.known)
        if new:
            if len(self.known) > REMEMBERED:  # words not met since the last time are forgotten
                self.older, self.known, new = self.known, {}, every
            self._learn(new)
        return [self._whole(text) if w is None else b"".join(map(self.known.__getitem__, w)) for text, w in zip(texts, words)]

    @staticmethod
    def _words(text: str) -> list[str] | None:
        """The words of a text, or None if it must be encoded as a whole."""
        lower = normalize("NFC", text).lower()
        if "<|" in text or "\u0130" in text or "\u03a3" in text or not is_normalized("NFC", lower):
            return None  # special tokens, and capitals whose lower case depends on what is around them
        return lower.replace("\n", " ").split(" ")

    def _whole(self, text: str) -> bytes:
        return array("i", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn(self, words: set[str]) -> None:
        known, older, marks, tokenize, others = self.known, self.older, self.marks, self.model.tokenize, []
        for word in words:
            coded = older.get(word)
            if coded is None:
                mark = marks.get(word[-1:])
                letters = word[:-1] if mark else word
                if not letters.isalpha():
                    others.append(word)
                    continue
                coded = known.get(letters) or older.get(letters)
                if coded is None:
                    written = letters if letters.isascii() else letters.encode().decode("latin-1").translate(_BYTES)
                    coded = array("i", [t.id for t in tokenize(written)]).tobytes()
                if mark:
                    coded += mark
            known[word] = coded
        for word, coded in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            known[word] = array("i", coded.ids).tobytes()


def _encoder(tokenizer: str, end_id: int, schema: pa.Schema) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, end = WordEncoder(tokenizer), array("i", [end_id]).tobytes()
        before = 0
        for batch in batches:
            for low, high in _slices(batch["text"]):
                part = batch.slice(low, high - low)
                chunks = [[*_chunks(text or "")] for text in part["text"].to_pylist()]
                coded = iter(encoder.encode([*chain.from_iterable(chunks)]))
                ids = [b"".join([*islice(coded, len(own)), end]) for own in chunks]
                n = np.array([len(x) // 4 for x in ids], np.int64)
                ends = np.cumsum(n)
                lists = pa.ListArray.from_arrays(np.concatenate(([0], ends)).astype(np.int32), np.frombuffer(b"".join(ids), np.int32))
                starts = before + ends - n
                before += int(ends[-1])
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["file"], pa.array(starts), pa.array(n), lists], schema=schema)

    return run


def _slices(column: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Runs of rows with about ``most`` bytes of text each."""
    _, bounds = text_bytes(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + most, side="right")) - 1)
        yield low, high
        low = high


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encodes ``text`` of every document and writes the folder ``path``, which must be new.

    Each document gets its ids, without the tokenizer's own special tokens, and then
    ``end_id``. Null and empty texts have ``end_id`` alone. Documents with the same id
    follow one another in the order of a hash of their texts; a null id comes first.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    n_files = max(spark.sparkContext.defaultParallelism, -(-size // FILE_BYTES))
    ranged = rows.repartitionByRange(n_files, *order).withColumn("file", F.spark_partition_id()).sortWithinPartitions(*order)
    schema = pa.schema(
        {"doc_id": pa.int64(), "file": pa.int32(), "file_start": pa.int64(), "n_tokens": pa.int64(), "ids": pa.list_(pa.int32())}
    )
    ranged.mapInArrow(_encoder(tokenizer, end_id, schema), TOKENS).write.options(**WRITER_OPTIONS).parquet(f"{path}/tokens")
    files = read_tokens(spark, path).groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_documents"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    files.select("file", "start", "n_tokens", "n_documents").coalesce(1).write.parquet(f"{path}/files")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The rows of ``tokens/``; select columns and filter by ``doc_id`` to read only those parts."""
    return spark.read.schema(TOKENS).parquet(f"{path}/tokens")


def with_start(rows: DataFrame, path: str) -> DataFrame:
    """Adds ``start``: the number of ids of all documents before each row's own."""
    files = rows.sparkSession.read.schema(FILES).parquet(f"{path}/files").select("file", F.col("start").alias("base"))
    return rows.join(files, "file").withColumn("start", F.col("base") + F.col("file_start")).drop("base")


def read_window(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """The ids at places ``start`` to ``end`` (not included) of the whole collection:
    ``doc_id``, ``start`` of the first id given, ``ids``. Only files and pages that
    hold them are read."""
    files = spark.read.schema(FILES).parquet(f"{path}/files")
    touched = files.where((F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)).collect()
    parts = [
        read_tokens(spark, path)
        .where((F.col("file") == f["file"]) & (F.col("file_start") < end - f["start"]) & (F.col("file_start") + F.col("n_tokens") > start - f["start"]))
        .withColumn("start", F.col("file_start") + F.lit(f["start"]))
        for f in touched
    ]
    if not parts:
        return spark.createDataFrame([], "doc_id long, start long, ids array<int>")
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    skip = F.greatest(F.lit(start) - F.col("start"), F.lit(0))
    take = F.least(F.lit(end) - F.col("start"), F.col("n_tokens")) - skip
    ids = F.slice("ids", (skip + 1).cast("int"), take.cast("int"))
    return rows.select("doc_id", (F.col("start") + skip).alias("start"), ids.alias("ids"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["ids"]
        ids, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
        sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["file"], batch["file_start"], batch["n_tokens"], pa.array(sums, pa.int64())],
            ["doc_id", "file", "file_start", "n_tokens", "ids_crc32"],
        )


def token_digest(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold, by document: ``doc_id``, ``start``, ``n_tokens`` and
    ``ids_crc32``, the checksum of its ids as little-endian 32-bit numbers."""
    sums = read_tokens(spark, path).mapInArrow(
        _checksums, "doc_id long, file int, file_start long, n_tokens long, ids_crc32 long"
    )
    return with_start(sums, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def encode_and_check(documents: DataFrame) -> DataFrame:
    """Writes the token files of ``documents`` to a new folder in the shared one, with
    the tokenizer of ``$TOKENIZER_DIR``, and returns the digest of what they hold."""
    path = new_folder(documents, "token-files")
    write_token_files(documents, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return token_digest(documents.sparkSession, path)


def run_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token files of all ``documents``, read back."""
    return encode_and_check(spark.read.parquet(f"{sf_dir}/documents.parquet"))
