"""Labels the language of every stretch of a text.

Each word gets a score in each language: the log-probability of its runs of three
bytes, learned from documents with a known language. The script of a word narrows
its candidates first: only languages seen in that script compete for it. Viterbi
decoding then gives every word a language so that the sum of the scores, less a
penalty for each change, is highest; a few foreign words stay within a stretch, a
foreign sentence becomes one of its own.

The model is a table of fixed size per language, filled from counts over all
documents that may be learned from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.words import text_bytes

SLOTS = 1 << 16
SWITCH_PENALTY = 6.0
#: Bytes of text decoded at once.
PIECE = 4 << 20
#: Longer texts are decoded in stretches of so many words at once, each with some words more at both ends.
STRETCH, OVERLAP = 4096, 128
UNKNOWN = "und"

#: Byte classes: letters keep their value in lower case, all other ASCII bytes are 32.
_PLAIN = np.full(256, 32, np.uint8)
_PLAIN[97:123] = np.arange(97, 123)
_PLAIN[65:91] = np.arange(97, 123)
_PLAIN[128:] = np.arange(128, 256)

#: Script by the first byte of a UTF-8 character; the bytes that continue one have none.
SCRIPTS = ("latin", "greek", "cyrillic", "armenian or hebrew", "arabic", "indic or other", "kana or ideographs", "hangul", "beyond")
_SCRIPT = np.zeros(256, np.uint8)
for _first, _last, _script in (
    (0xCD, 0xCF, 1), (0xD0, 0xD3, 2), (0xD4, 0xD7, 3), (0xD8, 0xDF, 4), (0xE0, 0xE1, 5), (0xE3, 0xE9, 6), (0xEA, 0xED, 7), (0xF0, 0xF4, 8),
):
    _SCRIPT[_first : _last + 1] = _script


def _pieces(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts with about ``PIECE`` bytes: first and last row, bytes, bounds."""
    data, bounds = text_bytes(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + PIECE, side="right")) - 1)
        yield low, high, data[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low]
        low = high


def _grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word of the texts: its slots in the model, as a flat array with the first
    place of each word, and its script. Also returns each word's text."""
    plain = _PLAIN[data]
    upper = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
    plain[upper] += 32
    letter = plain != 32
    before = np.concatenate(([False], letter[:-1]))
    inner = bounds[:-1][bounds[:-1] < len(data)]
    before[inner] = False
    first = np.flatnonzero(letter & ~before)
    wide = np.concatenate((np.array([32], np.uint32), plain.astype(np.uint32), np.array([32, 32], np.uint32)))
    wide = wide[:-2] | (wide[1:-1] << 8) | (wide[2:] << 16)
    slots = ((wide * np.uint32(2654435761)) >> np.uint32(16))[: len(data)]
    return slots, letter, first


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of slots and of words by script, for each language of a part of the documents."""
    counts: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        for low, high, data, bounds in _pieces(batch["text"]):
            if not len(data):
                continue
            slots, letter, first = _grams(data, bounds)
            text = np.repeat(np.arange(high - low), np.diff(bounds))
            names, of_text = np.unique(langs[low:high].astype(str), return_inverse=True)
            language = of_text[text]
            for k, name in enumerate(names.tolist()):
                own = letter & (language == k)
                total, scripts = counts.setdefault(name, (np.zeros(SLOTS, np.int64), np.zeros(len(SCRIPTS), np.int64)))
                total += np.bincount(slots[own], minlength=SLOTS)
                scripts += np.bincount(_SCRIPT[data[own & (data >= 0xC0) | own & (data < 0x80)]], minlength=len(SCRIPTS))
    for name, (total, scripts) in counts.items():
        both = np.concatenate((total, scripts))
        used = np.flatnonzero(both)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(used)), pa.array(used.astype(np.int32)), pa.array(both[used])], ["lang", "slot", "n"]
        )


class LanguageModel:
    """``score[slot, language]``, ``allowed[script, language]`` and the languages' names."""

    def __init__(self, names: list[str], counts: np.ndarray):
        self.names = names
        grams, scripts = counts[:SLOTS].astype(float), counts[SLOTS:].astype(float)
        share = (grams + 0.5) / (grams.sum(0) + 0.5 * SLOTS)
        log = np.log(share)
        self.score = (log - log.mean(1, keepdims=True)).astype(np.float32)
        self.allowed = scripts / np.maximum(scripts.sum(0), 1) > 0.01
        self.allowed[~self.allowed.any(1)] = True


def learn_languages(documents: DataFrame) -> LanguageModel:
    """Learns from all ``documents`` with text and ``lang``. Only the summed counts, a
    table of fixed size for each language, reach the driver."""
    known = documents.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = known.mapInArrow(_learn, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(counts["lang"].to_pylist()))
    table = np.zeros((SLOTS + len(SCRIPTS), max(1, len(names))), np.int64)
    table[counts["slot"].to_numpy(), [names.index(x) for x in counts["lang"].to_pylist()]] = counts["n"].to_numpy()
    return LanguageModel(names or [UNKNOWN], table)


def decode(scores: np.ndarray, counts: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of every word. ``scores`` has a row per word; text ``i`` has the
    next ``counts[i]`` rows. All texts of a call advance together, word by word."""
    n_langs = scores.shape[1]
    order = np.argsort(-counts, kind="stable")
    starts = (np.cumsum(counts) - counts)[order]
    counts = counts[order]
    active = np.searchsorted(-counts, -np.arange(1, counts[0] + 1 if len(counts) else 1), side="right")
    total = np.zeros((len(counts), n_langs), np.float32)
    stays = np.zeros(scores.shape, bool)
    best = np.zeros(len(scores), np.int16)
    for step, n in enumerate(active.tolist()):
        at, now = starts[:n] + step, total[:n]
        top = now.argmax(1)
        best[at] = top
        changed = now[np.arange(n), top][:, None] - penalty
        stays[at] = now >= changed
        total[:n] = np.maximum(now, changed) + scores[at]
    path = np.zeros(len(scores), np.int16)
    state = total.argmax(1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        path[at] = state[:n]
        state[:n] = np.where(stays[at, state[:n]], state[:n], best[at])
    return path


def decode_in_stretches(scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """:func:`decode` for texts of any length. The words around a stretch settle the
    languages at its ends, as no decision depends on words much farther away."""
    stretches = -(-counts // STRETCH)
    text = np.repeat(np.arange(len(counts)), stretches)
    begins = np.cumsum(counts) - counts
    low = begins[text] + STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches))
    ends = begins[text] + counts[text]
    high = np.minimum(low + STRETCH, ends)
    first, last = np.maximum(low - OVERLAP, begins[text]), np.minimum(high + OVERLAP, ends)
    n = last - first
    places = np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)
    own = (places >= np.repeat(low, n)) & (places < np.repeat(high, n))
    return decode(scores[places], n)[own]


def score_words(score: np.ndarray, slots: np.ndarray, letter: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The score of each word in each language: the sum over its letters, a piece of the text at a time."""
    out = np.zeros((len(first), score.shape[1]), np.float32)
    step = max(1, PIECE // score.shape[1])
    for low in range(int(first[0]) if len(first) else len(slots), len(slots), step):
        weights = score[slots[low : low + step]]
        weights[~letter[low : low + step]] = 0
        word = int(np.searchsorted(first, low, side="right")) - 1  # the one that the piece begins in
        starts = first[word + 1 : np.searchsorted(first, low + step)]
        out[word : word + 1 + len(starts)] += np.add.reduceat(weights, np.concatenate(([0], starts - low)), axis=0)
    return out


def _label(shared_model, spans: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, score, allowed = shared_model.value
        names = np.array(names, object)
        for batch in batches:
            for low, high, data, bounds in _pieces(batch["text"]):
                if len(data):
                    slots, letter, first = _grams(data, bounds)
                    word_scores = score_words(score, slots, letter, first)
                    script = np.maximum.reduceat(np.where(letter, _SCRIPT[data], 0), first) if len(first) else np.zeros(0, int)
                    word_scores[~allowed[script]] -= 50.0
                else:
                    first, word_scores = np.zeros(0, int), np.zeros((0, len(names)), np.float32)
                counts = np.diff(np.searchsorted(first, bounds))
                path = decode_in_stretches(word_scores, counts)
                text = np.repeat(np.arange(high - low), counts)
                rows = batch.slice(low, high - low)
                if spans:
                    new = np.flatnonzero(np.concatenate(([True], (np.diff(path) != 0) | (np.diff(text) != 0)))) if len(path) else np.zeros(0, int)
                    begin = first[new] - bounds[text[new]]
                    last = np.concatenate((new[1:], [len(path)])) - 1
                    end = _word_end(letter, first[last], bounds[text[new] + 1]) - bounds[text[new]] if len(new) else begin
                    yield pa.RecordBatch.from_arrays(
                        [rows["doc_id"].take(pa.array(text[new])), pa.array(begin), pa.array(end), pa.array(names[path[new]].tolist(), pa.string())],
                        ["doc_id", "first_byte", "end_byte", "lang"],
                    )
                    continue
                votes = np.bincount(text * len(names) + path, minlength=(high - low) * len(names)).reshape(high - low, -1)
                top = votes.argmax(1)
                share = votes.max(1) / np.maximum(votes.sum(1), 1)
                label = [name if n and has else UNKNOWN for name, n, has in zip(names[top], votes.sum(1), rows["has_letter"].to_pylist())]
                share[np.array([x == UNKNOWN for x in label], bool)] = 0
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["held_out"], pa.array(label, pa.string()), pa.array(share)], ["doc_id", "held_out", "lang_pred", "score"]
                )

    return run


def _word_end(letter: np.ndarray, starts: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Where the words that begin at ``starts`` end, at ``limits`` at the latest."""
    gaps = np.append(np.flatnonzero(~letter), len(letter))
    return np.minimum(gaps[np.searchsorted(gaps, starts)], limits)


def held_out(doc_id: Column) -> Column:
    """One document in four, by a checksum of its id, is kept for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def label_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``held_out``, ``lang_pred`` (the
    language of most words) and ``score`` (its share of the words).

    Texts that are null or have no letter are ``und`` with score 0. Only the text decides.
    """
    rows = documents.select(
        "doc_id", "text", held_out(F.col("doc_id")).alias("held_out"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    )
    shared = documents.sparkSession.sparkContext.broadcast((model.names, model.score, model.allowed))
    return rows.mapInArrow(_label(shared, spans=False), "doc_id long, held_out boolean, lang_pred string, score double")


def language_spans(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The stretches of each text in one language: ``doc_id``, ``first_byte``, ``end_byte``
    (in its UTF-8 form) and ``lang``. Texts without words have none."""
    shared = documents.sparkSession.sparkContext.broadcast((model.names, model.score, model.allowed))
    return documents.select("doc_id", "text").mapInArrow(
        _label(shared, spans=True), "doc_id long, first_byte long, end_byte long, lang string"
    )


def run_label_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    known = documents.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    return label_languages(documents, learn_languages(known))
