"""Text operators against brute-force versions, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import decontaminate, jaccard_join, language, licenses, line_dedup, mixing, quality, token_files, url_reputation
from ledgerline.llm.words import WordHasher
from ledgerline.sources.store import new_run_id

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, item_id long, path string"


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}x" for _ in range(n))


def documents(spark, texts):
    rows = [(i, t, "en", f"s{(i or 0) % 3}", None, 7, "clash") for i, t in texts]
    return spark.createDataFrame(rows, DOCUMENTS)


ODD = [(None, "no id here at all"), (900, None), (901, ""), (902, "  \n!!"), (903, "one"), (903, "one"), (904, "long " * 30_000)]


def test_words_match_a_regular_expression():
    texts = ["a b-c", None, "", "été 1x", "漢字a", "x" * 3_000_000 + " y", "end"]
    hashes, bounds = WordHasher().words(pa.array(texts))
    found = [hashes[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
    assert [len(x) for x in found] == [3, 0, 0, 2, 2, 2, 1]
    again, limits = WordHasher().words(pa.array(["b", "y", "a"]))
    assert [found[0][1], found[5][1], found[0][0]] == again.tolist()


def test_passages_with_replaced_words_are_found(spark):
    rng = random.Random(1)
    items = [prose(rng, 30) for _ in range(5)]
    changed = items[2].split()
    changed[12] = "other"
    texts = [(1, prose(rng, 50) + " " + items[0] + " " + prose(rng, 20)), (2, prose(rng, 80)), (3, prose(rng, 9) + ". " + " ".join(changed).upper())]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "short")], "item_id long, text string")
    rows = decontaminate.benchmark_overlaps(documents(spark, texts + ODD), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["doc_word"], r["n_words"], r["n_same"]) for r in rows} == {(1, 0, 50, 30, 30), (3, 2, 9, 30, 29)}
    kept = decontaminate.without_benchmark(documents(spark, texts + ODD), benchmark)
    assert kept.columns == documents(spark, texts).columns and kept.count() == 1 + len(ODD)
    assert decontaminate.benchmark_overlaps(documents(spark, []), benchmark).count() == 0


def test_short_items_are_found(spark):
    rng = random.Random(7)
    sizes = (2, 5, 7, 8, 9, 10, 12, 13)
    items = {n: [f"q{n}x{i}" for i in range(n)] for n in sizes}
    texts, expected = [], set()
    for n, item in items.items():
        for replaced in (None, *range(n)):
            own = [w if i != replaced else "other" for i, w in enumerate(item)]
            texts.append((len(texts), f"{prose(rng, 30)} {' '.join(own)} {prose(rng, 30)}"))
            if replaced is None or n >= 10:
                expected.add((len(texts) - 1, n, n - (replaced is not None)))
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    rows = decontaminate.benchmark_overlaps(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == {x[:2] for x in expected}
    assert {(r["doc_id"], r["item_id"], r["n_same"]) for r in rows if r["item_id"] < 11} == {x for x in expected if x[1] < 11}


def test_a_very_short_item_removes_nothing(spark):
    docs = documents(spark, [(1, "yes, that is so"), (2, "no"), (3, "well, who wrote the first part then")])
    benchmark = spark.createDataFrame([(1, "Yes"), (2, "Who wrote the first part?")], "item_id long, text string")
    assert decontaminate.benchmark_overlaps(docs, benchmark).count() == 2
    assert {r["doc_id"] for r in decontaminate.without_benchmark(docs, benchmark).collect()} == {1, 2}


def test_similar_texts_match_brute_force(spark):
    rng = random.Random(2)
    texts = []
    for base in range(12):
        words = prose(rng, 120, 5000).split()
        for copy in range(rng.randrange(1, 9)):
            own = list(words)
            for _ in range(copy):
                own[rng.randrange(len(own))] = f"new{rng.random()}"
            texts.append((len(texts) + 1, " ".join(own)))
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, t in texts for w in [re.findall(r"[a-z0-9]+", t)]}
    links = {(a, b) for a, b in combinations(sets, 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    least = {i: i for i in sets}
    for _ in sets:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    rows = jaccard_join.similar_documents(documents(spark, texts + ODD)).collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(texts) + len(ODD)
    assert {i: found[i]["class_id"] for i in sets} == least
    assert {i: found[i]["links"] for i in sets} == {i: sum(i in pair for pair in links) for i in sets}
    assert found[903]["copies"] == 2 and found[900]["class_id"] == 900
    kept = jaccard_join.one_of_each(documents(spark, texts + ODD))
    assert kept.count() == len(set(least.values())) + len(ODD) - 1


def test_near_copies_meet_in_large_buckets(spark, monkeypatch):
    rng = random.Random(6)
    texts = []
    for content in range(300):  # each even text has one near copy, and all share one bucket
        sketch = [rng.getrandbits(64) - 2**63 for _ in range(2)] if content % 2 == 0 else [sketch[0] ^ 0b1011, sketch[1]]
        texts.append((content, sketch, [(1, [2])]))
    frame = spark.createDataFrame(texts, "content long, sketch array<long>, paths array<struct<path:long,longer:array<long>>>")
    for tile in (jaccard_join.SKETCH_TILE, 50):
        monkeypatch.setattr(jaccard_join, "SKETCH_TILE", tile)
        family = {r["node"]: r["root"] for r in jaccard_join.components(jaccard_join._candidates(frame)).collect()}
        assert all(i in family and family[i] == family.get(i + 1) for i in range(0, 300, 2))
        assert len(set(family.values())) == 150


def test_a_shared_passage_forms_no_family(spark):
    """Thousands of texts share a third of their words; only the near copies among them are found."""
    rng = random.Random(8)
    notice, texts = prose(rng, 40, 10**6), []
    for i in range(4000):
        own = own.rsplit(" ", 1)[0] + f" last{i}" if i and i % 20 == 0 else prose(rng, 80, 10**6)
        texts.append((i, f"{notice} {own}"))
    described = pa.RecordBatch.from_pydict({"doc_id": [i for i, _ in texts], "text_hash": [i for i, _ in texts], "text": [t for _, t in texts]})
    depth = jaccard_join.depth_for(len(texts))
    rows = pa.Table.from_batches(jaccard_join._describe(depth, jaccard_join.runs_for(depth + jaccard_join.FURTHER))([described]))
    frame = spark.createDataFrame(rows.select(["content", "sketch", "paths"]))
    content = dict(zip(rows["doc_id"].to_pylist(), rows["content"].to_pylist()))
    family = {r["node"]: r["root"] for r in jaccard_join.components(jaccard_join._candidates(frame)).collect()}
    copies = [(content[i - 1], content[i]) for i in range(20, 4000, 20)]
    assert sum(a in family and family[a] == family.get(b) for a, b in copies) >= 0.98 * len(copies)
    assert len(family) < 1.2 * 2 * len(copies)


def test_tiles_compare_all_pairs():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 40, 30)) for _ in range(50)]
    expected = [[len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b)) for b in sets[20:]] for a in sets[:20]]
    assert (jaccard_join.linked(sets[:20], sets[20:]) == np.array(expected)).all()


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    texts = [(i, prose(rng, rng.randrange(5, 60))) for i in range(600)]
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 0), (2, 0, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    docs = documents(spark, texts + ODD[:4])
    rows = mixing.mix_sources(docs, labels).collect()
    assert len(rows) == len(texts) + 4 and sum(r["size"] for r in rows) == pytest.approx(sum({r["source"]: r["target"] for r in rows}.values()))
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.02)
        assert all(r["taken"] <= 3 * r["size"] for r in own)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs, labels).collect()))
    assert mixing.mix_sources(documents(spark, []), labels).count() == 0
    mixed = mixing.mixed_documents(docs, labels)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in rows)


def test_targets_stop_at_three_epochs(spark):
    sizes = spark.createDataFrame([("a", 100, 1), ("b", 1000, 2), ("c", 10, 3)], "source string, source_size long, share int")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"c": 30, "a": 300, "b": 780})


def test_token_files_hold_every_id(spark, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    odd = ["Don't stop... now, É\u0301é <|endoftext|> x", "ΑΣ, ok.", "a\u00a0b\tc", "漢字 text. 12,5"]
    texts = [(i, t) for i, t in enumerate(odd + [prose(random.Random(i), 30) for i in range(40)])] + ODD[1:5]
    path = f"{scratch}/tokens-{new_run_id()}"
    token_files.write_token_files(documents(spark, texts), path, file, end_id=1)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts}
    start, expected = 0, []
    for i in sorted(ids):
        expected.append((i, start, len(ids[i]), zlib.crc32(np.array(ids[i], "<u4").tobytes())))
        start += len(ids[i])
    assert sorted(map(tuple, token_files.token_digest(spark, path).collect())) == expected
    whole = [x for i in sorted(ids) for x in ids[i]]
    window = token_files.read_window(spark, path, 25, 300).orderBy("start").collect()
    assert [x for r in window for x in r["ids"]] == whole[25:300]
    assert token_files.read_window(spark, path, start, start + 5).count() == 0


def page_examples(spark):
    """Made-up texts of both outcomes."""
    return spark.createDataFrame([("x%%% y&&& " * 30, True), ("Plain words, as people write. " * 20, False), (None, True), ("", False), ("?", None)], "text string, bad boolean")


def test_rules_and_reputation(spark):
    bad, good = "<p>" + "x%%% " * 100, "<p>" + "plain words " * 50
    pages = [(1, "http://A.example.com/en/1?q", good), (2, "http://www.example.com/en/", good), (3, "x://b.net/fr/x#y", None), (4, None, bad), (5, "nothing", "")]
    pages += [(100 + i, f"http://spam.org/{i}", bad) for i in range(60)] + [(200 + i, f"http://fine.org/{i}", good) for i in range(60)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r["page_id"]: r for r in url_reputation.judge_urls(frame, page_examples(spark)).collect()}
    assert len(rows) == len(pages)
    assert [tuple(rows[i])[1:5] for i in (1, 2, 3)] == [
        ("a.example.com", "/en/1", "example.com/en/", "block"),
        ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("b.net", "/fr/x", "net/fr/", "block"),
    ]
    assert (rows[4]["host"], rows[4]["path"], rows[4]["rule"]) == ("", "", None)
    assert rows[100]["verdict"] == "block" and rows[200]["verdict"] == "allow"
    assert url_reputation.judge_urls(frame.where("page_id < 0"), page_examples(spark)).count() == 0
    untaught = url_reputation.judge_urls(frame, page_examples(spark).where("NOT bad"))
    assert untaught.where("verdict = 'block' AND rule IS NULL").count() == 0
    assert url_reputation.judge_urls(frame.union(frame), page_examples(spark)).count() == 2 * len(pages)


def test_outcomes_learned_from_labels_hold_for_other_documents(spark, sf_dir):
    texts, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    weights = url_reputation.kind_weights(url_reputation.labelled_texts(texts.where("doc_id % 2 = 0"), labels))
    others = texts.where("doc_id % 2 = 1").join(labels, "doc_id").select(F.col("text").alias("html"), F.concat(F.lit("http://q"), "quality").alias("url"))
    found = url_reputation.page_outcomes(others, weights).groupBy("host").agg(F.avg((F.col("bad") > 0).cast("int")).alias("bad"))
    shares = {r["host"]: r["bad"] for r in found.collect()}
    assert shares["q0"] > 0.6 and shares["q1"] < 0.03


def test_lower_bounds_are_beta_quantiles(spark):
    cases = [(0.1, 5.0), (0.5, 2.0), (0.3, 1000.0), (0.9, 3.0), (0.4, 1e6)]
    bounds = spark.createDataFrame(cases, "m double, n double").select("m", "n", url_reputation.lower_bound(F.col("m"), F.col("n")).alias("least"))
    draws = np.random.default_rng(1)
    for m, n, least in bounds.collect():
        step = 16 * (m * (1 - m) / (n + 1)) ** 0.5 / url_reputation.STEPS
        assert abs(least - np.quantile(draws.beta(m * n, (1 - m) * n, 200_000), url_reputation.CAUTION)) < 1.5 * step


def test_boilerplate_goes_only_from_its_site(spark):
    pages = [(i, "http://a.com/x", f"<nav>Menu</nav><p>text {i}</p>") for i in range(8)] + [(20, "http://b.com/", "<p>Menu</p>b"), (21, None, None)]
    rows = line_dedup.without_boilerplate(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    found = {r["page_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in rows}
    assert found[3] == ("text 3", 2, 1) and found[20] == ("Menu\nb", 2, 0) and found[21] == (None, 0, 0)
    two = [(i, "http://c.com/", f"<nav>Menu</nav><p>text {i}</p>") for i in range(2)]
    assert {r["text"] for r in line_dedup.without_boilerplate(spark.createDataFrame(two, "page_id long, url string, html string")).collect()} == {"text 0", "text 1"}


def test_licences(spark):
    full = "\n".join((licenses.SENTENCES["MITgrant"], licenses.SENTENCES["MITnotice"])).replace(" software ", "\nsoftware ")
    texts = [(1, "no stop here\nReleased under the MIT License.\nmore"), (2, full), (3, "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0."), (4, "a licence, maybe")]
    rows = {r["doc_id"]: r["licences"] for r in licenses.find_licences(documents(spark, texts + ODD)).collect()}
    assert (rows[1], rows[2], rows[3], rows[4], rows[900]) == (["MIT"], ["MIT"], ["Apache-2.0", "CC-BY-NC-4.0"], [], [])


def test_references_to_licences(spark):
    texts = {
        "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "# a tool\n# SPDX-License-Identifier: MIT\nimport os": ["MIT"],
        "// SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1-or-later"],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "Dual-licensed under MIT or Apache-2.0": ["Apache-2.0", "MIT"],
        "It is available under the GNU Affero General Public License, version 3.": ["AGPL-3.0-only"],
        "Released under the GPLv3 or later.": ["GPL-3.0-or-later"],
        "Released under the stars of MIT campus, this film is about an apache.": [],
    }
    rows = {r["doc_id"]: r["licences"] for r in licenses.find_licences(documents(spark, [*enumerate(texts)])).collect()}
    assert rows == dict(enumerate(texts.values()))


def test_pages_without_closed_tags(spark):
    pages = [(1, "http://a.com/", "<" * 500_000), (2, "http://b.com/", "<p>seen</p>" + "<script " * 100_000), (3, "http://c.com/", "<p>1 < 2</p>3 < 4")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r["page_id"]: r["text"] for r in line_dedup.without_boilerplate(frame).collect()}
    assert len(url_reputation.judge_urls(frame, page_examples(spark)).collect()) == 3
    assert rows == {1: "<" * 500_000, 2: "seen", 3: "1 < 2\n3 < 4"}


def test_a_page_is_searched_once_for_its_hidden_parts(spark):
    assert str(line_dedup.page_lines(F.col("html"))).count("script|style|title") == 1


def test_every_known_sentence_is_found_by_itself(spark):
    names = list(licenses.SENTENCES)
    texts = [(i, f"some words\n{licenses.SENTENCES[name]}\nmore") for i, name in enumerate(names)]
    rows = {r["doc_id"]: r["sentences"] for r in licenses.find_licences(documents(spark, texts)).collect()}
    assert rows == {i: [name] for i, name in enumerate(names)}


def test_bsd_with_the_names_of_owners(spark):
    owners = ["name of Google Inc. nor the names of its contributors", "name of the copyright holder nor the names of its\n * contributors"]
    owners += ["names of A. B. Person, Example Ltd. nor the names of their contributors", "name of the University"]
    start = "\n * ".join(licenses.SENTENCES[x] for x in ("BSDgrant", "BSDsource", "BSDbinary"))
    end = "may be used to endorse or promote products derived from this software without specific prior written permission."
    texts = [(i, f"{start}\n * Neither the {owner} {end}\n") for i, owner in enumerate(owners)]
    texts += [(10, start), (11, "Neither the " + "long text. " * 200_000 + start)]
    rows = {r["doc_id"]: r["licences"] for r in licenses.find_licences(documents(spark, texts)).collect()}
    assert rows == {i: ["BSD-3-Clause"] for i in range(len(owners))} | {10: ["BSD-2-Clause"], 11: ["BSD-2-Clause"]}


def test_reserved_rights(spark):
    bsd = " ".join(licenses.SENTENCES[x] for x in ("BSDgrant", "BSDsource", "BSDbinary"))
    texts = [(1, "words\nAll rights reserved.\nmore"), (2, f"Copyright 2020 A. Person. All rights reserved.\n\n{bsd}"), (3, "Licensed under CC0 1.0.\nAll Rights Reserved")]
    rows = {r["doc_id"]: r["licences"] for r in licenses.find_licences(documents(spark, texts)).collect()}
    reserved = "LicenseRef-All-Rights-Reserved"
    assert rows == {1: [reserved], 2: ["BSD-2-Clause"], 3: ["CC0-1.0", reserved]}


def test_extra_columns_keep_their_names_and_values(spark, small_dir):
    helpers = ["_id", "_text", "_hash", "_lang", "_copy", "_copies", "row", "text_hash", "leaked_id", "item_id", "copies", "key", "col", "family", "class"]
    docs, labels, benchmark = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels", "benchmark"))
    marked = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in helpers})
    stages = [
        lambda rows: quality.good_documents(rows, labels),
        jaccard_join.one_of_each,
        lambda rows: decontaminate.without_benchmark(rows, benchmark),
        lambda rows: mixing.mixed_documents(rows, labels),
    ]
    for stage in stages:
        plain, kept = stage(docs), stage(marked)
        assert kept.columns == marked.columns
        assert kept.where(" OR ".join(f"{name} <> concat('{name}', doc_id)" for name in helpers)).count() == 0
        assert sorted(kept.select(*docs.columns).collect(), key=str) == sorted(plain.collect(), key=str)


def test_languages_held_out_and_mixed(spark, sf_dir):
    rows = language.run_label_languages(spark, sf_dir).where("held_out")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
    right = rows.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
    known = [(i, t, lang) for i in range(20) for t, lang in (("der hund und die katze sind nicht hier", "de"), ("the dog and the cat are not here", "en"))]
    model = language.learn_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    mixed = documents(spark, [(1, "the dog and the cat are here der hund und die katze sind hier"), *ODD])
    spans = [tuple(r)[1:] for r in language.language_spans(mixed, model).where("doc_id = 1").orderBy("first_byte").collect()]
    assert spans == [(0, 28, "en"), (29, 61, "de")]
    labels = {r["doc_id"]: r["lang_pred"] for r in language.label_languages(mixed, model).collect()}
    assert labels[900] == labels[901] == labels[902] == "und" and labels[None] in ("de", "en")


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(5)
    scores = rng.normal(size=(7, 2)).astype(np.float32) * 3
    path = language.decode(scores, np.array([5, 0, 2]), penalty=2.0)
    for low, high in ((0, 5), (5, 7)):
        n = high - low
        worth = lambda p: sum(scores[low + i, x] for i, x in enumerate(p)) - 2.0 * sum(a != b for a, b in zip(p, p[1:]))
        best = max(([k >> i & 1 for i in range(n)] for k in range(2**n)), key=worth)
        assert path[low:high].tolist() == best


def test_long_texts_are_decoded_in_stretches():
    rng = np.random.default_rng(5)
    counts = np.array([3, 0, 30_000, 4096, 1, 9000])
    scores = rng.normal(0, 1, (counts.sum(), 3)).astype(np.float32)
    scores[np.arange(len(scores)), np.arange(len(scores)) // 700 % 3] += 2
    assert (language.decode_in_stretches(scores, counts) == language.decode(scores, counts)).all()
    assert len(language.decode_in_stretches(scores[:0], np.array([0, 0]))) == 0


def test_words_are_scored_in_pieces(monkeypatch):
    data = np.frombuffer(b"  some words, and alongwordthatneverseemstoend x", np.uint8)
    slots, letter, first = language._grams(data, np.array([0, len(data)]))
    score = np.random.default_rng(6).normal(0, 1, (language.SLOTS, 2)).astype(np.float32)
    whole = language.score_words(score, slots, letter, first)
    expected = [sum(score[slots[i]] for i in range(a, b) if letter[i]) for a, b in zip(first, [*first[1:], len(data)])]
    monkeypatch.setattr(language, "PIECE", 14)
    assert np.allclose(whole, expected, atol=1e-4) and np.allclose(language.score_words(score, slots, letter, first), expected, atol=1e-4)


def kneser_ney_bits(learned, texts):
    """The cost of each text by the textbook formulas, one n-gram at a time."""

    def ngrams(text):
        symbols = [0] * (quality.ORDER - 1) + [int(quality._CLASS[b]) for b in text.encode()]
        return [tuple(symbols[i : i + quality.ORDER]) for i in range(len(symbols) - quality.ORDER + 1)]

    counts = {quality.ORDER: Counter(g for t in learned for g in ngrams(t))}
    for order in range(quality.ORDER - 1, 0, -1):
        counts[order] = Counter(g[1:] for g in counts[order + 1])
    loss = {}
    for order, own in counts.items():
        n1, n2, n3, n4 = (sum(n == k for n in own.values()) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        raw = [k - (k + 1) * y * b / a if a else 0.5 * k for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        loss[order] = [min(k, max(0.1, x)) if a else x for k, x, a in zip((1, 2, 3), raw, (n1, n2, n3))]

    def chance(gram):
        order = len(gram)
        if not order:
            return 1 / quality.CLASSES
        after = [n for g, n in counts[order].items() if g[:-1] == gram[:-1]]
        n, lower = counts[order][gram], chance(gram[1:])
        if not after:
            return lower
        lost = [loss[order][min(x, 3) - 1] for x in after]
        return ((n - loss[order][min(n, 3) - 1] if n else 0) + sum(lost) * lower) / sum(after)

    return [sum(-math.log2(chance(g)) for g in ngrams(t)) for t in texts]


def test_costs_match_the_textbook_formulas(spark):
    learned = ["the cat sat on the mat, the dog too", "a cat and a dog\nand a hat", "été, 12 hats"]
    others = ["the hat sat", "", "QQ zebra ## 99", "x", "漢字 cat"]
    frame = spark.createDataFrame([(t, i < 3) for i, t in enumerate(learned + others)] + [(None, False)], "text string, learn boolean")
    costs = quality.gram_costs(frame)
    expected = dict(zip(learned + others, kneser_ney_bits(learned, learned + others)))
    texts = frame.select("text", F.col("text").alias("name"))
    for common in (1, 60, quality.COMMON):  # n-grams looked up on the spot and joined ones cost the same
        found = {r["name"]: r["bits"] for r in quality.with_cost(texts, costs, common).collect()}
        assert found.pop(None) == 0 and found == pytest.approx(expected)


def test_good_documents_stay_and_junk_goes(spark, sf_dir):
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality.rate_documents(docs, labels).join(labels, "doc_id").where("toxic = 0")
    kept = {r["quality"]: r["kept"] for r in rows.groupBy("quality").agg(F.avg(F.col("keep").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.3
    none = labels.where("doc_id < 0")
    rated = quality.rate_documents(documents(spark, ODD), none).collect()
    odd = {r["doc_id"]: r["keep"] for r in rated}
    assert len(rated) == len(ODD) and odd[903] and odd[None] and not odd[900] and not odd[901]
    stay = quality.good_documents(documents(spark, ODD), none)
    assert stay.columns == documents(spark, ODD).columns and stay.count() == sum(r["keep"] for r in rated)
    assert quality.rate_documents(documents(spark, []), labels).count() == 0
