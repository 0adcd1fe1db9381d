"""Recognises licences in texts by their sentences.

Sentences are normalised to lower-case words and numbers and looked up among known
licence sentences. Those that name an owner, or have a stop inside, are looked for in the
whole text before it is cut into sentences. The identifiers found, in the order of the text, are matched
against rules from the most to the least specific; a rule takes the identifiers it
matches, so the sentences of a full licence are not reported again as references.

Any other sentence that says under which licences something is released, and any SPDX
line, gets an identifier ``ref:`` with each licence that it names.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known sentences by identifier; ``<name>`` stands for any words, such as the name of the owner.
SENTENCES = {
    "MITgrant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "MITnotice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "MITref": "Released under the MIT License.",
    "MITref2": "Licensed under the MIT License.",
    "ISCgrant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "BSDgrant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "BSDsource": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "BSDbinary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "BSDnames": "Neither the <name> may be used to endorse or promote products derived from this software without specific prior written permission.",
    "ApacheRef": "Licensed under the Apache License, Version 2.0.",
    "ApacheHead": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "ApacheCopy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "GPLfree": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "GPL2free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "GPL3ref": "This work is licensed under the GNU General Public License, version 3.",
    "GPL2ref": "This work is licensed under the GNU General Public License, version 2.",
    "MPLref": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CCBYref": "Licensed under CC BY 4.0.",
    "CCBYSAref": "Licensed under CC BY-SA 4.0.",
    "CCBYNCref": "Licensed under CC BY-NC 4.0.",
    "CCBYNDref": "Licensed under CC BY-ND 4.0.",
    "CC0ref": "Licensed under CC0 1.0.",
    "Reserved": "All rights reserved.",
}

#: Rules in order: sentence identifiers that follow one another, and the licence they make.
#: The notice that all rights are reserved is a licence of its own, except right before the
#: text of another one: there it ends the copyright line that belongs to that text.
RULES = (
    (("Reserved", "MITgrant", "MITnotice"), "MIT"),
    (("Reserved", "BSDgrant", "BSDsource", "BSDbinary", "BSDnames"), "BSD-3-Clause"),
    (("Reserved", "BSDgrant", "BSDsource", "BSDbinary"), "BSD-2-Clause"),
    (("Reserved", "ApacheHead", "ApacheCopy"), "Apache-2.0"),
    (("Reserved", "ApacheHead"), "Apache-2.0"),
    (("Reserved", "ISCgrant"), "ISC"),
    (("Reserved", "GPLfree"), "GPL-3.0-or-later"),
    (("Reserved", "GPL2free"), "GPL-2.0-or-later"),
    (("MITgrant", "MITnotice"), "MIT"),
    (("BSDgrant", "BSDsource", "BSDbinary", "BSDnames"), "BSD-3-Clause"),
    (("BSDgrant", "BSDsource", "BSDbinary"), "BSD-2-Clause"),
    (("ApacheHead", "ApacheCopy"), "Apache-2.0"),
    (("ISCgrant",), "ISC"),
    (("GPLfree",), "GPL-3.0-or-later"),
    (("GPL2free",), "GPL-2.0-or-later"),
    (("MITref",), "MIT"),
    (("MITref2",), "MIT"),
    (("ApacheHead",), "Apache-2.0"),
    (("ApacheRef",), "Apache-2.0"),
    (("GPL3ref",), "GPL-3.0-only"),
    (("GPL2ref",), "GPL-2.0-only"),
    (("MPLref",), "MPL-2.0"),
    (("CCBYref",), "CC-BY-4.0"),
    (("CCBYSAref",), "CC-BY-SA-4.0"),
    (("CCBYNCref",), "CC-BY-NC-4.0"),
    (("CCBYNDref",), "CC-BY-ND-4.0"),
    (("CC0ref",), "CC0-1.0"),
    (("Reserved",), "LicenseRef-All-Rights-Reserved"),
)

#: Normalised sentences that may name licences, and the names by licence, as patterns.
REFERENCE = r"\b(?:licen[sc]ed|released|distributed|available|published|provided) under\b|\bspdx license identifier\b"
NAMES = {
    "MIT": r"\bmit(?= licen[sc]e\b| or | and |$)",
    "Apache-2.0": r"\bapache (?:license )?(?:version )?v?2(?: 0)?\b",
    "BSD-2-Clause": r"\bbsd 2 clause\b|\b(?:2 clause|simplified) bsd\b",
    "BSD-3-Clause": r"\bbsd 3 clause\b|\b(?:3 clause|new|modified|revised) bsd\b",
    "ISC": r"\bisc(?= licen[sc]e\b| or | and |$)",
    "MPL-2.0": r"\b(?:mozilla public license|mpl) (?:version )?v? ?2 0\b",
    "EPL-1.0": r"\b(?:eclipse public license|epl) (?:version )?v? ?1 0\b",
    "EPL-2.0": r"\b(?:eclipse public license|epl) (?:version )?v? ?2 0\b",
    "BSL-1.0": r"\bboost software license\b|\bbsl 1 0\b",
    "Unlicense": r"\bunlicense\b",
    "Zlib": r"\bzlib(?= licen[sc]e\b| or | and |$)",
    "CC0-1.0": r"\bcc0\b",
} | {f"CC-BY{x}-4.0": rf"\bcc by{x.lower().replace('-', ' ')} 4 0\b" for x in ("", "-SA", "-NC", "-ND", "-NC-SA", "-NC-ND")}
LATER = " or (?:at your option )?(?:any )?later"
for _name, _words_of, _version in (
    ("GPL-2.0", "gnu general public license|gpl", "2(?: 0)?"),
    ("GPL-3.0", "gnu general public license|gpl", "3(?: 0)?"),
    ("LGPL-2.1", "gnu lesser general public license|lgpl", "2 1"),
    ("LGPL-3.0", "gnu lesser general public license|lgpl", "3(?: 0)?"),
    ("AGPL-3.0", "gnu affero general public license|agpl", "3(?: 0)?"),
):
    _named = rf"\b(?:{_words_of})(?: version)? ?v?{_version}\b(?! \d)"
    NAMES |= {f"{_name}-only": f"{_named}(?!{LATER})", f"{_name}-or-later": f"{_named}{LATER}"}

#: White space and comment marks after the end of a sentence, or an empty line.
SENTENCE_END = r"(?<=[.!?:])[\s*#/>-]+|\n[\s*#/>-]*\n"


def normalised(sentence: str) -> str:
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower().replace("<name>", " ")).strip()


def _words(part: str) -> str:
    """A pattern for the words of ``part``, whatever stands between them."""
    return "[^a-z0-9]+".join(normalised(part).split())


def _anywhere(sentence: str) -> str:
    """A pattern that finds a sentence in a text that has not been cut."""
    first, *rest = (_words(part) for part in sentence.split("<name>"))
    name = rf"[^a-z0-9](?:(?!\b{first}\b)[\s\S])+?[^a-z0-9]"
    return rf"(?i)\b{name.join((first, *rest))}\b"


#: The first words of every known sentence; a text without any of them needs no closer look.
CUE = "(?i)" + "|".join(sorted({_words(" ".join(s.split("<name>")[0].split()[:3])) for s in SENTENCES.values()}))
CUE += r"|\b(?:licen[sc]ed|released|distributed|available|published|provided)\s+under\b|\bspdx-license-identifier\b"
#: Sentences that a text is searched for before it is cut.
UNCUT = [s for s in SENTENCES.values() if "<name>" in s or len(re.split(SENTENCE_END, s)) > 1]


def _references(sentence: Column) -> Column:
    """``ref:`` identifiers of the licences that a normalised sentence refers to."""
    named = F.array(*(F.when(sentence.rlike(name), f"ref:{licence}") for licence, name in NAMES.items()))
    return F.when(sentence.rlike(REFERENCE), F.array_compact(named)).otherwise(F.array().cast("array<string>"))


def _known(text: Column, end: str) -> Column:
    """Identifiers of the known sentences and references of ``text``, in order."""
    known = F.create_map(*(F.lit(x) for name, s in SENTENCES.items() for x in (normalised(s), name)))
    plain = F.transform(F.split(text, end), lambda s: F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " ")))
    whole = lambda s: F.try_element_at(known, s)
    return F.flatten(F.transform(plain, lambda s: F.when(whole(s).isNotNull(), F.array(whole(s))).otherwise(_references(s))))


def _is_reference(identifier: Column) -> Column:
    return identifier.startswith("ref:")


def known_sentences(text: Column) -> Column:
    """As sentences may run over lines, or stand on lines whose neighbours have no full
    stop, the text is cut in both ways; the one with more known sentences counts, and
    of equal ones that with more references."""
    text = F.regexp_replace(text, r"(?i)\bspdx-license-identifier:", "\n\nspdx-license-identifier")
    for sentence in UNCUT:
        text = F.regexp_replace(text, _anywhere(sentence), f"\n\n{normalised(sentence)}\n\n")
    running, lined = _known(text, SENTENCE_END), _known(text, SENTENCE_END + r"|\s*\n\s*")
    value = lambda found: F.struct(F.size(F.filter(found, lambda x: ~_is_reference(x))), F.size(found))
    return F.when(value(lined) > value(running), lined).otherwise(running)


def find_licences(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``licences`` (sorted, without repeats)
    and ``sentences`` (identifiers in the order of the text). Both are empty for null and
    empty texts and for texts without a known sentence."""
    none = F.array().cast("array<string>")
    found = documents.select(
        "doc_id", F.when(F.col("text").rlike(CUE), known_sentences(F.col("text"))).otherwise(none).alias("sentences")
    )
    rest, licences = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" ")), []
    for names, licence in RULES:
        sequence = " " + "  ".join(names) + " "
        licences.append(F.when(F.contains(rest, F.lit(sequence)), licence))
        rest = F.replace(rest, F.lit(sequence), F.lit("|"))
    named = F.transform(F.filter("sentences", _is_reference), lambda x: F.substring(x, 5, 100))
    licences = F.array_sort(F.array_distinct(F.concat(F.array_compact(F.array(*licences)), named)))
    return found.select("doc_id", F.when(F.size("sentences") > 0, licences).otherwise(none).alias("licences"), "sentences")


def run_find_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences named in every document."""
    return find_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
