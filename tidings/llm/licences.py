"""Recognise texts that are licences or licence notices, by digest.

A text is brought to one canonical form, without letter case, punctuation,
copyright lines and variant spellings, and its SHA-256 digest is looked up
among those of known texts with a hash join.  Only whole texts match.  The
longer licences lie as files in ``licence_texts``, named after the licence.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence texts use for the same word, and the one they are brought to.
SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "organisation": "organization",
    "per cent": "percent",
    "copyright owner": "copyright holder",
    "merchantibility": "merchantability",
    "https": "http",
}

_PERMISSION = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_SOFTWARE_AS_IS = (
    "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING "
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
    "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE "
    "USE OR PERFORMANCE OF THIS SOFTWARE."
)
#: Whole licence texts by their usual short names.
TEXTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:\n\nThe above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, "
        "EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
        "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, "
        "DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
        "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    ),
    "ISC": f"{_PERMISSION}, provided that the above copyright notice and this permission notice appear in all copies. {_SOFTWARE_AS_IS}",
    "0BSD": f"{_PERMISSION}. {_SOFTWARE_AS_IS}",
}
#: Titles that often stand above licences whose text has none.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License"],
}
#: What the licences of the University of California say of their holder, and what others say instead.
HOLDERS = {
    "name of the University": "name of the copyright holder",
    "BY THE REGENTS AND": "BY THE COPYRIGHT HOLDERS AND",
    "THE REGENTS OR": "THE COPYRIGHT HOLDER OR",
}
#: Where the advice on using a licence begins, which many copies leave out.
ADVICE = re.compile(r"^\s*(?:APPENDIX: )?How to apply (?:these terms to your new|the apache license)", re.I | re.M)
#: A line that goes on in the next; copyright lines stand by themselves.
WRAPPED = re.compile(
    r"^((?![ \t]*(?:copyright \(c\)|all rights)).*\S)[ \t]*\n(?![ \t]*(?:copyright \(c\)|all rights|\n))[ \t]*", re.I | re.M
)
#: Names by which notices refer to licences.
NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "Apache 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "GPLv3"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
} | {
    f"CC-{kind}-{version}": [f"CC {kind} {version}"]
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
    for version in ("3.0", "4.0")
}
#: How a notice names its licence.
NOTICES = ("Licensed under {}", "Released under {}", "This work is licensed under {}", "Distributed under {}")


def canonical(text: Column) -> Column:
    """``text`` without copyright lines, letter case, punctuation and variant spellings; null as empty."""
    lines = F.regexp_replace(
        F.lower(F.coalesce(text, F.lit(""))), r"(?m)^[ \t]*(?:copyright\b|©|\(c\)|all rights reserved)[^\n]*$", " "
    )
    words = F.trim(F.regexp_replace(F.translate(lines, "'’", ""), r"[^\p{L}\p{N}]+", " "))
    spelt = F.concat(F.lit(" "), words, F.lit(" "))
    for variant, usual in SPELLINGS.items():
        spelt = F.replace(spelt, F.lit(f" {variant} "), F.lit(f" {usual} "))
    return F.trim(spelt)


def whole_texts() -> list[tuple[str, str]]:
    """Names and texts of all whole licences, each in the forms in which it is usually copied."""
    texts = [*TEXTS.items()]
    for file in sorted(files("tidings.llm").joinpath("licence_texts").iterdir(), key=lambda file: file.name):
        texts.append((file.name.removesuffix(".txt"), file.read_text("utf-8")))
    regents = dict(texts)["BSD-3-Clause"]
    holders = regents
    for special, general in HOLDERS.items():
        holders = holders.replace(special, general)
    texts.append(("BSD-3-Clause", holders))
    texts += [("BSD-2-Clause", re.sub(r"(?s)\n3\. .*?\n\n", "\n\n", text)) for text in (regents, holders)]
    texts += [(name, text[: advice.start()]) for name, text in texts if (advice := ADVICE.search(text))]
    # Lines that happen to begin with "copyright" are left out, so paragraphs without line breaks differ.
    texts += [(name, WRAPPED.sub(r"\1 ", text)) for name, text in texts]
    return texts + [(name, f"{title}\n\n{text}") for name, text in texts for title in TITLES.get(name, [])]


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence`` and ``text`` of the licences and notices that this module knows."""
    rows = whole_texts()
    rows += [(key, form.format(name)) for key, names in NAMES.items() for name in names for form in NOTICES]
    return spark.createDataFrame(rows, "licence string, text string")


def identify(texts: DataFrame, known: DataFrame, text_col: str = "text") -> DataFrame:
    """``texts`` with ``digest``, of the canonical form, and ``licence``, null where the whole text is none.

    ``known`` has ``licence`` and ``text``; of several licences with one
    canonical text the first by name is given.  Texts without any word have
    no digest and no licence.  The new columns replace those of the same name.
    """

    def digest(text: Column) -> Column:
        form = canonical(text)
        return F.when(form != "", F.sha2(form, 256))

    digests = (
        known.select(digest(F.col("text")).alias("_known"), F.col("licence").alias("_licence"))
        .where("_known is not null")
        .groupBy("_known")
        .agg(F.min("_licence").alias("_licence"))
    )
    return (
        texts.withColumn("digest", digest(F.col(text_col)))
        .join(digests, F.col("digest") == F.col("_known"), "left")
        .withColumn("licence", F.col("_licence"))
        .drop("_known", "_licence")
    )
