"""Recognise licences by their sentences.

Texts are cut at stops and blank lines into sentences, which are normalised (lower
case, no punctuation, single spaces) and looked up in a table of known ones. A text's
identifiers, in order, are matched against ordered rules; a rule's identifiers
must follow each other, and what one rule has taken the next ones don't see, so
longer rules come first. Null texts and texts without such sentences have no
licence.

Everything runs as DataFrame functions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GNU_TERMS = "you can redistribute it and/or modify it under the terms of the GNU {}"
GNU_LATER = "either version {} of the License, or (at your option) any later version"


def _gnu(name: str, short: str, version: str, *dates: str) -> tuple[str, ...]:
    """The sentences that show one version of a GNU licence."""
    terms, number = GNU_TERMS.format(name), version if "." in version else version + ".0"
    return (f"{terms} as published by the Free Software Foundation, {GNU_LATER.format(version)}",
            f"{terms} version {version} as published by the Free Software Foundation",
            f"{terms}, version {version}, as published by the Free Software Foundation",
            *(f"GNU {name} Version {version}, {date}" for date in dates),
            f"GNU {name} version {version}", f"GNU {name} v{number}",
            f"This work is licensed under the GNU {name}, version {version}",
            f"Licensed under the GNU {name}, version {version}",
            *(f"SPDX-License-Identifier: {short}-{number}{end}" for end in ("", "-only", "-or-later")))


# Identifier: the sentences it stands for, as licence texts and notices have them.
SENTENCES: dict[str, tuple[str, ...]] = {
    "apache2-ref": ("Licensed under the Apache License, Version 2.0",
                    'Licensed under the Apache License, Version 2.0 (the "License")',
                    "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
                    "Apache License Version 2.0, January 2004 https://www.apache.org/licenses/",
                    "SPDX-License-Identifier: Apache-2.0"),
    "apache2-comply": ("you may not use this file except in compliance with the License",),
    "mit-ref": ("Released under the MIT License", "Licensed under the MIT License",
                "This project is licensed under the MIT License", "SPDX-License-Identifier: MIT",
                "MIT License", "The MIT License", "The MIT License (MIT)"),
    "mit-grant": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  'associated documentation files (the "Software"), to deal in the Software without restriction, '
                  "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                  "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                  "furnished to do so, subject to the following conditions:",),
    "mit-notice": ("The above copyright notice and this permission notice shall be included in all copies or "
                   "substantial portions of the Software",
                   "The above copyright notice and this permission notice (including the next paragraph) shall be "
                   "included in all copies or substantial portions of the Software"),
    "isc-ref": ("ISC License", "The ISC License", "Licensed under the ISC License", "SPDX-License-Identifier: ISC"),
    "isc-grant": tuple(f"Permission to use, copy, modify, {some} distribute this software for any purpose with or "
                       "without fee is hereby granted, provided that the above copyright notice and this permission "
                       "notice appear in all copies" for some in ("and/or", "and")),
    "gpl3-ref": _gnu("General Public License", "GPL", "3", "29 June 2007"),
    "gpl2-ref": _gnu("General Public License", "GPL", "2", "June 1991"),
    "lgpl3-ref": _gnu("Lesser General Public License", "LGPL", "3", "29 June 2007"),
    "lgpl21-ref": _gnu("Lesser General Public License", "LGPL", "2.1", "February 1999"),
    "lgpl2-ref": _gnu("Library General Public License", "LGPL", "2", "June 1991"),
    "agpl3-ref": _gnu("Affero General Public License", "AGPL", "3", "19 November 2007"),
    # Notices with a semicolon before the version are two sentences.
    **{f"{short}-terms": (f"{GNU_TERMS.format(name)} as published by the Free Software Foundation",) for short, name in (
        ("gpl", "General Public License"), ("lgpl", "Lesser General Public License"),
        ("library-gpl", "Library General Public License"), ("agpl", "Affero General Public License"))},
    **{f"gnu{version}-later": (GNU_LATER.format(version),) for version in ("2", "2.1", "3")},
    "mpl2-ref": ("This Source Code Form is subject to the terms of the Mozilla Public License, v",
                 "Mozilla Public License Version 2.0", "Mozilla Public License, version 2.0",
                 "Licensed under the Mozilla Public License, version 2.0", "SPDX-License-Identifier: MPL-2.0"),
    "cc0-ref": ("CC0 1.0 Universal", "Licensed under CC0 1.0", "This work is licensed under CC0 1.0",
                "To the extent possible under law, the author(s) have dedicated all copyright and related and "
                "neighboring rights to this software to the public domain worldwide",
                "SPDX-License-Identifier: CC0-1.0"),
    "unlicense-ref": ("This is free and unencumbered software released into the public domain", "The Unlicense",
                      "Released under the Unlicense", "Licensed under the Unlicense",
                      "SPDX-License-Identifier: Unlicense"),
    "cc-by-nc4-ref": ("Licensed under CC BY-NC 4.0", "This work is licensed under CC BY-NC 4.0",
                      "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
                      "Creative Commons Attribution-NonCommercial 4.0 International Public License",
                      "SPDX-License-Identifier: CC-BY-NC-4.0"),
    "cc-by4-ref": ("Licensed under CC BY 4.0", "This work is licensed under CC BY 4.0",
                   "This work is licensed under a Creative Commons Attribution 4.0 International License",
                   "Creative Commons Attribution 4.0 International Public License",
                   "SPDX-License-Identifier: CC-BY-4.0"),
    "bsd-grant": ("Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met:",),
    "bsd-source": ("Redistributions of source code must retain the above copyright notice, this list of conditions "
                   "and the following disclaimer",),
    "bsd-binary": ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                   "and the following disclaimer in the documentation and/or other materials provided with the "
                   "distribution",),
    "bsd-advertising": ("All advertising materials mentioning features or use of this software must display the "
                        "following acknowledgement",),
    "bsd-names": ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                  "or promote products derived from this software without specific prior written permission",
                  "The name of the author may not be used to endorse or promote products derived from this software "
                  "without specific prior written permission"),
    "bsd3-ref": ("SPDX-License-Identifier: BSD-3-Clause",),
    "bsd2-ref": ("SPDX-License-Identifier: BSD-2-Clause",),
}
# Licence and the identifiers that show it, in the order in which the rules are tried.
RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("Apache-2.0", ("apache2-ref", "apache2-comply")),
    ("GPL-3.0", ("gpl-terms", "gnu3-later")),
    ("GPL-2.0", ("gpl-terms", "gnu2-later")),
    ("LGPL-3.0", ("lgpl-terms", "gnu3-later")),
    ("LGPL-2.1", ("lgpl-terms", "gnu2.1-later")),
    ("LGPL-2.0", ("library-gpl-terms", "gnu2-later")),
    ("AGPL-3.0", ("agpl-terms", "gnu3-later")),
    ("MIT", ("mit-ref",)),
    ("Apache-2.0", ("apache2-ref",)),
    ("GPL-3.0", ("gpl3-ref",)),
    ("GPL-2.0", ("gpl2-ref",)),
    ("LGPL-3.0", ("lgpl3-ref",)),
    ("LGPL-2.1", ("lgpl21-ref",)),
    ("LGPL-2.0", ("lgpl2-ref",)),
    ("AGPL-3.0", ("agpl3-ref",)),
    ("MPL-2.0", ("mpl2-ref",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-ref",)),
    ("CC0-1.0", ("cc0-ref",)),
    ("Unlicense", ("unlicense-ref",)),
    ("CC-BY-NC-4.0", ("cc-by-nc4-ref",)),
    ("CC-BY-4.0", ("cc-by4-ref",)),
    ("BSD-3-Clause", ("bsd3-ref",)),
    ("BSD-2-Clause", ("bsd2-ref",)),
)
SPEAKS_OF_LICENCE = r"(?i)licen[cs]e|copyright|redistribution|unencumbered\s+software|CC0 1\.0"
# After a stop, but not within an SPDX line; and at lines without a letter or digit, comment marks or not.
SENTENCE_END = r"(?<=[.:;!?])(?<!(?i:SPDX-License-Identifier):)\s+|\n[^\p{L}\p{N}\n]*(?=\n)"
HOLDER = "^(.* )?nor the names of (its|their) contributors "  # whose name it is differs from text to text


def normalise(sentence: Column) -> Column:
    plain = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(plain, HOLDER, "nor the names of its contributors ")


def marking_words(sentences: Sequence[str]) -> list[str]:
    """A few words of which every sentence has at least one. Words that many sentences
    share come first, but no short ones, which all texts have."""
    left = [{w for w in s.split() if len(w) > 5} or {max(s.split(), key=len)} for s in sentences if s]
    chosen = []
    while left:
        counts = Counter(w for words in left for w in words)
        chosen.append(max(counts, key=lambda w: (counts[w], len(w), w)))
        left = [words for words in left if chosen[-1] not in words]
    return chosen


def find_licences(texts: DataFrame, key: str = "doc_id", text: str = "text",
                  sentences: Mapping[str, Sequence[str]] = SENTENCES,
                  rules: Sequence[tuple[str, Sequence[str]]] = RULES) -> DataFrame:
    """Per row of ``texts``: its key; ``sentence_ids``, the known licence
    sentences in order; ``licences``, in the rules' order; and ``unknown``,
    whether it speaks of a licence that no rule names."""
    session = texts.sparkSession
    table = session.createDataFrame([(i, s) for i, many in sentences.items() for s in many],
                                    "id string, sentence string")
    known = table.select("id", normalise(F.col("sentence")).alias("sentence")).distinct()
    # Only texts with such a word can hold a sentence; the others aren't cut up.
    marks = marking_words([r.sentence for r in known.select("sentence").collect()])
    holds = F.col("text").rlike("(?iu)" + "|".join(marks)) if marks else F.lit(False)
    row = texts.select(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("text_hash"), F.col(text).alias("text"),
                       F.coalesce(F.col(text).rlike(SPEAKS_OF_LICENCE), F.lit(False)).alias("speaks"))
    # A sentence may run over several lines, or be one line of what looks like a longer sentence.
    cut = (row.where(holds).select("key", "text_hash", F.posexplode(F.split("text", SENTENCE_END)).alias("at", "s"))
           .select("key", "text_hash", "at", F.posexplode(F.array_distinct(
               F.concat(F.array("s"), F.split("s", "\n")))).alias("line", "s")))
    found = (cut.select("key", "text_hash", "at", "line", normalise(F.col("s")).alias("sentence"))
             .join(F.broadcast(known), "sentence")  # the table above
             .groupBy("key", "text_hash").agg(F.array_sort(F.collect_set(F.struct("at", "line", "id"))).alias("found"))
             .select(F.col("key").alias("__key"), F.col("text_hash").alias("__hash"), F.col("found.id").alias("ids")))
    rest: Column = F.concat(F.lit("|"), F.array_join("ids", "||"), F.lit("|"))
    named = []
    for licence, needed in rules:
        wanted = "".join(f"|{i}|" for i in needed)
        named.append(F.when(F.contains(rest, F.lit(wanted)), F.lit(licence)))
        rest = F.replace(rest, F.lit(wanted), F.lit("/"))
    licences = F.array_distinct(F.array_compact(F.array(*named)))
    none = F.array().cast("array<string>")
    return (row.join(found, F.col("key").eqNullSafe(F.col("__key")) & (F.col("text_hash") == F.col("__hash")), "left")
            .select(F.col("key").alias(key), F.coalesce("ids", none).alias("sentence_ids"),
                    F.when(F.col("ids").isNull(), none).otherwise(licences).alias("licences"), "speaks")
            .select(key, "sentence_ids", "licences",
                    (F.col("speaks") & (F.size("licences") == 0)).alias("unknown")))
