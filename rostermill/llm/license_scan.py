"""Licence recognition by known sentences and ordered rules.

Texts are searched for whole sentences that licence notices are known to use,
whatever line ends, comment signs and punctuation stand between their words.
What remains of a document is
a short sequence of sentence identifiers. Rules are tried in order on that
sequence: the first rule claims its identifiers, so a notice that spells out
several sentences is not also reported as the shorter licence it contains.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.llm.columns import or_empty

# Sentence identifier and a sentence as notices write it.
SENTENCES = [
    ("apache2", "Licensed under the Apache License, Version 2.0."),
    ("apache2_long", "Licensed under the Apache License, Version 2.0 (the \"License\")."),
    ("apache2_use", "You may not use this file except in compliance with the License."),
    ("apache2_copy", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0."),
    ("apache2_copy", "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0."),
    ("mit", "Released under the MIT License."),
    ("mit", "Licensed under the MIT License."),
    ("mit_grant", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                  "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                  "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                  "furnished to do so, subject to the following conditions:"),
    ("mit_grant", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction."),
    ("gpl3", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl2", "This work is licensed under the GNU General Public License, version 2."),
    ("gpl_free", "This program is free software."),
    ("gpl_free", "This program is free software: you can redistribute it and/or modify it."),
    ("gpl_copy", "You should have received a copy of the GNU General Public License along with this program."),
    ("bsd_grant", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met."),
    ("bsd_name", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                 "or promote products derived from this software without specific prior written permission."),
    ("cc_by_nc4", "Licensed under CC BY-NC 4.0."),
    ("cc_by_sa4", "Licensed under CC BY-SA 4.0."),
    ("cc_by4", "Licensed under CC BY 4.0."),
    ("cc0", "This work is dedicated to the public domain under CC0 1.0."),
    ("mpl2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("isc_grant", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                  "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("isc_grant", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
                  "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("boost1", "Distributed under the Boost Software License, Version 1.0."),
    ("reserved", "All rights reserved."),
]

# Creative Commons licences: the short name and the full one.
CREATIVE_COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
for short, full in CREATIVE_COMMONS:
    SENTENCES += [(f"CC-{short}-4.0", f"{start} {article} Creative Commons {full} 4.0 International License.")
                  for start in ("Licensed under", "This work is licensed under", "Except where otherwise noted, this work is licensed under")
                  for article in ("a", "the")]

# The GNU notices say after "free software" which version holds, and whether later ones do.
GNU = [("GPL", "General", "2", "2.0"), ("GPL", "General", "3", "3.0"), ("LGPL", "Lesser General", "2.1", "2.1"),
       ("LGPL", "Lesser General", "3", "3.0"), ("AGPL", "Affero General", "3", "3.0")]
GNU_RULES = []
for short, kind, version, full in GNU:
    terms = f"you can redistribute it and/or modify it under the terms of the GNU {kind} Public License"
    published = "as published by the Free Software Foundation"
    only, later = f"{short}-{full}-only", f"{short}-{full}-or-later"
    SENTENCES += [(name, start + sentence) for name, sentence in [
        (later, f"{terms} {published}, either version {version} of the License, or (at your option) any later version."),
        (only, f"{terms} {published}, version {version} of the License."),
        (only, f"{terms} {published}, version {version}."),
        (only, f"{terms} version {version} {published}."),
        (only, f"{terms}, version {version}, {published}."),
    ] for start in ("", "This program is free software: ", "This library is free software: ")]
    GNU_RULES += [(name, needed) for name in (later, only) for needed in ([name, "gpl_copy"], [name])]

# Licence and the identifiers it needs one after another, the most specific rules first.
RULES = GNU_RULES + [
    ("BSD-3-Clause", ["reserved", "bsd_grant", "bsd_name"]),  # its copyright line reserves all rights
    ("BSD-2-Clause", ["reserved", "bsd_grant"]),
    ("Apache-2.0", ["apache2_long", "apache2_use", "apache2_copy"]),
    ("Apache-2.0", ["apache2_long", "apache2_use"]),
    ("BSD-3-Clause", ["bsd_grant", "bsd_name"]),
    ("GPL-2.0-or-later", ["gpl_free", "gpl_copy"]),
    ("Apache-2.0", ["apache2_long"]),
    ("Apache-2.0", ["apache2"]),
    ("MIT", ["mit", "mit_grant"]),
    ("MIT", ["mit_grant"]),
    ("MIT", ["mit"]),
    ("GPL-3.0-only", ["gpl3"]),
    ("GPL-2.0-only", ["gpl2"]),
    ("BSD-2-Clause", ["bsd_grant"]),
    ("CC-BY-NC-4.0", ["cc_by_nc4"]),
    ("CC-BY-SA-4.0", ["cc_by_sa4"]),
    ("CC-BY-4.0", ["cc_by4"]),
    ("CC0-1.0", ["cc0"]),
    ("MPL-2.0", ["mpl2"]),
    ("ISC", ["isc_grant"]),
    ("Unlicense", ["unlicense"]),
    ("BSL-1.0", ["boost1"]),
] + [(f"CC-{short}-4.0", [f"CC-{short}-4.0"]) for short, _ in CREATIVE_COMMONS]

# Source files name their licence in one line; it counts like a sentence.
NAMED = sorted({name for name, _ in RULES})
SENTENCES += [(f"spdx:{name}", f"SPDX-License-Identifier: {name}") for name in NAMED]
RULES += [(name, [f"spdx:{name}"]) for name in NAMED]

# Copyright lines reserve all rights under open licences too, so this counts only where no licence is named.
UNLICENSED = "Proprietary"
RULES += [(UNLICENSED, ["reserved"])]


def sentence_pattern(known: list[tuple[str, str]]) -> str:
    """A pattern for the known sentences, the longest first.

    A sentence starts and ends at a line end or where '.', '!', '?', ';' or ':' stands before white space.
    """
    words = {re.sub(r"(?:[^\w.]|_|\.(?!\d)|(?<!\d)\.)+", " ", sentence.lower()).strip() for _, sentence in known}
    any_of = "|".join(r"[^\p{L}\p{N}]+".join(map(re.escape, w.split())) for w in sorted(words, key=lambda w: (-len(w), w)))
    return (rf"(?iu)(?:\A|\n|[.!?;:]\s)[^\p{{L}}\p{{N}}]*+(?:{any_of})"
            r"(?=[^\p{L}\p{N}\n]*(?:\n|\z|(?<=[.!?;:])\s))")


def normalised(sentence: Column) -> Column:
    """Lower-case words and numbers joined by one space; only a dot between digits stays."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"(?:[^\p{L}\p{N}.]|\.(?!\p{N})|(?<!\p{N})\.)+", " "))


def identifiers(text: Column, known: list[tuple[str, str]]) -> Column:
    """Identifiers of the known sentences in a text, in its order."""
    lookup = F.map_from_entries(F.array_distinct(F.array(
        *[F.struct(normalised(F.lit(sentence)), F.lit(name)) for name, sentence in known])))
    found = F.regexp_extract_all(text, F.lit(sentence_pattern(known)), F.lit(0))
    return F.array_compact(F.transform(found, lambda s: F.try_element_at(lookup, normalised(s))))


def licences(found: Column, rules: list[tuple[str, list[str]]]) -> Column:
    """Names of the licences whose rules fit a sequence of identifiers, each identifier used once."""
    ordered = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(f" {i} " for i in needed)).alias("needed"))
                        for name, needed in rules])
    start = F.struct(F.array_join(F.transform(found, lambda i: F.concat(F.lit(" "), i, F.lit(" "))), "").alias("left"),
                     F.array().cast("array<string>").alias("names"))
    claimed = F.aggregate(ordered, start, lambda done, rule: F.struct(
        F.replace(done["left"], rule["needed"], F.lit(" - ")).alias("left"),
        F.when(F.contains(done["left"], rule["needed"]), F.array_append(done["names"], rule["name"]))
        .otherwise(done["names"]).alias("names")))
    named = F.array_remove(claimed["names"], UNLICENSED)
    return F.array_sort(F.array_distinct(F.when(F.size(named) > 0, named).otherwise(claimed["names"])))


def scan_licenses(docs: DataFrame, text: str = "text", known: list[tuple[str, str]] = SENTENCES,
                  rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """Add ``license_sentences`` (identifiers in text order) and ``licenses`` (sorted names); drop the text.

    Both are empty for texts without a known sentence and for NULL texts. Input
    columns named like a result column are replaced. ``known`` and ``rules``
    may be extended; identifiers must not hold spaces.
    """
    found = docs.withColumn("license_sentences", identifiers(or_empty(F.col(f"`{text}`")), known)).drop(text)
    return found.withColumn("licenses", licences(F.col("license_sentences"), rules))
