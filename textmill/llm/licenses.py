"""Find the licence of every file: texts and notices by TF-IDF similarity, the rest by directory."""

from __future__ import annotations

from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.frames import ScratchTable, checkpointed

#: Usual short notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the Apache License"],
    "MIT": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "GPL-3.0": ["GNU General Public License, version 3",
                "This work is licensed under the GNU General Public License, version 3",
                "This program is free software: you can redistribute it under the terms of the GNU General Public License"],
    "GPL-2.0": ["GNU General Public License, version 2",
                "This work is licensed under the GNU General Public License, version 2"],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license", "Licensed under the BSD 3-Clause License",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "ISC": ["Released under the ISC License"],
    "Unlicense": ["This is free and unencumbered software released into the public domain", "Released under the Unlicense"],
    "Zlib": ["Released under the zlib License"],
    "MPL-1.1": ["This file is subject to the terms of the Mozilla Public License, version 1.1"],
    "MPL-2.0": ["This file is subject to the terms of the Mozilla Public License, version 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0 Universal"],
}
_FREE = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} as "
         "published by the Free Software Foundation; either version {1} of the License, or (at your option) any later "
         "version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
         "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. "
         "You should have received a copy of the GNU {0} along with this program.")
#: Usual headers of source files that are longer than a sentence.
HEADERS = {
    "GPL-2.0": _FREE.format("General Public License", "2"), "GPL-3.0": _FREE.format("General Public License", "3"),
    "LGPL-2.1": _FREE.format("Lesser General Public License", "2.1"),
    "LGPL-3.0": _FREE.format("Lesser General Public License", "3"),
    "AGPL-3.0": _FREE.format("Affero General Public License", "3"),
}
#: Spellings of licence names that differ from their SPDX identifiers.
SHORT_NAMES = {"GPL-2.0": ["GPLv2", "GPL-2.0-only", "GPL-2.0-or-later"], "GPL-3.0": ["GPLv3", "GPL-3.0-only", "GPL-3.0-or-later"],
               "LGPL-2.1": ["LGPLv2.1", "LGPL-2.1-only", "LGPL-2.1-or-later"],
               "LGPL-3.0": ["LGPLv3", "LGPL-3.0-only", "LGPL-3.0-or-later"],
               "AGPL-3.0": ["AGPLv3", "AGPL-3.0-only", "AGPL-3.0-or-later"]}
#: Only sentences with one of these words can be notices: words and names that the templates are known by.
NOTICE_WORDS = (r"(?i)licen[sc]e|redistribut|permission (is|to use)|creative commons|public domain|"
                r"\b([al]?gpl(v[0-9.]+)?|apache|bsd|mpl|mozilla|zlib)\b|(?-i:\b(MIT|ISC|CC0|CC BY)\b)")
LICENCE_FILE = r"(?i)^(un)?licen[sc]e|^copying|^notice"


def _tokens(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def licence_texts() -> dict[str, list[str]]:
    """Full texts and long headers by SPDX identifier."""
    found = {f.name.removesuffix(".txt"): [f.read_text("utf-8")]
             for f in package_files("textmill.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")}
    # The Affero licence is the GPL under another name, with one more duty in section 13.
    found["AGPL-3.0"] = [found["GPL-3.0"][0].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")]
    for name, header in HEADERS.items():
        found[name].append(header)
    return found


def known_notices() -> dict[str, list[str]]:
    """Short notices by SPDX identifier: usual sentences, and each name as headers and files state it."""
    return {licence: [*texts, f"Released under {licence.replace('-', ' ')}",
                      *(said for name in [licence, *SHORT_NAMES.get(licence, [])]
                        for said in (f"SPDX-License-Identifier: {name}", f"Released under {name}"))]
            for licence, texts in NOTICES.items()}


def match_notices(found: DataFrame, similarity: float, known_texts: dict[str, list[str]]) -> DataFrame:
    """The template nearest to each notice by TF-IDF cosine: ``notice``, ``similarity``, ``licence``.

    ``found`` has the rows ``notice`` (a digest) and ``text``.  Every distinct
    text is compared once; its words carry the digest instead of the text.
    """
    templates = found.sparkSession.createDataFrame(
        [(name, i, text) for name, texts in known_texts.items() for i, text in enumerate(texts)],
        "licence string, variant int, text string")
    words = lambda df, keys: (df.select(*keys, F.explode(_tokens("text")).alias("token"))
                              .groupBy(*keys, "token").agg(F.count("*").alias("tf")))
    distinct = found.groupBy("notice").agg(F.any_value("text").alias("text"), F.count("*").alias("count"))
    held = checkpointed(words(distinct, ["notice", "count"]))
    total = found.agg(F.count("*").alias("total"))
    seen = held.groupBy("token").agg(F.sum("count").alias("df"))
    weigh = lambda df, name: (df.join(seen, "token", "left").join(F.broadcast(total))
                              .withColumn(name, F.col("tf") * (1 + F.log((F.col("total") + 1)
                                                                         / (F.coalesce("df", F.lit(0)) + 1))))
                              .drop("tf", "df", "total", "count"))
    x, y = weigh(held, "x"), weigh(words(templates, ["licence", "variant"]), "y")
    norm = lambda df, keys, name: df.groupBy(*keys).agg(F.sqrt(F.sum(F.col(name) ** 2)).alias(f"norm_{name}"))
    close = (x.join(y, "token").groupBy("notice", "licence", "variant").agg(F.sum(F.col("x") * F.col("y")).alias("dot"))
             .join(norm(x, ["notice"], "x"), "notice").join(norm(y, ["licence", "variant"], "y"), ["licence", "variant"])
             .withColumn("similarity", F.col("dot") / F.col("norm_x") / F.col("norm_y"))
             .where(F.col("similarity") >= similarity))
    best = F.max(F.struct(F.round("similarity", 9).alias("similarity"), "licence"))
    return close.groupBy("notice").agg(best.alias("best")).select("notice", "best.*")


def _whole_text() -> Column:
    """All of a licence file, or the comment that another file begins with."""
    lines = F.split("text", "\n")
    end = F.array_position(F.transform(lines, lambda s: s.rlike(r"^\s*(#|//|\*|--|;|%)")), False)
    leading = F.when(end > 0, F.array_join(F.slice(lines, 1, F.greatest(end - 1, F.lit(0)).cast("int")), "\n")).otherwise(F.col("text"))
    return (F.when(F.substring_index("path", "/", -1).rlike(LICENCE_FILE), F.col("text"))
            .when(F.col("text").rlike(r"^\s*/\*"), F.substring_index("text", "*/", 1)).otherwise(leading))


def file_licences(files: DataFrame, similarity: float = 0.6, text_similarity: float = 0.85) -> DataFrame:
    """Give every file of ``files`` (``doc_id``, ``path``, ``text``) its licence.

    Licence files and the comments that files begin with are compared as a whole
    with the licence texts, and count first from ``text_similarity`` on.  Each
    sentence of a text that could be a notice is compared with the known notices;
    inverse document frequencies come from all notices found.  A file without a
    notice takes the licence of the nearest directory above it that
    holds a licence file (LICENSE, COPYING, NOTICE) with one.

    Returns one row per input row: ``doc_id``, ``path``, ``licence`` (SPDX
    identifier or null), ``similarity``, ``origin`` (``notice``, ``directory``
    or null) and ``directory`` inherited from.  Of several notices the most
    similar counts, on ties the last name in order.  A null or empty text has no
    notice, a null path no directory.  Rows that repeat both id and path are one
    file: they share the best licence found in any of their texts.

    Equal sentences are compared once, and directories rather than files look
    for ancestors, so neither a notice nor a directory shared by very many
    files costs more than its rows.
    """
    scratch: list[ScratchTable] = []
    may_hold = files.where(F.col("text").rlike(NOTICE_WORDS))
    sentences = F.filter(F.split(F.col("text"), r"\n|(?<=[.!?])\s+"), lambda s: s.rlike(NOTICE_WORDS))

    def compared(texts: Column, least: float, known: dict[str, list[str]], whole: bool) -> DataFrame:
        """The rows whose ``texts`` are like a template, with its licence."""
        held = (may_hold.select("doc_id", "path", F.explode(texts).alias("text")).where(F.col("text").rlike(NOTICE_WORDS))
                .withColumn("notice", F.unhex(F.md5("text"))))
        scratch.append(ScratchTable(held, "notices"))
        found = scratch[-1].df
        return (found.select("doc_id", "path", "notice").join(match_notices(found.select("notice", "text"), least, known), "notice")
                .withColumn("whole", F.lit(whole)))

    matched = (compared(F.array_distinct(sentences), similarity, known_notices(), False)
               .unionByName(compared(F.array(_whole_text()), text_similarity, licence_texts(), True)))
    best = F.max(F.struct("whole", "similarity", "licence"))
    own = checkpointed(matched.groupBy("doc_id", "path").agg(best.alias("own")))
    for table in scratch:
        table.drop()

    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    holders = (own.where(F.substring_index("path", "/", -1).rlike(LICENCE_FILE))
               .groupBy(folder.alias("directory")).agg(F.max("own").alias("given")))
    folders = files.where("path is not null").select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("directory")).distinct()
    inherited = (above.join(holders, "directory").groupBy("folder")
                 .agg(F.max(F.struct(F.char_length("directory").alias("depth"), "directory", "given")).alias("near")))
    mine = own.select(F.col("doc_id").alias("_id"), F.col("path").alias("_path"), "own")
    return (files.select("doc_id", "path", folder.alias("folder"))
            .join(mine, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("path").eqNullSafe(F.col("_path")), "left")
            .join(inherited, "folder", "left")
            .select("doc_id", "path", F.coalesce("own.licence", "near.given.licence").alias("licence"),
                    F.coalesce("own.similarity", "near.given.similarity").alias("similarity"),
                    F.when(F.col("own").isNotNull(), "notice").when(F.col("near").isNotNull(), "directory").alias("origin"),
                    F.when(F.col("own").isNull(), F.col("near.directory")).alias("directory")))
