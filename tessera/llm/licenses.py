"""Licences of files, by their notices and by the directories they stand in.

A file's notice is the lines that speak of licensing; in a licence file it is
the whole text. Notices, known statements and full licence texts become sparse TF-IDF vectors, and
a notice takes the licence of the most similar statement. A file without a
licence of its own inherits that of the licence file in its nearest ancestor
directory.
"""

from __future__ import annotations

import re
from functools import reduce
from importlib.resources import files as package_files
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import stored

#: Least cosine between a notice and a statement.
SIMILARITY = 0.5
#: Statements with more words than this are full texts, which only notices of at least half their length can state.
#: Shorter ones would resemble them by their most common words.
FULL_TEXT = 100
#: Lines with one of these may state a licence.
NOTICE_WORDS = ["license", "licence", "copyright", "spdx", "permission is hereby", "redistribution and use"]
#: Names of files that state the licence of their directory.
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"

#: Common statements of well-known licences, by SPDX identifier.
STATEMENTS = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                "GNU General Public License as published by the Free Software Foundation, version 3"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]

#: Licences whose texts are those of another but for some passages.
VARIANTS = [
    ("AGPL-3.0", "GPL-3.0", [
        (r"13\. Use with the GNU Affero General Public License\.",
         "13. Remote Network Interaction; Use with the GNU General Public License. if you modify the Program, your "
         "modified version must prominently offer all users interacting with it remotely through a computer network "
         "an opportunity to receive the Corresponding Source"),
        (r"(?i)GNU General Public License", "GNU Affero General Public License")]),
    ("CC-BY-4.0", "CC-BY-SA-4.0", [
        (r"(?i)-ShareAlike|BY-SA Compatible License|, and ShareAlike", ""),
        (r" b\. ShareAlike\..*?(?=Section 4)", " ")]),
    ("CC-BY-NC-4.0", "CC-BY-4.0", [
        (r"Attribution 4\.0", "Attribution-NonCommercial 4.0"),
        (r"in whole or in part; and", "in whole or in part, for NonCommercial purposes only; and"),
        (r"Share Adapted Material\.", "Share Adapted Material for NonCommercial purposes only."),
        (r"Section 2 ", "NonCommercial means not primarily intended for or directed towards commercial advantage or "
                        "monetary compensation. Section 2 ")]),
    ("CC-BY-NC-SA-4.0", "CC-BY-SA-4.0", [
        (r"Attribution-ShareAlike 4\.0", "Attribution-NonCommercial-ShareAlike 4.0"),
        (r"in whole or in part; and", "in whole or in part, for NonCommercial purposes only; and"),
        (r"Share Adapted Material\.", "Share Adapted Material for NonCommercial purposes only."),
        (r"Section 2 ", "NonCommercial means not primarily intended for or directed towards commercial advantage or "
                        "monetary compensation. Section 2 ")]),
]


def full_texts() -> dict[str, str]:
    """The complete texts of well-known licences, by SPDX identifier."""
    texts = {f.name.removesuffix(".txt"): " ".join(f.read_text("utf-8").split())
             for f in (package_files("tessera.llm") / "license_texts").iterdir() if f.name.endswith(".txt")}
    for name, base, changes in VARIANTS:
        text = texts[base]
        for old, new in changes:
            text = re.sub(old, new, text)
        texts[name] = text
    return texts


def speaks_of_licensing(text: Column) -> Column:
    small = F.lower(text)
    return reduce(or_, (F.contains(small, F.lit(word)) for word in NOTICE_WORDS))


def notice_lines(text: Column) -> Column:
    """The lines that may state a licence. Only texts that have any are split."""
    return F.when(speaks_of_licensing(text), F.filter(F.split(text, "\n"), speaks_of_licensing))


def notice(path: Column, text: Column) -> Column:
    """The part of a file that may state its licence; empty where nothing does."""
    return F.coalesce(F.when(path.rlike(LICENSE_FILE), text).otherwise(F.array_join(notice_lines(text), "\n")), F.lit(""))


def terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\p{N})"), lambda t: t != "")


def best_statements(notices: DataFrame, statements: list[tuple[str, str]], least: float) -> DataFrame:
    """``notice, license, similarity`` for the distinct notices that resemble a statement.

    Term weights come from all notices and statements. Equal similarities go
    to the first licence by name.
    """
    spark = notices.sparkSession
    known = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(statements)],
                                  "statement int, license string, text string")
    counted = stored(notices.select("notice", terms(F.col("notice")).alias("terms"))
                     .select("notice", F.size("terms").alias("words"), F.explode("terms").alias("term"))
                     .groupBy("notice", "words", "term").agg(F.count("*").alias("tf"))
                     .withColumn("id", F.xxhash64("notice")), "notice-terms")
    stated = (known.select("statement", "license", F.explode(terms(F.col("text"))).alias("term"))
              .groupBy("statement", "license", "term").agg(F.count("*").alias("tf")))
    total = notices.count() + len(statements)
    idf = (counted.select("term").union(stated.select("term")).groupBy("term").count()
           .select("term", (F.log(F.lit(total + 1.0) / F.col("count")) + 1).alias("idf")))

    weighted = counted.join(idf, "term").withColumn("w", F.col("tf") * F.col("idf"))
    stated = stated.join(idf, "term").withColumn("v", F.col("tf") * F.col("idf"))
    length = F.sqrt(F.sum(F.col("v") * F.col("v")).over(Window.partitionBy("statement")))
    size = F.sum("tf").over(Window.partitionBy("statement"))
    stated = stored(stated.withColumn("v", F.col("v") / length)
                    .withColumn("least_words", F.when(size > FULL_TEXT, size / 2).otherwise(0)), "statement-vectors")
    norms = weighted.groupBy("notice").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    products = (weighted.join(stated.select("statement", "license", "term", "v", "least_words"), "term")
                .where("words >= least_words")
                .groupBy("notice", "statement", "license").agg(F.sum(F.col("w") * F.col("v")).alias("product")))
    best = products.groupBy("notice").agg(F.min(F.struct((-F.col("product")).alias("p"), "license")).alias("best"))
    return (best.join(norms, "notice")
            .select("notice", F.col("best.license").alias("license"), (-F.col("best.p") / F.col("norm")).alias("similarity"))
            .where(F.col("similarity") >= least))


def directory(path: Column) -> Column:
    """Everything before the last slash; empty for a file at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def nearest_licenses(directories: DataFrame, licensed: DataFrame) -> DataFrame:
    """``directory, inherited, inherited_from``: the licence of the nearest ancestor that has one, itself included."""
    parts = F.split("directory", "/")
    depth = F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth")
    ancestors = directories.select("directory", parts.alias("parts"), depth).select(
        "directory", "depth", F.array_join(F.slice("parts", 1, F.col("depth")), "/").alias("ancestor")).distinct()
    owners = licensed.withColumnsRenamed({"directory": "ancestor", "license": "inherited"})
    return (ancestors.join(owners, "ancestor").groupBy("directory")
            .agg(F.max_by(F.struct("inherited", F.col("ancestor").alias("inherited_from")), "depth").alias("near"))
            .select("directory", "near.*"))


def file_licenses(files: DataFrame, statements: list[tuple[str, str]] | None = None,
                  least: float = SIMILARITY) -> DataFrame:
    """``files`` (``doc_id, path, text``) as ``doc_id, path, license, similarity, inherited_from``.

    ``license`` is null where neither the file nor a directory above it states
    one; ``inherited_from`` is null unless it came from a directory. Where a
    directory has several licence files, the most similar notice counts, then
    the first name. Null texts state nothing, null paths inherit nothing, and
    repeated rows stay. Equal notices are compared with the statements once.
    Without ``statements``, the common ones and the full texts are known.
    """
    if statements is None:
        statements = STATEMENTS + sorted(full_texts().items())
    found = stored(files.select("doc_id", "path", notice(F.col("path"), F.col("text")).alias("notice")), "notices")
    distinct = stored(found.where("notice != ''").select("notice").distinct(), "distinct-notices")
    matched = stored(best_statements(distinct, statements, least), "matched-notices")
    own = stored(found.where("notice != ''").join(matched, "notice").select("doc_id", "path", "license", "similarity")
                 .distinct(), "own-licenses")
    licensed = (own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(directory(F.col("path")).alias("directory"))
                .agg(F.min(F.struct((-F.col("similarity")).alias("s"), "license"))["license"].alias("license")))
    places = found.select("doc_id", "path", "notice", directory(F.col("path")).alias("directory"))
    inherited = stored(nearest_licenses(places.select("directory").where("directory is not null").distinct(), licensed),
                       "inherited-licenses")
    return (places.join(matched, "notice", "left").join(inherited, "directory", "left")
            .select("doc_id", "path", F.coalesce("license", "inherited").alias("license"), "similarity",
                    F.when(F.col("license").isNull(), F.col("inherited_from")).alias("inherited_from")))
