"""License notices in texts, found by MinHash and confirmed by shingles.

Texts and notices are compared by the hashes of five successive words.  For each length of notice, a
text has overlapping windows of that length.  Windows and notices whose MinHash signatures agree in a
band are then compared exactly: a notice is present if the text around the window holds at least 80 %
of its shingles.  Licenses that differ in few words, such as versions of one license, are told apart by
the shingles in which they differ.

With BANDS bands of ROWS hashes, a window that shares 65 % of all shingles with a notice meets it with
a probability of 1 - (1 - 0.65^2)^12 = 99.9 %, and one that holds the notice exactly always does.  A
window can only agree with a notice in a band if it holds the notice's smallest shingles there, so only
windows around such shingles need signatures.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstat.llm.storage import stored

WORDS = 5
BANDS, ROWS = 12, 2
LEAST_CONTAINED = 0.8

ALIKE = 0.7  # from this share of common shingles on, a notice must also hold what sets it apart

TEXTS = Path(__file__).parent / "license_texts"
GNU = {"GPL": ("General", ("2", "3")), "LGPL": ("Lesser General", ("2.1", "3")), "AGPL": ("Affero General", ("3",))}
NAMES = {  # as in "released under the ..."
    "MIT": ["MIT License"], "ISC": ["ISC License"], "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
}
HEADERS = {
    "MIT": ["Released under the MIT License."],
    "MIT-permission": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "Apache-2.0": ["""Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
                   compliance with the License. You may obtain a copy of the License at"""],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication", "Licensed under CC0 1.0", "Released under CC0 1.0",
                """To the extent possible under law, the author has dedicated all copyright and related and neighboring
                rights to this software to the public domain worldwide"""],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
}


def known_notices() -> dict[str, list[str]]:
    """Whole licenses, file headers and short notices by license."""
    notices = {license: list(texts) for license, texts in HEADERS.items()}
    for path in sorted(TEXTS.glob("*.txt")):
        notices.setdefault(path.stem, []).append(path.read_text("utf-8"))
    # Both are kept without their preamble and section 13; the rest differs in the name only.
    notices["AGPL-3.0"] = [notices["GPL-3.0"][-1].replace("GNU General", "GNU Affero General")]
    names = {license: list(of) for license, of in NAMES.items()}
    for short, (name, versions) in GNU.items():
        for version in versions:
            license, full = f"{short}-{version if '.' in version else version + '.0'}", f"GNU {name} Public License"
            names[license] = [f"{full}, version {version}", f"{full} v{version}"]
            notices[license] += [
                f"free software: you can redistribute it and/or modify it under the terms of the {full} as published by "
                f"the Free Software Foundation, {either}version {version} of the License{later}"
                for either, later in (("either ", ", or (at your option) any later version"), ("", ""))]
            notices[license].append(f"the terms of the {full} version {version} as published by the Free Software Foundation")
    for license, of in names.items():
        notices[license] += [f"{how} the {name}" for name in of for how in (
            "licensed under", "released under", "distributed under", "available under", "the terms of")]
    for license in notices:
        if license[-1].isdigit() or license.endswith("Clause"):
            notices[license].append(f"SPDX-License-Identifier: {license}")
    return notices


NOTICES = known_notices()


def words(text: Column) -> Column:
    """Words without case and punctuation."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def shingles(of: str, first: Column, last: Column) -> Column:
    """Hashes of the five words from each place of a range in a column of words (places from 1)."""
    return F.transform(F.sequence(first, last), lambda i: F.xxhash64(F.slice(of, i, WORDS)))


def smallest(hashes: Column, function: int) -> Column:
    """The smallest value of one of the hash functions, with the shingle that has it."""
    return F.array_min(F.transform(hashes, lambda h: F.struct(F.xxhash64(h, F.lit(function)).alias("value"), h.alias("shingle"))))


def bands(hashes: Column) -> Column:
    def value(function: int) -> Column:
        return F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, F.lit(function))))

    return F.array(*(F.xxhash64(F.lit(band), *(value(band * ROWS + row) for row in range(ROWS))) for band in range(BANDS)))


def window_step(length: Column) -> Column:
    return F.greatest(F.lit(1), F.floor(length / 8)).cast("int")


def windows_to_compare(lengths: Column, anchors: list[int]) -> Column:
    """Each window of ``hashes`` that holds an anchor, once, as length * 2^32 + start (from 0).

    Windows begin at every eighth of their length.  ``lengths`` maps an anchor to the lengths of its notices.
    """
    def of_length(place: Column, length: Column) -> Column:
        step = window_step(length)
        first = F.floor(F.greatest(F.lit(0), place + 1 - length) / step).cast("int")
        return F.transform(F.sequence(first, F.floor(place / step).cast("int")),
                           lambda k: length.cast("long") * F.lit(1 << 32) + k * step)

    def around(place: Column) -> Column:
        fitting = F.filter(F.element_at(lengths, F.get("hashes", place)), lambda n: F.size("hashes") / n >= LEAST_CONTAINED)
        return F.flatten(F.transform(fitting, lambda length: of_length(place, length)))

    places = F.filter(F.sequence(F.lit(0), F.size("hashes") - 1), lambda i: F.get("hashes", i).isin(anchors))
    return F.array_distinct(F.flatten(F.transform(places, around)))


def scan_licenses(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  notices: Mapping[str, str | Sequence[str]] = NOTICES) -> DataFrame:
    """Notices in each text: (id, license, contained, first_word, windows).

    One row for each id and license found: the largest share of the notice's shingles in one place, the
    word at which its first window begins (from 0), and the number of windows that hold one of its notices.  Texts that
    are null, empty or shorter than five words hold none.  Rows that repeat an id are reported as
    one.  A license may have several notices; any of fewer than five words is refused.  Other columns are not read.
    """
    spark = df.sparkSession
    listed = {(k, text) for k, texts in notices.items() for text in ([texts] if isinstance(texts, str) else texts)}
    values = ", ".join("({}, '{}', '{}')".format(n, *(x.replace("\\", "\\\\").replace("'", "\\'") for x in row))
                       for n, row in enumerate(sorted(listed)))
    if not listed:
        raise ValueError("notices are needed")
    known = spark.sql(f"select * from values {values} as t(n, license, notice)").withColumn("notice", words(F.col("notice")))
    if known.where(F.size("notice") < WORDS).count():
        raise ValueError(f"notices need at least {WORDS} words")
    known = stored(known.select("n", "license", F.array_distinct(
        shingles("notice", F.lit(1), F.size("notice") - (WORDS - 1))).alias("notice")), "notices")
    # What sets each notice apart from every other license's notice that holds most of it.
    other = known.select(F.col("license").alias("other"), F.col("notice").alias("theirs"))
    marks = known.join(F.broadcast(other), (F.col("license") != F.col("other")) & (
        F.size(F.array_intersect("notice", "theirs")) >= ALIKE * F.size("notice"))).select(
        "n", F.array_except("notice", "theirs").alias("marks")).where(F.size("marks") > 0)
    known = stored(known.join(marks.groupBy("n").agg(F.collect_set("marks").alias("marks")), "n", "left")
                   .withColumn("length", F.size("notice")), "marked-notices")
    lowest = F.explode(F.array(*(smallest(F.col("notice"), f)["shingle"] for f in range(BANDS * ROWS))))
    anchors = known.select("length", lowest.alias("anchor")).distinct().collect()  # a few for each notice
    lengths = F.create_map(*(x for h in sorted({r.anchor for r in anchors}) for x in (
        F.lit(h), F.array(*(F.lit(r.length) for r in anchors if r.anchor == h)))))

    # A text of fewer than five words has one shorter shingle, which no notice holds.
    texts = df.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("w")).select(
        "id", shingles("w", F.lit(1), F.greatest(F.lit(1), F.size("w") - (WORDS - 1))).alias("hashes"))
    windows = texts.select("id", "hashes", F.explode(windows_to_compare(lengths, [r.anchor for r in anchors])).alias("at")).select(
        "id", "hashes", F.shiftright("at", 32).cast("int").alias("length"), F.col("at").bitwiseAND((1 << 32) - 1).cast("int").alias("start"))
    step = window_step(F.col("length"))
    before = F.least("start", step)  # the text around a window reaches one step further on both sides
    windows = windows.select(
        "id", "length", "start", F.slice("hashes", F.col("start") + 1, F.col("length")).alias("window"),
        F.slice("hashes", F.col("start") + 1 - before, before + F.col("length") + step).alias("around"))
    signed = windows.select("id", "start", "around", "length", F.explode(bands(F.col("window"))).alias("band"))
    templates = known.select("license", "notice", "marks", "length", F.explode(bands(F.col("notice"))).alias("band"))
    share = F.size(F.array_intersect("notice", "around")) / F.size("notice")
    apart = F.forall(F.coalesce("marks", F.array()), lambda m: F.size(F.array_intersect(m, "around")) * 2 >= F.size(m))
    return (signed.join(F.broadcast(templates), ["length", "band"]).where((share >= LEAST_CONTAINED) & apart)
            .select("id", "license", "start", share.alias("contained"))
            .groupBy("id", "license", "start").agg(F.max("contained").alias("contained"))
            .groupBy("id", "license").agg(F.max("contained").alias("contained"), F.min("start").alias("first_word"),
                                          F.count("*").alias("windows"))
            .withColumnRenamed("id", id_col))
