"""License notices in texts, found by MinHash bands over overlapping windows.

A window of twice the length of a notice, moved by that length, holds every
occurrence of it whole, so at least half of the runs of words in it are the notice's.
With 16 bands of one value each the two share a band with a probability above
0.9999.  A window can share a band only if it holds the notice's smallest run
there; windows without any such run are passed over before any sorting or joining.
What the bands retrieve is then compared run by run.  All of it is DataFrame functions.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.texts import id_and_text
from quiver.sources.tables import load_table

RUN_WORDS = 5
CONTAINED = 0.8
BANDS = 16
PASSAGE_WORDS = 100  # full texts are searched for by passages, so parts of them are found too

#: Notices by which works name their license.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MIT text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "ISC text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "GPL-2.0 only header": "under the terms of version 2 of the GNU General Public License as published by the Free Software Foundation",
    "GPL-2.0 version header": "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
} | {
    f"{short}-{version} header": f"terms of the GNU {name} as published by the Free Software Foundation, either version {version.removesuffix('.0')} of the License"
    for short, name, versions in [
        ("GPL", "General Public License", ["2.0", "3.0"]),
        ("LGPL", "Library General Public License", ["2.0"]),
        ("LGPL", "Lesser General Public License", ["2.1", "3.0"]),
        ("AGPL", "Affero General Public License", ["3.0"]),
    ]
    for version in versions
}


def full_texts() -> list[tuple[str, str]]:
    """``license, passage`` of the full texts; a passage that several licenses share names them all."""
    texts = {p.stem: re.findall(r"[^\W_]+", p.read_text().lower()) for p in sorted((Path(__file__).parent / "licenses").glob("*.txt"))}
    runs = lambda words: {tuple(words[i : i + RUN_WORDS]) for i in range(len(words) - RUN_WORDS + 1)}
    known, found = {name: runs(words) for name, words in texts.items()}, {}
    for words in texts.values():
        for at in range(0, max(1, len(words) - PASSAGE_WORDS // 2), PASSAGE_WORDS):
            at = max(0, min(at, len(words) - PASSAGE_WORDS))
            passage = words[at : at + PASSAGE_WORDS]
            own = runs(passage)
            names = [name for name, held in known.items() if len(own & held) >= CONTAINED * len(own)]
            found[" ".join(passage)] = f"{' or '.join(names)} full text"
    return [(name, passage) for passage, name in found.items()]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def runs_of(words: Column, of) -> Column:
    """What ``of`` makes of each run of five words; ``words`` is evaluated once."""

    def runs(held: Column) -> Column:
        last = F.size(held) - RUN_WORDS + 1
        return F.when(last < 1, F.array().cast("array<int>")).otherwise(F.sequence(F.lit(1), last))

    inner = lambda held: F.transform(runs(held), lambda i: of(F.array_join(F.slice(held, i, F.lit(RUN_WORDS)), " ")))
    return F.transform(F.array(words), inner)[0]


def smallest(runs: Column, band: int) -> Column:
    """The hashed run that comes first in the order of ``band``: its place there, and itself."""
    return F.array_min(F.transform(runs, lambda run: F.struct(F.xxhash64(run, F.lit(band)).alias("value"), run.alias("run"))))


def signature(runs: Column) -> Column:
    """The first run of each band, as ``band, value``."""
    return F.array(*[F.struct(F.lit(k).alias("band"), smallest(runs, k)["value"].alias("value")) for k in range(BANDS)])


def step_of(size: Column) -> Column:
    """How far windows move for a notice of ``size`` runs; long ones of about one length share their windows."""
    return F.when(size < 64, size).otherwise(F.ceil(size / 16) * 16).cast("int")


def find_notices(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """Which of ``notices`` (``license, notice``, a bounded table) each document holds.

    Returns ``doc_id``, ``license``, ``contained`` (the largest share of the notice's five-word
    runs in one window, 0.8 or more) and ``first_word`` of the first such window.
    Notices of fewer than five words, and null or empty texts, match nothing; case and
    punctuation don't count.  Repeated rows of one id are reported once.
    """
    hashed = lambda text: runs_of(words_of(text), lambda run: F.xxhash64(run))
    known = notices.where("notice is not null").select("license", F.array_distinct(hashed(F.col("notice"))).alias("wanted"))
    known = known.where("size(wanted) > 0").select("license", "wanted", step_of(F.size("wanted")).alias("step"), signature(F.col("wanted")).alias("bands"))
    firsts = F.array(*[smallest(F.col("wanted"), k)["run"] for k in range(BANDS)])  # which a window worth a look must hold
    held = known.select("step", F.array_distinct(firsts).alias("runs")).collect()
    steps = sorted({r["step"] for r in held})
    marks = sorted({run for r in held for run in r["runs"]})
    if not marks:
        return docs.sparkSession.createDataFrame([], "doc_id long, license string, contained double, first_word int")

    texts = id_and_text(docs).select("doc_id", hashed(F.col("text")).alias("runs"))
    places = F.filter(F.transform("runs", lambda run, i: F.when(run.isin(marks), i)), lambda i: i.isNotNull())
    marked = texts.select("doc_id", "runs", places.alias("places")).where("size(places) > 0")
    of_step = lambda step: F.array_distinct(
        F.flatten(F.transform("places", lambda i: F.array(F.floor(i / step), F.greatest(F.floor(i / step) - 1, F.lit(0)))))
    )
    windows = marked.select(
        "doc_id", "runs", F.explode(F.array(*[F.struct(F.lit(s).alias("step"), of_step(s).alias("windows")) for s in steps])).alias("of")
    ).select("doc_id", "runs", "of.step", F.explode("of.windows").alias("window"))
    first = (F.col("window") * F.col("step")).cast("int")
    windows = windows.select("doc_id", "step", first.alias("first_word"), F.slice("runs", first + 1, 2 * F.col("step")).alias("seen"))
    banded = windows.withColumn("key", F.explode(signature(F.col("seen"))))
    keys = known.select("license", "wanted", "step", F.explode("bands").alias("key"))
    contained = F.size(F.array_intersect("wanted", "seen")) / F.size("wanted")
    return (
        banded.join(F.broadcast(keys), ["step", "key"])
        .withColumn("contained", contained)
        .where(F.col("contained") >= CONTAINED)
        .groupBy("doc_id", "license")
        .agg(F.max("contained").alias("contained"), F.min("first_word").alias("first_word"))
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the whole ``documents`` table."""
    notices = spark.createDataFrame([*NOTICES.items(), *full_texts()], "license string, notice string")
    return find_notices(load_table(spark, folder, "documents"), notices)
