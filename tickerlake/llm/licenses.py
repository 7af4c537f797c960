"""Licence of every file: from a notice in its text, else from the nearest directory above that has a licence file.

Texts are compared with the templates of known licences by the cosine of their
TF-IDF vectors: every line with short notices, and the whole text and the comment
that it opens with, with licence texts and standard file headers. So it does not
matter how a licence is wrapped or commented. Word frequencies come from all lines
of all files. A line can only reach the threshold if it holds one of a notice's
weighty words, so nearly all lines drop out before any vector is built.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Short notices by which texts state their licence.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
}
# Licence texts, their opening passages and file headers, named <license>.<kind>.txt.
TEMPLATES = Path(__file__).with_name("license_texts")
# Every template has one of these words several times.
LEGAL = r"(?i)licen[sc]e|redistribution"
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)([-_.][^/]*)?$"
COMMENT = r"^\s*($|#|//|/?\*|--|;|%|<!--)"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?![\p{L}\p{N}])"), lambda word: word != "")


def _opening_comment(text: Column) -> Column:
    """The lines of a text before the first one that is neither blank nor a comment."""
    lines = F.split(text, "\n")
    end = F.array_position(F.transform(lines, lambda line: line.rlike(COMMENT)), F.lit(False))
    return F.array_join(F.slice(lines, F.lit(1), F.when(end > 0, end - 1).otherwise(F.size(lines)).cast("int")), "\n")


def word_rarity(lines: DataFrame, known: DataFrame) -> tuple[dict[str, float], float]:
    """Inverse document frequency of every known word, a line being a document, and that of a word met once.

    lines has an array `words`, known a column `word`; the dictionary has an entry for each known word, whatever
    the number of lines.
    """
    total = lines.count()
    # The outer form keeps Spark from splitting every line a second time to filter empty ones; so do those below.
    met = lines.select(F.explode_outer(F.array_distinct("words")).alias("word")).groupBy("word").count()
    counts = dict(met.join(F.broadcast(known), "word").collect())
    rarity = {row.word: math.log((total + 2) / (counts.get(row.word, 0) + 1)) for row in known.collect()}
    return rarity, math.log((total + 2) / 2)


def template_vectors(templates: list[tuple[str, list[str]]], rarity: Mapping[str, float]) -> list[dict[str, float]]:
    """The TF-IDF vector of every template (license, words), at length 1."""
    vectors = []
    for _, words in templates:
        weights = {word: number * rarity[word] for word, number in Counter(words).items()}
        norm = math.sqrt(sum(weight * weight for weight in weights.values()))
        vectors.append({word: weight / norm for word, weight in weights.items()})
    return vectors


def weighty_words(vectors: list[dict[str, float]], least: float) -> list[str]:
    """Words of which a text needs at least one to reach a cosine of `least` with any of the vectors."""
    weighty = set()
    for vector in vectors:
        rest = 1.0
        for word in sorted(vector, key=vector.get, reverse=True):
            if rest < least**2:
                break
            weighty.add(word)
            rest -= vector[word] ** 2
    return sorted(weighty)


def best_templates(
    texts: DataFrame, templates: list[tuple[str, list[str]]], rarity: Mapping[str, float], other: float, least: float
) -> DataFrame:
    """(file, license, cosine) of every file that has a text alike enough to a template; on ties the first licence.

    texts has the columns file and words, and any number of texts for each file. other is the rarity of words that no
    template has.
    """
    spark = texts.sparkSession
    vectors = template_vectors(templates, rarity)
    entries = [(at, templates[at][0], word, weight) for at, vector in enumerate(vectors) for word, weight in vector.items()]
    weights = F.broadcast(spark.createDataFrame(entries, "template int, license string, word string, weight double"))
    rarities = F.broadcast(spark.createDataFrame(list(rarity.items()), "word string, rarity double"))
    counted = (
        texts.select("file", F.xxhash64("words").alias("part"), "words")
        .dropDuplicates(["file", "part"])
        .select("file", "part", F.explode_outer("words").alias("word"))
        .groupBy("file", "part", "word")
        .agg(F.count("*").alias("times"))
        .join(rarities, "word", "left")
        .select("file", "part", "word", (F.col("times") * F.coalesce("rarity", F.lit(other))).alias("value"))
    )
    lengths = counted.groupBy("file", "part").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("length"))
    products = counted.join(weights, "word").groupBy("file", "part", "template", "license").agg(
        F.sum(F.col("value") * F.col("weight")).alias("product")
    )
    return (
        products.join(lengths, ["file", "part"])
        .withColumn("cosine", F.round(F.col("product") / F.col("length"), 9))
        .where(F.col("cosine") >= least)
        .groupBy("file")
        .agg(F.min(F.struct((-F.col("cosine")).alias("distance"), "license")).alias("best"))
        .select("file", F.col("best.license").alias("license"), (-F.col("best.distance")).alias("cosine"))
    )


def scan_licenses(
    files: DataFrame, path: str, text: str, notices: Mapping[str, str] = NOTICES, least: float = 0.8
) -> DataFrame:
    """(path, license, cosine, origin) of every file, one row per row of `files`.

    origin is `text` when the file's whole text or opening comment is alike enough
    to a licence text or header, or else one of its lines to a notice (the best
    one; on ties the first name); cosine says how alike. origin is `directory`
    when the licence comes from the licence file (LICENSE, LICENSE-MIT, COPYING,
    NOTICE) of the nearest directory above, and null when there is neither. Paths
    are separated by `/`. Null or empty texts hold no licence, and a null path
    inherits nothing.
    """
    spark = files.sparkSession
    given = files.select(F.col(f"`{path}`").alias("path"), F.col(f"`{text}`").alias("text"))
    texts = given.select(F.xxhash64("path").alias("file"), "text")
    lines = texts.select("file", F.explode_outer(F.split("text", "\n")).alias("line")).select("file", _words(F.col("line")).alias("words"))

    named_texts = [(path.name.rsplit(".", 2)[0], path.read_text("utf-8"), False) for path in sorted(TEMPLATES.glob("*.txt"))]
    named_texts += [(name, notice, True) for name, notice in notices.items()]
    templates = spark.createDataFrame(named_texts, "license string, text string, short boolean").select(
        "license", "short", _words(F.col("text")).alias("words")
    )
    rarity, other = word_rarity(lines, templates.select(F.explode("words").alias("word")).distinct())
    short, long = ([(row.license, row.words) for row in templates.collect() if row.short == kind] for kind in (True, False))

    weighty = F.array(*map(F.lit, weighty_words(template_vectors(short, rarity), least)))
    stated = best_templates(lines.where(F.arrays_overlap("words", weighty)), short, rarity, other, least)
    legal = texts.where(F.col("text").rlike(LEGAL))
    blocks = legal.select("file", F.explode_outer(F.array("text", _opening_comment(F.col("text")))).alias("block"))
    held = best_templates(blocks.select("file", _words(F.col("block")).alias("words")), long, rarity, other, least)

    named = given.select(
        "path", F.xxhash64("path").alias("file_id"), F.regexp_replace("path", "/?[^/]*$", "").alias("directory")
    )
    stated = stated.select(F.col("file").alias("stating"), F.col("license").alias("noted"), F.col("cosine").alias("line_cosine"))
    own = (
        named.join(held, F.col("file_id") == F.col("file"), "left")
        .join(stated, F.col("file_id") == F.col("stating"), "left")
        .withColumn("stated", F.coalesce("license", "noted"))
        .withColumn("cosine", F.coalesce("cosine", "line_cosine"))
    )
    granted = (
        own.where(F.col("path").rlike(LICENCE_FILE) & F.col("stated").isNotNull())
        .groupBy(F.col("directory").alias("above"))
        .agg(F.min("stated").alias("granted"))
    )
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda depth: F.array_join(F.slice(parts, 1, depth), "/"))
    inherited = (
        named.select("directory")
        .distinct()
        .select(F.col("directory").alias("below"), F.explode(F.array_distinct(above)).alias("above"))
        .join(granted, "above")
        .groupBy("below")
        .agg(F.max_by("granted", F.length("above")).alias("inherited"))
    )
    return own.drop("license").join(inherited, F.col("directory") == F.col("below"), "left").select(
        "path",
        F.coalesce("stated", "inherited").alias("license"),
        "cosine",
        F.when(F.col("stated").isNotNull(), "text").when(F.col("inherited").isNotNull(), "directory").alias("origin"),
    )
