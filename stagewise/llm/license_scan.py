"""Licences of files, by their own words or those of the nearest directory above."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Notices by which files and licence texts name their licence.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
}


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9.]+"), lambda w: F.trim(F.translate(w, ".", " ")) != "")


def _weights(words: DataFrame, keys: list[str], idf: DataFrame, unseen: float) -> DataFrame:
    """Unit-length TF-IDF weights of (keys, word); words of no template have the highest idf."""
    counted = words.withColumn("word", F.regexp_replace("word", r"\.+$", "")).groupBy(*keys, "word").count()
    raw = counted.join(F.broadcast(idf), "word", "left").withColumn(
        "w", (1 + F.log("count")) * F.coalesce("idf", F.lit(unseen)))
    return raw.select(*keys, "word", "w", F.col("idf").isNotNull().alias("known"))


def file_licenses(files: DataFrame, templates: dict[str, str] | None = None, path: str = "path", text: str = "text",
                  least: float = 0.6) -> DataFrame:
    """One row per file: path, license, similarity and license_path (the file that states it), null if there is none.

    Each line that speaks of a licence, anywhere in a file, is compared with the
    templates by the cosine of sparse TF-IDF vectors; the most similar one of at
    least `least` is the file's. A file without one takes that of the licence file
    (LICENSE, LICENCE or COPYING) in the nearest directory at or above its own.
    Rows with an equal path count as one file; null paths stay and inherit nothing.
    """
    spark, known = files.sparkSession, templates or TEMPLATES
    table = spark.createDataFrame(list(known.items()), "license string, notice string")
    parts = table.select("license", F.explode(_words(F.col("notice"))).alias("word")).withColumn(
        "word", F.regexp_replace("word", r"\.+$", ""))
    idf = parts.groupBy("word").agg((F.log((1 + F.lit(len(known))) / (1 + F.countDistinct("license"))) + 1).alias("idf"))
    unseen = 1 + math.log(1 + len(known))
    model = _weights(parts, ["license"], idf, unseen)
    norms = model.groupBy("license").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("t_norm"))
    model = model.join(norms, "license").select("license", "word", (F.col("w") / F.col("t_norm")).alias("t"))

    lines = files.where(F.col(path).isNotNull()).select(F.col(path).alias("path"), F.posexplode(F.filter(
        F.split(F.col(text), "\n"), lambda line: line.rlike("(?i)licen[cs]e"))).alias("no", "line"))
    own = _weights(lines.select("path", "no", F.explode(_words(F.col("line"))).alias("word")), ["path", "no"], idf, unseen)
    norms = own.groupBy("path", "no").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))
    scores = own.where("known").join(F.broadcast(model), "word").groupBy("path", "no", "license").agg(F.sum(F.col("w") * F.col("t")).alias("dot"))
    best = scores.join(norms, ["path", "no"]).withColumn("similarity", F.col("dot") / F.col("norm")).where(
        F.col("similarity") >= least).groupBy("path").agg(F.max(F.struct("similarity", "license")).alias("own")).checkpoint()

    folder = F.regexp_replace("path", "/?[^/]*$", "")
    stated = best.where(F.col("path").rlike("(?i)(^|/)(licen[cs]e|copying)[^/]*$")).groupBy(folder.alias("above")).agg(
        F.min(F.struct(F.col("path").alias("license_path"), F.col("own"))).alias("found"))
    paths = files.select(F.col(path).alias("path")).distinct()
    steps = F.split("folder", "/")
    folders = paths.where("path is not null").select(folder.alias("folder")).distinct().select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(steps, 1, n), "/").alias("above")))).alias("up"))
    nearest = folders.select("folder", "up.depth", "up.above").join(stated, "above").groupBy("folder").agg(
        F.max(F.struct("depth", "found"))["found"].alias("found"))
    joined = paths.join(best, "path", "left").withColumn("folder", folder).join(nearest, "folder", "left")
    return joined.select(
        F.col("path").alias(path), F.coalesce("own.license", "found.own.license").alias("license"),
        F.coalesce("own.similarity", "found.own.similarity").alias("similarity"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("found.license_path")).alias("license_path"))
