"""Find licence phrases and notices by diagonal voting, in DataFrame operations only.

Every text's rolling word grams are joined to the positions at which the same grams stand in
the templates. A match votes for a diagonal, the distance between the two positions: a passage
that follows a template word by word puts all its votes on one diagonal, and each inserted or
missing word moves the rest to a neighbouring one. Neighbouring diagonals are merged, and a
merged span counts if enough of the template's words stand in it.

The templates are constants of the caller, so their grams are broadcast; the texts' grams are
made and matched in one pass without a shuffle, and only votes are grouped.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark.sources.tables import stage

#: Phrases that must stand word by word, with the label each one gives.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]
#: Notices that may be slightly changed, with their licence's SPDX identifier in lower case, and the
#: word pairs without which a text is another licence's notice.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license", "version 2"),
    ("bsd-3-clause", "redistribution and use in source and binary forms with or without modification are "
                     "permitted provided that the following conditions are met"),
    ("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license", "attribution 4"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "by nc", "nc 4"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general", "version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general", "version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
            "is hereby granted", "without fee"),
    ("lgpl-2.1", "licensed under the gnu lesser general public license version 2 1", "lesser general", "2 1"),
    ("lgpl-3.0", "licensed under the gnu lesser general public license version 3", "lesser general", "version 3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
            "and associated documentation files", "free of", "of charge"),
    ("mit", "released under the mit license", "mit license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public", "2 0"),
    ("mpl-2.0", "licensed under the mozilla public license version 2 0", "mozilla public", "2 0"),
]
#: Words of ASCII letters in lower case, digits and all characters beyond ASCII. The separators
#: are listed one by one, which the pattern matcher turns into a single table.
WORD = "[^" + "".join(rf"\x{c:02X}" for c in range(128) if not chr(c).isalnum() or chr(c).isupper()) + "]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case; all other characters stay, unlike with ``lower``."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def template_grams(spark: SparkSession, templates: list[tuple[str, ...]]) -> DataFrame:
    """One row per two-word gram of a template: ``template`` (its index), ``label``, ``size`` (its
    words), ``needed`` (positions of the grams that must be there), ``at`` (the gram's position)
    and the gram's words ``one`` and ``two``."""
    rows = []
    for i, (label, text, *pairs) in enumerate(templates):
        found = re.findall(WORD, text.lower())
        if len(found) < 2:
            raise ValueError(f"a template needs two words: {text!r}")
        grams = [found[at:at + 2] for at in range(len(found) - 1)]
        needed = [grams.index(pair.split()) for pair in pairs]
        rows += [(i, label, len(found), needed, at, *gram) for at, gram in enumerate(grams)]
    return spark.createDataFrame(rows, "template int, label string, size int, needed array<int>, at int, one string, two string")


def gram_votes(docs: DataFrame, templates: list[tuple[str, ...]]) -> DataFrame:
    """Every place where a gram of ``templates`` stands in ``docs(doc_id, text)``: one row with
    the document (``doc_id``, ``text_hash``), the template's columns, the gram's first word in
    the text (``word``) and the ``diagonal`` it votes for."""
    grams = template_grams(docs.sparkSession, templates).withColumn("_key", F.xxhash64("one", "two"))
    word = F.col("word")
    rolling = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                           F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(WORD), 0).alias("w"))
               .where(F.size("w") > 1)
               .select("*", F.explode(F.sequence(F.lit(0), F.size("w") - 2)).alias("word"))
               .withColumn("_code", F.xxhash64(F.get("w", word), F.get("w", word + 1))))
    same = (F.get("w", word) == F.col("one")) & (F.get("w", word + 1) == F.col("two"))
    return (rolling.join(F.broadcast(grams), F.col("_code") == F.col("_key")).where(same)
            .select("doc_id", "text_hash", "template", "label", "size", "needed", "at", "word",
                    (word - F.col("at")).alias("diagonal")))


def places(votes: DataFrame, shift: int = 2, least: float = 0.75) -> DataFrame:
    """``gram_votes`` to the places of templates: ``doc_id``, ``text_hash``, ``template``,
    ``label``, ``first_word``, ``end_word`` (words from 0) and ``share``, the part of the
    template's words that stand there.

    Diagonals up to ``shift`` words apart are one place; a place with less than ``least`` of
    the words, or without a pair that the template needs, is dropped. With ``shift=0, least=1`` the template's words must stand
    consecutively. Rows with equal id and text are one document here.
    """
    place = ["doc_id", "text_hash", "template", "label", "size", "needed"]
    lines = votes.groupBy(*place, "diagonal").agg(
        F.collect_set("at").alias("seen"), F.min("word").alias("first_word"),
        F.max(F.col("word") + 2).alias("end_word"))
    if shift:
        along = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal")
        apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > shift, F.lit(False))
        lines = (lines.withColumn("_new", apart.cast("int")).withColumn("_place", F.sum("_new").over(along))
                 .groupBy(*place, "_place").agg(
                     F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen"),
                     F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word")))
    stand = F.array_distinct(F.flatten(F.transform("seen", lambda at: F.array(at, at + 1))))
    whole = F.size(F.array_except("needed", "seen")) == 0
    return (lines.withColumn("share", F.size(stand) / F.col("size")).where((F.col("share") >= least) & whole)
            .select("doc_id", "text_hash", "template", "label", "first_word", "end_word", "share"))


def joined_labels(label: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(label)), ",")


def scan_licenses(docs: DataFrame, phrases: list[tuple[str, str]] | None = None,
                  notices: list[tuple[str, ...]] | None = None) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``n_words``, the places of exact ``phrases``
    (``n_base``, their smallest and largest start ``first_word`` and ``last_word``, or NULL,
    and ``base_labels``), ``labels`` with those of ``notices`` as well, and ``score``, the
    largest share of a template that was found (0 without any).

    NULL and empty texts have no words and no places; repeated rows each get their row; other
    columns of ``docs`` are not read; an empty table gives no rows.
    """
    phrases, notices = phrases or PHRASES, notices or NOTICES
    votes = stage(gram_votes(docs, [*phrases, *notices]), "votes")
    is_phrase = F.col("template") < len(phrases)
    exact = places(votes.where(is_phrase), shift=0, least=1.0).withColumn("start", F.col("first_word"))
    loose = places(votes.where(~is_phrase)).withColumn("start", F.lit(None).cast("int"))
    found = exact.unionByName(loose).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.count("start").alias("n_base"), F.min("start").alias("first_word"), F.max("start").alias("last_word"),
        joined_labels(F.when(is_phrase, F.col("label"))).alias("base_labels"),
        joined_labels(F.col("label")).alias("labels"), F.max("share").alias("score"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                       F.coalesce(F.regexp_count(lower_ascii(F.col("text")), F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return rows.join(found, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def license_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
