"""Turn a raw document table into packed training sequences.

Each stage takes the documents that the one before it kept and returns what goes on: texts in
a language, one document of each near-duplicate group, texts without passages that earlier
documents have, a mix of the sources by weight, and at last token sequences. All stages but
the last keep the columns of the document table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm import language_id, mixing, packing, simhash_dedup, suffix_dedup
from vitalspark.llm.columns import set_aside
from vitalspark.sources.tables import stage


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; ``lang`` becomes the predicted one. Texts that are
    NULL or have no letter go. If no document has a ``lang`` to learn from, it stays NULL."""
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows, own = set_aside(docs, "text", "lang")
    found = language_id.identify(rows, model).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(*own)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of SimHash near-duplicates: the one with the smallest id."""
    return simhash_dedup.keep_one_of_each_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of 50 words and more that an earlier document has. Documents of
    which nothing is left go."""
    return suffix_dedup.cut_passages(docs, suffix_dedup.repeated_passages(docs)).where(F.col("text") != "")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources at their target weights: documents are taken once, twice or not at all."""
    return mixing.take(docs, mixing.mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 1024 tokens, as pieces of documents with their ids."""
    return packing.pack(docs, packing.default_ranks_file())


STAGES = [
    ("language ID", keep_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", drop_repeated_passages),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the document table of ``sf_dir``, each written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
