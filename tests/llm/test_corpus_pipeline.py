"""The pipeline over a made-up table: each stage's decision shows in what the last one packs."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_text_operators import prose


@pytest.mark.parametrize("empty", [False, True])
def test_stages_take_effect(spark, tmp_path, empty):
    shared = prose(1, 80)
    texts = [" ".join(prose(10 + i, 120)) for i in range(20)]
    texts[3] = texts[2]
    texts[5] = " ".join(prose(40, 60) + shared)
    texts[6] = " ".join(shared + prose(41, 60))
    texts += [None, "", "12 34 !!"]
    rows = [] if empty else [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = docs
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, str(tmp_path))
        seen[name] = kept.collect()
        if name != "packing":
            assert kept.columns == docs.columns
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(packed) == len(seen["packing"])
    if empty:
        assert not packed
        return
    ids = {name: {r.doc_id for r in rows} for name, rows in seen.items()}
    assert ids["language ID"] == set(range(20))
    assert ids["SimHash near-dedup"] == ids["suffix-array dedup"] == set(range(20)) - {3}
    after = {r.doc_id: len(r.text.split()) for r in seen["suffix-array dedup"]}
    assert after[5] == 140 and after[6] <= 62


def test_own_columns_and_missing_languages(spark, tmp_path):
    """A table whose columns have the names that the stages use, with and without languages."""
    rows = [(i, " ".join(prose(i, 60)), "en" if i else None, "s", i / 2, "mine", i, "x") for i in range(12)]
    rows.append((12, "12 !", None, "s", 1.0, "mine", 7, "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, Score double, lang_pred string, "
                                       "row_hash long, _times string")
    for table, lang in ((docs, "en"), (docs.withColumn("lang", F.lit(None).cast("string")), None)):
        kept = table
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, str(tmp_path))
            assert kept.columns == docs.columns
            got = {r.doc_id: r for r in kept.collect()}
            assert all((r.Score, r.lang_pred, r.row_hash, r._times, r.lang) == (i / 2, "mine", i, "x", lang) for i, r in got.items())
            assert set(got) == set(range(12)), name
