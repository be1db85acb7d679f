"""The pipeline's stages on small documents with odd rows and clashing column names."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import words


def test_stages_keep_columns_and_clean_documents(spark, scratch):
    passage = words(60, 1)
    texts = [f"{words(90, 10 + i)} {passage if i < 3 else ''}{' zorkhead' * 3 if i % 5 == 4 else ''}" for i in range(200)]
    texts += [texts[6], texts[6] + " more", None, ""]
    rows = [(i, t, "en", "a" if i % 4 else None, len(t or ""), "kept", "kept", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "score string, epoch string, _row int")
    # Made-up insults mark the toxic texts.
    spark.createDataFrame([(i, int(i % 5 == 4)) for i in range(200)], "doc_id long, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = os.path.join(scratch, name)
        stage(spark, docs, scratch).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns
    kept = {r["doc_id"]: r for r in docs.collect()}
    clean = {i for i in range(200) if i % 5 != 4}
    assert clean <= set(kept) and not set(kept) & {200, 201} and len(kept) <= len(clean) + 4
    assert passage not in kept[0]["text"] and kept[3]["text"] == texts[3]
    assert all(r["score"] == r["epoch"] == "kept" and r["_row"] == 1 for r in kept.values())
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert packed.agg(F.countDistinct("doc_id")).first()[0] == len(kept)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), scratch).count() == 0
