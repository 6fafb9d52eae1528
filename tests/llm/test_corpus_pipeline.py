"""The whole pipeline over a few made-up documents, odd ones among them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from sprig.llm.packing import SEQUENCE_TOKENS

WORDS = [f"{a}{b}" for a in ("ba", "to", "ri", "ne", "su", "ko") for b in ("lan", "der", "pot", "sik", "rum", "vel")]


def _tables(spark, folder: str) -> None:
    random = np.random.default_rng(2)
    texts = [" ".join(random.choice(WORDS, 60)) for _ in range(300)]
    rows = [(i, text, "plain", 1, 1.0, "x") for i, text in enumerate(texts)]
    rows += [(1000 + i, f"{text} clodpate {text[::-1]}", "plain", 1, 1.0, "x") for i, text in enumerate(texts[:60])]
    rows += [(2000 + i, f"{text} more", "copies", 1, 1.0, "x") for i, text in enumerate(texts[:40])]
    rows += [(3000, texts[50] + " write to someone@example.org", "plain", 1, 1.0, "x"), (3001, None, None, 1, 1.0, "x"), (3002, "", "", 1, 1.0, "x")]
    rows += [(None, "no id here", "plain", 1, 1.0, "x"), (3003, "word " * 50_000, "long", 1, 1.0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, _toxicity double, _text_hash string")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = docs.where("doc_id is not null").select("doc_id", F.col("doc_id").between(1000, 1059).cast("int").alias("toxic"))
    labels.write.parquet(f"{folder}/labels.parquet")


def test_each_stage_decides_and_keeps_the_rest(spark, scratch):
    _tables(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet").cache()
    columns = docs.columns
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch).cache()
        kept[name] = {r.doc_id for r in docs.collect()}
        assert docs.columns == columns
    plain = set(range(300)) | {3000, 3001, 3002, 3003, None}
    assert kept["toxicity"] == plain | set(range(2000, 2040))
    assert kept["near copies"] == plain - {3000}
    assert kept["personal data"] == kept["near copies"]
    assert docs.where("_toxicity != 1 or _text_hash != 'x'").isEmpty()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where(F.col("n") > SEQUENCE_TOKENS).isEmpty()
    assert pieces.where("piece = 0").count() == docs.count()


def test_the_run_over_empty_tables(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
