"""Source mixing meets its target shares; token totals equal a recount."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sprig.llm.mixing import mix_sources, poisson_steps
from sprig.llm.token_rollup import commit_batch, token_totals


def test_poisson_steps_are_cumulative_probabilities(spark):
    rates = [0.0, 0.3, 4.0, 900.0]
    rows = spark.createDataFrame([(r,) for r in rates], "rate double")
    for rate, steps in rows.select("rate", poisson_steps(F.col("rate"))).collect():
        terms = [math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate else 1.0 for k in range(len(steps))]
        assert all(abs(s - sum(terms[: k + 1])) < 1e-9 for k, s in list(enumerate(steps))[:: max(len(steps) // 20, 1)])
        assert abs(steps[-1] - 1) < 1e-9


def test_sources_fill_their_shares(spark):
    rows = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, "small").otherwise("large").alias("source"),
        F.lit("ten chars.").alias("text"), F.lit(9).alias("copy"),
    )
    mixed = mix_sources(rows, {"small": 3, "large": 1})
    shares = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == ["doc_id", "source", "text", "copy"]
    assert abs(shares["small"] - 30_000) < 600 and abs(shares["large"] - 10_000) < 600
    again = mix_sources(rows.repartition(7), {"small": 3, "large": 1})
    assert again.exceptAll(mixed).isEmpty() and mixed.exceptAll(again).isEmpty()


def test_rows_without_an_id_are_mixed_fairly(spark):
    rows = spark.range(20_000).select(
        F.lit(None).cast("long").alias("doc_id"), F.when(F.col("id") % 4 == 0, "small").otherwise("large").alias("source"),
        F.format_string("%06d", "id").alias("text"), F.lit("mine").alias("_mix_source"), F.lit(1).alias("_mix_count"),
    )
    mixed = mix_sources(rows, {"small": 3, "large": 1})
    shares = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(shares["small"] - 15_000) < 450 and abs(shares["large"] - 5_000) < 450
    assert mixed.columns == [*rows.columns, "copy"] and mixed.where("_mix_source != 'mine'").isEmpty()
    spread = mixed.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert spread.max() < 2 * spread.mean()


def test_mixing_odd_rows(spark):
    rows = [(1, None, "a b"), (2, "x", None), (2, "x", None), (None, "y", "text"), (3, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    kept = [r.source for r in mix_sources(docs, power=1).collect()]
    assert kept.count("x") == 2 and kept.count("") == 1  # sources without text stay as they are
    assert mix_sources(docs.limit(0)).count() == 0


def test_totals_follow_changes_and_repeated_commits(spark, scratch):
    store, schema = f"{scratch}/totals", "source string, lang string, text string, sign int"
    first = [("a", "en", "one two", 1), ("a", "en", "one", 1), ("b", None, "one two three", 1), (None, "en", None, 1)]
    later = [("a", "en", "one two", -1), ("b", None, "one two three", -1), ("b", None, "one", 1), ("b", "en", "x", None)]
    assert token_totals(spark, store).count() == 0
    for _ in range(2):
        done = [
            commit_batch(spark.createDataFrame(rows, schema), store, name, "v1")
            for name, rows in (("load", first), ("later", later))
        ]
    assert done == [False, False]
    commit_batch(spark.createDataFrame([], schema), store, "nothing", "v1")
    got = {(r.source, r.lang, r.tokenizer_version): (r.documents, r.tokens) for r in token_totals(spark, store).collect()}
    assert got == {("a", "en", "v1"): (1, 1), ("b", None, "v1"): (1, 1), (None, "en", "v1"): (1, 0)}
    # An attempt that broke off half-way (made up here) has fewer rows than it says, and counts for nothing.
    broken = spark.createDataFrame([("a", "en", "v1", 5, 5, 2, "broken", "x")],
                                   "source string, lang string, tokenizer_version string, documents long, tokens long, "
                                   "attempt_rows long, batch string, attempt string")
    broken.write.mode("append").partitionBy("batch", "attempt").parquet(store)
    assert token_totals(spark, store).agg(F.sum("tokens")).first()[0] == 2
