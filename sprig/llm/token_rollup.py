"""Token totals by source, language and tokenizer version, kept up to date by changes.

Recounting a corpus after every change reads all of it again. Here each batch of
changes adds signed totals to a store: an insert counts its tokens, a delete takes
them away, and a revised document does both. The totals are the sum of all batches.

Committing is safe to repeat. A batch is written under its own name and a fresh
attempt number, and each row says how many rows the attempt has. Readers use one
complete attempt of each batch, so a half-written attempt is ignored and a repeated
one changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprig.sources.tables import stored

from sprig.llm.tokens import read_tokenizer, word_tokens

KEYS = ["source", "lang", "tokenizer_version"]
_STORE = (
    "source string, lang string, tokenizer_version string, documents long, tokens long, "
    "attempt_rows long, batch string, attempt string"
)


def signed_totals(changes: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """What a batch of changes adds to the totals of each source and language.

    ``changes`` has ``source``, ``lang``, ``text`` and ``sign``: 1 for a text that comes
    in, -1 for one that goes. A revision is two rows.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer)
        for batch in batches:
            n = pa.array([len(tokens.ids(t.as_py() or "")) // 4 for t in batch["text"]], pa.int64())
            signed = pc.multiply(n, batch["sign"])
            yield pa.RecordBatch.from_arrays(
                [batch["source"], batch["lang"], batch["sign"], signed], ["source", "lang", "documents", "tokens"]
            )

    rows = changes.select("source", "lang", "text", F.coalesce(F.col("sign").cast("long"), F.lit(0)).alias("sign"))
    per_document = rows.mapInArrow(counted, "source string, lang string, documents long, tokens long")
    return per_document.groupBy("source", "lang").agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    ).select("source", "lang", F.lit(version).alias("tokenizer_version"), "documents", "tokens")


def _complete(spark: SparkSession, store: str) -> DataFrame | None:
    """Rows of one complete attempt of every batch; None before the first commit."""
    try:
        rows = spark.read.schema(_STORE).parquet(store)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    attempts = rows.groupBy("batch", "attempt").agg(F.count("*").alias("n"), F.max("attempt_rows").alias("of"))
    first = attempts.where("n = of").groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return rows.join(first, ["batch", "attempt"])


def commit_batch(changes: DataFrame, store: str, batch: str, version: str, tokenizer: str | None = None) -> bool:
    """Add a batch of changes to the totals in ``store``, once however often it is called.

    Returns False, without reading the changes, if the batch was committed before. A
    null text has no tokens, a null sign counts nothing, null sources and languages
    have totals of their own, repeated rows count each time, and other columns are
    ignored. An empty batch, or one that changes nothing, leaves the totals as they are.
    """
    spark = changes.sparkSession
    done = _complete(spark, store)
    if done is not None and not done.where(F.col("batch") == batch).isEmpty():
        return False
    totals = stored(signed_totals(changes, tokenizer or read_tokenizer(), version), "token-totals")
    rows = totals.count()
    totals.withColumns({
        "attempt_rows": F.lit(rows).cast("long"), "batch": F.lit(batch), "attempt": F.lit(uuid.uuid4().hex)
    }).write.mode("append").partitionBy("batch", "attempt").parquet(store)
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens now held, by source, language and tokenizer version."""
    rows = _complete(spark, store)
    if rows is None:
        rows = spark.createDataFrame([], _STORE)
    totals = rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where((F.col("documents") != 0) | (F.col("tokens") != 0))
