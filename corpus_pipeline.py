"""From raw documents to packed training sequences, in five stages.

Each stage works on everything the one before it kept. Stages are separate jobs with
their results stored in between, so a run can be followed and a failed stage repeated.

Documents without a text, or with an empty one, pass all stages and end as sequences'
shortest pieces. Documents without an id are kept too; only their texts tell them apart.
An empty table gives an empty result, and further columns stay until the documents are
packed, whatever their names. A text must fit into one task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprig.llm.columns import free_name
from sprig.llm.mixing import mix_sources
from sprig.llm.packing import pack_documents
from sprig.llm.personal_data import fit_personal_data, mask_personal_data
from sprig.llm.similar_texts import drop_near_copies
from sprig.llm.toxicity import THRESHOLD, labelled_texts, score_toxicity, train_toxicity
from sprig.sources.tables import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score as toxic, by what the labelled ones teach."""
    model = train_toxicity(labelled_texts(docs, read_table(spark, tables_dir, "labels")))
    score = free_name(docs, "_toxicity")
    return score_toxicity(docs, model, score_column=score).where(F.col(score) < THRESHOLD).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return drop_near_copies(docs, words=5, threshold=0.8).select(*docs.columns)


def mask_personal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind."""
    masked = mask_personal_data(docs, fit_personal_data(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source fills a share by the root of its size."""
    return mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the mix and pack it into 2048-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_copies),
    ("personal data", mask_personal),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
