"""Fitting MLlib estimators on persisted input, and keeping models fit to be sent to tasks.

Estimators make several passes over their input (summaries, then one pass per
iteration). Persisting the input for the fit keeps those passes from re-running
the whole lineage (parsing, deduplication, shuffles); it is released as soon as
the fit returns. ``MEMORY_AND_DISK`` spills rather than fails when the rows do
not fit in memory, and a lost block is recomputed from the lineage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel, RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession

from sprig.workspace import scratch_path


def without_summary(model):
    """The fitted model (or pipeline) without its training summary.

    A classifier's summary refers to its session, and scoring sends the model with all
    it refers to to the tasks. That fails once anything in the session has observed
    metrics (``DataFrame.observe``). A model that was saved and loaded has no summary.
    """
    if isinstance(model, PipelineModel):
        return PipelineModel([without_summary(stage) for stage in model.stages])
    if not isinstance(model, (LogisticRegressionModel, RandomForestClassificationModel)) or not model.hasSummary:
        return model
    path = scratch_path(SparkSession.active(), "model")
    model.write().save(path)
    return type(model).load(path)


def fit_cached(estimator, df: DataFrame):
    """``estimator.fit(df)`` with ``df`` persisted for the duration of the fit."""
    data = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return without_summary(estimator.fit(data))
    finally:
        data.unpersist()
