"""Keep a loan default model useful: watch its inputs drift, match its probabilities to
observed rates, and find groups of applicants that default more often than others."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprig.functions.missing import any_missing
from sprig.operators import classification as C
from sprig.operators.distribution import running_totals
from sprig.operators.features import assembler, is_train
from sprig.operators.fitting import fit_cached
from sprig.plans.credit import FEATURES, ID, LABEL, TRAIN_PERCENT, applications, usable_rows
from sprig.sources.tables import stored
from sprig.workspace import scratch_path

LEAST_SHARE = 0.01


def _present(feature: str) -> Column:
    """The feature as a double with one zero; NULL where it is missing."""
    value = F.col(feature).cast("double")
    return F.when(~F.isnan(value), F.when(value == 0, 0.0).otherwise(value))


def _feature_values(df: DataFrame, *keep: str) -> DataFrame:
    """One row per application and feature: ``feature``, ``value`` and the columns to keep."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), _present(f).alias("value")) for f in FEATURES])
    return df.select(*keep, F.inline(pairs))


# ---------------------------------------------------------------- drift


def feature_drift(df: DataFrame) -> DataFrame:
    """Per month of application and feature: how far its values lie from those the model learned from.

    ``distance`` is the largest gap between the two shares of values up to any number (the
    Kolmogorov-Smirnov distance). Between two values of a month only the other side's share
    changes, so the gaps at and just below the month's own values are enough. Equal values
    are counted before anything is sorted.
    """
    month = F.date_trunc("month", F.convert_timezone(None, F.lit("UTC"), F.col("applied_at"))).cast("date")
    distinct = df.select(ID, "applied_at", LABEL, *FEATURES).dropDuplicates()
    learned = F.col(LABEL).isNotNull() & ~any_missing(distinct, FEATURES)
    marked = distinct.withColumn("month_start", month).withColumn("learned", learned.cast("long"))
    counts = _feature_values(marked, "month_start", "learned").groupBy("month_start", "feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("learned").alias("learned")
    )
    counts = stored(counts, "feature-values")
    sizes = counts.groupBy("month_start", "feature").agg(
        F.sum("n").alias("n_applications"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_missing")
    )
    present = counts.where("value is not null")
    base = running_totals(present.groupBy("feature", "value").agg(F.sum("learned").alias("learned")), ["feature"], "value", ["learned"])
    months = running_totals(present.drop("learned"), ["month_start", "feature"], "value", ["n"])

    def gap(share: Column, learned_share: Column) -> Column:
        return F.abs(share / F.col("n_total") - F.try_divide(learned_share, F.col("learned_total")))

    below = gap(F.col("n_before"), F.col("learned_before"))
    at = gap(F.col("n_before") + F.col("n"), F.col("learned_before") + F.col("learned"))
    distances = months.join(base, ["feature", "value"]).groupBy("month_start", "feature").agg(
        F.max(F.greatest(below, at)).alias("distance")
    )
    return sizes.join(distances, ["month_start", "feature"], "left").select(
        "month_start", "feature", "n_applications", "n_missing", "distance"
    )


def credit_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the values of new applications have moved away from those the default model knows."""
    return feature_drift(applications(spark, tables_dir))


# ---------------------------------------------------------------- calibration


def fit_calibrated_model(train: DataFrame, calibration: DataFrame) -> PipelineModel:
    """Logistic regression on ``train`` with a curve from its probabilities to the default rates of ``calibration``.

    The curve never falls, and is as close to the outcomes as such a curve can be. Without
    calibration rows the model has no curve.
    """
    logistic = fit_cached(Pipeline(stages=[assembler(FEATURES), C.logistic(LABEL)]), train).stages[-1]
    stages = [assembler(FEATURES, handle_invalid="keep"), logistic]
    scored = PipelineModel(stages).transform(calibration).select("probability", F.col(LABEL).cast("double").alias(LABEL))
    if not scored.isEmpty():
        curve = IsotonicRegression(featuresCol="probability", featureIndex=1, labelCol=LABEL, predictionCol="calibrated")
        stages.append(fit_cached(curve, scored))
    return PipelineModel(stages)


def calibrated_scores(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Each distinct application's probability of default, by the model and calibrated; NULL if a feature is missing."""
    rows = df.select(ID, *FEATURES).dropDuplicates()
    complete = ~any_missing(rows, FEATURES)
    scored = model.transform(rows)
    curve = F.col("calibrated") if "calibrated" in scored.columns else F.lit(None).cast("double")
    return scored.select(
        ID, F.when(complete, C.positive_probability()).alias("probability"), F.when(complete, curve).alias("calibrated")
    )


def calibrated_scoring_job(df: DataFrame, model_path: str) -> DataFrame:
    """Fit and calibrate on separate rows, save the model with its curve, and score every application with it."""
    usable = stored(usable_rows(df), "usable-applications").withColumn("_train", is_train(ID, train_percent=TRAIN_PERCENT))
    model = fit_calibrated_model(usable.where("_train"), usable.where(~F.col("_train")))
    model.write().overwrite().save(model_path)
    return calibrated_scores(PipelineModel.load(model_path), df)


def credit_calibrated_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every application priced by a default probability that matches observed rates."""
    return calibrated_scoring_job(applications(spark, tables_dir), scratch_path(spark, "calibrated-model"))


# ---------------------------------------------------------------- groups


def _quarter_starts(df: DataFrame) -> dict[str, list[float | None]]:
    """Per feature the smallest values of its second, third and fourth quarter (three numbers each)."""
    counts = _feature_values(df).where("value is not null").groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    quarter = F.floor(4 * F.col("n_before") / F.col("n_total"))
    placed = running_totals(counts, ["feature"], "value", ["n"]).withColumn("quarter", quarter)
    starts = placed.groupBy("feature").agg(*[F.min(F.when(F.col("quarter") >= q, F.col("value"))) for q in (1, 2, 3)])
    return {row[0]: list(row)[1:] for row in starts.collect()}


def employment_trait(employment: Column) -> Column:
    """Employment as typed without outer white space, in lower case, its parts joined by single hyphens."""
    inner = F.regexp_replace(employment, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    lower = F.translate(inner, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    joined = F.regexp_replace(lower, r"[\p{IsWhite_Space}-]+", "-")
    return F.when(joined != "", joined)


def risk_groups(df: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Every combination of traits that ``least_share`` of the decided applications have, with its default rate.

    Traits are the region, the employment, and the quarter in which each feature lies.
    Applications are counted by all their traits first; sums over the few combinations
    that occur then give every smaller set of traits (a cube).
    """
    decided = df.select(ID, LABEL, "region", "employment", *FEATURES).dropDuplicates().where(F.col(LABEL).isNotNull())
    decided = stored(decided, "decided-applications")
    n, defaults = decided.agg(F.count(F.lit(1)), F.sum(LABEL)).first()
    starts = _quarter_starts(decided)

    def quarter(feature: str) -> Column:
        above = [F.when(_present(feature) >= s, 1).otherwise(0) for s in starts.get(feature, []) if s is not None]
        return F.when(_present(feature).isNotNull(), sum(above, F.lit(1))).cast("string")

    values = {"region": F.col("region"), "employment": employment_trait(F.col("employment")), **{f: quarter(f) for f in FEATURES}}
    traits = decided.select(LABEL, *[F.concat(F.lit(f"{name}="), value).alias(name) for name, value in values.items()])
    counted = traits.groupBy(*values).agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("bad"))
    groups = counted.cube(*values).agg(
        F.sum("n").alias("n_applications"), F.sum("bad").cast("long").alias("n_defaults"), F.grouping_id().alias("_left_out")
    )
    held = F.array_compact(F.array(*values))
    wanted = len(values) - F.bit_count("_left_out")  # a trait that the application lacks makes no group
    overall = (defaults or 0) / n if n else 0.0
    rate = F.col("n_defaults") / F.col("n_applications")
    return groups.where((F.col("n_applications") >= least_share * n) & (wanted > 0) & (F.size(held) == wanted)).select(
        F.array_sort(held).alias("traits"), "n_applications", "n_defaults", rate.alias("default_rate"),
        (rate / F.lit(overall) if overall else F.lit(None).cast("double")).alias("lift"),
    )


def credit_risk_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which common kinds of applicants default more or less often than all."""
    return risk_groups(applications(spark, tables_dir))
