"""Sound levels of the wind-tunnel rigs: usual noise statistics, and whether measurements repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprig.functions.missing import any_missing
from sprig.plans.airfoil import MEASUREMENT_SCHEMA, MEASUREMENTS, RAW_LABEL
from sprig.sources.csv_lines import parse_lines
from sprig.sources.tables import read_table, stored

CONDITION = ["frequency_hz", "angle_deg", "chord_m", "velocity_ms"]
RANK_ACCURACY = 1000


def rig_of(file_name: Column) -> Column:
    """The folder of a file name: what comes before its last slash, or empty text."""
    return F.regexp_extract(file_name, "(?s)^(.*)/", 1)


def _complete_measurements(lines: DataFrame) -> DataFrame:
    parsed = parse_lines(lines, MEASUREMENT_SCHEMA, keep=("file_name",))
    return parsed.where(~any_missing(parsed, MEASUREMENTS)).select("file_name", *MEASUREMENTS)


def noise_levels(lines: DataFrame) -> DataFrame:
    """Per rig and frequency: the sound levels exceeded by 90, 50 and 10 percent of its distinct measurements.

    Levels come from quantile sketches, which tasks build from their own rows and merge, so
    a rig of any size is no task of its own. Their ranks are off by a thousandth at most.
    """
    distinct = _complete_measurements(lines).select(rig_of(F.col("file_name")).alias("rig"), *MEASUREMENTS).dropDuplicates()
    levels = F.percentile_approx(RAW_LABEL, [0.1, 0.5, 0.9], RANK_ACCURACY)
    found = distinct.groupBy("rig", "frequency_hz").agg(F.count(F.lit(1)).alias("n"), levels.alias("levels"))
    return found.select("rig", "frequency_hz", "n", *[F.get("levels", i).alias(c) for i, c in enumerate(("l90", "l50", "l10"))])


def airfoil_noise_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual noise statistics of every rig and frequency."""
    return noise_levels(read_table(spark, tables_dir, "noise_lines"))


def with_previous(levels: DataFrame) -> DataFrame:
    """Add ``previous``, the level of the latest earlier file at the same condition.

    Files are in order of upload, then name. The days on which a condition was measured are
    compared first; within a day, and from one such day to the next, the step back is short.
    So a condition that every file measures is spread over its days.
    """
    order = ["uploaded_at", "file_name"]
    dated = levels.withColumn("_day", F.date_trunc("day", "uploaded_at"))
    within = dated.withColumn("_same_day", F.lag("level").over(Window.partitionBy(*CONDITION, "_day").orderBy(*order)))
    last = dated.groupBy(*CONDITION, "_day").agg(F.max(F.struct(*order, "level"))["level"].alias("_last"))
    before = last.select(*CONDITION, "_day", F.lag("_last").over(Window.partitionBy(*CONDITION).orderBy("_day")).alias("_day_before"))
    joined = within.join(before, [*CONDITION, "_day"])
    return joined.withColumn("previous", F.coalesce("_same_day", "_day_before")).drop("_day", "_same_day", "_day_before")


def repeatability(lines: DataFrame) -> DataFrame:
    """Per uploaded file: how its sound levels differ from the latest earlier ones under the same conditions.

    A measurement belongs to the first file that holds it, so files sent again add nothing.
    """
    files = lines.groupBy("file_name").agg(F.min("uploaded_at").alias("uploaded_at"))
    held = _complete_measurements(lines).dropDuplicates()
    first = held.join(files, "file_name").groupBy(*MEASUREMENTS).agg(F.min(F.struct("uploaded_at", "file_name")).alias("first"))
    levels = first.groupBy("first.uploaded_at", "first.file_name", *CONDITION).agg(F.avg(F.col(RAW_LABEL).cast("double")).alias("level"))
    change = F.col("level") - F.col("previous")
    compared = with_previous(stored(levels, "condition-levels")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_conditions"), F.count("previous").alias("n_compared"),
        F.avg(change).alias("mean_change"), F.avg(F.abs(change)).alias("mean_abs_change"),
    )
    return files.join(compared, "file_name", "left").select(
        "file_name", "uploaded_at", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_conditions", "n_compared")],
        "mean_change", "mean_abs_change",
    )


def airfoil_repeatability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which uploads come from a microphone that has drifted."""
    return repeatability(read_table(spark, tables_dir, "noise_lines"))
