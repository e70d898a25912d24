"""Ski detection from activity metrics, for activities saved with a missing or generic type."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from daybook.functions.conditions import is_not_true
from daybook.plans.marts.skis import is_skiing
from daybook.schemas import ACTIVITIES
from daybook.sources.data_folder import DataFolder

TRAIN_BEFORE = date(2023, 3, 1)

# The activity service's default type when the owner does not select one.
_GENERIC_TYPE = "Workout"

_MEASURE_COLUMNS = (
    "distance",
    "moving_time",
    "elapsed_time",
    "total_elevation_gain",
    "elev_high",
    "elev_low",
    "average_speed",
    "max_speed",
)
# Far below any valid value, so that a tree split can isolate missing values.
_MISSING_SENTINEL = -1e9


def _with_features(activities: DataFrame) -> DataFrame:
    raw_features = {
        **{name: col(name).cast("double") for name in _MEASURE_COLUMNS},
        # Lifts and queues leave skiers standing for much of the day.
        "moving_share": try_divide("moving_time", "elapsed_time"),
        "speed_burst": try_divide("max_speed", "average_speed"),
    }
    imputed_features = {
        f"_{name}": when(F.abs(value) < float("inf"), value).otherwise(
            _MISSING_SENTINEL
        )
        for name, value in raw_features.items()
    }
    assembler = VectorAssembler(inputCols=list(imputed_features), outputCol="features")
    return assembler.transform(activities.withColumns(imputed_features))


def score_skiing(
    training: DataFrame, activities: DataFrame, seed: int = 7
) -> DataFrame:
    """Fit on the ``is_ski`` label of ``training`` and add a 0-1 ``ski_score`` to ``activities``.

    A random forest regressor on a 0/1 label estimates a probability, and unlike a classifier it
    handles single-class training data. If the training set is empty, every score is 0.
    """
    if training.isEmpty():
        return activities.withColumn("ski_score", lit(0.0))
    forest = RandomForestRegressor(numTrees=16, maxDepth=6, bootstrap=False, seed=seed)
    model = forest.fit(
        _with_features(training).withColumn("label", col("is_ski").cast("double"))
    )
    scored = model.transform(_with_features(activities))
    return scored.select(*activities.columns, col("prediction").alias("ski_score"))


def learned_ski_detection(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict skiing for unlabelled activities and for a holdout set of later labelled ones."""
    is_ski = when(col("type") != _GENERIC_TYPE, is_skiing())
    activities = (
        DataFolder(spark, data_dir).read(ACTIVITIES).withColumn("is_ski", is_ski)
    )
    is_training = col("is_ski").isNotNull() & (col("date") < train_before)
    scored = score_skiing(
        activities.filter(is_training), activities.filter(is_not_true(is_training))
    )
    predicted = (col("ski_score") >= 0.5).alias("predicted_ski")
    return scored.select("owner_id", "id", "date", "is_ski", "ski_score", predicted)
