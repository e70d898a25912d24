"""Fixed-effects regression of resting heart rate on sleep and the previous day's exercise.

The model is least squares with an intercept per owner and two shared slopes. Demeaning each
variable by owner eliminates the intercepts, so the fit needs only six sums of products and no
design matrix with a dummy column per owner.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    try_divide,
    when,
)

from daybook.functions.conditions import all_of
from daybook.functions.measures import nan_to_null, total
from daybook.plans.reports.training import (
    compute_nightly_sleep,
    compute_previous_day_activity,
)
from daybook.schemas import ACTIVITIES, HEART_DAYS, SLEEP_SESSIONS
from daybook.sources.data_folder import DataFolder

_SECONDS_PER_HOUR = 3600
# A variance or determinant below these tolerances is rounding error and is treated as zero.
_VARIANCE_TOLERANCE = 1e-18
_COLLINEARITY_TOLERANCE = 1e-10


def fit_within_owners(observations: DataFrame) -> DataFrame:
    """Regress ``rate`` on ``sleep`` and ``exercise``. Estimates are null without a unique fit."""
    pairs = list(combinations_with_replacement(("sleep", "exercise", "rate"), 2))
    per_owner = observations.groupBy("owner_id").agg(
        count("*").alias("days"),
        *((covar_pop(a, b) * count("*")).alias(f"{a}_{b}") for a, b in pairs),
    )
    pooled = per_owner.agg(
        total("days").alias("observations"),
        count("*").alias("owners"),
        *(F.sum(f"{a}_{b}").alias(f"{a}_{b}") for a, b in pairs),
    )

    ss, se, sr, ee, er, rr = (col(f"{a}_{b}") for a, b in pairs)
    determinant = ss * ee - se * se
    has_variance = all_of(
        sum_sq > _VARIANCE_TOLERANCE * col("observations") for sum_sq in (ss, ee, rr)
    )
    is_identifiable = has_variance & (determinant > _COLLINEARITY_TOLERANCE * ss * ee)
    sleep_effect = try_divide(sr * ee - er * se, determinant)
    exercise_effect = try_divide(er * ss - sr * se, determinant)
    estimates = {
        "sleep_effect": sleep_effect,
        "exercise_effect": exercise_effect,
        "r_squared": try_divide(sleep_effect * sr + exercise_effect * er, rr),
    }
    estimate_cols = (
        when(is_identifiable, value).alias(name) for name, value in estimates.items()
    )
    return pooled.select("observations", "owners", *estimate_cols)


def resting_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in resting heart rate per hour of sleep and of previous-day exercise."""
    inputs = DataFolder(spark, data_dir)
    join_keys = ["owner_id", "date"]
    mean_rate = avg(nan_to_null("resting_heart_rate"))
    rates = inputs.read(HEART_DAYS).groupBy(join_keys).agg(mean_rate.alias("rate"))
    exercise_hours = coalesce("moving_seconds", lit(0)) / _SECONDS_PER_HOUR
    return fit_within_owners(
        rates.dropna()
        .join(compute_nightly_sleep(inputs.read(SLEEP_SESSIONS)), join_keys)
        .join(compute_previous_day_activity(inputs.read(ACTIVITIES)), join_keys, "left")
        .select(
            "owner_id",
            "rate",
            col("hours").alias("sleep"),
            exercise_hours.alias("exercise"),
        )
    )
