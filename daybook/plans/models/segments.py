"""Owner segmentation by share of spending per category."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from daybook.functions.measures import total
from daybook.operators.execution import cached, map_concurrently
from daybook.schemas import BANK_TRANSACTIONS
from daybook.sources.data_folder import DataFolder
from daybook.sources.scratch import materialize

# The categories of day-to-day spending.
EVERYDAY_CATEGORIES = (
    "general",
    "grocery",
    "recreation",
    "restaurants",
    "transportation",
    "travel",
)

# K-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def compute_spending_shares(bank: DataFrame) -> DataFrame:
    """Compute each category's share of day-to-day spending per owner."""
    category = col("category")
    total_spend = F.sum("amount").cast("double")
    shares = (
        (total("amount", category == name).cast("double") / total_spend).alias(
            f"{name}_share"
        )
        for name in EVERYDAY_CATEGORIES
    )
    purchases = bank.filter((col("amount") > 0) & category.isin(*EVERYDAY_CATEGORIES))
    return purchases.groupBy("owner_id").agg(*shares)


def owner_spend_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster owners by spending shares, weighting them equally regardless of total spending."""
    shares = materialize(
        compute_spending_shares(DataFolder(spark, data_dir).read(BANK_TRANSACTIONS))
    )
    feature_cols = shares.drop("owner_id").columns
    # K-means fails if k exceeds the number of distinct points.
    num_clusters = min(segments, shares.select(feature_cols).distinct().count())
    if num_clusters < 2:
        return shares.withColumn("segment", lit(0))
    features = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        shares
    )
    estimators = [
        KMeans(k=num_clusters, seed=seed, maxIter=100, predictionCol="segment")
        for seed in _SEEDS
    ]
    with cached(features):
        models = map_concurrently(
            spark, lambda estimator: estimator.fit(features), estimators
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")
