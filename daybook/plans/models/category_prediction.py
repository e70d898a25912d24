"""Category prediction for transactions that match no rule.

The model is naive Bayes over hashed tokens. It is trained in one pass, and its size does not depend
on the number of transactions or merchants.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_max,
    ceil,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    log2,
    signum,
    split,
    struct,
    transform,
    upper,
)

from daybook.functions.conditions import is_not_true
from daybook.operators.execution import cached
from daybook.operators.lookup import salted_join
from daybook.plans.models.merchants import normalize_payee
from daybook.schemas import BANK_TRANSACTIONS
from daybook.sources.data_folder import DataFolder

TRAIN_BEFORE = date(2023, 6, 1)

_HASH_BUCKETS = 1 << 17
# Most payees occur only a few times, so the default smoothing of 1 would dominate their counts.
_SMOOTHING = 0.02


def _with_inputs(df: DataFrame) -> DataFrame:
    """Add the model's ``inputs`` struct: name, merchant name and signed log2 amount bucket."""
    amount = col("amount").cast("double")
    amount_bucket = (signum(amount) * ceil(log2(F.abs(amount) + 1))).cast("int")
    return df.withColumn(
        "inputs", struct("name", "merchant_name", amount_bucket.alias("size"))
    )


def _tokenize(text: Column) -> Column:
    return array_append(split(text, " "), concat(lit("whole="), text))


def _with_terms(df: DataFrame) -> DataFrame:
    """Add ``terms``: the full payee and merchant names, their tokens, and the amount bucket."""
    texts = array_compact(
        array(normalize_payee(col("inputs.name")), upper("inputs.merchant_name"))
    )
    tokens = flatten(transform(texts, _tokenize))
    amount_token = concat_ws("=", lit("size"), "inputs.size")
    return df.withColumn("terms", array_append(tokens, amount_token))


def _count_distinct_inputs(df: DataFrame, *label_cols: str) -> DataFrame:
    return _with_inputs(df).groupBy("inputs", *label_cols).count()


def predict_categories(training: DataFrame, transactions: DataFrame) -> DataFrame:
    """Fit on ``training`` and add ``predicted_category`` and ``confidence`` to ``transactions``.

    Both are null if the training set is empty. Inputs repeat heavily, so they are deduplicated
    before training and inference.
    """
    stages = [
        StringIndexer(
            inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_HASH_BUCKETS,
            binary=True,
        ),
        NaiveBayes(weightCol="count", smoothing=_SMOOTHING),
    ]
    with cached(_count_distinct_inputs(training, "category")) as (examples,):
        if examples.isEmpty():
            null_predictions = (
                "string(NULL) AS predicted_category",
                "double(NULL) AS confidence",
            )
            return transactions.selectExpr("*", *null_predictions)
        indexer, hasher, classifier = (
            Pipeline(stages=stages).fit(_with_terms(examples)).stages
        )

    scored = classifier.transform(
        hasher.transform(_with_terms(_count_distinct_inputs(transactions)))
    )
    predictions = scored.select(
        "inputs",
        get(lit(indexer.labels), col("prediction").cast("int")).alias(
            "predicted_category"
        ),
        array_max(vector_to_array("probability")).alias("confidence"),
    )
    return salted_join(
        _with_inputs(transactions), predictions, ["inputs"], ["id"], salts=1
    ).drop("inputs")


def learned_transaction_category(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict categories for uncategorised rows and for a holdout set of later labelled rows."""
    bank = DataFolder(spark, data_dir).read(BANK_TRANSACTIONS)
    is_training = col("category").isNotNull() & (col("date") < train_before)
    predictions = predict_categories(
        bank.filter(is_training), bank.filter(is_not_true(is_training))
    )
    return predictions.select(
        "owner_id", "id", "date", "category", "predicted_category", "confidence"
    )
