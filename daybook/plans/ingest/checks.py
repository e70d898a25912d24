"""Data quality checks on raw fetched data before it is loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    exists,
    explode,
    explode_outer,
    isnull,
    lit,
    max_by,
    size,
    struct,
    transform,
    when,
)

from daybook.functions.conditions import any_of, first_matching_name
from daybook.functions.measures import total
from daybook.functions.parsing import parse_money
from daybook.plans.ingest.bank import read_valid_entries
from daybook.plans.ingest.shared import SHARE_COLUMNS, filter_active_records
from daybook.schemas import BANK_PAGES, EXPENSE_RECORDS, MONEY_TOTAL
from daybook.sources.data_folder import DataFolder


def page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the entry count of each paginated bank request with its reported total.

    The total can change during pagination, so it is taken from the last page that reports one.
    """
    pages_df = DataFolder(spark, data_dir).read(BANK_PAGES)
    request_key = ["owner_id", "account", "batch"]
    page_order = when(
        col("total_transactions").isNotNull(), struct("page_offset", "page_id")
    )
    requests_df = pages_df.groupBy(request_key).agg(
        count("*").alias("pages"),
        total(array_size("transactions.transaction_id")).alias("received"),
        max_by("total_transactions", page_order).alias("expected"),
    )
    id_counts_df = (
        pages_df.select(
            *request_key, explode_outer("transactions.transaction_id").alias("id")
        )
        .groupBy(request_key)
        .agg(count_distinct("id").alias("distinct_ids"))
    )
    count_diff = col("received") - col("expected")
    status = first_matching_name(
        unknown=count_diff.isNull(),
        short=count_diff < 0,
        complete=count_diff == 0,
        over=count_diff > 0,
    )
    return requests_df.join(id_counts_df, request_key).select(
        *request_key,
        "pages",
        "received",
        "distinct_ids",
        "expected",
        status.alias("status"),
    )


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date coverage of valid raw transactions for each account."""
    return (
        read_valid_entries(DataFolder(spark, data_dir))
        .groupBy("owner_id", "account")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count_distinct("date").alias("active_days"),
            count("*").alias("entries"),
        )
    )


def expense_share_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the shares of each active expense record, returning one row per failed check.

    A record with no users or an unparseable amount reports only that problem.
    """

    def parse_shares(user: Column) -> Column:
        return struct(
            *(parse_money(user[share]).alias(share) for share in SHARE_COLUMNS)
        )

    def sum_differs_from_cost(share: str) -> Column:
        zero = lit(0).cast(MONEY_TOTAL)
        share_sum = aggregate(
            f"shares.{share}", zero, lambda acc, x: (acc + x).cast(MONEY_TOTAL)
        )
        return share_sum != col("cost")

    records_df = filter_active_records(
        DataFolder(spark, data_dir).read_spread(EXPENSE_RECORDS)
    ).select(
        "record_id",
        "owner_id",
        "id",
        parse_money(col("cost")).alias("cost"),
        transform("users", parse_shares).alias("shares"),
        array_compact("users.id").alias("user_ids"),
    )
    has_null_share = exists(
        "shares", lambda user: any_of(user[share].isNull() for share in SHARE_COLUMNS)
    )
    blocking_problem = first_matching_name(
        no_users=coalesce(array_size("shares"), lit(0)) == 0,
        unreadable=isnull("cost") | has_null_share,
    )
    failure_conditions = {
        "paid_sum": sum_differs_from_cost("paid_share"),
        "owed_sum": sum_differs_from_cost("owed_share"),
        "net_balance": exists(
            "shares", lambda s: s.net_balance != s.paid_share - s.owed_share
        ),
        "repeated_user": size(array_distinct("user_ids")) < size("user_ids"),
    }
    problems = when(blocking_problem.isNotNull(), array(blocking_problem)).otherwise(
        array_compact(
            array(
                *(
                    when(condition, name)
                    for name, condition in failure_conditions.items()
                )
            )
        )
    )
    return records_df.select(
        "record_id", "owner_id", "id", explode(problems).alias("problem")
    )
