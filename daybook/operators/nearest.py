"""Nearest-match join within a tolerance band, without generating all candidate pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from daybook.operators.band_join import JoinSide
from daybook.settings import MatchTolerance


def nearest_join(
    left: JoinSide,
    right: JoinSide,
    key: Sequence[str],
    tolerance: MatchTolerance,
    right_id: str,
) -> DataFrame:
    """Add the ``right_id`` and amount of the nearest match within ``tolerance`` to each left row.

    Matches are ranked by smallest amount difference, then latest date, then lowest id. Unmatched
    rows get nulls.

    With a wide tolerance nearly all rows of a key match each other, so pairs are never generated.
    Instead, each right row is exploded into one candidate per date it can match. Each date's
    candidates and left amounts are sorted together, and the best match is the adjacent candidate
    below or above. Both sides are deduplicated by amount first, so duplicates do not enlarge the
    window partitions.
    """
    partition_cols = [*key, left.date]
    amount_col = left.amount
    left_amounts_df = left.rows.select(*partition_cols, amount_col).distinct()
    candidates_df = (
        right.rows.dropna(subset=right.amount)
        .groupBy(*key, right.date, right.amount)
        .agg(F.min(right_id).alias("_id"))
        .selectExpr(
            "*", f"explode(sequence({tolerance.min_lag}, {tolerance.max_lag})) AS _lag"
        )
        .selectExpr(
            *key,
            f"date_add({right.date}, _lag) AS {left.date}",
            f"{right.amount} AS {amount_col}",
            f"struct(_lag, _id, {right.amount} AS _amount) AS _offer",
        )
        .join(left_amounts_df, partition_cols, "left_semi")
    )

    def get_adjacent_candidate(rank_sql: str) -> Column:
        """Return the best candidate with the lowest ``rank_sql`` value at or above this row's."""
        ranked = expr(f"IF(_offer IS NULL, NULL, struct({rank_sql} AS _rank, _offer))")
        return F.min(ranked).over(
            Window.partitionBy(*partition_cols).orderBy(expr(rank_sql).desc())
        )["_offer"]

    def build_match_sql(candidate_col: str) -> str:
        diff_sql = f"abs({candidate_col}._amount - {amount_col})"
        return f"IF({diff_sql} <= {tolerance.amount:f}, struct({diff_sql} AS _gap, {candidate_col} AS _offer), NULL)"

    best_match_sql = (
        f"least({build_match_sql('_below')}, {build_match_sql('_above')})._offer"
    )
    matches_df = (
        candidates_df.unionByName(left_amounts_df, allowMissingColumns=True)
        .withColumns(
            {
                "_below": get_adjacent_candidate(f"-{amount_col}"),
                "_above": get_adjacent_candidate(amount_col),
            }
        )
        .filter("_offer IS NULL")
        .selectExpr(
            *partition_cols,
            amount_col,
            f"{best_match_sql}._id AS {right_id}",
            f"{best_match_sql}._amount AS {right.amount}",
        )
    )
    return left.rows.join(matches_df, [*partition_cols, amount_col], "left")
