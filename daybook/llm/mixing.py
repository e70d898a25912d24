"""Sample a training mixture with target weights for domains, languages and sources.

The token budget is allocated top-down through the domain, language and source hierarchy. Each node
splits its budget among its children by weight. A child that cannot supply its share is capped at
its capacity, and the shortfall goes to its siblings first and only then to other branches.

Each leaf then samples its documents epoch by epoch, with a different seeded shuffle per epoch,
until its budget is met. No global sort is needed: a histogram of the random draws locates the
cutoff document of the final epoch, and the rest are selected by comparison with that cutoff.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    expr,
    lag,
    least,
    lit,
    log2,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from daybook.llm.words import word_count
from daybook.operators.lookup import join_lookup
from daybook.operators.shaping import make_unique_column_name
from daybook.sources.scratch import materialize, scratch_space

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class Recipe:
    """Configuration of the target mixture.

    ``domains`` maps sources to domains; unmapped sources use ``other_domain``. The three weight
    maps are relative among siblings, and unlisted or null names default to 1. A weight of 0
    excludes a branch. The budget is ``tokens`` if set, otherwise ``corpus_share`` times the corpus
    size. No document is used more than ``max_epochs`` times, even if that leaves the budget unmet.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    other_domain: str = "web"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 4
    seed: int = 1

    def __post_init__(self) -> None:
        weights = [weight for level in self.weights() for weight in level.values()]
        if (
            min(*weights, self.tokens or 0, self.corpus_share) < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "weights and budgets cannot be negative, and one epoch is the least"
            )

    def weights(self) -> tuple[Mapping[str, float], ...]:
        """Return the weight maps in :data:`LEVELS` order."""
        return self.domain_weights, self.language_weights, self.source_weights


def mix_sources(
    docs: DataFrame, recipe: Recipe, tokens: Column | None = None
) -> DataFrame:
    """Sample documents according to ``recipe``, returning one row per document and epoch.

    Keeps all input columns and adds or overwrites ``domain``, ``n_tokens``, the zero-based
    ``epoch`` and ``leaf_budget``. ``tokens`` is a document's token count and defaults to its word
    count plus one end token. Documents are never split, so a leaf may exceed its budget by less
    than the size of its last document.

    A null ``lang`` or ``source`` forms its own branch, and null text is treated as empty. Rows with
    the same ``doc_id``, including null, are sampled together. Empty input yields empty output.
    """
    n_tokens = (
        word_count(col("text")) + 1 if tokens is None else coalesce(tokens, lit(0))
    )
    domain = coalesce(_map_lookup("source", recipe.domains), lit(recipe.other_domain))
    sized_df = docs.withColumns({"domain": domain, "n_tokens": n_tokens.cast("long")})
    leaf = to_json(array(*LEVELS))
    with scratch_space(docs.sparkSession) as checkpoint:
        metadata_df = checkpoint(
            sized_df.select(leaf.alias("leaf"), *LEVELS, "doc_id", "n_tokens")
        )
        leaves_df = metadata_df.groupBy("leaf", *LEVELS).agg(
            F.sum("n_tokens").alias("available"), count("*").alias("documents")
        )
        budgets_df = checkpoint(allocate_budgets(leaves_df, recipe))
        plan = materialize(
            _build_sampling_plan(metadata_df.drop(*LEVELS), budgets_df, recipe.seed)
        )

    key = make_unique_column_name(sized_df, "leaf")
    plan_col = make_unique_column_name(sized_df, "plan")
    lookup_df = plan.select(
        col("leaf").alias(key), struct(*plan.columns[1:]).alias(plan_col)
    )
    joined_df = join_lookup(
        sized_df.withColumn(key, leaf), lookup_df, [key], ["doc_id"], "inner"
    )
    full_epochs = col(plan_col)["full_epochs"]
    in_last_epoch = _shuffle_position(recipe.seed, full_epochs) <= col(plan_col)["last"]
    n_epochs = full_epochs + when(in_last_epoch, 1).otherwise(0)
    epochs = when(n_epochs > 0, sequence(lit(0), n_epochs - 1))
    return (
        joined_df.withColumn("epoch", explode(epochs))
        .withColumn("leaf_budget", col(plan_col)["budget"])
        .drop(key, plan_col)
    )


def allocate_budgets(leaves_df: DataFrame, recipe: Recipe) -> DataFrame:
    """Add a ``budget`` column to a table of leaves and their ``available`` token counts."""
    nodes = {}
    capacity = col("available") * recipe.max_epochs
    level_df = leaves_df.withColumn("capacity", capacity)
    for depth in range(len(LEVELS), 0, -1):
        weight = coalesce(
            _map_lookup(LEVELS[depth - 1], recipe.weights()[depth - 1]), lit(1.0)
        )
        nodes[depth] = level_df.withColumn("weight", weight).filter(col("weight") > 0)
        level_df = (
            nodes[depth]
            .groupBy(*LEVELS[: depth - 1])
            .agg(F.sum("capacity").alias("capacity"))
        )

    total = recipe.tokens
    if total is None:
        total = round(
            recipe.corpus_share * (leaves_df.agg(F.sum("available")).first()[0] or 0)
        )
    budgets_df = _water_fill_budgets(
        nodes[1].withColumn("parent_budget", lit(total)), [], LEVELS[0]
    )
    for depth in range(2, len(LEVELS) + 1):
        parent_key = array(*LEVELS[: depth - 1]).alias("parent")
        parents_df = budgets_df.select(parent_key, col("budget").alias("parent_budget"))
        children_df = nodes[depth].select("*", parent_key).join(parents_df, "parent")
        budgets_df = _water_fill_budgets(children_df, ["parent"], LEVELS[depth - 1])
    return budgets_df.select(*leaves_df.columns, "budget")


def _water_fill_budgets(
    df: DataFrame, parent_cols: Sequence[str], name_col: str
) -> DataFrame:
    """Split each parent's budget among its children by weighted water-filling.

    Each child gets ``min(capacity, level * weight)``. Assuming the first k children in order of
    capacity per weight are saturated gives a candidate level for the rest. No candidate exceeds
    the true level and the correct k reaches it, so the true level is the maximum.
    """
    siblings = Window.partitionBy(*parent_cols)
    by_ratio = siblings.orderBy(col("capacity") / col("weight"), name_col)
    by_ratio_desc = siblings.orderBy(
        (col("capacity") / col("weight")).desc(), desc(name_col)
    )
    remaining = (
        col("parent_budget") - F.sum("capacity").over(by_ratio) + col("capacity")
    )
    exact_budget = least("capacity", F.max("level").over(siblings) * col("weight"))
    # Round the running total so the integer budgets sum to the parent's budget.
    running_total = F.round(F.sum("exact").over(by_ratio)).cast("long")
    return (
        df.withColumn("level", remaining / F.sum("weight").over(by_ratio_desc))
        .withColumn("exact", exact_budget)
        .withColumn("running", running_total)
        .withColumn("budget", col("running") - lag("running", 1, 0).over(by_ratio))
    )


def _build_sampling_plan(
    metadata_df: DataFrame, budgets_df: DataFrame, seed: int
) -> DataFrame:
    """Return each leaf's ``budget``, ``full_epochs`` and ``last`` position in the partial epoch.

    The draws of a leaf with ``n`` documents are bucketed into about ``sqrt(n)`` bins. Running
    totals are computed across the bins, then within the bin where the budget is exhausted.
    """
    leaves_df = budgets_df.filter(col("budget") > 0).select(
        "leaf",
        "budget",
        expr("budget div available").alias("full_epochs"),
        (col("budget") % col("available")).alias("wanted"),
        (63 - ceil(log2("documents") / 2)).cast("int").alias("bin_shift"),
    )
    binned_df = (
        join_lookup(metadata_df, leaves_df, ["leaf"], ["doc_id"], "inner")
        .withColumn("position", _shuffle_position(seed, col("full_epochs")))
        .withColumn("bin", expr("shiftright(position.draw, bin_shift)"))
    )
    last_bins = _find_budget_cutoff(binned_df, "bin")
    in_last_bin = join_lookup(
        binned_df.drop("wanted"), last_bins, ["leaf", "bin"], ["doc_id"], "inner"
    )
    cutoffs_df = _find_budget_cutoff(in_last_bin, "position").selectExpr(
        "leaf", "position AS last"
    )
    return leaves_df.select("leaf", "budget", "full_epochs").join(
        cutoffs_df, "leaf", "left"
    )


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which each leaf's running token total reaches ``wanted``.

    In the result, ``wanted`` is the number of tokens still needed from rows with that value.
    """
    totals_df = df.groupBy("leaf", "wanted", order_col).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    offset = F.sum("n_tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - col("n_tokens")
    remaining_df = totals_df.withColumn("wanted", col("wanted") - offset)
    return remaining_df.filter(col("wanted").between(1, col("n_tokens"))).drop(
        "n_tokens"
    )


def _shuffle_position(seed: int, epoch: Column) -> Column:
    """Return a document's sort key in the seeded random order of ``epoch``."""
    return struct(xxhash64(lit(seed), epoch, "doc_id").alias("draw"), "doc_id")


def _map_lookup(column: str, mapping: Mapping[str, object]) -> Column:
    if not mapping:
        return lit(None)
    return create_map(*(lit(item) for pair in mapping.items() for item in pair))[
        col(column)
    ]
