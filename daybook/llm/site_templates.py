"""Infer the template that a site's pages were generated from.

A token's *occurrence vector* holds its count on each page of its host. Tokens that the template
emits together have equal vectors and form an *equivalence class*. A class belongs to the template
if it is large and frequent, contains a tag, and is *valid*: its tokens appear in a consistent order,
and it nests between two tokens of every more frequent class. A class that straddles a more frequent
one is split at that point. The gaps between template tokens are the *slots*, which hold page data.

Vectors are never materialized. Each is represented by a combination of per-page hashes, aggregated
map-side before the shuffle, so a host may have any number of pages. It may also have any number of
*layouts*, the sets of tags that its pages use. Every class contains a tag, so a page's layout
determines its classes. Only those classes are joined to the page, which bounds the joined data by
the page size regardless of the size of the host's template.

Based on Arasu and Garcia-Molina, "Extracting structured data from web pages" (2003).
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Container, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    bit_xor,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    lower,
    mode,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from daybook.llm.kernels import Columns, rows_to_columns, map_slices
from daybook.llm.page_outline import (
    CLOSE,
    HEADING,
    PARAGRAPH,
    TEXT,
    OutlineEntry,
    outline,
)
from daybook.operators.lookup import join_lookup
from daybook.operators.ranking import first_per_key
from daybook.sources.scratch import MaterializeFn, materialize, scratch_space

MIN_PAGES = 2
# Minimum length for a text block to count as prose rather than a label, a count or a timestamp.
PROSE_CHARACTERS = 80

# Fraction of a class's pages that must agree on its token order. Tolerates a few malformed pages.
_AGREEMENT_THRESHOLD = 0.9
_OUTLINE_SCHEMA = (
    "host string, page long, version long, layout long, "
    "kinds array<tinyint>, tokens array<long>, weights array<int>"
)


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    host = regexp_extract(
        url, r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return nullif(lower(host), lit(""))


def hash_layout(entries: Sequence[OutlineEntry]) -> int:
    """Hash the set of tags in an outline."""
    return _digest(sorted({entry.token for entry in entries if entry.kind != TEXT}))


def infer_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Infer the template tokens of each ``host`` from the ``url`` and ``html`` of its pages.

    Each ``token`` has a ``class_id``, the enclosing ``parent_class``, and the number of ``pages``
    that contain it. For a container's opening tag, ``slot_pages`` counts the pages with
    non-template text inside it, and ``slot_share`` is the mean share of that text in its direct
    slots. ``shared_text`` is the token of the longest slot text shared by exactly the class's pages.

    A class is frequent if it appears on at least ``min_pages`` pages, regardless of how many the
    host has. Pages that differ only in asides, links, counts and timestamps are deduplicated, and
    pages without a host are dropped.
    """
    with scratch_space(pages.sparkSession) as materialize_fn:
        templates, _ = _infer_template_tables(
            materialize_fn(_distinct_outlines(pages)), min_pages, materialize_fn
        )
        return materialize(templates)


def build_layout_templates(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return the subset of the ``template`` used by each ``host`` and ``layout`` in ``pages``.

    ``templates`` is the output of :func:`infer_templates`; by default it is inferred from ``pages``.
    """
    with scratch_space(pages.sparkSession) as materialize_fn:
        outlines = materialize_fn(_distinct_outlines(pages))
        if templates is None:
            inferred, layouts = _infer_template_tables(
                outlines, MIN_PAGES, materialize_fn
            )
            return materialize(
                _collect_templates_by_layout(layouts, materialize_fn(inferred))
            )
        return materialize(
            _collect_templates_by_layout(
                _layout_classes(outlines, templates), templates
            )
        )


def with_template(df: DataFrame, templates: DataFrame, salt_col: str) -> DataFrame:
    """Add the ``template`` column by joining on ``host`` and ``layout``."""
    return join_lookup(df, templates, ["host", "layout"], [salt_col])


def decode_templates(batch: pa.RecordBatch) -> list[dict[int, dict]]:
    """Return each row's template as a dict keyed by token, parsing the JSON once per layout."""
    encoded = batch["template"].fill_null("[]").dictionary_encode()
    decoded = [json.loads(text) for text in encoded.dictionary.to_pylist()]
    templates = [
        {record["token"]: record for record in template} for template in decoded
    ]
    return [templates[index] for index in encoded.indices.to_pylist()]


def slot_shares(
    kinds: Sequence[int],
    tokens: Sequence[int],
    weights: Sequence[int],
    template: Container[int],
) -> dict[int, float]:
    """Return each container's share of the non-template text, keyed by position in the outline.

    Text has full weight in its nearest container, and the weight halves with each enclosing one.
    """
    stack, shares, total = [], {}, 0
    for pos, (kind, token, weight) in enumerate(zip(kinds, tokens, weights)):
        if kind == TEXT:
            slot_weight = 0 if token in template else weight
            stack[-1][1] += slot_weight
            total += slot_weight
        elif kind != CLOSE:
            stack.append([pos, 0])
        else:
            start, subtree_weight = stack.pop()
            if subtree_weight and kinds[start] < PARAGRAPH:
                shares[start], subtree_weight = subtree_weight, subtree_weight / 2
            if stack:
                stack[-1][1] += subtree_weight
    return {pos: subtree_weight / total for pos, subtree_weight in shares.items()}


def _infer_template_tables(
    outlines: DataFrame, min_pages: int, materialize_fn: MaterializeFn
) -> tuple[DataFrame, DataFrame]:
    """Return the template tokens of each host and the classes of each layout."""
    classes = materialize_fn(_frequent_classes(outlines, min_pages))
    layouts = materialize_fn(_layout_classes(outlines, classes))
    class_schema = (
        "class_id long, pages long, tokens array<long>, parent long, shared_text long"
    )
    template = materialize_fn(
        _flat_map_pages(
            outlines,
            materialize_fn(_collect_templates_by_layout(layouts, classes)),
            _arrange_classes,
            class_schema,
        )
        .groupBy("host", "class_id", "pages", "tokens")
        .agg(
            count("*").alias("agreeing"),
            mode("parent", True).alias("parent_class"),
            mode("shared_text", True).alias("shared_text"),
        )
        .filter(col("agreeing") >= _AGREEMENT_THRESHOLD * col("pages"))
        .withColumn("token", explode("tokens"))
        .select("host", "class_id", "parent_class", "pages", "shared_text", "token")
    )
    slot_schema = "token long, share double, is_first boolean"
    slot_stats = (
        _flat_map_pages(
            outlines,
            materialize_fn(_collect_templates_by_layout(layouts, template)),
            _measure_slots,
            slot_schema,
        )
        .groupBy("host", "token")
        .agg(
            F.round(avg("share"), 6).alias("slot_share"),
            count_if("is_first").alias("slot_pages"),
        )
    )
    return template.join(slot_stats, ["host", "token"], "left"), layouts


def _layout_classes(outlines: DataFrame, tokens: DataFrame) -> DataFrame:
    """For each ``host`` and ``layout``, return every ``class_id`` that contains one of its tags."""
    tags = array_distinct(F.filter("tokens", lambda _, pos: col("kinds")[pos] != TEXT))
    layouts = outlines.select(
        "host", "layout", sort_array(tags).alias("tags")
    ).distinct()
    layout_tags = layouts.select("host", "layout", explode("tags").alias("token"))
    classes = tokens.select("host", "token", "class_id")
    return (
        join_lookup(layout_tags, classes, ["host", "token"], ["layout"], "inner")
        .drop("token")
        .distinct()
    )


def _collect_templates_by_layout(layouts: DataFrame, tokens: DataFrame) -> DataFrame:
    """Collect the ``tokens`` rows for each layout's classes into a JSON array, ``template``."""
    record = struct(
        *(name for name in tokens.columns if name not in ("host", "parent_class"))
    )
    return (
        join_lookup(layouts, tokens, ["host", "class_id"], ["layout"], "inner")
        .groupBy("host", "layout")
        .agg(to_json(collect_list(record)).alias("template"))
    )


def _distinct_outlines(pages: DataFrame) -> DataFrame:
    host_pages = pages.select(extract_host(col("url")).alias("host"), "html").filter(
        "host IS NOT NULL"
    )
    versions = map_slices(host_pages, _parse_outlines, _OUTLINE_SCHEMA)
    return first_per_key(versions, ["host", "page"], ["version"]).drop("version")


def _stable_tokens(
    entries: Sequence[OutlineEntry], weights: Sequence[int]
) -> list[int]:
    """Return a page's tokens, excluding those that may change between fetches of the same prose."""

    def is_volatile(previous: OutlineEntry, entry: OutlineEntry, weight: int) -> bool:
        is_label = (
            entry.kind == TEXT and previous.kind < HEADING and weight < PROSE_CHARACTERS
        )
        return is_label and (not weight or any(map(str.isdigit, entry.text)))

    has_prose = max(weights) >= PROSE_CHARACTERS
    blocks = zip(entries, entries[1:], weights[1:])
    return [
        block[1].token for block in blocks if not (has_prose and is_volatile(*block))
    ]


def _parse_outlines(pages: pa.RecordBatch) -> Columns:
    rows = []
    for host, html in zip(pages["host"].to_pylist(), pages["html"].to_pylist()):
        entries = outline(html)
        tokens = [entry.token for entry in entries]
        weights = [0 if entry.aside else entry.weight for entry in entries]
        page_hash = _digest(_stable_tokens(entries, weights))
        version_hash = _digest((tokens, weights))
        kinds = [entry.kind for entry in entries]
        rows.append(
            (
                host,
                page_hash,
                version_hash,
                hash_layout(entries),
                kinds,
                tokens,
                weights,
            )
        )
    return rows_to_columns(
        rows, ("host", "page", "version", "layout", "kinds", "tokens", "weights")
    )


def _digest(value: object) -> int:
    return xxhash.xxh3_64_intdigest(repr(value).encode()) >> 1


def _frequent_classes(outlines: DataFrame, min_pages: int) -> DataFrame:
    """Return the tokens of large, frequent classes. ``class_id`` hashes their occurrence vector."""
    occurrences = map_slices(
        outlines.select("host", "page", "kinds", "tokens"),
        _count_token_occurrences,
        "host string, page long, token long, is_tag boolean, times int",
    )
    tokens = occurrences.groupBy("host", "token", "is_tag").agg(
        bit_xor(xxhash64("page", "times")).alias("class_id"),
        count("*").alias("pages"),
        F.sum("times").alias("times"),
    )
    return (
        tokens.filter(col("pages") >= min_pages)
        .groupBy("host", "class_id", "pages", "times")
        .agg(collect_list("token").alias("tokens"), bool_or("is_tag").alias("has_tag"))
        .filter(col("has_tag") & (F.size("tokens") > 1))
        .select("host", "class_id", "pages", "times", explode("tokens").alias("token"))
    )


def _count_token_occurrences(outlines: pa.RecordBatch) -> Columns:
    flattened = pa.table(
        {
            "row": outlines["tokens"].value_parent_indices(),
            "token": outlines["tokens"].flatten(),
            "is_tag": outlines["kinds"].flatten().to_numpy() != TEXT,
        }
    )
    counts = flattened.group_by(flattened.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    row, token, is_tag, occurrences = (
        column.combine_chunks() for column in counts.columns
    )
    page_columns = {name: outlines[name].take(row) for name in ("host", "page")}
    return {**page_columns, "token": token, "is_tag": is_tag, "times": occurrences}


def _flat_map_pages(
    outlines: DataFrame,
    templates: DataFrame,
    page_fn: Callable[..., Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``page_fn`` to each outline and its layout's template, adding ``host`` to each output row."""
    schema = StructType.fromDDL(f"host string, {schema}")
    column_names = schema.names

    def process_batch(batch: pa.RecordBatch) -> Columns:
        arrays = (
            batch[name].to_numpy(False) for name in ("kinds", "tokens", "weights")
        )
        rows = (
            (host, *row)
            for host, template, *page in zip(
                batch["host"].to_pylist(), decode_templates(batch), *arrays
            )
            for row in page_fn(*(values.tolist() for values in page), template)
        )
        return rows_to_columns(rows, column_names)

    return map_slices(with_template(outlines, templates, "page"), process_batch, schema)


def _arrange_classes(
    kinds: list[int], tokens: list[int], weights: list[int], classes: dict[int, dict]
) -> Iterator[tuple[int, int, list[int], int | None, int | None]]:
    """Yield a page's valid class segments as (id, page count, ordered tokens, parent, shared text)."""
    token_weights = dict(zip(tokens, weights))
    matches = [
        (kind, classes[token]) for kind, token in zip(kinds, tokens) if token in classes
    ]
    # An outer class appears on at least as many pages as a nested one, and repeats no more often.
    ranks = [
        (-record["pages"], record["times"], record["class_id"]) for _, record in matches
    ]
    positions_by_rank = defaultdict(list)
    outer_spans = []
    for pos, rank in enumerate(ranks):
        positions_by_rank[rank].append(pos)

    for rank, positions in sorted(positions_by_rank.items()):
        record, sequence = matches[positions[0]][1], [
            matches[pos][1]["token"] for pos in positions
        ]
        size = len(set(sequence))
        if sequence != sequence[:size] * (len(sequence) // size):
            continue
        splits = [
            i
            for i in range(1, size)
            if min(ranks[positions[i - 1] : positions[i]]) < rank
        ]
        segments, slot_tokens = [], []
        for start, end in pairwise([0, *splits, size]):
            if end - start > 1 and any(
                matches[pos][0] != TEXT for pos in positions[start:end]
            ):
                ancestors = [
                    outer
                    for first, last, outer in outer_spans
                    if first < positions[start] < last
                ]
                segments.append(
                    (sequence[start:end], ancestors[-1] if ancestors else None)
                )
            else:
                slot_tokens += filter(token_weights.get, sequence[start:end])
        shared_text = max(slot_tokens, key=token_weights.get, default=None)
        yield from (
            (record["class_id"], record["pages"], *segment, shared_text)
            for segment in segments
        )
        outer_spans.append((positions[0], positions[-1], record["class_id"]))


def _measure_slots(
    kinds: list[int], tokens: list[int], weights: list[int], template: dict[int, dict]
) -> Iterator[tuple[int, float, bool]]:
    seen = set()
    for pos, share in slot_shares(kinds, tokens, weights, template).items():
        if tokens[pos] in template:
            yield tokens[pos], share, tokens[pos] not in seen
            seen.add(tokens[pos])
