"""Near-duplicate document detection using spot signature fingerprints.

Stopwords such as articles are frequent in prose but rare in menus and captions. A *spot signature*
is therefore a stopword (the *anchor*) plus a short chain of the content words that follow it, and
a document's fingerprint is its set of signatures. Similar sets must have similar sizes, so sets are
partitioned by size and compared only within the same or the next partition. An index prunes the
candidates further, and the remaining sets are compared exactly.

Based on Theobald, Siddharth and Paepcke, "SpotSigs" (2008).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    first,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    nvl,
    octet_length,
    replace,
    sha2,
    size,
    split,
    transform,
    unhex,
    when,
)

from daybook.llm.arrays import lengths_to_offsets, hash_pairs, segment_ids
from daybook.llm.kernels import with_computed_columns
from daybook.llm.similar_sets import (
    CHUNK_LINKS,
    as_fraction,
    components_within_groups,
    sorted_unique,
)
from daybook.llm.size_index import candidate_links, partition_for_size
from daybook.llm.words import split_words
from daybook.operators.components import connected_components
from daybook.operators.lookup import salted_join
from daybook.operators.merging import narrow_to_keys, split_by_bloom_filter
from daybook.sources.scratch import MaterializeFn, materialize, scratch_space

# Articles, conjunctions, prepositions and forms of "to be" in English, French, German and Spanish.
STOPWORDS = (
    *("a", "an", "the", "and", "of", "to", "in", "that", "is", "are", "was", "be"),
    *("le", "la", "les", "un", "une", "et", "de", "des", "du", "que", "est"),
    *("der", "die", "das", "den", "ein", "eine", "und", "von", "zu", "ist"),
    *("el", "los", "las", "una", "y", "del", "en", "es"),
)
SIMILARITY_THRESHOLD = 0.8

_HEX_DIGITS = 16


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Settings for spot signature extraction.

    A chain takes every ``distance``-th content word after its anchor, up to ``chain`` words or the
    end of the text. A word with no anchor in the preceding ``reach`` words acts as a fallback
    anchor, so lists and text in other languages also get signatures.
    """

    anchors: tuple[str, ...] = STOPWORDS
    distance: int = 1
    chain: int = 3
    reach: int = 24


def with_fingerprints(
    docs: DataFrame,
    text_cols: Mapping[str, str] | None = None,
    config: SpotSignatureConfig = SpotSignatureConfig(),
    drop: Iterable[str] = (),
) -> DataFrame:
    """Add fingerprint columns, by default a ``fingerprint`` computed from ``text``.

    ``text_cols`` maps output columns to input text columns. A fingerprint is a sorted,
    space-separated list of hex signature hashes. It depends only on the text, with A-Z lowercased,
    and is empty if the text is null or has no words. All rows are preserved, as are all columns
    except those listed in ``drop`` or overwritten by an output column.
    """
    text_cols = dict(text_cols or {"fingerprint": "text"})
    return with_computed_columns(
        docs,
        text_cols,
        lambda batch: {
            name: _compute_fingerprints(batch[name], config) for name in text_cols
        },
        ", ".join(f"`{name}` string" for name in text_cols),
        drop,
    )


def signature_count(fingerprint: Column) -> Column:
    """Return the number of signatures in a fingerprint."""
    return ceil(coalesce(octet_length(fingerprint), lit(0)) / (_HEX_DIGITS + 1))


def size_partition(
    fingerprint: Column, threshold: float = SIMILARITY_THRESHOLD
) -> Column:
    """Return the size partition ID, which differs by at most 1 for pairs meeting ``threshold``."""
    return partition_for_size(signature_count(fingerprint), as_fraction(threshold))


def jaccard_similarity(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if equal (even if empty or null).

    Returns 0 without comparing the sets if their size ratio is below ``threshold``.
    """
    left, right = (coalesce(fingerprint, lit("")) for fingerprint in (left, right))
    sizes = signature_count(left), signature_count(right)
    intersection_size = size(array_intersect(split(left, " "), split(right, " ")))
    # Use a single-element array so the intersection is referenced twice but evaluated once.
    jaccard = transform(
        array(intersection_size),
        lambda overlap: overlap / (sizes[0] + sizes[1] - overlap),
    )[0]
    fails_size_filter = least(*sizes) / greatest(*sizes) < threshold
    return when(left == right, 1.0).when(fails_size_filter, 0.0).otherwise(jaccard)


def match_fingerprints(
    docs: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest ID in its connected component.

    Rows match when the Jaccard similarity of their ``fingerprint`` values is at least
    ``threshold``, with no false negatives. Empty and null fingerprints never match, and a null
    ``doc_id`` gives a null ``class_id``. Rows with the same ID are matched independently by their
    own fingerprints. Other columns are ignored.
    """
    signature_bytes = unhex(replace(col("fingerprint"), lit(" ")))
    can_match = col("doc_id").isNotNull() & (length("items") > 0)
    digest = when(can_match, unhex(sha2("items", 256)))
    with scratch_space(docs.sparkSession) as checkpoint:
        hashed_docs = checkpoint(
            docs.select("doc_id", signature_bytes.alias("items")).withColumns(
                {"digest": digest, "node": monotonically_increasing_id()}
            )
        )
        signature_sets = _distinct_sets(hashed_docs.dropna(subset="digest"), checkpoint)
        components = _label_matching_sets(signature_sets, threshold, checkpoint)
        labelled_sets = checkpoint(
            signature_sets.join(components, "node", "left").select(
                "digest", "doc_id", coalesce("component", "node").alias("component")
            )
        )
        class_ids = labelled_sets.groupBy("component").agg(
            F.min("doc_id").alias("class_id")
        )
        digest_classes = salted_join(
            labelled_sets.drop("doc_id"), class_ids, ["component"], ["digest"], salts=1
        )
        labelled_docs = salted_join(
            hashed_docs, digest_classes, ["digest"], ["doc_id"], salts=1
        )
        return materialize(
            labelled_docs.select("doc_id", nvl("class_id", "doc_id").alias("class_id"))
        )


def _distinct_sets(hashed_docs: DataFrame, checkpoint: MaterializeFn) -> DataFrame:
    """Deduplicate by ``digest``, keeping the smallest ID. Only duplicated sets are shuffled."""
    duplicate_digests = checkpoint(
        hashed_docs.groupBy("digest").count().filter(col("count") > 1)
    )
    possible_duplicates, unique_sets = split_by_bloom_filter(
        hashed_docs, duplicate_digests, ["digest"]
    )
    min_id_exprs = (F.min(name).alias(name) for name in ("doc_id", "node"))
    deduplicated = possible_duplicates.groupBy("digest").agg(
        *min_id_exprs, first("items").alias("items")
    )
    return unique_sets.unionByName(checkpoint(deduplicated))


def _label_matching_sets(
    signature_sets: DataFrame, threshold: float, checkpoint: MaterializeFn
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has a match.

    Candidate pairs are first grouped into connected components, so each set is fetched for only
    one group, regardless of how many posting lists contain it.
    """
    candidates = candidate_links(signature_sets, as_fraction(threshold), checkpoint)
    candidate_groups = checkpoint(
        connected_components(candidates, chunk_edges=CHUNK_LINKS, keep=checkpoint)
    )
    group_members = (
        narrow_to_keys(signature_sets, candidate_groups, ["node"])
        .join(candidate_groups, "node")
        .selectExpr("component AS group", "node AS doc_id", "items")
    )
    components = components_within_groups(group_members, threshold, checkpoint)
    return components.selectExpr("doc_id AS node", "component_id AS component")


def _compute_fingerprints(texts: pa.Array, config: SpotSignatureConfig) -> list[str]:
    words = split_words(texts, fold_case=True)
    hashes = words.hashes()
    positions = np.arange(len(words.ids))
    row = segment_ids(words.counts())
    is_stopword = words.places_in(pa.array(config.anchors, pa.string())) >= 0
    last_stopword = np.maximum.accumulate(np.where(is_stopword, positions, -1))
    is_fallback_anchor = last_stopword < np.maximum(
        positions - config.reach, words.bounds[row]
    )
    anchors = np.flatnonzero(is_stopword | is_fallback_anchor)

    content_hashes = np.append(hashes[~is_stopword], np.uint64(0))
    content_offsets = lengths_to_offsets(~is_stopword)
    chain_indices = content_offsets[anchors + 1] - 1
    text_ends = content_offsets[words.bounds[row[anchors] + 1]]
    signatures = hashes[anchors]
    for _ in range(config.chain):
        chain_indices += config.distance
        signatures = hash_pairs(
            signatures,
            content_hashes[np.where(chain_indices < text_ends, chain_indices, -1)],
        )
    signature_ranges = pairwise(np.searchsorted(anchors, words.bounds).tolist())
    signature_sets = (
        sorted_unique(signatures[start:end]).astype(">u8")
        for start, end in signature_ranges
    )
    return [
        signature_set.tobytes().hex(" ", _HEX_DIGITS // 2)
        for signature_set in signature_sets
    ]
