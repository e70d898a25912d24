"""Tests that each corpus pipeline stage processes its input and leaves clean documents unchanged."""

from __future__ import annotations

import pytest

import corpus_pipeline
from daybook.sources.scratch import materialize
from tests.llm.support import (
    replace_random_words,
    generate_words,
    table,
    text,
    with_extra_columns,
    words_of,
)
from tests.support.compare import assert_rows, collect_rows

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EXTRA_COLUMNS = ("kept", "row", "n_words", "spans", "domain", "epoch", "ids")
CLEAN_DOCS = {doc_id: text(generate_words(doc_id, 200)) for doc_id in range(60)}
PASSAGE = words_of(CLEAN_DOCS[3])[20:90]
OWN_WORDS = ["mine", *generate_words(500, 150), "too"]
DIRTY_DOCS = {
    100: None,
    101: "spam eggs " * 100,
    102: CLEAN_DOCS[1],
    103: text(replace_random_words(words_of(CLEAN_DOCS[2]), 1, 2)),
    104: text(PASSAGE, OWN_WORDS),
    105: text(words_of(CLEAN_DOCS[4])[:100], words_of(CLEAN_DOCS[5])[:100]),
}


def make_doc_row(doc_id, content):
    id_or_zero = doc_id or 0
    n_chars = None if content is None else len(content)
    source = [None, "src1", "src15"][id_or_zero % 3]
    return doc_id, content, "en" if id_or_zero % 5 else None, source, n_chars


@pytest.fixture(scope="module")
def outputs(spark):
    rows = [
        make_doc_row(*document)
        for document in [*CLEAN_DOCS.items(), *DIRTY_DOCS.items(), (7, CLEAN_DOCS[7])]
    ]
    docs_df = with_extra_columns(table(spark, DOCS_SCHEMA, rows), *EXTRA_COLUMNS)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = results[name] = materialize(stage(spark, docs_df, "unused"))
    return results


def collect_doc_ids(docs_df):
    return [doc_id for (doc_id,) in collect_rows(docs_df, "doc_id")]


def test_filters_low_quality_documents_then_deduplicates(outputs):
    assert collect_doc_ids(outputs["quality_rules"]) == sorted(
        [*CLEAN_DOCS, 7, 102, 103, 104, 105]
    )
    assert collect_doc_ids(outputs["near_dedup"]) == [*CLEAN_DOCS, 104, 105]


def test_removes_duplicate_passages_and_preserves_other_values(outputs):
    expected = {**CLEAN_DOCS, 104: text(OWN_WORDS)}
    assert_rows(
        outputs["substring_dedup"],
        [(*make_doc_row(*document), *EXTRA_COLUMNS) for document in expected.items()],
    )


def test_mixture_is_subset_of_input_and_fully_packed(outputs):
    input_rows = collect_rows(outputs["substring_dedup"])
    mixed_rows = collect_rows(outputs["mixing"])
    assert set(mixed_rows) < set(input_rows)
    assert 0.8 * len(input_rows) <= len(mixed_rows) == len(set(mixed_rows))
    assert set(collect_doc_ids(outputs["packing"])) == set(
        collect_doc_ids(outputs["mixing"])
    )


EDGE_CASE_DOCS = {
    1: None,
    2: "",
    3: text(generate_words(3, 120_000)),
    4: CLEAN_DOCS[4],
    None: CLEAN_DOCS[5],
}
EXPECTED_IDS_BY_STAGE = {
    "quality_rules": [3, 4, 4, None],
    "near_dedup": [1, 2, 3, 4, None],
    "substring_dedup": [1, 2, 3, 4, 4, None],
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_null_empty_very_long_and_duplicate_rows(spark, name, stage):
    rows = [
        make_doc_row(*document)
        for document in [*EDGE_CASE_DOCS.items(), (4, EDGE_CASE_DOCS[4])]
    ]
    result_df = materialize(
        stage(
            spark,
            with_extra_columns(table(spark, DOCS_SCHEMA, rows), *EXTRA_COLUMNS),
            "unused",
        )
    )
    if name in EXPECTED_IDS_BY_STAGE:
        assert_rows(
            result_df,
            [
                (*make_doc_row(doc_id, EDGE_CASE_DOCS[doc_id]), *EXTRA_COLUMNS)
                for doc_id in EXPECTED_IDS_BY_STAGE[name]
            ],
        )
    elif name == "mixing":
        assert (
            set()
            < set(collect_rows(result_df))
            <= {(*row, *EXTRA_COLUMNS) for row in rows}
        )
    else:
        assert collect_doc_ids(result_df.filter("start = 0")) == [1, 2, 3, 4, 4, None]
        assert collect_doc_ids(result_df.filter("doc_tokens = 1")) == [1, 2]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    table(spark, DOCS_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
