"""The documents and email address in this module are synthetic test data."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    make_document_rows,
    generate_text,
)
from tests.support import to_multiset


def make_full_documents_df(spark, rows):
    return make_documents_df(spark, rows).withColumns(
        {"lang": lit(None).cast("string"), "n_chars": lit(-1)}
    )


def test_packed_tokens_reflect_all_cleaning_stages(spark, tmp_path, tokenizer):
    clean_texts = {n: generate_text(n, 200, 20) for n in range(1, 21)}
    rows = [(n, f"{clean_texts[n]}\nthe footer of this host", "a") for n in range(1, 6)]
    rows += [
        (n, f"seen {n} times today\n{clean_texts[n]}", f"host {n}")
        for n in range(6, 18)
    ]
    rows += [
        (18, f"{clean_texts[18]} a@example.com", None),
        (19, clean_texts[19], "b"),
        (20, clean_texts[20], "b"),
    ]
    rows += make_document_rows(
        [
            clean_texts[19],
            replace_random_words(clean_texts[20], 1, 1),
            "too short",
            "spam " * 99,
            None,
        ],
        "b",
        first=30,
    )
    make_full_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    segments = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    tokens_by_doc = {segment.doc_id: [] for segment in segments}
    for segment in segments:
        tokens_by_doc[segment.doc_id] += segment.ids
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == clean_texts | {18: f"{clean_texts[18]} <EMAIL>"}


@pytest.mark.parametrize(
    "stage, dropped",
    [
        (corpus_pipeline.filter_quality, [0, 1, 2, 3, 4, 6, 12]),
        (corpus_pipeline.dedup_lines, []),
        (corpus_pipeline.dedup_documents, [8]),
        (corpus_pipeline.redact_pii, []),
    ],
)
def test_cleaning_stage_handles_edge_case_rows_and_returns_document_columns(
    spark, tmp_path, stage, dropped
):
    result_df = stage(
        spark, make_full_documents_df(spark, EDGE_CASE_ROWS), str(tmp_path)
    )
    expected_rows = [row for i, row in enumerate(EDGE_CASE_ROWS) if i not in dropped]
    assert tuple(result_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
    assert to_multiset(result_df) == to_multiset(
        (doc_id, text, None, host, None if text is None else len(text))
        for doc_id, text, host in expected_rows
    )


def test_empty_input_returns_no_segments(spark, tmp_path):
    make_full_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
