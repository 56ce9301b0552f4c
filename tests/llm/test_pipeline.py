"""Tests that each pipeline stage removes exactly the expected documents from a small synthetic corpus."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import make_arrow_table, collect_sorted
from tests.llm.corpus import (
    sort_rows,
    edge_case_rows,
    reference_token_ids,
    random_text,
    with_colliding_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def write_tables(data_dir, rows, benchmark_items):
    document_rows = [
        (doc_id, text, "xx", None, len(text or "")) for doc_id, text in rows
    ]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, document_rows),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table("item_id BIGINT, text STRING", benchmark_items),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, scratch, tmp_path):
    shared_passage = random_text(100, 60)
    benchmark_text = random_text(101, 30)
    rows = [
        (1, f"{random_text(1, 80)}\n{shared_passage}"),
        (2, f"{shared_passage}\n{random_text(2, 80)}"),
    ]
    rows += [
        (3, random_text(3, 200)),
        (4, random_text(3, 200)),
        (5, f"{random_text(3, 200)} more"),
    ]
    rows += [
        (6, f"{random_text(6, 40)} {benchmark_text}"),
        (7, "12 34"),
        *edge_case_rows(),
    ]
    data_dir = write_tables(tmp_path, rows, [(1, benchmark_text)])
    docs_df, remaining_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), [
        doc_id for doc_id, _ in rows
    ]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [[7, 901, 902, 903], [4], [5, 905], [6]]
    ):
        docs_df = scratch.table(stage(spark, with_colliding_columns(docs_df), data_dir))
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        assert collect_sorted(docs_df, "doc_id") == sort_rows(
            [doc_id] for doc_id in remaining_ids
        )
    assert collect_sorted(docs_df.filter("doc_id = 2"), "text", "n_chars") == [
        (random_text(2, 80), len(random_text(2, 80)))
    ]
    packing_plan_df = corpus_pipeline.STAGES[-1][1](
        spark, with_colliding_columns(docs_df), data_dir
    )
    n_tokens = sum(
        len(reference_token_ids(text)) + 1 for text, in collect_sorted(docs_df, "text")
    )
    assert (
        sum(length for length, in collect_sorted(packing_plan_df, "length")) == n_tokens
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "some words"), (2, None)]], ids=["empty", "one document"]
)
def test_pipeline_runs_end_to_end(spark, tmp_path, rows):
    packing_plan_df = corpus_pipeline.run(spark, write_tables(tmp_path, rows, []))
    assert collect_sorted(packing_plan_df, "doc_id", "piece", "length", "offset") == [
        (1, 0, 3, 0)
    ] * bool(rows)
