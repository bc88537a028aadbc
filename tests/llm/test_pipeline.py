"""Test the document-to-sequence pipeline stages with synthetic cases and edge-case rows."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from signalsieve.llm.corpus import stored
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    make_documents_df,
    make_empty_documents_df,
    make_corpus,
)

FOOTER = "The and of this footer is on the thing that was"


def test_each_stage_removes_injected_defects_and_keeps_clean_documents(
    spark, small_dir
):
    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    english_docs = [row["text"].split() for row in rows if row["lang"] == "en"]
    # Synthetic data: reverse the word order to avoid overlap with the benchmark or any other text.
    diverse_docs = {
        words[150]: words for words in english_docs if len(set(words)) > 400
    }
    clean_texts = [" ".join(words[400:100:-1]) for words in diverse_docs.values()]
    benchmark_text = pq.read_table(f"{small_dir}/benchmark.parquet")["text"][0].as_py()
    texts = {
        **{doc_id: f"{clean_texts[doc_id]}\n{FOOTER}" for doc_id in (1, 2, 3)},
        0: FOOTER,
        4: clean_texts[4],
        5: clean_texts[4],
        6: clean_texts[4] + " and the end",
        7: f"{clean_texts[7]} {benchmark_text}",
        8: "12 34 ???",
        9: None,
    }
    docs_df = make_documents_df(spark, texts).selectExpr(
        "*", "'en' AS lang", "0L AS n_chars"
    )

    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, small_dir), name)
        assert docs_df.columns == [
            "doc_id",
            "text",
            *CONFLICTING_COLUMNS,
            "lang",
            "n_chars",
        ]
        stage_outputs.append(collect_by_id(docs_df, "text", "n_chars"))
    segments = corpus_pipeline.pack_sequences(spark, docs_df, small_dir).collect()

    assert list(map(sorted, stage_outputs)) == [
        [0, 1, 2, 3, 4, 5, 6, 7],
        [1, 2, 3, 4, 5, 6, 7],
        [1, 2, 3, 4, 7],
        [1, 2, 3, 4],
    ]
    expected_texts = {
        1: clean_texts[1],
        2: clean_texts[2],
        3: texts[3],
        4: clean_texts[4],
    }
    assert stage_outputs[-1] == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }
    assert {segment.doc_id for segment in segments} == set(expected_texts)


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tiny_dir):
    texts = make_corpus()
    null_string = F.lit(None).cast("string")
    docs_df = make_documents_df(spark, texts).withColumns(
        {"lang": null_string, "tags": F.expr("map(1, 2)")}
    )
    ids_with_letters = {
        doc_id for doc_id, text in texts.items() if any(map(str.isalpha, text or ""))
    }
    deduplicated_ids = {doc_id for doc_id, text in texts.items() if text != "ONE"}

    stage_outputs = [
        stage(spark, docs_df, tiny_dir).collect() for _, stage in corpus_pipeline.STAGES
    ]

    ids_by_stage = [{row.doc_id for row in rows} for rows in stage_outputs]
    assert ids_by_stage == [
        ids_with_letters,
        set(texts),
        deduplicated_ids,
        set(texts),
        set(texts),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_empty_documents_df(spark).write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        pa.table({"item_id": [1], "text": ["a"]}), tmp_path / "benchmark.parquet"
    )

    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
