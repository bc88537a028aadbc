"""Test line deduplication against a reference that indexes documents by normalized line."""

from collections import defaultdict

import pytest

from signalsieve.llm.line_dedup import (
    apply_bitmaps,
    compute_keep_bitmaps,
    unpack_bitmap,
)
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_empty_documents_df,
    make_corpus,
    make_random_text,
)

FOOTER = "All rights reserved by nobody"


def brute_force_line_dedup(
    texts, min_length=20, min_documents=3, select_canonical_id=max
):
    lines_by_doc = {
        doc_id: (text or "").encode().split(b"\n") for doc_id, text in texts.items()
    }
    doc_ids_by_key = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_key[line.strip().lower()].add(doc_id)

    def should_keep(doc_id, key):
        is_duplicate = (
            len(key.decode()) >= min_length
            and len(doc_ids_by_key[key]) >= min_documents
        )
        return not is_duplicate or doc_id == select_canonical_id(doc_ids_by_key[key])

    result = {}
    for doc_id, lines in lines_by_doc.items():
        kept_lines = [
            line for line in lines if should_keep(doc_id, line.strip().lower())
        ]
        result[doc_id] = (
            len(lines),
            len(lines) - len(kept_lines),
            b"\n".join(kept_lines).decode(),
        )
    return result


@pytest.mark.parametrize(
    "batch_rows, min_length, min_documents, keeper",
    [(10_000, 20, 3, max), (7, 20, 3, max), (50, 0, 2, min), (4, 20, 9, max)],
)
def test_dedup_matches_brute_force_across_batch_sizes(
    spark, configure, batch_rows, min_length, min_documents, keeper
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    texts = make_corpus(
        f"{FOOTER}\n{FOOTER}\n",
        f" \t{FOOTER.upper()}\r\nown line\n{FOOTER}",
        *(["é" * 19 + "\n" + "é" * 20] * 3),
        "É" * 20,
        "\n".join(["only this document repeats this line"] * 5),
        "\n".join(make_random_text(n % 1500, 6) for n in range(3000)),
        *(
            f"{make_random_text(n, 6)}\n{FOOTER}\n{make_random_text(n // 2, 7)}\n{make_random_text(n // 3, 8)}"
            for n in range(90)
        ),
    )
    docs_df = make_documents_df(spark, texts)

    deduplicated_df = apply_bitmaps(
        docs_df, compute_keep_bitmaps(docs_df, min_length, min_documents, keeper is max)
    )

    expected = brute_force_line_dedup(texts, min_length, min_documents, keeper)
    assert (
        collect_by_id(deduplicated_df, "n_lines", "n_dropped", "kept_text") == expected
    )


def test_bitmaps_are_compressed_and_flag_lines_to_keep(spark):
    texts = {1: "x\n" * 50_000 + FOOTER, 2: f"{FOOTER}\nmine", 3: FOOTER, 4: None}

    bitmaps = collect_by_id(
        compute_keep_bitmaps(make_documents_df(spark, texts)), "keep_bitmap", "n_lines"
    )

    keep_masks = {
        doc_id: unpack_bitmap(*bitmap).tolist() for doc_id, bitmap in bitmaps.items()
    }
    assert keep_masks == {
        1: [True] * 50_000 + [False],
        2: [False, True],
        3: [True],
        4: [True],
    }
    assert len(bitmaps[1][0]) < 100 and bitmaps[3][0] == b""


def test_empty_input_returns_no_rows(spark):
    docs_df = make_empty_documents_df(spark)

    assert apply_bitmaps(docs_df, compute_keep_bitmaps(docs_df)).collect() == []
