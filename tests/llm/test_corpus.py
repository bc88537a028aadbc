"""Tests for the size of the Arrow batches that pass texts to Python workers."""

import pyarrow as pa

from signalsieve.llm import corpus
from signalsieve.llm.ragged import CHUNK_BYTES

TEXT_BYTES, TEXTS = 100_000, 100


def measure_batch_bytes(session, text_bytes=TEXT_BYTES, num_texts=TEXTS):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    df = session.range(num_texts, numPartitions=1).selectExpr(
        f"repeat('x', {text_bytes}) AS text"
    )
    return [
        row.size
        for row in corpus.map_batches(df, measure_batches, "size bigint").collect()
    ]


def test_batches_exceed_chunk_size_by_at_most_one_text(spark):
    sizes = measure_batch_bytes(spark.newSession())

    assert sum(sizes) == TEXTS * TEXT_BYTES
    assert max(sizes) <= CHUNK_BYTES + TEXT_BYTES


def test_text_larger_than_chunk_size_is_not_split(spark):
    assert (
        measure_batch_bytes(spark.newSession(), 2 * CHUNK_BYTES, 2)
        == [2 * CHUNK_BYTES] * 2
    )


def test_respects_configured_batch_size_limit(spark):
    session = spark.newSession()
    session.conf.set(corpus.MAX_BATCH_BYTES_CONF, "32m")

    assert measure_batch_bytes(session) == [TEXTS * TEXT_BYTES]
    assert session.conf.get(corpus.MAX_BATCH_BYTES_CONF) == "32m"
