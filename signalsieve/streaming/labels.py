"""Backfill labels for predictions made before their collision's label was known.

Either side of the stream-stream join may arrive arbitrarily late, so state cannot be evicted with
a watermark: the join must retain every collision's label. The overhead of a state entry far
exceeds its payload, so labels of adjacent ids, which usually arrive together, share one entry.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalsieve.functions.arrays import register_pickle_by_value
from signalsieve.functions.numbers import is_binary
from signalsieve.operators.cleaning import filter_labelled
from signalsieve.schema import ID, LABEL, RUN_MODEL_KEY
from signalsieve.streaming.jobs import StreamingJob

# A packed row holds at most 2^6 labels, and a prediction joins to at most that many packed rows.
ID_RANGE_BITS = 6

PACKED_SCHEMA = (
    "id_range bigint, ids array<bigint>, labels array<double>, batches array<bigint>"
)

register_pickle_by_value(__name__)


def _deduplicate_before_shuffle(
    frames: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Deduplicate each batch before the shuffle, which streaming ``dropDuplicates`` doesn't do."""
    for frame in frames:
        yield frame.drop_duplicates()


def _pack_by_id_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sorted_batch = batch.sort_by(ID)
        id_ranges, starts = np.unique(
            np.asarray(sorted_batch[ID]) >> ID_RANGE_BITS, return_index=True
        )
        offsets = np.append(starts, len(sorted_batch))
        yield pa.record_batch(
            {
                "id_range": id_ranges,
                "ids": pa.ListArray.from_arrays(offsets, sorted_batch[ID]),
                "labels": pa.ListArray.from_arrays(offsets, sorted_batch[LABEL]),
                "batches": pa.ListArray.from_arrays(offsets, sorted_batch["batch_id"]),
            }
        )


class LabelCompletion(StreamingJob):
    """Joins each distinct unlabelled prediction to its labelled collision, exactly once."""

    STREAMS = ("predictions", "collisions")

    def start(
        self, predictions_df: DataFrame, collisions_df: DataFrame
    ) -> list[StreamingQuery]:
        unlabelled_df = predictions_df.where(
            F.col(LABEL).isNull() & is_binary("prediction")
        ).select(*RUN_MODEL_KEY, ID, F.abs("prediction").alias("prediction"))
        pending_df = (
            unlabelled_df.mapInPandas(_deduplicate_before_shuffle, unlabelled_df.schema)
            .dropDuplicates()
            .withColumn("id_range", F.shiftright(ID, ID_RANGE_BITS))
        )
        packed_df = (
            filter_labelled(collisions_df)
            .select(ID, LABEL, "batch_id")
            .mapInArrow(_pack_by_id_range, PACKED_SCHEMA)
        )
        completed_df = (
            pending_df.join(packed_df, "id_range")
            .withColumn("slot", F.array_position("ids", F.col(ID)).cast("int") - 1)
            .where(F.col("slot") >= 0)
            .select(
                *unlabelled_df.columns,
                F.get("labels", "slot").alias(LABEL),
                F.get("batches", "slot").alias("batch_id"),
            )
            .withColumn("is_correct", F.col("prediction") == F.col(LABEL))
        )
        return [self._append(completed_df, "completed", growing_state=True)]

    def result(self) -> DataFrame:
        return self._appended(
            "completed",
            f"run_id bigint, model string, {ID} bigint, prediction double, {LABEL} double, "
            "batch_id bigint, is_correct boolean",
        )
