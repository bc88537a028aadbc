"""Streaming confusion matrix counts that handle duplicate, late and corrected predictions.

A correction must retract the count of the row it replaces, which a streaming aggregation can't
do. Instead, a table stores each collision's current verdict. Each micro-batch is compared with
the stored verdicts for its collisions, and only the deltas are applied to the counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalsieve.operators.confusion import (
    OUTCOMES,
    accuracy,
    filter_binary_predictions,
    verdict,
)
from signalsieve.schema import ID, RUN_MODEL_KEY
from signalsieve.sources.merged import MergedTable
from signalsieve.sources.scratch import cached
from signalsieve.streaming.jobs import MICRO_BATCH_COLUMN, StreamingJob

VERDICT_KEY_COLUMNS = [*RUN_MODEL_KEY, ID]
COUNTS_SCHEMA = (
    "run_id bigint, model string, tp bigint, fp bigint, fn bigint, tn bigint"
)
VERDICTS_SCHEMA = f"run_id bigint, model string, {ID} bigint, verdict bigint"


def _resolve_verdicts(verdicts: DataFrame) -> DataFrame:
    return verdicts.groupBy(*VERDICT_KEY_COLUMNS).agg(F.max("verdict").alias("verdict"))


def _sum_count_deltas(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in OUTCOMES)
    return counts.groupBy(*RUN_MODEL_KEY).agg(
        *sums, F.max(MICRO_BATCH_COLUMN).alias(MICRO_BATCH_COLUMN)
    )


def _compute_count_deltas(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Compute each incoming verdict's deltas to the four outcome counts of its run and model."""
    # Filter on the micro-batch's run and id ranges so min/max statistics can skip other files.
    bounds = incoming_df.agg(
        F.min("run_id"), F.max("run_id"), F.min(ID), F.max(ID)
    ).first()
    pruned_df = stored_df.filter(
        F.col("run_id").between(*bounds[:2]) & F.col(ID).between(*bounds[2:])
    )
    joined_df = incoming_df.join(
        pruned_df.withColumnRenamed("verdict", "before"), VERDICT_KEY_COLUMNS, "left"
    )

    def indicator(verdict_col: Column, outcome_index: int) -> Column:
        return (
            F.pmod(verdict_col, F.lit(len(OUTCOMES)))
            .eqNullSafe(outcome_index)
            .cast("bigint")
        )

    before = F.col("before")
    after = F.greatest("before", "verdict")
    deltas = {
        name: indicator(after, i) - indicator(before, i)
        for i, name in enumerate(OUTCOMES)
    }
    return joined_df.withColumns(deltas)


class LiveOutcomeCounts(StreamingJob):
    """Maintains outcome counts per run and model from each collision's current verdict."""

    STREAMS = ("predictions",)

    def _counts(self) -> MergedTable:
        schema = f"{COUNTS_SCHEMA}, {MICRO_BATCH_COLUMN} bigint"
        return MergedTable(self.spark, self._path("counts"), schema, _sum_count_deltas)

    def start(self, predictions_df: DataFrame) -> list[StreamingQuery]:
        verdicts_df = filter_binary_predictions(predictions_df).select(
            *VERDICT_KEY_COLUMNS, verdict().alias("verdict")
        )
        return [
            self._launch(verdicts_df.writeStream.foreachBatch(self._apply), "counts")
        ]

    def _apply(self, micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        """Merge counts first: a replay skips committed counts, and verdicts merge idempotently."""
        counts_table = self._counts()
        verdicts_table = MergedTable(
            self.spark, self._path("verdicts"), VERDICTS_SCHEMA, _resolve_verdicts
        )
        with cached(_resolve_verdicts(micro_batch_df)) as incoming_df:
            if (
                counts_table.read()
                .filter(F.col(MICRO_BATCH_COLUMN) >= micro_batch_id)
                .isEmpty()
            ):
                deltas_df = _compute_count_deltas(incoming_df, verdicts_table.read())
                counts_table.merge(
                    deltas_df.withColumn(
                        MICRO_BATCH_COLUMN, F.lit(micro_batch_id).cast("bigint")
                    )
                )
            verdicts_table.merge(incoming_df)

    def result(self) -> DataFrame:
        return (
            self._counts()
            .read()
            .drop(MICRO_BATCH_COLUMN)
            .withColumn("accuracy", accuracy())
        )
