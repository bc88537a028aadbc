"""Streaming aggregations for the dashboard.

Late rows are always counted, so there are no watermarks. State stays small without them: one row
per day, per class and feature, or per mode and model. Only the deduplication state for a shared
run log's entry keys keeps growing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalsieve.operators import runs
from signalsieve.operators.cleaning import filter_labelled
from signalsieve.operators.summaries import summarize
from signalsieve.plans.dashboard import SUMMARY_BY_CLASS
from signalsieve.schema import LABEL
from signalsieve.sources.merged import MergedTable, open_keyed_table
from signalsieve.sources.tables import get_table_path
from signalsieve.streaming.jobs import (
    MICRO_BATCH_COLUMN,
    StreamingJob,
    read_run_log_stream,
)


class DailyClassCounts(StreamingJob):
    """Counts incoming collisions by recording date and class."""

    STREAMS = ("collisions",)

    def _table(self) -> MergedTable:
        schema = (
            "recorded_on date, negative_rows bigint, positive_rows bigint, other_rows bigint, "
            f"positive_share double, {MICRO_BATCH_COLUMN} bigint"
        )
        return open_keyed_table(
            self.spark,
            self._path("counts"),
            schema,
            ["recorded_on"],
            [MICRO_BATCH_COLUMN],
        )

    def start(self, collisions_df: DataFrame) -> list[StreamingQuery]:
        negatives, positives = (F.count_if(F.col(LABEL) == label) for label in (0, 1))
        counts_df = collisions_df.groupBy(
            F.col("recorded_at").cast("date").alias("recorded_on")
        ).agg(
            negatives.alias("negative_rows"),
            positives.alias("positive_rows"),
            (F.count("*") - negatives - positives).alias("other_rows"),
            F.try_divide(positives, negatives + positives).alias("positive_share"),
        )
        return [self._upsert(counts_df, self._table())]

    def result(self) -> DataFrame:
        return self._table().read().drop(MICRO_BATCH_COLUMN)


class LiveFeatureSummary(StreamingJob):
    """Refreshes the dashboard's per-class summary whenever labelled collisions arrive.

    The file uses the dashboard's format; the result table stored next to it has more statistics.
    """

    STREAMS = ("collisions",)

    def _table(self) -> MergedTable:
        schema = (
            "label double, feature string, value_count bigint, "
            f"mean double, std double, min double, max double, {MICRO_BATCH_COLUMN} bigint"
        )
        return open_keyed_table(
            self.spark,
            self._path("summary"),
            schema,
            [LABEL, "feature"],
            [MICRO_BATCH_COLUMN],
        )

    def start(self, collisions_df: DataFrame) -> list[StreamingQuery]:
        def refresh_summary(summary_df: DataFrame, micro_batch_id: int) -> None:
            self._table().merge(
                summary_df.withColumn(
                    MICRO_BATCH_COLUMN, F.lit(micro_batch_id).cast("bigint")
                )
            )
            SUMMARY_BY_CLASS.write(self.result(), self.folder)

        writer = summarize(
            filter_labelled(collisions_df), [LABEL]
        ).writeStream.outputMode("complete")
        return [self._launch(writer.foreachBatch(refresh_summary), "summary")]

    def result(self) -> DataFrame:
        return self._table().read().drop(MICRO_BATCH_COLUMN)


class BestRuns(StreamingJob):
    """Streams the run log and tracks the entry with the highest ROC AUC per mode and model."""

    STREAMS = ("run_log",)

    def _table(self) -> MergedTable:
        schema = (
            "mode string, model string, entry_count bigint, roc_auc double, entry_id bigint, "
            f"run_time string, {MICRO_BATCH_COLUMN} bigint"
        )
        return open_keyed_table(
            self.spark,
            self._path("best"),
            schema,
            ["mode", "model"],
            [MICRO_BATCH_COLUMN],
        )

    def inputs(self, data_dir: str) -> list[DataFrame]:
        return [read_run_log_stream(self.spark, get_table_path(data_dir, "run_log"))]

    def start(self, entries_df: DataFrame) -> list[StreamingQuery]:
        metrics_df = runs.coerce_numeric_columns(
            entries_df.dropna(subset=["mode", "model"]), all_columns=True
        )
        sort_key = F.struct(
            (-F.col("roc_auc")).alias("order"), "entry_id", "roc_auc", "run_time"
        )
        best_runs_df = (
            metrics_df.filter(F.col("roc_auc").between(0, 1))
            .groupBy("mode", "model")
            .agg(
                F.count_if("counts").alias("entry_count"), F.min(sort_key).alias("best")
            )
            .select("mode", "model", "entry_count", "best.*")
        )
        return [self._upsert(best_runs_df, self._table(), growing_state=True)]

    def result(self) -> DataFrame:
        return self._table().read().drop(MICRO_BATCH_COLUMN)
