"""Streaming jobs that route incoming rows to parsed, scored or quarantine tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from signalsieve.models import linear
from signalsieve.operators import lines
from signalsieve.operators.cleaning import filter_scorable, unscorable
from signalsieve.schema import ID, TABLE_SCHEMAS
from signalsieve.sources.tables import read_table
from signalsieve.streaming.jobs import StreamingJob, read_csv_line_stream


class LineIngest(StreamingJob):
    """Parses incoming CSV lines into typed rows and quarantines invalid lines.

    The typed table and the quarantine are two partitions of the same output, so each line is
    parsed once and a single commit covers both.
    """

    STREAMS = ("raw_lines",)
    ORIGIN_SCHEMA = "line_id bigint, delivery_id bigint"

    def start(self, raw_lines_df: DataFrame) -> list[StreamingQuery]:
        origin_columns = StructType.fromDDL(self.ORIGIN_SCHEMA).names
        return [
            self._append(
                lines.validate_lines(raw_lines_df, origin_columns), "lines", "verdict"
            )
        ]

    def _judged(self) -> DataFrame:
        return self._appended(
            "lines", f"{self.ORIGIN_SCHEMA}, {lines.VALIDATED_SCHEMA}"
        )

    def result(self) -> DataFrame:
        return lines.accepted(self._judged())

    def quarantine(self) -> DataFrame:
        """Return the rejected lines, unchanged, with their rejection reasons."""
        return lines.rejected(self._judged())


class FileIngest(LineIngest):
    """A ``LineIngest`` that reads CSV files directly as they land in the data directory."""

    ORIGIN_SCHEMA = "file_name string"

    def inputs(self, data_dir: str) -> list[DataFrame]:
        return [read_csv_line_stream(self.spark, data_dir)]


class SignalSelection(StreamingJob):
    """Scores incoming collisions with stored linear models and keeps those classified as signal."""

    STREAMS = ("collisions",)

    def inputs(self, data_dir: str) -> list[DataFrame]:
        return [
            *super().inputs(data_dir),
            read_table(self.spark, data_dir, "linear_models"),
        ]

    def start(
        self, collisions_df: DataFrame, models_df: DataFrame
    ) -> list[StreamingQuery]:
        scored_df = linear.score(
            filter_scorable(collisions_df), models_df, [ID, "batch_id"]
        )
        selected_df = scored_df.filter(F.col("margin") > 0).select(
            ID, "model", "batch_id", "probability"
        )
        return [
            self._append(selected_df, "selected"),
            self._append(unscorable(collisions_df), "unscorable"),
        ]

    def result(self) -> DataFrame:
        schema = f"{ID} bigint, model string, batch_id bigint, probability double"
        return self._appended("selected", schema)

    def unscorable(self) -> DataFrame:
        """Return the collisions that have a non-finite feature."""
        return self._appended("unscorable", TABLE_SCHEMAS["collisions"])
