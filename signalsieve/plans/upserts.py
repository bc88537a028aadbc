"""Incrementally upserted tables: measurements by file, run results and scores.

Loads are idempotent and may be retried or arrive out of order without losing or duplicating rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalsieve.concurrency import run_concurrently
from signalsieve.operators import lines, runs
from signalsieve.operators.curves import positive_class_output
from signalsieve.operators.joins import join_lookup
from signalsieve.schema import (
    ID,
    LOG_KEY,
    MEASUREMENT_COLUMNS,
    MEASUREMENT_SCHEMA,
    RUN_MODEL_KEY,
)
from signalsieve.sources.merged import MergedTable, open_keyed_table
from signalsieve.sources.run_log import TYPED_SCHEMA, read_log
from signalsieve.sources.storage import join_path, fingerprint
from signalsieve.sources.tables import overwrite, read_table, get_table_path

MERGE_SOURCES = ("deliveries", "run_log", "predictions")


class DeliveredMeasurements:
    """Valid lines from the latest completed delivery of each file.

    The lines and the ledger of loaded deliveries are two partitions of the same table, so a single
    commit updates both.
    """

    SCHEMA = (
        "delivery_id bigint, file_name string, delivered_at timestamp_ntz, "
        f"line_id bigint, {MEASUREMENT_SCHEMA}, record string"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = MergedTable(
            spark, folder, self.SCHEMA, self._without_replaced, ["record"]
        )

    @staticmethod
    def _without_replaced(records: DataFrame) -> DataFrame:
        ledger = records.filter(F.col("record") == "delivery")
        latest_deliveries = ledger.groupBy("file_name").agg(
            F.max(F.struct("delivered_at", "delivery_id"))["delivery_id"].alias(
                "delivery_id"
            )
        )
        measurements = records.filter(F.col("record") == "line")
        current_measurements = join_lookup(
            measurements,
            latest_deliveries.select("delivery_id"),
            ["delivery_id"],
            "line_id",
            how="left_semi",
        )
        return ledger.unionByName(current_measurements)

    def ledger(self) -> DataFrame:
        """Return all loaded deliveries, including superseded ones."""
        deliveries = self.table.read().filter(F.col("record") == "delivery")
        return deliveries.select("delivery_id", "file_name", "delivered_at")

    def read(self) -> DataFrame:
        """Return the current measurements."""
        measurements = self.table.read().filter(F.col("record") == "line")
        return measurements.select(
            "line_id", "delivery_id", "file_name", *MEASUREMENT_COLUMNS
        )

    def load(self, deliveries: DataFrame, raw_lines: DataFrame) -> None:
        """Merge completed ``deliveries`` that are not yet loaded, parsing only their lines."""
        new_deliveries = deliveries.filter(~lines.is_partial_download()).join(
            self.ledger(), "delivery_id", "anti"
        )
        if new_deliveries.isEmpty():
            return
        file_lookup = new_deliveries.select("delivery_id", "file_name")
        new_lines = join_lookup(
            raw_lines, file_lookup, ["delivery_id"], spread_by="line_id"
        )
        parsed_lines = lines.parse_valid_lines(
            new_lines, ["line_id", *file_lookup.columns]
        )
        self.table.merge(
            parsed_lines.withColumn("record", F.lit("line")).unionByName(
                new_deliveries.withColumn("record", F.lit("delivery")),
                allowMissingColumns=True,
            )
        )


class _TableWithQuarantine:
    """A keyed table with a quarantine for the rows rejected by each load."""

    def __init__(self, table: MergedTable, folder: str) -> None:
        self.table = table
        self._rejected = join_path(folder, "rejected")

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.table.read()

    def rejected(self) -> DataFrame:
        """Return the rejected rows as received, with the load name in the ``load`` column."""
        return self.table.spark.read.parquet(self._rejected)

    def _upsert(self, load_name: str, accepted: DataFrame, rejected: DataFrame) -> None:
        if not load_name.replace("-", "_").isidentifier():
            raise ValueError(f"A load's name must be a plain word, not {load_name!r}")
        run_concurrently(
            self.table.spark,
            lambda: overwrite(
                rejected.hint("rebalance"),
                join_path(self._rejected, f"load={load_name}"),
            ),
            lambda: self.table.merge(accepted),
        )


class LatestRuns(_TableWithQuarantine):
    """A typed run log with the latest entry for each run time, mode and model."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        table = open_keyed_table(
            spark, join_path(folder, "runs"), TYPED_SCHEMA, LOG_KEY, ["entry_id"]
        )
        super().__init__(table, folder)

    def load(self, load_name: str, entries: DataFrame) -> None:
        """Upsert raw log entries, quarantining header lines and entries without a key."""
        is_valid = runs.has_key() & ~runs.is_header()
        self._upsert(
            load_name,
            runs.coerce_numeric_columns(entries.filter(is_valid)),
            entries.filter(~is_valid),
        )


class LatestScores(_TableWithQuarantine):
    """The latest positive-class score per run, model and collision; ties keep the highest score."""

    SCHEMA = f"run_id bigint, model string, {ID} bigint, scored_at timestamp_ntz, score double"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        path = join_path(folder, "scores")
        table = open_keyed_table(
            spark, path, self.SCHEMA, [*RUN_MODEL_KEY, ID], ["scored_at", "score"]
        )
        super().__init__(table, folder)

    def load(self, load_name: str, predictions: DataFrame) -> None:
        """Upsert predictions, quarantining those whose probability is missing or outside [0, 1]."""
        score = positive_class_output("probability")
        is_valid = F.coalesce(score.between(0, 1), F.lit(False))
        accepted = predictions.filter(is_valid).withColumn("score", score)
        self._upsert(load_name, accepted, predictions.filter(~is_valid))


def upsert_from_source(
    spark: SparkSession, data_dir: str, source: str, folder: str
) -> DataFrame:
    """Upsert one of the MERGE_SOURCES into the table at ``folder`` and return that table.

    The load is named after the source fingerprint, so a rerun does not duplicate rejected rows.
    """
    source_df = (
        read_log(spark, data_dir)
        if source == "run_log"
        else read_table(spark, data_dir, source)
    )
    if source == "deliveries":
        table = DeliveredMeasurements(spark, folder)
        table.load(source_df, read_table(spark, data_dir, "raw_lines"))
    else:
        table = {"run_log": LatestRuns, "predictions": LatestScores}[source](
            spark, folder
        )
        table.load(
            f"files-{fingerprint(spark, get_table_path(data_dir, source))}", source_df
        )
    return table.read()


def split_into_loads(
    df: DataFrame, key: str, num_loads: int = 2
) -> dict[str, DataFrame]:
    """Split ``df`` into named loads over equal-width, ascending ranges of an integer ``key``.

    An interrupted backfill then only needs to retry the load that was in progress.
    """
    min_key, max_key = (bound or 0 for bound in df.agg(F.min(key), F.max(key)).first())
    boundaries = [
        min_key + (max_key + 1 - min_key) * part // num_loads
        for part in range(num_loads + 1)
    ]
    return {
        f"part-{part}": df.filter(F.col(key).between(start, end - 1))
        for part, (start, end) in enumerate(zip(boundaries, boundaries[1:]), start=1)
        if start < end
    }
