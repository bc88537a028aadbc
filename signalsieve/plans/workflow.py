"""Resumable end-to-end pipeline from raw CSV lines to the dashboard."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalsieve.models.catalog import SUITES
from signalsieve.operators import lines
from signalsieve.plans import dashboard, loading, preparation, suites
from signalsieve.schema import ID, require_columns
from signalsieve.sources import csv, storage
from signalsieve.sources.run_log import RunLog
from signalsieve.sources.tables import read_parquet

STAGES = ("check", "load", "prepare", "train", "export")
MODELS = (*SUITES["logistic-and-tree"], *SUITES["light-ensembles"])

log = logging.getLogger(__name__)


class UnfinishedStageError(RuntimeError):
    """Raised when a stage whose output is required has not completed."""


@dataclass(frozen=True)
class Workflow:
    """A pipeline whose stages exchange data through tables stored under ``folder``.

    ``source`` contains CSV files or, if ``archived`` is set, is a Parquet table of their lines.
    Each stage clears its completion marker (receipt) before starting and writes a new one once all
    its output is written. Each marker references the previous stage's marker, and the first
    references the source fingerprint. A stage therefore counts as complete only while its output
    is fully written and its input is unchanged.
    """

    spark: SparkSession
    source: str
    folder: str
    archived: bool = False

    def run(self, only_stage: str | None = None) -> list[str]:
        """Run all incomplete stages, or ``only_stage`` even if complete. Return the stages run."""
        storage.require_disjoint_paths(self.spark, self.source, self.folder)
        source_fingerprint = self._source_state()
        lineage_ids = [
            source_fingerprint,
            *(marker["id"] for marker in self._receipts(source_fingerprint).values()),
        ]
        num_completed = len(lineage_ids) - 1
        start_index = num_completed if only_stage is None else STAGES.index(only_stage)
        if start_index > num_completed:
            raise UnfinishedStageError(
                f"The stage {only_stage} needs {STAGES[num_completed]} to finish first"
            )

        pending_stages = (
            list(STAGES[start_index:]) if only_stage is None else [only_stage]
        )
        upstream_id = lineage_ids[start_index]
        for stage in pending_stages:
            log.info("Running the stage %s", stage)
            storage.write_json(self.spark, self._receipt_path(stage), {})
            marker = {
                "id": uuid.uuid4().hex,
                "after": upstream_id,
                **getattr(self, f"_{stage}")(),
            }
            storage.write_json(self.spark, self._receipt_path(stage), marker)
            upstream_id = marker["id"]
        return pending_stages

    def results(self) -> DataFrame:
        """Return the exported accuracy and ROC AUC of this input's models, with row counts."""
        markers = self._receipts(self._source_state())
        if len(markers) < len(STAGES):
            raise UnfinishedStageError(
                f"The stage {STAGES[len(markers)]} has not finished"
            )
        return (
            dashboard.MODEL_METRICS.read(self.spark, self._path("dashboard"))
            .filter(F.col("entry_id").isin(*markers["train"]["entry_ids"].values()))
            .select(
                "model",
                F.lit(markers["check"]["line_count"])
                .cast("bigint")
                .alias("line_count"),
                F.lit(markers["prepare"]["train"]).cast("bigint").alias("train_rows"),
                F.lit(markers["prepare"]["test"]).cast("bigint").alias("test_rows"),
                "accuracy",
                "roc_auc",
            )
        )

    def _path(self, *parts: str) -> str:
        return storage.join_path(self.folder, *parts)

    def _source_state(self) -> str:
        storage.require_exists(self.spark, self.source, "raw input")
        return storage.fingerprint(self.spark, self.source)

    def _receipt_path(self, stage: str) -> str:
        return self._path("receipts", f"{stage}.json")

    def _receipts(self, source_fingerprint: str) -> dict[str, dict]:
        """Return the valid completion markers, in stage order."""
        markers, upstream_id = {}, source_fingerprint
        for stage in STAGES:
            marker = storage.read_json(self.spark, self._receipt_path(stage))
            if not marker or marker["after"] != upstream_id:
                break
            markers[stage], upstream_id = marker, marker["id"]
        return markers

    def _archive(self) -> DataFrame:
        archive = read_parquet(self.spark, self.source, "raw input")
        require_columns(archive, ("line_id", "delivery_id", "line_text"))
        return archive.select(
            F.col("line_id").alias(ID),
            F.col("delivery_id").alias("batch_id"),
            F.col("delivery_id").cast("string").alias("file_name"),
            "line_text",
        )

    def _numbered_lines(self) -> DataFrame:
        if self.archived:
            return self._archive()
        return csv.assign_line_ids(
            loading.read_completed_files(self.spark, self.source)
        )

    def _measurements(self) -> DataFrame:
        path = self._path("lines", "verdict=accepted")
        return read_parquet(self.spark, path, "table of usable lines")

    def _check(self) -> dict:
        if self.archived:
            file_stats = lines.summarize_archived_files(
                self._archive(), "file_name", ID
            )
        else:
            file_stats = loading.check_csv(self.spark, self.source).filter(
                ~lines.is_partial_download()
            )
        line_count, suspect_file_count = file_stats.agg(
            F.sum("line_count"), F.count_if(lines.file_status() != "ok")
        ).first()
        if not line_count:
            raise storage.MissingInputError(
                f"The raw input at {self.source} has no lines"
            )
        log.info(
            "Found %d lines; %d files are empty or misshapen",
            line_count,
            suspect_file_count,
        )
        return {"line_count": line_count, "suspect_files": suspect_file_count}

    def _load(self) -> dict:
        lineage_columns = [ID, "batch_id", "file_name"]
        result = loading.validate_and_write_lines(
            self._numbered_lines(), self._path("lines"), lineage_columns
        )
        return {"quarantined": result.reasons}

    def _prepare(self) -> dict:
        return preparation.prepare(
            self._measurements(), self._path("prepared")
        ).side_rows

    def _train(self) -> dict:
        train, test = preparation.read_splits(self.spark, self._path("prepared"))
        run_log = RunLog(self.spark, self._path("run_log"))
        options = suites.RunOptions(resume=True)
        result = suites.run_suite(
            MODELS, train, test, "full", run_log, options
        ).complete()
        return {"entry_ids": result.entry_ids}

    def _export(self) -> dict:
        measurements = self._measurements()
        reports = dashboard.export_reports(
            measurements, self._path("run_log"), self._path("dashboard")
        )
        return {"sheets": [report.name for report in reports]}
