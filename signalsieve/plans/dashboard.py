"""Export the four CSV reports that the dashboard reads."""

import functools
import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalsieve.concurrency import map_concurrently
from signalsieve.operators import runs
from signalsieve.operators.profiling import fill_missing_features, with_fractions
from signalsieve.operators.summaries import merge_summaries, summarize
from signalsieve.schema import LABEL, MEASUREMENT_COLUMNS, quoted, require_columns
from signalsieve.sources import csv, storage
from signalsieve.sources.run_log import TYPED_SCHEMA, read_any_log
from signalsieve.sources.scratch import materialize

# Key columns that identify a report's rows, in sort order.
ROW_KEYS = {"entry_id": "bigint", LABEL: "double", "feature": "string"}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CsvReport:
    """A CSV file in the dashboard folder."""

    name: str
    schema: str

    def path(self, folder: str) -> str:
        """Return the report's path under ``folder``."""
        return storage.join_path(folder, f"{self.name}.csv")

    def write(self, df: DataFrame, folder: str) -> None:
        """Overwrite the report. Features are sorted numerically: f2 before f10."""
        columns = StructType.fromDDL(self.schema).names
        sort_keys = [
            F.substring(name, 2, 9).cast("int") if name == "feature" else name
            for name in ROW_KEYS
            if name in columns
        ]
        csv.write_report(df.select(*map(quoted, columns)), self.path(folder), sort_keys)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the report from ``folder``."""
        return csv.read_report(spark, self.path(folder), self.schema)


# The dashboard depends on these file and column names. "percent" is a fraction between 0 and 1.
MODEL_METRICS = CsvReport("model_metrics", TYPED_SCHEMA)
DATA_QUALITY = CsvReport("data_quality", "label double, count bigint, percent double")
SUMMARY_OVERALL = CsvReport(
    "feature_summary_overall",
    "feature string, mean double, std double, min double, max double",
)
SUMMARY_BY_CLASS = CsvReport(
    "feature_summary_by_class", "label double, feature string, mean double, std double"
)


def build_metrics_report(
    entries: DataFrame, all_columns: bool
) -> tuple[CsvReport, DataFrame]:
    """Return the report definition and data for a run log, with the standard or all columns."""
    metrics_df = runs.coerce_numeric_columns(entries, all_columns)
    return (
        CsvReport(MODEL_METRICS.name, metrics_df.schema.toNullable().toDDL()),
        metrics_df,
    )


def export_reports(
    rows: DataFrame, log_path: str, folder: str, all_columns: bool = False
) -> list[CsvReport]:
    """Write the reports and return those written. Skip the metrics report if there is no run log.

    The table is scanned once for per-class summaries, from which the other statistics are derived.
    With ``all_columns``, the metrics report includes any extra columns in the log.
    """
    spark = rows.sparkSession
    require_columns(rows, MEASUREMENT_COLUMNS)
    class_summaries = summarize(rows, [LABEL], also=[F.count("*").alias("row_count")])
    class_summaries = materialize(class_summaries, "class-summaries")
    class_fractions = with_fractions(
        class_summaries.groupBy(LABEL).agg(F.max("row_count").alias("row_count"))
    )

    report_dfs = {
        DATA_QUALITY: class_fractions.withColumnsRenamed(
            {"row_count": "count", "fraction": "percent"}
        ),
        SUMMARY_OVERALL: fill_missing_features(
            merge_summaries(class_summaries), ["value_count"]
        ),
        SUMMARY_BY_CLASS: class_summaries,
    }
    if storage.exists(spark, log_path):
        report_dfs.update(
            [build_metrics_report(read_any_log(spark, log_path), all_columns)]
        )
    else:
        log.warning(
            "There is no run log at %s, so %s is left out", log_path, MODEL_METRICS.name
        )

    map_concurrently(
        spark, lambda report: report.write(report_dfs[report], folder), list(report_dfs)
    )
    log.info("Wrote %s to %s", ", ".join(report.name for report in report_dfs), folder)
    return list(report_dfs)


def read_report_values(
    spark: SparkSession, folder: str, reports: Iterable[CsvReport]
) -> DataFrame:
    """Read the reports and unpivot them to one row per numeric value, keeping the row keys."""

    def unpivot_report(report: CsvReport) -> DataFrame:
        df = report.read(spark, folder)
        if "entry_id" in df.columns:
            # A single task reads the file, so repartition to process its entries in parallel.
            df = df.repartition("entry_id")

        def key_column(name: str) -> Column:
            return (F.col(name) if name in df.columns else F.lit(None)).cast(
                ROW_KEYS[name]
            )

        measures = [
            name
            for name, dtype in df.dtypes
            if dtype != "string" and name not in ROW_KEYS
        ]
        keys = [
            F.lit(report.name).alias("sheet"),
            *(key_column(name).alias(name) for name in ROW_KEYS),
        ]
        return df.unpivot(keys, measures, "measure", "value")

    return functools.reduce(DataFrame.union, map(unpivot_report, reports))
