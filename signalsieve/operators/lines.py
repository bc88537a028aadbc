"""Parse and validate raw CSV lines from the ``line_text`` column.

A line is valid if its field count matches the schema, every field is a finite number, and the first
is 0 or 1. Lines are split on every comma, with no quote handling. Spaces around fields are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalsieve.functions import text
from signalsieve.functions.numbers import nested_literal, is_binary, is_finite
from signalsieve.operators.joins import join_lookup
from signalsieve.schema import LABEL, MEASUREMENT_COLUMNS, MEASUREMENT_SCHEMA
from signalsieve.sources.scratch import materialize

EXPECTED_FIELD_COUNT = len(MEASUREMENT_COLUMNS)
FIELD_STATES = ("absent", "empty", "unreadable", "nan", "infinite", "finite")

DIAGNOSTIC_COLUMNS = ("line_text", "field_count", "reason", "column_name")
VALIDATED_SCHEMA = (
    f"{MEASUREMENT_SCHEMA}, "
    "line_text string, field_count int, reason string, column_name string, verdict string"
)


def _line() -> Column:
    return F.col("line_text")


def _parse_values() -> Column:
    return text.parse_numeric_fields(_line(), EXPECTED_FIELD_COUNT)


def _column_names() -> Column:
    return nested_literal(list(MEASUREMENT_COLUMNS), "array<string>")


def _as_columns(values: str) -> list[Column]:
    return [
        F.expr(f"get(`{values}`, {index}) AS {name}")
        for index, name in enumerate(MEASUREMENT_COLUMNS)
    ]


def _are_valid(values: Column) -> Column:
    is_valid = (
        (F.size(values) == EXPECTED_FIELD_COUNT)
        & is_binary(F.get(values, 0))
        & F.forall(values, is_finite)
    )
    return F.coalesce(is_valid, F.lit(False))


def _field_state(field: Column, value: Column) -> Column:
    return (
        F.when(is_finite(value), "finite")
        .when(field.isNull(), "absent")
        .when(text.is_blank(field), "empty")
        .when(value.isNull(), "unreadable")
        .when(F.isnan(value), "nan")
        .otherwise("infinite")
    )


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop lines that are empty or contain only spaces."""
    return lines.filter(~text.is_blank(_line()))


def typed_leniently(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Parse every line permissively, setting missing or non-numeric fields to null.

    ``is_malformed`` flags lines with the wrong field count or with non-numeric text.
    """
    parsed = lines.withColumn("values", _parse_values())
    values = F.col("values")
    states = F.zip_with(
        text.split_fields(_line(), EXPECTED_FIELD_COUNT), values, _field_state
    )
    has_parse_error = F.exists(values, F.isnull) & F.array_contains(
        states, "unreadable"
    )
    is_malformed = (F.size(values) != EXPECTED_FIELD_COUNT) | has_parse_error
    return parsed.select(
        *keep, *_as_columns("values"), is_malformed.alias("is_malformed")
    )


def parse_valid_lines(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Parse valid lines into typed rows and drop the rest."""
    # A plain filter would be pushed down below the projection, parsing each line twice.
    valid_values = F.explode(F.filter(F.array(_parse_values()), _are_valid))
    return lines.select(*keep, valid_values.alias("values")).select(
        *keep, *_as_columns("values")
    )


def parse_features(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Parse each line into finite features, or return its raw text and a rejection ``reason``.

    The label is not validated because inference input may be unlabelled.
    """
    values = F.col("values")
    are_finite = F.forall(
        F.slice(values, 2, EXPECTED_FIELD_COUNT - 1), is_finite
    ).eqNullSafe(True)
    reason = F.when(F.size(values) != EXPECTED_FIELD_COUNT, "wrong_width").when(
        ~are_finite, "bad_feature"
    )
    validated = lines.withColumn("values", _parse_values()).withColumn("reason", reason)
    is_valid = F.col("reason").isNull()
    return validated.withColumn("kept", F.when(is_valid, values)).select(
        *keep,
        *_as_columns("kept")[1:],
        F.when(~is_valid, _line()).alias("line_text"),
        "reason",
    )


def validate_lines(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Validate each line and set its ``verdict`` to 'accepted' or 'rejected'.

    Accepted rows contain the parsed values. Rejected rows contain the raw text, ``field_count``,
    the first failed check as ``reason``, and the first column that failed it as ``column_name``.
    """
    values = F.col("values")
    states = F.col("states")
    is_rejected = F.col("is_rejected")
    field_states = F.zip_with(
        text.split_fields(_line(), EXPECTED_FIELD_COUNT), values, _field_state
    )
    validated = (
        lines.withColumn("values", _parse_values())
        .withColumn("is_rejected", ~_are_valid(values))
        .withColumn("states", F.when(is_rejected, field_states))
    )

    def find_first_column(*error_states: str) -> Column:
        position = F.array_position(
            F.transform(states, lambda state: state.isin(*error_states)), True
        )
        return F.get(_column_names(), position.cast("int") - 1)

    def build_error(reason: str, column: Column) -> Column:
        return F.struct(
            F.lit(reason).alias("reason"), column.cast("string").alias("column_name")
        )

    has_valid_label = F.coalesce(is_binary(F.get(values, 0)), F.lit(False))
    first_error = (
        F.when(~is_rejected, None)
        .when(text.is_blank(_line()), build_error("blank", F.lit(None)))
        .when(
            F.size(values) != EXPECTED_FIELD_COUNT,
            build_error("wrong_width", F.lit(None)),
        )
        .when(
            F.array_contains(states, "unreadable"),
            build_error("not_a_number", find_first_column("unreadable")),
        )
        .when(~has_valid_label, build_error("bad_label", F.lit(LABEL)))
        .when(
            F.array_contains(states, "empty"),
            build_error("missing_feature", find_first_column("empty")),
        )
        .otherwise(
            build_error("non_finite_feature", find_first_column("nan", "infinite"))
        )
    )
    return validated.withColumns(
        {"fault": first_error, "kept": F.when(~is_rejected, values)}
    ).select(
        *keep,
        *_as_columns("kept"),
        F.when(is_rejected, _line()).alias("line_text"),
        F.when(is_rejected, text.field_count(_line())).alias("field_count"),
        "fault.reason",
        "fault.column_name",
        F.when(is_rejected, "rejected").otherwise("accepted").alias("verdict"),
    )


def accepted(validated_lines: DataFrame) -> DataFrame:
    """Return the accepted rows from ``validate_lines`` output, with their parsed values."""
    return validated_lines.filter("verdict = 'accepted'").drop(
        "verdict", *DIAGNOSTIC_COLUMNS
    )


def rejected(validated_lines: DataFrame) -> DataFrame:
    """Return the rejected rows from ``validate_lines`` output, with their diagnostics."""
    return validated_lines.filter("verdict = 'rejected'").drop(
        "verdict", *MEASUREMENT_COLUMNS
    )


def profile_fields(lines: DataFrame, group_col: str) -> DataFrame:
    """Count field states per group and schema column, ignoring blank lines."""
    parsed = drop_blank_lines(lines).select(
        group_col,
        text.split_fields(_line(), EXPECTED_FIELD_COUNT).alias("fields"),
        _parse_values().alias("values"),
    )
    state = _field_state(F.get("fields", "index"), F.get("values", "index"))
    return (
        parsed.select("*", F.posexplode(_column_names()).alias("index", "column_name"))
        .select(group_col, "column_name", state.alias("state"))
        .groupBy(group_col, "column_name")
        .agg(
            *(
                F.count_if(F.col("state") == name).alias(f"{name}_count")
                for name in FIELD_STATES
            )
        )
    )


def _first_line_columns(first_line: Column) -> list[Column]:
    trimmed = F.trim(first_line)
    label = F.substring_index(trimmed, ",", 1)
    return [text.field_count(trimmed).alias("first_width"), label.alias("first_label")]


def summarize_files(lines: DataFrame) -> DataFrame:
    """Return each file's line count, uncompressed size, and first-line field count and label.

    ``lines`` must come from a text scan. Field counts and labels are only extracted for lines in
    a file's first split.
    """
    line_metadata = F.when(
        F.col("split_start") == 0, F.struct("serial", *_first_line_columns(_line()))
    )
    line_stats = lines.withColumn("serial", F.monotonically_increasing_id()).select(
        "file_name",
        (F.octet_length(_line()) + 1).alias("size"),
        line_metadata.alias("shape"),
    )
    files = line_stats.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.sum("size").alias("size_bytes"),
        F.min("shape").alias("first"),
    )
    return files.select("*", "first.first_width", "first.first_label").drop("first")


def summarize_archived_files(
    lines: DataFrame, file_col: str, line_id: str
) -> DataFrame:
    """Compute the same summary as ``summarize_files`` for archived lines.

    Only numeric values are aggregated, which avoids sorting the line text.
    """
    files = lines.groupBy(file_col).agg(
        F.count("*").alias("line_count"),
        F.sum(F.octet_length(_line()) + 1).alias("size_bytes"),
        F.min(line_id).alias(line_id),
    )
    line_texts = lines.select(line_id, "line_text")
    first_lines = join_lookup(
        line_texts, materialize(files, "files"), [line_id], spread_by=line_id
    )
    return first_lines.select(
        file_col, "line_count", "size_bytes", *_first_line_columns(_line())
    )


def is_partial_download() -> Column:
    """Return whether ``file_name`` indicates an incomplete download."""
    return F.col("file_name").endswith(".part")


def file_status() -> Column:
    """Derive a file's status from its name and summary: 'ok', or why it cannot be loaded."""
    return (
        F.when(is_partial_download(), "unfinished")
        .when(F.col("line_count") == 0, "missing")
        .when(F.col("first_width") != EXPECTED_FIELD_COUNT, "wrong_width")
        .otherwise("ok")
    )


def with_file_status(files: DataFrame, summaries: DataFrame, key: str) -> DataFrame:
    """Add the summary and status to each listed file, including files with no lines."""
    joined = files.join(summaries, key, "left").fillna(0, ["line_count", "size_bytes"])
    return joined.withColumn("status", file_status())


def check_deliveries(deliveries: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Return the file summary and status for each listed delivery."""
    summaries = summarize_archived_files(raw_lines, "delivery_id", "line_id")
    return with_file_status(
        deliveries.select("delivery_id", "file_name"), summaries, "delivery_id"
    )
