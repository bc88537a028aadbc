"""Tests for loading CSV files into typed tables. The malformed lines are synthetic."""

import gzip
import math

import pytest
from pyspark.sql import functions as F

from signalsieve.plans import loading
from signalsieve.queries import prepare, profile
from signalsieve.schema import ID, MEASUREMENT_COLUMNS, SchemaError
from signalsieve.sources import csv
from signalsieve.sources.storage import MissingInputError, OverlapError
from signalsieve.sources.tables import read_table, create_small_dataframe
from tests import support


def line(first_feature, label="1") -> str:
    return ",".join([label, str(first_feature), *["0.5"] * 17])


def text(lines) -> bytes:
    return "".join(f"{content}\n" for content in lines).encode()


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "incoming"
    source_dir.mkdir()
    return source_dir


@pytest.fixture
def load(spark, source, tmp_path):
    def run(**options) -> loading.Loaded:
        output_paths = str(tmp_path / "table"), str(tmp_path / "sample")
        return loading.load_csv(
            spark, str(source), *output_paths, **{"files": 4, **options}
        )

    return run


def test_row_ids_are_sequential_across_files_and_splits(source, load, configure):
    configure("spark.sql.files.maxPartitionBytes", 4_000)
    lines_with_blank = [*map(line, range(1, 101)), "", *map(line, range(101, 201))]
    (source / "a.csv").write_bytes(text(lines_with_blank))
    (source / "b ü.csv.gz").write_bytes(gzip.compress(text(map(line, range(201, 301)))))
    (source / "c.csv").write_bytes(
        text(map(line, range(301, 311))).replace(b"\n", b"\r\n")
    )
    (source / "b.csv.part").write_bytes(text([line(-1)]))

    loaded = load(sample_rows=250)

    assert sorted(loaded.table.select(ID, "f1").collect()) == [
        (n, n) for n in range(1, 311)
    ]
    assert sorted(row.f1 for row in loaded.sample.collect()) == list(range(1, 251))
    assert (loaded.rows, loaded.malformed_rows) == (310, 0)


def test_single_gzip_file_is_parsed_in_parallel_without_caching(spark, source):
    (source / "a.csv.gz").write_bytes(gzip.compress(text(range(1, 20_001))))

    def add_partition_id(lines, keep):
        return lines.select(*keep, "line_text", F.spark_partition_id().alias("task"))

    df = csv.assign_line_ids(csv.read_lines(spark, str(source)), add_partition_id)

    assert df.where(f"{ID} = bigint(line_text)").count() == 20_000
    assert df.select("task").distinct().count() >= 8
    assert not any(
        node in support.get_query_plan(df)
        for node in ("InMemoryRelation", "SortMergeJoin")
    )


def test_restored_files_handle_bom_consistently_and_put_earliest_lines_first(
    spark, source, load
):
    bom_lines = [(line_id, "\ufeff" + line(line_id)) for line_id in (90, 3, 70, 80, 1)]
    raw_lines = [*bom_lines, (2, " "), (9, line(9))]
    archive_df = create_small_dataframe(
        spark, raw_lines, "line_id bigint, line_text string"
    )

    csv.restore_files(archive_df, str(source), head=3)
    loaded = load(sample_rows=3)

    labels = dict(loaded.table.select("f1", "label").collect())
    assert labels == {9: 1} | dict.fromkeys([1, 3, 70, 80, 90])
    assert sorted(row.f1 for row in loaded.sample.collect()) == [1, 3, 9]


def test_loaded_table_supports_per_batch_and_daily_queries(spark, source, tmp_path):
    (source / "a.csv").write_bytes(text(map(line, range(30))))
    (source / "b.csv").write_bytes(text(map(line, range(70))))
    data_dir = str(tmp_path / "data")

    loading.load_csv(
        spark,
        str(source),
        f"{data_dir}/collisions.parquet",
        f"{data_dir}/sample",
        files=2,
    )

    assert dict(
        prepare.random_split(spark, data_dir).groupBy("batch_id").count().collect()
    ) == {
        1: 30,
        2: 70,
    }
    assert 0 < prepare.bernoulli_sample(spark, data_dir).count() < 50
    assert profile.batch_drift(spark, data_dir).count() == 2 * 18
    assert profile.summary_merge_daily(spark, data_dir).agg(
        F.max("value_count")
    ).first() == (100,)


def test_schema_error_names_missing_column(spark, tiny_dir, tmp_path):
    incomplete_df = read_table(spark, tiny_dir, "collisions").drop("batch_id")
    incomplete_df.write.parquet(str(tmp_path / "collisions.parquet"))

    with pytest.raises(SchemaError, match="no column batch_id"):
        prepare.random_split(spark, str(tmp_path))


def test_malformed_lines_are_counted_and_kept(source, load, caplog):
    malformed = [",".join(MEASUREMENT_COLUMNS), "1,2", line(3) + ",9", line("n/a")]
    (source / "a.csv").write_bytes(
        text([*malformed, line(""), line("-Infinity"), "  "])
    )

    loaded = load()

    first_features = [row.f1 for row in loaded.table.orderBy(ID).collect()]
    assert first_features == [None, 2, 3, None, None, -math.inf]
    assert (loaded.rows, loaded.malformed_rows) == (6, 4)
    assert "f18: double" in caplog.text and "4 came from malformed lines" in caplog.text


def test_reload_overwrites_existing_table(source, load, tmp_path):
    (source / "a.csv").write_bytes(text(map(line, range(2_000))))
    expected = load(files=loading.TABLE_FILES).table.toArrow()
    assert len(list((tmp_path / "table").glob("part-*"))) == 64

    support.assert_same_rows(load(files=3).table.toArrow(), expected)
    assert len(list((tmp_path / "table").glob("part-*"))) == 3


def test_missing_source_fails_before_any_write(spark, tmp_path):
    with pytest.raises(MissingInputError, match="CSV input is missing"):
        loading.load_csv(
            spark, *(str(tmp_path / name) for name in ("absent", "table", "sample"))
        )
    assert not list(tmp_path.iterdir())


def test_rejects_output_path_overlapping_source(spark, source, tmp_path):
    (source / "a.csv").write_bytes(text([line(1)]))
    with pytest.raises(OverlapError):
        loading.load_csv(
            spark, str(source / "a.csv"), str(source), str(tmp_path / "sample")
        )
    assert (source / "a.csv").exists()


def test_directory_with_unrelated_files_is_not_overwritten(source, load, tmp_path):
    (source / "a.csv").write_bytes(text([line(1)]))
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "notes.txt").touch()

    with pytest.raises(OverlapError, match="notes.txt"):
        load()
    assert (tmp_path / "table" / "notes.txt").exists()


def test_check_csv_summarizes_every_file(spark, source):
    contents = {
        "sound ü.csv": text([line(1, label="0"), "", "größe"]),
        "narrow.csv.gz": text(["1,2", line(1)]),
        "cut.csv.part": text([line(1)]),
        "empty.csv": b"",
    }
    for name, content in contents.items():
        (source / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )

    summaries = loading.check_csv(spark, str(source)).collect()

    assert {row.file_name.rpartition("/")[2]: row[1:] for row in summaries} == {
        "sound ü.csv": (3, len(contents["sound ü.csv"]), 19, "0", "ok"),
        "narrow.csv.gz": (2, len(contents["narrow.csv.gz"]), 2, "1", "wrong_width"),
        "cut.csv.part": (1, len(contents["cut.csv.part"]), 19, "1", "unfinished"),
        "empty.csv": (0, 0, None, None, "missing"),
    }


def test_every_line_is_accepted_or_quarantined_unchanged(spark, awkward_dir, tmp_path):
    text_by_id = support.read(awkward_dir, "raw_lines").set_index("line_id").line_text
    raw_lines_df = read_table(spark, awkward_dir, "raw_lines")

    result = loading.validate_and_write_lines(
        raw_lines_df, str(tmp_path / "lines"), ["line_id"]
    )

    accepted_df = result.accepted.toPandas()
    rejected_df = result.rejected.toPandas()
    assert sorted([*accepted_df.line_id, *rejected_df.line_id]) == sorted(
        text_by_id.index
    )
    assert list(rejected_df.line_text) == list(text_by_id[rejected_df.line_id])
    assert result.reasons == rejected_df.reason.value_counts().to_dict()
    assert len(result.reasons) == 6


def test_relayout_preserves_values_and_removes_stale_files(
    spark, awkward_dir, tmp_path
):
    df = read_table(spark, awkward_dir, "collisions")
    table_dir = tmp_path / "table"
    loading.relayout(df, str(table_dir), files=5)
    loading.relayout(df, str(table_dir), files=2)

    assert len(list(table_dir.glob("part-*"))) == 2
    support.assert_same_rows(
        spark.read.parquet(str(table_dir)).toArrow(), df.toArrow(), 0
    )


def test_writers_refuse_to_overwrite_source_table(spark, awkward_dir, tmp_path):
    df = read_table(spark, awkward_dir, "collisions")
    path = str(tmp_path / "table")
    df.write.parquet(path)

    for write in (loading.relayout, csv.write_measurements):
        for target in (path, str(tmp_path)):
            with pytest.raises(OverlapError):
                write(spark.read.parquet(path), target)
    assert spark.read.parquet(path).count() == df.count()


def test_export_is_gzipped_and_headerless(spark, awkward_dir, tmp_path):
    df = read_table(spark, awkward_dir, "collisions")
    csv.write_measurements(df, str(tmp_path / "export"))

    files = (tmp_path / "export").glob("*.csv.gz")
    lines = b"".join(gzip.decompress(file.read_bytes()) for file in files).splitlines()
    assert len(lines) == df.count()
    assert {content.count(b",") for content in lines} == {18}
