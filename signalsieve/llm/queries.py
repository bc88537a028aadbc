"""Queries that apply the text operators to the tables in a data directory.

Each query takes a Spark session and the directory. When an operator returns filtered text, its
query returns a digest of that text so that results can be compared cheaply.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalsieve.llm import (
    decontamination,
    html_text,
    jaccard_join,
    language_id,
    line_dedup,
    packing,
    quality,
    substring_dedup,
    suffix_dedup,
    warc_reader,
    warc_writer,
)
from signalsieve.llm.positional_index import PositionalIndex
from signalsieve.sources.scratch import scratch_folder
from signalsieve.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and list every segment with a checksum."""
    docs = read_table(spark, data_dir, "documents")
    segments = packing.pack_documents(
        docs, packing.tokenizer_path(TOKENIZER_FILE), END_OF_DOCUMENT_ID, 2048
    )
    return packing.to_boundary_records(segments)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram from a benchmark item."""
    index = PositionalIndex.build(read_table(spark, data_dir, "documents"))
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.compute_contamination(index, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on three quarters of the documents and predict on all of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 4-word shingle sets have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_join.cluster_near_duplicates(docs, shingle_words=4, threshold=0.85)


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labelled documents and apply them to all documents."""
    docs = read_table(spark, data_dir, "documents")
    rules = quality.learn_rules(docs, read_table(spark, data_dir, "labels"))
    classified = quality.apply_quality_rules(
        docs, rules, min_words=50, max_repeat_percent=50
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return classified.select("doc_id", *count_columns, "base_failed", "kept", "reason")


def shared_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of 20+ characters found in 3+ documents, keeping them only in the last."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    bitmaps = line_dedup.compute_keep_bitmaps(
        docs, min_length=20, min_documents=3, keep_in_largest=True
    )
    deduplicated = line_dedup.apply_bitmaps(docs, bitmaps)
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of every page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def repeated_words_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 35-word window that occurs more than once in the corpus."""
    docs = read_table(spark, data_dir, "documents")
    deduplicated = substring_dedup.remove_repeated_windows(docs, window=35)
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once in the corpus."""
    docs = read_table(spark, data_dir, "documents")
    deduplicated = suffix_dedup.remove_repeated_strings(docs, length=400)
    n_spans = F.size("spans").cast("bigint").alias("n_spans")
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read back each page's record."""
    pages = read_table(spark, data_dir, "pages")
    archives = warc_writer.write_archives(pages, scratch_folder(spark, "archives"), 100)
    entries = warc_reader.read_index_entries(warc_reader.list_members(archives))
    return warc_reader.resolve_revisits(warc_reader.read_records(entries)).select(
        F.col("page_id").cast("bigint"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("bigint"),
    )
