"""Five-stage pipeline that turns a documents table into packed training sequences.

Each stage takes the SparkSession, the output of the previous stage, and the data directory.
All stages except the last preserve the input columns. Rows with a null id are dropped, duplicate
ids are resolved by keeping the row with the greatest text, and empty input produces empty output.
Nulls in other columns pass through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalsieve.llm import (
    corpus,
    decontamination,
    jaccard_join,
    language_id,
    line_dedup,
    packing,
)
from signalsieve.llm.positional_index import PositionalIndex
from signalsieve.llm.queries import END_OF_DOCUMENT_ID, TOKENIZER_FILE
from signalsieve.sources.tables import read_table

MIN_LANGUAGE_SHARE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is less than 50% in one language.

    The language model is trained on ``lang``. If no row is labelled, the 50% check is skipped.
    """
    model = language_id.train(docs)
    is_low_score = F.col("score") < (MIN_LANGUAGE_SHARE if model.languages else 0)
    is_rejected = (F.col("n_words") == 0) | is_low_score
    return corpus.exclude_documents(
        docs, lambda: language_id.identify_languages(docs, model).filter(is_rejected)
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines of 20+ characters found in 3+ documents, keeping the last document's copy.

    Documents reduced to whitespace by this step are dropped. Null text becomes an empty string,
    and ``n_chars`` is recomputed.
    """
    deduped_df = line_dedup.apply_bitmaps(
        docs, line_dedup.compute_keep_bitmaps(docs, 20, 3)
    )
    filtered_df = deduped_df.filter(
        (F.col("n_dropped") == 0) | F.col("kept_text").rlike(r"\S")
    )
    updated_columns = {
        "text": F.col("kept_text"),
        "n_chars": F.length("kept_text").cast("bigint"),
    }
    columns = [
        updated_columns.get(name, F.col("others")[name]).alias(name)
        for name in docs.columns
    ]
    return filtered_df.select(*columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicate documents and keep the smallest id in each cluster.

    Uses a Jaccard threshold of 0.8 on 5-word shingles. Documents without words are always kept.
    """

    def find_duplicates() -> DataFrame:
        clusters_df = jaccard_join.cluster_near_duplicates(
            docs, shingle_words=5, threshold=0.8
        )
        return clusters_df.filter("doc_id != component_id")

    return corpus.exclude_documents(docs, find_duplicates)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Documents without words are always kept.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")

    def find_contaminated() -> DataFrame:
        index = PositionalIndex.build(docs, by_term=False)
        report_df = decontamination.compute_contamination(
            index, benchmark_df, window=10
        )
        return report_df.filter("contaminated")

    return corpus.exclude_documents(docs, find_contaminated)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences of 2,048, returning each segment's token ids and checksum as a row.

    Null or empty text yields only the end-of-document id. Use ``packing.assemble_sequences`` to
    concatenate the segments.
    """
    segments_df = packing.pack_documents(
        docs, packing.tokenizer_path(TOKENIZER_FILE), END_OF_DOCUMENT_ID, 2048
    )
    return packing.to_boundary_records(segments_df, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = corpus.stored(stage(spark, docs, sf_dir), name)
    return docs
