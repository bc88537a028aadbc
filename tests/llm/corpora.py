"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Texts = dict[int, str | None]

# Column names that the operators also use, added to inputs to catch name conflicts.
CONFLICTING_COLUMNS = (
    "block shard position count row size start part term region score n_words kept_text "
    "component_id lang_pred contaminated ids quality"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "one",
    "ONE",
    "12 34 !?",
    "Ünïcödé ÄÖÜ İstanbul ΣΟΦΟΣ no\u00a0break 漢字 😀 e\u0301 nul\x00byte \x1c \x85",
    "a " * 700,
    "x" * 9000,
]


def make_random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with up to ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def make_corpus(*texts: str | None) -> Texts:
    """Key ``texts`` and the edge-case texts by sparse ids, one negative and one very large."""
    ids = [-5, 2**62, *range(0, 10**6, 7)]
    return dict(zip(ids, [*texts, *EDGE_CASE_TEXTS]))


def make_documents_df(
    spark: SparkSession, texts: Texts, num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra rows and columns that must not affect any result."""
    rows = list(texts.items())
    rows += [
        (None, "a row without an id"),
        *rows[:2],
        *((doc_id, None) for doc_id, _ in rows[:1]),
    ]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.table([list(column) for column in zip(*rows)], schema=schema)
    extra_columns = {name: F.lit("clash") for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .withColumns(extra_columns)
    )


def make_empty_documents_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "doc_id bigint, text string, lang string, source string, n_chars bigint"
    )


def read_texts(data_dir: str) -> Texts:
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by the first column of ``df``, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
