"""Word-level language identification with support for mixed-language text.

Each word's features are its affixes, character n-grams and lexicon membership. A conditional
random field (CRF) scores them, and its transition weights let unambiguous words disambiguate their
neighbours. Corpora only have document-level labels, so training chains are built by concatenating
segments of documents in different languages.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalsieve.llm import corpus, crf, ragged
from signalsieve.llm.words import Words, combine_hashes, split_words
from signalsieve.operators.joins import join_lookup

UNDETERMINED = "und"
NON_LETTER_BYTES = bytes(code for code in range(128) if not chr(code).isalpha())
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4
LEXICON_MIN_COUNT = 3
# Features are hashed into fewer buckets as languages are added, so a model stays within 16 MB.
MAX_BUCKETS = 1 << 17
MAX_WEIGHTS = 1 << 22
SEGMENT_WORDS = 16
CHAIN_WORDS = 64
RESULT_SCHEMA = (
    "doc_id bigint, lang_pred string, score double, n_words bigint, "
    "spans array<struct<start: bigint, end: bigint, lang: string>>"
)

Lexicon = dict[str, list[int]]


@dataclass(frozen=True)
class LanguageModel:
    """Language names, a lexicon mapping words to the languages they are frequent in, and a CRF."""

    languages: tuple[str, ...]
    lexicon: Lexicon
    field: crf.CRFModel


def train(
    docs: DataFrame, max_documents: int = 2000, excerpt_chars: int = 500, seed: int = 0
) -> LanguageModel:
    """Fit a model to ``text`` and ``lang``, skipping rows with no language or no letters.

    Samples at most ``max_documents`` documents by id hash, stratified as evenly as possible by
    language, and takes ``excerpt_chars`` characters from a random offset in each. If there are no
    usable documents, the returned model has no languages.
    """
    sample = _sample_excerpts(docs, max_documents, excerpt_chars, seed).toArrow()
    words = _extract_words_with_letters(sample["excerpt"])
    lengths = np.diff(words.bounds)
    doc_languages = np.array(sample["lang"].to_pylist(), object)[lengths > 0]
    languages, language_ids = np.unique(doc_languages, return_inverse=True)
    if not len(languages):
        return LanguageModel((), {}, crf.CRFModel(np.zeros((1, 1)), np.zeros((1, 1))))
    labels = np.repeat(language_ids, lengths[lengths > 0])

    lexicon: Lexicon = {}
    counts = Counter(zip(words.vocabulary[words.codes], labels.tolist()))
    for (word, label), count in counts.items():
        if count >= LEXICON_MIN_COUNT:
            lexicon.setdefault(word, []).append(label)

    rng = np.random.default_rng(seed)
    is_segment_start = ragged.run_start_mask(labels) | (
        rng.random(len(labels)) < 1 / SEGMENT_WORDS
    )
    order = np.argsort(
        rng.permutation(len(labels) + 1)[np.cumsum(is_segment_start)], kind="stable"
    )
    bounds = np.append(np.arange(0, len(labels), CHAIN_WORDS), len(labels))
    n_buckets = min(MAX_BUCKETS, MAX_WEIGHTS // len(languages))
    chains = _build_chains(
        words._replace(codes=words.codes[order], bounds=bounds), lexicon, n_buckets
    )
    crf_model = crf.fit(chains, labels[order], (len(languages), n_buckets))
    return LanguageModel(tuple(languages), lexicon, crf_model)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label each document's words as one CRF chain and aggregate them. Only ``text`` is used.

    Returns one row per document with ``doc_id``, ``lang_pred`` (the language with the largest
    expected fraction of word characters, ties broken alphabetically), ``score`` (that fraction),
    ``n_words`` and ``spans`` (runs of same-language words as end-exclusive UTF-8 byte offsets).
    Texts that are null or have no letters get ``und`` and a score of 0, as do all texts if the
    model has no languages. See :mod:`signalsieve.llm` for the handling of null ids, duplicate ids,
    extra columns and empty tables.
    """
    # Limit the chunk size, since a task holds several values per word and language in a chunk.
    chunk_bytes = 4 * ragged.CHUNK_BYTES // max(len(model.languages), 4)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _predict_batch(batch, model)
            for batch in ragged.chunk_batches(batches, "text", chunk_bytes)
        )

    return corpus.map_batches(corpus.select_texts(docs), predict, RESULT_SCHEMA)


def _sample_excerpts(
    docs: DataFrame, max_documents: int, excerpt_chars: int, seed: int
) -> DataFrame:
    labelled = docs.select("doc_id", "text", F.col("lang").cast("string"))
    labelled = corpus.deduplicate_by_key(labelled).filter(F.col("lang").isNotNull())
    lang_counts = labelled.groupBy("lang").count()
    rank = corpus.draw("doc_id", seed) * F.col("count")
    max_offset = F.greatest(F.length("text") - excerpt_chars, F.lit(0))
    start = 1 + (corpus.draw("doc_id", seed + 1) * max_offset).cast("int")
    excerpt = F.substring("text", start, excerpt_chars).alias("excerpt")
    sampled = join_lookup(labelled, lang_counts, ["lang"], "doc_id").filter(
        rank < max_documents
    )
    ranked = sampled.filter("text IS NOT NULL").select(
        rank.alias("rank"), "doc_id", "lang", excerpt
    )
    return ranked.orderBy("rank", "doc_id").limit(max_documents)


def _extract_words_with_letters(texts: ragged.Values) -> Words:
    """Return the words that contain at least one letter, as lowercase strings."""
    words = split_words(texts, NON_LETTER_BYTES, lower=True)
    vocabulary = [word.decode(errors="replace").lower() for word in words.vocabulary]
    has_letter = np.array([any(map(str.isalpha, word)) for word in vocabulary], bool)[
        words.codes
    ]
    bounds = ragged.lengths_to_bounds(has_letter)[words.bounds]
    return Words(
        np.array(vocabulary, object),
        words.codes[has_letter],
        bounds,
        words.starts[has_letter],
        words.ends[has_letter],
    )


def _extract_features(
    vocabulary: Sequence[str], lexicon: Lexicon
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the word indices and feature values for each feature type."""
    lengths = np.array([len(word) for word in vocabulary], np.int64)
    bounds = ragged.lengths_to_bounds(lengths)
    char_to_word = ragged.parent_indices(bounds)
    characters = np.frombuffer("".join(vocabulary).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    ngrams = characters
    for size in range(1, max(MAX_NGRAM_LENGTH, MAX_AFFIX_LENGTH) + 1):
        if size <= MAX_NGRAM_LENGTH:
            starts = ragged.window_starts(bounds, size)
            yield char_to_word[starts], ngrams[starts]
        if size <= MAX_AFFIX_LENGTH:
            eligible_words = np.flatnonzero(lengths >= size)
            yield eligible_words, ngrams[bounds[eligible_words]]
            yield eligible_words, ngrams[bounds[eligible_words + 1] - size]
        ngrams = combine_hashes(ngrams[:-1], characters[size:])
    lexicon_hits = [
        (i, label)
        for i, word in enumerate(vocabulary)
        for label in lexicon.get(word, ())
    ]
    word_indices, labels = np.array(lexicon_hits, np.int64).reshape(-1, 2).T
    yield word_indices, labels.astype(np.uint64)


def _build_chains(words: Words, lexicon: Lexicon, n_buckets: int) -> crf.Chains:
    word_indices, features = [], []
    for feature_type, (indices, values) in enumerate(
        _extract_features(words.vocabulary, lexicon), 1
    ):
        word_indices.append(indices)
        features.append(
            (combine_hashes(values, feature_type) % np.uint64(n_buckets)).view(np.int64)
        )
    sparse_features = (
        np.concatenate(word_indices),
        np.concatenate(features),
        len(words.vocabulary),
    )
    return crf.Chains(*sparse_features, words.codes, words.bounds)


def _predict_batch(batch: pa.RecordBatch, model: LanguageModel) -> pa.RecordBatch:
    words = _extract_words_with_letters(batch["text"])
    marginals, _ = model.field.marginals(
        _build_chains(words, model.lexicon, model.field.weights.shape[1])
    )
    doc_idx = ragged.parent_indices(words.bounds)
    word_lengths = np.array([len(word) for word in words.vocabulary], float)[
        words.codes
    ]
    scores = np.array(
        [
            np.bincount(doc_idx, word_lengths * probs, len(batch))
            for probs in marginals.T
        ]
    )
    has_prediction = (np.diff(words.bounds) > 0) & bool(model.languages)
    languages = pa.array([*model.languages, UNDETERMINED], pa.string())

    labels = marginals.argmax(axis=1)
    span_bounds = ragged.run_bounds(doc_idx, labels)
    text_start = ragged.flatten(batch["text"])[1][doc_idx[span_bounds[:-1]]]
    spans = ragged.to_struct_array(
        start=words.starts[span_bounds[:-1]] - text_start,
        end=words.ends[span_bounds[1:] - 1] - text_start,
        lang=languages.take(labels[span_bounds[:-1]]),
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang_pred": languages.take(
                np.where(has_prediction, scores.argmax(axis=0), len(languages) - 1)
            ),
            "score": has_prediction
            * scores.max(axis=0)
            / np.where(has_prediction, scores.sum(axis=0), 1),
            "n_words": np.diff(words.bounds),
            "spans": ragged.to_list_array(
                spans, np.searchsorted(span_bounds[:-1], words.bounds)
            ),
        }
    )
