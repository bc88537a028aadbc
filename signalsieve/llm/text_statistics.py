"""Text quality statistics, computed as column expressions that need no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalsieve.llm import corpus

WHITESPACE = r" \t\n\x0B\f\r"
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3
POSITION_BITS = 31

# Ratio features used by the quality rules, as (numerator, denominator) columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
}
FEATURES = ("n_words", *RATIOS)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, the counts below and the :data:`RATIOS` (0 for 0 / 0).

    Words are split on ASCII whitespace. ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_digits``
    and ``n_punctuation`` count code points in those words. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words covered
    by a trigram that occurs more than once in the document.
    """
    text = F.col("text")
    words = F.array_remove(F.split(text, f"[{WHITESPACE}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]"))
    # A generator's output is evaluated once per row, no matter how often it is referenced.
    tokenized = corpus.select_texts(docs).select(
        "*",
        F.inline_outer(F.array(F.struct(words.alias("words"), lines.alias("lines")))),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": _count_matching_chars(text, SYMBOL_PATTERN),
        "n_capitals": _count_matching_chars(text, r"\p{Lu}"),
        "n_digits": _count_matching_chars(text, r"\p{Nd}"),
        "n_punctuation": _count_matching_chars(text, r"\p{P}"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    doc_counts = tokenized.select(
        "doc_id", *(c.cast("bigint").alias(name) for name, c in counts.items())
    )
    ratios = {
        name: F.coalesce(F.try_divide(*operands), F.lit(0.0))
        for name, operands in RATIOS.items()
    }
    return doc_counts.withColumns(ratios)


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _filter_to_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by that key first."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def has_adjacent_duplicate(item: Column, index: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, index - 1)), key(F.get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, has_adjacent_duplicate)

    return _evaluate_once(F.sort_array(items), filter_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorts n-grams as packed (hash, position) integers, then compares the words where hashes match.
    """

    def encode_ngram(position: Column) -> Column:
        ngram = [words[position + offset] for offset in range(REPEAT_WINDOW)]
        return F.shiftleft(F.xxhash64(*ngram), POSITION_BITS).bitwiseOR(position)

    def decode_ngram(packed: Column) -> Column:
        position = packed.bitwiseAND((1 << POSITION_BITS) - 1).cast("int")
        ngram = F.concat_ws(
            " ", *(words[position + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(ngram.alias("run"), position.alias("at"))

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    candidates = _filter_to_duplicate_keys(
        F.transform(starts, encode_ngram), lambda n: F.shiftright(n, POSITION_BITS)
    )
    duplicates = _filter_to_duplicate_keys(
        F.transform(candidates, decode_ngram), lambda item: item.run
    )
    covered_positions = F.transform(
        duplicates, lambda item: F.sequence(item.at, item.at + REPEAT_WINDOW - 1)
    )
    count = F.size(F.array_distinct(F.flatten(covered_positions)))
    return F.when(F.size(words) > REPEAT_WINDOW, count).otherwise(0)
