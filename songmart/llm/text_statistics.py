"""Full-text statistics for quality filtering, computed as row-level Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from songmart.llm.columns import WORD_PATTERN, count_matches, let

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_digits",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3
_POSITION_BITS = 31


def text_counts(text: Column) -> Column:
    """Return a struct of `COUNT_FIELDS` for a non-null text.

    * `word_chars`: code points in words
    * `n_symbols`: characters typical of markup rather than prose
    * `n_lines`, `n_dup_lines`: lines containing a word, and how many duplicate an earlier line
    * `n_repeat_words`: words covered by a repeated trigram, including its first occurrence
    """

    def build_counts(words: Column, lines: Column) -> Column:
        count_exprs = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matches(text, _SYMBOL_PATTERN),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_ngrams(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_capitals": count_matches(text, r"\p{Lu}"),
            "n_digits": count_matches(text, "[0-9]"),
        }
        return struct(
            *(count_exprs[name].cast("long").alias(name) for name in COUNT_FIELDS)
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_counts(words, lines)),
    )


def ratio_features(counts: Column) -> dict[str, Column]:
    """Derive non-negative ratio features for quality rules from `text_counts`; 0/0 is treated as 0."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
    }


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Candidates are found by a truncated hash, which
    sorts quickly, and then verified against the actual words, so the count is exact.
    """

    def ngram_at(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(_WINDOW_WORDS)]

    def pack_hash_and_position(_: Column, position: Column) -> Column:
        return shiftleft(xxhash64(*ngram_at(position)), _POSITION_BITS) + position

    def resolve_ngram(packed: Column) -> Column:
        position = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(position)).alias("phrase"), position.alias("place")
        )

    starts = F.slice(words, 1, greatest(size(words) - (_WINDOW_WORDS - 1), lit(0)))
    packed = transform(starts, pack_hash_and_position)
    candidates = _filter_to_duplicate_keys(
        packed, lambda x: shiftright(x, _POSITION_BITS)
    )
    positions = _filter_to_duplicate_keys(
        transform(candidates, resolve_ngram), lambda x: x["phrase"]
    )["place"]
    covered = transform(
        positions, lambda position: sequence(position, position + (_WINDOW_WORDS - 1))
    )
    return size(array_distinct(flatten(covered)))


def _filter_to_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the `items` whose `key` occurs more than once. Sorting them must order them by `key`."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def has_adjacent_duplicate(item: Column, index: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, index - 1)), key(get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, has_adjacent_duplicate)

    return let(sort_array(items), keep_duplicates)
