"""Identify the language of a text from its words, backing off to character n-grams.

A word in the vocabulary of any language is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its known character n-grams, using the longest n-gram
length that has a match. See Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language
Identification" (2016).

A word is a lowercased sequence of letters and combining marks.

The model retains every feature seen in training. Frequent features are broadcast, and rare ones
are looked up with a join. This split does not affect the scores.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    inline,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from songmart.llm.columns import valid_utf8_text
from songmart.llm.tasks import Batches, rebatch_by_bytes, map_batches, concat_ranges
from songmart.operators.frames import collect_at_most
from songmart.operators.salting import hot_keys, salted_lookup
from songmart.storage.scratch import Scratch

UNDETERMINED = "und"

# Grouping key for feature counts. Whole words use n-gram length 0.
_FEATURE_KEY = ["language", "length", "feature"]
_WORD_LEVEL = 0

_ENTRY_COLUMNS = ["length", "feature", "language", "gain"]

# A feature unseen in a language is treated as this many times rarer than the model's rarest.
_UNSEEN_PENALTY = 4

# Features are ranked in log-scale frequency bands, with this many bands per doubling of the count.
_BANDS_PER_DOUBLING = 8

# Number of count rows a task buffers before pre-aggregating and emitting them.
_MAX_BUFFERED_ROWS = 1_000_000


@dataclass(frozen=True)
class Frequencies:
    """Sparse (CSR) matrix of gains, where `starts` holds the entry offsets of distinct `features`.

    Each entry holds a language and its gain: the feature's log frequency in that language minus
    that of an unseen feature. Languages without the feature have no entry.
    """

    features: pa.Array
    starts: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def places(self, features: pa.Array) -> np.ndarray:
        """Return the index of each of `features`, or -1 if it is not found."""
        if not len(features):
            return np.zeros(0, np.int32)
        return pc.index_in(features, self.features).fill_null(-1).to_numpy()

    def summed_gains(
        self, features: pa.Array, word_idx: np.ndarray, shape: tuple[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the total gain per word and language, and each word's count of known features."""
        feature_idx = self.places(features)
        feature_idx, word_idx = (
            feature_idx[feature_idx >= 0],
            word_idx[feature_idx >= 0],
        )
        lengths = self.starts[feature_idx + 1] - self.starts[feature_idx]
        entries = concat_ranges(self.starts[feature_idx], lengths)
        sums = _sum_into_matrix(
            word_idx.repeat(lengths),
            self.languages[entries],
            self.gains[entries],
            shape,
        )
        return sums, np.bincount(word_idx, minlength=shape[0])


@dataclass(frozen=True)
class LanguageModel:
    """Model of `languages` (most common first) with frequencies by n-gram length in backoff order.

    Features that do not fit in `levels` are stored in `rare(length, feature, language, gain)`. A
    feature's entries are never split between the two.
    """

    languages: list[str]
    levels: dict[int, Frequencies]
    rare: DataFrame | None = None

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return each word's score per language, or all zeros if none of its letters is known.

        If the model has `rare` features, this runs a Spark job to fetch the ones the words need.
        """
        if self.rare is None:
            return self._scores(words)
        lookup_keys = self.rare.sparkSession.createDataFrame(self._lacking(words))
        return self._scores(
            words,
            self.rare.join(lookup_keys, _ENTRY_COLUMNS[:2], "left_semi").toArrow(),
        )

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language of each text and its softmax confidence."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        words, word_idx, text_idx = _tokenize_words(texts)
        sums = _sum_scores_by_text(
            self.word_scores(words), word_idx, text_idx, len(texts)
        )
        return self._best(
            sums, np.bincount(text_idx, minlength=len(texts)), _has_letter(texts)
        )

    def _scores(
        self, words: pa.Array, rare_entries: pa.Table | None = None
    ) -> np.ndarray:
        """Score `words` using `levels` and any `rare_entries` fetched for them.

        Scores are single precision so that their double-precision sums are order-independent.
        """
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        pending = np.arange(len(words))
        for length, level in self.levels.items():
            features, word_idx = _extract_ngrams(words.take(pending), length)
            tables = (
                [level]
                if rare_entries is None
                else [level, _build_frequencies(rare_entries, length)]
            )
            shape = len(pending), len(self.languages)
            sums, num_matches = map(
                sum, zip(*(t.summed_gains(features, word_idx, shape) for t in tables))
            )
            scores[pending] = sums / num_matches.clip(min=1)[:, None]
            pending = pending[num_matches == 0]
        return scores

    def _lacking(self, words: pa.Array) -> pa.Table:
        """Return each `length` and `feature` missing from `levels` that may affect word `owner`."""
        tables, pending = [], np.arange(len(words))
        for length, level in self.levels.items():
            features, word_idx = _extract_ngrams(words.take(pending), length)
            is_missing = level.places(features) < 0
            columns = [pending[word_idx], np.full(len(word_idx), length), features]
            tables.append(
                pa.table(columns, ["owner", "length", "feature"]).filter(
                    pa.array(is_missing)
                )
            )
            pending = np.delete(pending, word_idx[~is_missing])
        return pa.concat_tables(tables)

    def _best(
        self, sums: np.ndarray, word_counts: np.ndarray, has_letter: pa.Array
    ) -> tuple[pa.Array, np.ndarray]:
        # Words are far from independent, so evidence grows with the square root of the word count.
        logits = sums / np.sqrt(word_counts.clip(min=1))[:, None]
        confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        predicted = pa.array(self.languages).take(logits.argmax(axis=1))
        return pc.if_else(has_letter, predicted, UNDETERMINED), np.where(
            has_letter, confidence, 0.0
        )


def learn_languages(
    docs: DataFrame,
    max_ngram_length: int = 5,
    max_entries: int = 4_000_000,
    max_languages: int = 500,
) -> LanguageModel:
    """Train a model on the word and n-gram counts of `docs(text, lang)`, ignoring rows with nulls.

    At most `max_entries` entries, for the most frequent features of each length, are held in
    memory. The rest stay in scratch storage until the application ends. Raises an error if there
    are more than `max_languages` languages.
    """
    labelled = docs.select(valid_utf8_text(), "lang").filter(col("lang").isNotNull())
    doc_counts = collect_at_most(
        labelled.groupBy("lang").count(), max_languages, "languages"
    )
    languages = [
        lang
        for lang, _ in sorted(doc_counts, key=lambda row: (-row["count"], row.lang))
    ]
    if not languages:
        return LanguageModel([], {})
    language_idx = array_position(lit(languages), col("lang")) - 1
    lengths = [_WORD_LEVEL, *range(max_ngram_length, 0, -1)]

    scratch = Scratch(docs.sparkSession)
    word_counts = scratch.keep(
        _word_counts(labelled.select("text", language_idx.alias("language")))
    )
    counts = word_counts.unionByName(
        scratch.keep(_ngram_counts(word_counts, lengths[1:]))
    )
    norm_stats = scratch.keep(
        _compute_normalization_stats(counts, room=max_entries // len(lengths))
    )
    gain = log(col("count") / col("total") * _UNSEEN_PENALTY / col("least_share"))
    entries = counts.join(broadcast(norm_stats), ["language", "length"])
    entries = entries.withColumn("gain", gain.cast("float"))
    is_rare = col("band") <= col("rare_band")
    frequent = entries.filter(~is_rare).select(_ENTRY_COLUMNS).toArrow()
    rare = entries.filter(is_rare)
    levels = {length: _build_frequencies(frequent, length) for length in lengths}
    return LanguageModel(
        languages, levels, None if rare.isEmpty() else rare.select(_ENTRY_COLUMNS)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and a `score` from 0 to 1 for each row of `docs(doc_id, text)`.

    Predictions use the full text and nothing else. A text that is null or has no letters gets `und`
    with score 0, as does every text if the model has no languages. Ties go to the more common
    language. Duplicate rows are preserved, and other columns are ignored.

    Texts are never shuffled. If the model has rare features, their infrequent words are.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        replace(model, rare=None)
    )

    def predict(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            languages, scores = broadcast_model.value.predict(batch["text"])
            yield pa.record_batch(
                [batch["doc_id"], languages, scores], names=schema.names
            )

    def finalize_predictions(batches: Batches) -> Batches:
        for batch in batches:
            shape = len(batch), len(broadcast_model.value.languages)
            row_idx = pc.list_parent_indices(batch["gains"]).to_numpy()
            gains = (field.to_numpy() for field in batch["gains"].flatten().flatten())
            sums = batch["sums"].flatten().to_numpy().reshape(shape) + _sum_into_matrix(
                row_idx, *gains, shape
            )
            predictions = broadcast_model.value._best(
                sums, batch["size"].to_numpy(), batch["has_letter"]
            )
            yield pa.record_batch([batch["doc_id"], *predictions], names=schema.names)

    schema = (
        docs.select("doc_id").schema.add("lang_pred", "string").add("score", "double")
    )
    texts = docs.select("doc_id", valid_utf8_text())
    if model.rare is None:
        return map_batches(texts, predict, schema)

    scratch = Scratch(docs.sparkSession)
    partial_scores = scratch.keep(
        _with_unique_id(_score_frequent_words(texts, broadcast_model), "row")
    )
    unscored = partial_scores.select("row", inline("others"))
    scores = _score_rare_and_unseen_words(
        unscored.select("word"), model.rare, broadcast_model, scratch
    )
    scored = salted_lookup(unscored, scores, "word", hot_keys(unscored, "word"), "row")
    sums = scored.groupBy("row", "language").agg(
        F.sum(expr("double(gain) * times")).alias("sum")
    )
    gains = sums.groupBy("row").agg(
        collect_list(struct("language", "sum")).alias("gains")
    )
    return map_batches(
        partial_scores.drop("others").join(gains, "row", "left"),
        finalize_predictions,
        schema,
    )


def _score_frequent_words(texts: DataFrame, broadcast_model: Broadcast) -> DataFrame:
    """Return each text's frequent-word score `sums` and remaining words, `others(word, times)`."""

    def score_batches(batches: Batches) -> Batches:
        model = broadcast_model.value
        for batch in rebatch_by_bytes(batches):
            words, word_idx, text_idx = _tokenize_words(batch["text"])
            shape = len(words), len(model.languages)
            scores, num_matches = model.levels[_WORD_LEVEL].summed_gains(
                words, np.arange(len(words)), shape
            )
            pair_keys = (text_idx * len(words) + word_idx)[num_matches[word_idx] == 0]
            pair_keys, counts = np.unique(pair_keys, return_counts=True)
            row_idx, unscored_idx = np.divmod(pair_keys, max(len(words), 1))
            unscored = pa.StructArray.from_arrays(
                [words.take(unscored_idx), counts], ["word", "times"]
            )
            columns = [
                batch["doc_id"],
                _has_letter(batch["text"]),
                np.bincount(text_idx, minlength=len(batch)),
                pa.array(
                    list(_sum_scores_by_text(scores, word_idx, text_idx, len(batch)))
                ),
                pa.ListArray.from_arrays(
                    row_idx.searchsorted(np.arange(len(batch) + 1)), unscored
                ),
            ]
            yield pa.record_batch(columns, names=schema.names)

    fields_ddl = "has_letter boolean, size long, sums array<double>, "
    fields_ddl += "others array<struct<word: string, times: long>>"
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(fields_ddl)])
    return map_batches(texts, score_batches, schema)


def _score_rare_and_unseen_words(
    words: DataFrame, rare: DataFrame, broadcast_model: Broadcast, scratch: Scratch
) -> DataFrame:
    """Return the `gain` per `word` and `language` for all rare words and any unseen `words`."""

    def get_ngram_model() -> LanguageModel:
        levels = {
            n: level
            for n, level in broadcast_model.value.levels.items()
            if n != _WORD_LEVEL
        }
        return replace(broadcast_model.value, levels=levels)

    def emit_lookup_keys(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "word"):
            missing = get_ngram_model()._lacking(batch["word"].cast(pa.string()))
            word_ids = batch["owner"].take(missing["owner"].to_numpy())
            yield from missing.set_column(0, "owner", word_ids).to_batches()

    def score_with_backoff(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "word"):
            rare_entries = pa.Table.from_arrays(
                batch["fetched"].flatten().flatten(), _ENTRY_COLUMNS
            )
            rare_entries = rare_entries.group_by(
                _ENTRY_COLUMNS, use_threads=False
            ).aggregate([])
            scores = get_ngram_model()._scores(
                batch["word"].cast(pa.string()), rare_entries
            )
            word_idx, languages = scores.nonzero()
            columns = [
                batch["word"].take(word_idx),
                languages,
                scores[word_idx, languages],
            ]
            yield pa.record_batch(columns, names=["word", "language", "gain"])

    is_word = col("length") == _WORD_LEVEL
    seen = rare.filter(is_word).select(col("feature").alias("word"), "language", "gain")
    if not get_ngram_model().levels:
        return seen
    unseen = scratch.keep(
        _with_unique_id(words.join(seen, "word", "left_anti").distinct(), "owner")
    )
    lookup_keys = map_batches(
        unseen, emit_lookup_keys, "owner long, length long, feature string"
    )
    matched = lookup_keys.join(rare.filter(~is_word), ["length", "feature"])
    word_entries = matched.groupBy("owner").agg(
        collect_set(struct(*_ENTRY_COLUMNS)).alias("fetched")
    )
    enriched = unseen.join(word_entries, "owner", "left")
    return seen.union(
        map_batches(
            enriched, score_with_backoff, "word string, language long, gain float"
        )
    )


def _with_unique_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique ID column. The IDs are only stable once the result is materialized."""
    return df.withColumn(id_col, monotonically_increasing_id())


def _sum_into_matrix(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Sum `values` into a dense matrix by row and column index."""
    sums = np.bincount(rows * shape[1] + columns, values, shape[0] * shape[1])
    return sums.astype(float, copy=False).reshape(shape)


def _sum_scores_by_text(
    scores: np.ndarray, word_idx: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> np.ndarray:
    sums = [
        np.bincount(text_idx, lang_scores[word_idx], num_texts)
        for lang_scores in scores.T.copy()
    ]
    return np.column_stack(sums).astype(float, copy=False)


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\p{L}").fill_null(False)


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, and the word index and text index of each occurrence.

    Splitting on whitespace is cheap, so it runs first; the rest runs once per distinct token.
    """
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten().dictionary_encode()
    parts = pc.split_pattern_regex(pc.utf8_lower(tokens.dictionary), r"[^\p{L}\p{M}]+")
    is_word = pc.not_equal(parts.flatten(), "")
    words = parts.flatten().filter(is_word).dictionary_encode()
    counts = np.bincount(
        pc.list_parent_indices(parts).filter(is_word), minlength=len(parts)
    )
    token_idx = tokens.indices.to_numpy()
    positions = concat_ranges(
        (np.cumsum(counts) - counts)[token_idx], counts[token_idx]
    )
    text_idx = pc.list_parent_indices(token_lists).to_numpy().repeat(counts[token_idx])
    return (
        words.dictionary.cast(pa.string()),
        words.indices.to_numpy()[positions],
        text_idx,
    )


def _extract_ngrams(words: pa.Array, length: int) -> tuple[pa.Array, np.ndarray]:
    """Return all n-grams of `length` and their word indices. Words are space-padded for n >= 2."""
    if length == _WORD_LEVEL or not len(words):
        return words, np.arange(len(words))
    padding = " " if length > 1 else ""
    padded = pc.binary_join_element_wise(padding, words, padding, "")
    data = np.frombuffer(
        padded.buffers()[2], np.uint8, pc.sum(pc.binary_length(padded)).as_py()
    )
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    char_counts = pc.utf8_length(padded).to_numpy()
    counts = (char_counts - length + 1).clip(min=0)
    starts = concat_ranges(np.cumsum(char_counts) - char_counts, counts)
    sizes = char_offsets[starts + length] - char_offsets[starts]
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    content = data[concat_ranges(char_offsets[starts], sizes)]
    ngrams = pa.StringArray.from_buffers(
        len(sizes), pa.py_buffer(offsets), pa.py_buffer(content)
    )
    return ngrams, np.arange(len(words)).repeat(counts)


def _word_counts(texts: DataFrame) -> DataFrame:
    def count_words(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            words, word_idx, text_idx = _tokenize_words(batch["text"])
            pair_keys = batch["language"].to_numpy()[text_idx] * len(words) + word_idx
            pair_keys, counts = np.unique(pair_keys, return_counts=True)
            languages, pair_word_idx = np.divmod(pair_keys, max(len(words), 1))
            yield _build_count_batch(
                languages, _WORD_LEVEL, words.take(pair_word_idx), counts
            )

    return _aggregate_counts(texts, count_words)


def _ngram_counts(word_counts: DataFrame, lengths: list[int]) -> DataFrame:
    """Count n-grams from the distinct words, which are far fewer than the word occurrences."""

    def count_ngrams(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "feature"):
            languages = batch["language"].to_numpy()
            counts = batch["count"].to_numpy()
            for length in lengths:
                ngrams, word_idx = _extract_ngrams(
                    batch["feature"].cast(pa.string()), length
                )
                yield _build_count_batch(
                    languages[word_idx], length, ngrams, counts[word_idx]
                )

    return _aggregate_counts(word_counts, count_ngrams)


def _build_count_batch(
    languages: np.ndarray, length: int, features: pa.Array, counts: np.ndarray
) -> pa.RecordBatch:
    columns = [languages, np.full(len(counts), length), features, counts]
    return pa.record_batch(columns, names=[*_FEATURE_KEY, "count"])


def _aggregate_counts(
    df: DataFrame, count_fn: Callable[[Batches], Batches]
) -> DataFrame:
    """Sum the counts produced by `count_fn`, pre-aggregating within each task.

    `band` is the feature's total count across all languages, on a log scale starting at 0.
    """

    def sum_counts(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(buffer).group_by(_FEATURE_KEY, use_threads=False)
        sums = groups.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        return sums.select([*_FEATURE_KEY, "count"]).to_batches()

    def compute_partial_counts(batches: Batches) -> Batches:
        buffer = []
        for batch in count_fn(batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= _MAX_BUFFERED_ROWS:
                yield from sum_counts(buffer)
                buffer = []
        if buffer:
            yield from sum_counts(buffer)

    schema = "language long, length long, feature string, count long"
    partial_counts = map_batches(df, compute_partial_counts, schema)
    totals = partial_counts.groupBy(*_FEATURE_KEY).agg(F.sum("count").alias("count"))
    feature_total = F.sum("count").over(Window.partitionBy("length", "feature"))
    return totals.withColumn(
        "band", (log2(feature_total) * _BANDS_PER_DOUBLING).cast("int")
    )


def _compute_normalization_stats(counts: DataFrame, room: int) -> DataFrame:
    """Compute `total` per language and length, and `least_share` and `rare_band` per length.

    The bands above `rare_band` hold at most `room` entries in total.
    """
    bands = counts.groupBy("language", "length", "band").agg(
        F.sum("count").alias("total"),
        F.min("count").alias("least"),
        count("*").alias("entries"),
    )
    length_window = Window.partitionBy("length")
    exceeds_capacity = F.sum("entries").over(length_window.orderBy(desc("band"))) > room
    bands = bands.withColumn(
        "rare_band", when(exceeds_capacity, col("band")).otherwise(-1)
    )
    totals = bands.groupBy("language", "length").agg(
        F.sum("total").alias("total"),
        F.min("least").alias("least"),
        F.max("rare_band").alias("rare_band"),
    )
    return totals.select(
        "language",
        "length",
        "total",
        F.min(col("least") / col("total")).over(length_window).alias("least_share"),
        F.max("rare_band").over(length_window).alias("rare_band"),
    )


def _build_frequencies(entries: pa.Table, length: int) -> Frequencies:
    entries = entries.filter(pc.equal(entries["length"], length))
    entries = entries.sort_by([("feature", "ascending"), ("language", "ascending")])
    features = entries["feature"].combine_chunks().cast(pa.string()).dictionary_encode()
    starts = np.searchsorted(
        features.indices.to_numpy(), np.arange(len(features.dictionary) + 1)
    )
    languages = entries["language"].to_numpy().astype(np.int32)
    return Frequencies(
        features.dictionary, starts, languages, entries["gain"].to_numpy()
    )
