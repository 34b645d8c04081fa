"""Tests for language identification against a reference implementation and held-out documents."""

import math
import random
from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
import regex

from songmart.llm.language import identify_languages, learn_languages
from songmart.llm.queries import document_languages, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.shops import rows_of

SYLLABLES = {"aa": "ka lo mi ne su", "bb": "sch ung ö ka tz", "cc": "при вет ми ро да"}


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    return [
        (lang, generate_text(rng, 60, SYLLABLES[lang]))
        for lang in ["bb", *SYLLABLES] * 3
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    langs, texts = zip(*training, (None, "unlabelled words"), ("aa", None))
    return learn_languages(
        with_conflicting_columns(make_documents(spark, texts, langs=langs))
    )


def reference_scores(
    word: str, training: list[tuple[str, str]], languages: list[str]
) -> list[float]:
    def extract_features(token: str, n: int) -> list[str]:
        padded = f" {token} " if n > 1 else token
        starts = range(len(padded) - n + 1)
        return [padded[i : i + n] for i in starts] if n else [token]

    for n in (0, 5, 4, 3, 2, 1):
        counts = {lang: Counter() for lang in languages}
        for lang, text in training:
            for token in regex.findall(r"[\p{L}\p{M}]+", text.lower()):
                counts[lang].update(extract_features(token, n))
        unseen_prob = (
            min(min(freqs.values()) / freqs.total() for freqs in counts.values()) / 4
        )
        if known_features := [
            f
            for f in extract_features(word, n)
            if any(freqs[f] for freqs in counts.values())
        ]:
            return [
                fmean(
                    math.log((freqs[f] / freqs.total() or unseen_prob) / unseen_prob)
                    for f in known_features
                )
                for freqs in counts.values()
            ]
    return [0.0] * len(languages)


def test_word_scores_back_off_to_shorter_ngrams(model, training):
    words = [
        "ka",
        "sch",
        "kalominesuka",
        "xxungxx",
        "приветмиродада",
        "xöx",
        "qqq",
        "zs",
    ]
    expected = [reference_scores(word, training, model.languages) for word in words]
    assert np.allclose(model.word_scores(pa.array(words)), expected, atol=1e-5)


def test_predicts_language_of_held_out_documents(spark, training_dir):
    docs = read_table(spark, training_dir, "documents")
    rows = document_languages(spark, training_dir).join(docs, "doc_id").toPandas()
    held_out = rows[rows.held_out]
    assert len(rows) == docs.count() and rows.score.between(0, 1).all()
    assert len(held_out) > 250 and (held_out.lang_pred == held_out.lang).mean() >= 0.99


def test_texts_without_letters_are_undetermined(spark, model):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS))
    rows = rows_of(identify_languages(docs, model))
    for text, (_, lang, score) in zip(EDGE_CASE_TEXTS, rows, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (lang in SYLLABLES and 0 < score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )


def test_unknown_script_tie_resolves_to_most_frequent_language(spark, model):
    rows = rows_of(
        identify_languages(make_documents(spark, ["漢字"] * 2, ids=[None, None]), model)
    )
    assert rows == [(None, "bb", pytest.approx(1 / 3))] * 2


def test_scores_long_texts_without_truncation(spark, model):
    rng = random.Random(2)
    text = (
        generate_text(rng, 100_000, SYLLABLES["aa"])
        + " "
        + generate_text(rng, 300_000, SYLLABLES["cc"])
    )
    rows = rows_of(
        identify_languages(make_documents(spark, [text, "schung" * 50_000]), model)
    )
    assert [lang for _, lang, _ in rows] == ["cc", "bb"]


def test_model_respects_max_entries(spark, training):
    langs, texts = zip(*training)
    small_model = learn_languages(
        make_documents(spark, texts, langs=langs), max_entries=400
    )
    assert 0 < sum(len(level.gains) for level in small_model.levels.values()) <= 400
    assert small_model.predict(pa.array(texts))[0].to_pylist() == list(langs)


@pytest.mark.parametrize("max_entries", [1, 400])
def test_scores_are_independent_of_in_memory_entry_limit(
    large_scale, model, training, max_entries
):
    langs, texts = zip(*training)
    small_model = learn_languages(
        make_documents(large_scale, texts, langs=langs), max_entries=max_entries
    )
    words = [
        *regex.findall(r"\p{L}+", texts[0])[:10],
        "ka",
        "kalominesuka",
        "xöx",
        "qqq",
    ]
    expected = [
        reference_scores(word, training, small_model.languages) for word in words
    ]
    assert np.allclose(small_model.word_scores(pa.array(words)), expected, atol=1e-5)

    rng = random.Random(3)
    mixed_texts = [
        generate_text(rng, 3, " ".join(SYLLABLES.values())) for _ in range(40)
    ]
    input_texts = [
        *words,
        *mixed_texts,
        *EDGE_CASE_TEXTS,
        "xöx lo xöx",
        "漢字",
        "schung" * 50_000,
    ]
    docs = make_documents(
        large_scale, input_texts, ids=[None, 1, 1, *range(len(input_texts))]
    )
    assert rows_of(identify_languages(docs, small_model)) == rows_of(
        identify_languages(docs, model)
    )


def test_handles_empty_training_and_prediction_inputs(spark, model):
    empty_docs = make_documents(spark, [])
    assert identify_languages(empty_docs, model).isEmpty()
    single_doc = make_documents(spark, ["word"])
    assert rows_of(identify_languages(single_doc, learn_languages(empty_docs))) == [
        (0, "und", 0.0)
    ]
    empty_vocab_model = learn_languages(make_documents(spark, [None, "12"]))
    assert rows_of(identify_languages(single_doc, empty_vocab_model)) == [
        (0, "en", 1.0)
    ]
