"""Tests for the quality classifier: finite-difference gradient checks and held-out scoring."""

import random

import numpy as np
import pytest

from songmart.llm import quality_classifier
from songmart.llm.byte_network import CHUNK_BYTES, FILTER_BYTES, Network, chunk_texts
from songmart.llm.quality_classifier import score_quality, train_classifier
from songmart.llm.queries import quality_scores, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.shops import rows_of

LABEL_SCHEMA = "doc_id long, quality int"


def test_chunks_cover_every_convolution_window():
    for length in range(FILTER_BYTES, 256):
        chunks, counts = chunk_texts([b"", bytes(range(length))])
        starts = chunks[1:, : CHUNK_BYTES - FILTER_BYTES + 1]
        assert counts.tolist() == [1, len(starts)]
        assert set(starts.ravel()) >= set(range(length - FILTER_BYTES + 1))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(
        *(rng.normal(0, 0.2, weights.shape) for weights in Network.untrained())
    )
    texts = [rng.bytes(300), b"", b"ab" * 100, rng.bytes(70)]
    labels = np.array([1, 0, 1, 0])

    def compute_loss(layer: str, delta: np.ndarray) -> float:
        probs = network._replace(
            **{layer: getattr(network, layer) + delta}
        ).probabilities(texts)
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for layer, grad in (
        network.gradient(texts, labels, np.full(4, 1 / 4))._asdict().items()
    ):
        step = rng.normal(0, 1e-7, grad.shape)
        central_difference = (
            compute_loss(layer, step) - compute_loss(layer, -step)
        ) / 2
        assert central_difference == pytest.approx((grad * step).sum(), rel=1e-4, abs=0)


def test_classifies_held_out_documents(spark, training_dir):
    scores = quality_scores(spark, training_dir)
    rows = scores.join(read_table(spark, training_dir, "labels"), "doc_id").toPandas()
    held_out = rows[rows.held_out]
    recall_by_label = (
        (held_out.predicted == held_out.quality).groupby(held_out.quality).mean()
    )
    assert recall_by_label[1] >= 0.97 and recall_by_label[0] >= 0.8
    assert (rows.predicted == (rows.score >= 0.7)).all()


def test_detects_low_quality_content_at_end_of_long_text(spark):
    rng = random.Random(2)
    clean = [generate_text(rng, 60) for _ in range(30)]
    # Synthetic low-quality texts.
    low_quality = [text.replace(" ", " $$ ") for text in clean]
    labels = table(
        spark, [(i, int(i < 30)) for i in range(60)] + [(0, None), (1, 7)], LABEL_SCHEMA
    )
    train_docs = with_conflicting_columns(make_documents(spark, clean + low_quality))
    network = train_classifier(train_docs, labels, steps=60)
    long_clean = generate_text(rng, 50_000)
    texts = [*EDGE_CASE_TEXTS, long_clean, long_clean + low_quality[0] * 5000]
    docs = with_conflicting_columns(
        make_documents(spark, texts * 2, ids=[*range(len(texts))] * 2)
    )
    scores = [score for _, score in rows_of(score_quality(docs, network))]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[::2] == scores[1::2] and scores[0] == scores[2]
    assert scores[-3] > 0.9 and scores[-1] < 0.1


def test_training_sample_respects_limits_without_truncating_texts(spark, monkeypatch):
    fit_calls = []
    monkeypatch.setattr(
        quality_classifier,
        "fit",
        lambda *args: fit_calls.append(args[:2]) or Network.untrained(),
    )
    docs = make_documents(spark, ["g" * 10] * 100 + ["p" * 100] * 100 + ["p" * 5000])
    labels = table(spark, [(i, int(i < 100)) for i in range(300)], LABEL_SCHEMA)
    train_classifier(docs, labels, max_rows=40, max_bytes=1000)
    assert fit_calls == [([b"g" * 10] * 20, [b"p" * 100] * 5)]


def test_runs_all_training_steps_regardless_of_text_length(spark, monkeypatch):
    batches, original_gradient = [], Network.gradient
    monkeypatch.setattr(
        Network,
        "gradient",
        lambda *args: batches.append(args[1]) or original_gradient(*args),
    )
    clean = [generate_text(random.Random(seed), 150) for seed in range(12)]
    # Append synthetic low-quality texts.
    texts = clean + [text.replace(" ", " $$ ") for text in clean]
    labels = table(spark, [(i, int(i < 12)) for i in range(0, 24, 2)], LABEL_SCHEMA)
    network = train_classifier(make_documents(spark, texts), labels, max_bytes=20_000)
    encoded_texts = [text.encode() for text in texts]
    assert len(batches) == 400 and all(
        set(batch) <= set(encoded_texts) for batch in batches
    )
    assert network.probabilities(encoded_texts) == pytest.approx(
        [1] * 12 + [0] * 12, abs=0.1
    )


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(0, 1), (1, 1), (9, 0)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = make_documents(spark, ["some", None])
    network = train_classifier(docs, table(spark, labels, LABEL_SCHEMA))
    assert rows_of(score_quality(docs, network)) == [
        (i, pytest.approx(score)) for i in (0, 1)
    ]


def test_empty_input_returns_no_scores(spark):
    empty_docs = make_documents(spark, [])
    network = train_classifier(empty_docs, table(spark, [(1, 1)], LABEL_SCHEMA))
    assert score_quality(empty_docs, network).isEmpty()
