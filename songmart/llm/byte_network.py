"""A small byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks that cover it completely. A convolution, max pooling and
a hidden layer produce an embedding for each chunk. The embeddings are then mean- and max-pooled
across chunks to predict one probability per text.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from songmart.llm.tasks import concat_ranges

CHUNK_BYTES = 64
OVERLAP_BYTES = 8
FILTER_BYTES = 4
FILTERS = 32
HIDDEN_UNITS = 16

# Padding token for texts shorter than one chunk.
_PAD_ID = 256

# Sized so that a batch's activations fit in the CPU cache.
_CHUNKS_PER_BATCH = 48

_TEXTS_PER_STEP = 24
_LEARNING_RATE = 0.02
_ADAM_BETA1 = 0.9
_ADAM_BETA2 = 0.99


class Network(NamedTuple):
    """Model weights. `filters[k, token_id]` holds each filter's weight for a token at offset k."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, seed: int = 0) -> "Network":
        """Initialize random weights with a zeroed output layer, so every text scores 0.5."""
        normal = np.random.default_rng(seed).normal
        weights = (
            normal(0, 0.1, (FILTER_BYTES, _PAD_ID + 1, FILTERS)),
            normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(2 * HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def with_odds_times(self, factor: float) -> "Network":
        """Return a copy of the network with its predicted odds multiplied by `factor`."""
        return self._replace(output_bias=self.output_bias + np.float32(np.log(factor)))

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        chunks, counts = chunk_texts(texts)
        pooled = np.concatenate(
            [batch.max(axis=0) for batch in self._activations(chunks)]
        )
        return self._head(pooled, counts)[-1]

    def gradient(
        self, texts: Sequence[bytes], labels: np.ndarray, sample_weights: np.ndarray
    ) -> "Network":
        """Compute the gradient of the cross-entropy loss, weighted by `sample_weights`."""
        chunks, counts = chunk_texts(texts)
        maxima = [
            (batch.max(axis=0), batch.argmax(axis=0))
            for batch in self._activations(chunks)
        ]
        pooled, max_positions = map(np.concatenate, zip(*maxima))
        embeddings, text_features, probabilities = self._head(pooled, counts)

        d_logit = (probabilities - labels) * sample_weights
        d_mean, d_max = np.split(np.outer(d_logit, self.output), 2, axis=1)
        is_max = embeddings == text_features[:, HIDDEN_UNITS:].repeat(counts, axis=0)
        tie_counts = np.add.reduceat(is_max, np.cumsum(counts) - counts, dtype=np.int64)
        d_embeddings = (d_mean / counts[:, None]).repeat(counts, axis=0)
        d_embeddings += is_max * (d_max / tie_counts).repeat(counts, axis=0)
        d_hidden = d_embeddings * (1 - embeddings**2)
        d_pooled = (d_hidden @ self.hidden.T).ravel()

        # Max pooling routes the gradient only to the bytes in each filter's argmax window.
        d_filters = np.empty_like(self.filters)
        for k, d_weights in enumerate(d_filters):
            token_ids = np.take_along_axis(chunks, max_positions + k, axis=1).astype(
                np.intp
            )
            flat_indices = (token_ids * FILTERS + np.arange(FILTERS)).ravel()
            d_weights[:] = np.bincount(flat_indices, d_pooled, d_weights.size).reshape(
                d_weights.shape
            )
        d_output = text_features.T @ d_logit, d_logit.sum(keepdims=True)
        return Network(d_filters, pooled.T @ d_hidden, d_hidden.sum(axis=0), *d_output)

    def _activations(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield convolution outputs for each batch of chunks, shaped (position, chunk, filter)."""
        num_positions = CHUNK_BYTES - FILTER_BYTES + 1
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            token_ids = chunks[start : start + _CHUNKS_PER_BATCH].T.astype(
                np.intp, order="C"
            )
            activations = self.filters[0].take(token_ids[:num_positions], axis=0)
            for k in range(1, FILTER_BYTES):
                activations += self.filters[k].take(
                    token_ids[k : k + num_positions], axis=0
                )
            yield activations

    def _head(self, pooled: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the chunk embeddings, plus the pooled features and probability of each text."""
        embeddings = np.tanh(pooled.astype(float) @ self.hidden + self.hidden_bias)
        offsets = np.cumsum(counts) - counts
        mean = np.add.reduceat(embeddings, offsets) / counts[:, None]
        text_features = np.hstack([mean, np.maximum.reduceat(embeddings, offsets)])
        logit = (text_features * self.output).sum(axis=1) + self.output_bias
        return embeddings, text_features, (1 + np.tanh(logit / 2)) / 2


def chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks as rows of token IDs, along with the number of chunks per text.

    The last chunk of each text is aligned to the end of that text, including any padding.
    """
    stride = CHUNK_BYTES - OVERLAP_BYTES
    lengths = np.array([max(len(text), CHUNK_BYTES) for text in texts])
    starts = np.cumsum(lengths) - lengths
    token_ids = np.full(lengths.sum(), _PAD_ID, np.uint16)
    for start, text in zip(starts, texts):
        token_ids[start : start + len(text)] = np.frombuffer(text, np.uint8)
    counts = (lengths - CHUNK_BYTES + stride - 1) // stride + 1
    offsets = np.minimum(
        concat_ranges(0, counts) * stride, (lengths - CHUNK_BYTES).repeat(counts)
    )
    windows = np.lib.stride_tricks.sliding_window_view(token_ids, CHUNK_BYTES)
    return windows[starts.repeat(counts) + offsets], counts


def fit(
    positives: Sequence[bytes],
    negatives: Sequence[bytes],
    steps: int,
    work: int,
    seed: int,
) -> Network:
    """Train with Adam on balanced batches of `positives` (label 1) and `negatives` (label 0).

    All `steps` are run. `work` is an approximate budget for the total bytes read: batches shrink
    to fit it, but always contain at least one text per label. Texts are never truncated.
    """
    network = Network.untrained(seed)
    rng = np.random.default_rng(seed)
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    pair_bytes = sum(
        sum(map(len, texts)) / len(texts) for texts in (positives, negatives)
    )
    num_pairs = int(np.clip(work / max(steps * pair_bytes, 1), 1, _TEXTS_PER_STEP // 2))
    for step in range(1, steps + 1):
        progress = (step - 1) / steps
        texts, labels, sample_weights = zip(
            *_sample_half_batch(negatives, 0, num_pairs, rng),
            *_sample_half_batch(positives, 1, num_pairs, rng)
        )
        grads = network.gradient(texts, np.array(labels), np.array(sample_weights))
        for weights, m, v, grad in zip(network, first_moments, second_moments, grads):
            m += (1 - _ADAM_BETA1) * (grad - m)
            v += (1 - _ADAM_BETA2) * (grad**2 - v)
            denom = np.sqrt(v / (1 - _ADAM_BETA2**step)) + 1e-6
            weights -= (
                _LEARNING_RATE * (1 - progress) * m / (1 - _ADAM_BETA1**step) / denom
            )
    return network


def _sample_half_batch(
    texts: Sequence[bytes], label: int, size: int, rng: np.random.Generator
) -> list[tuple]:
    """Sample half a batch with replacement, merging repeated draws into one weighted example."""
    draw_counts = Counter(rng.integers(len(texts), size=size).tolist())
    return [
        (texts[index], label, count / (2 * size))
        for index, count in draw_counts.items()
    ]
