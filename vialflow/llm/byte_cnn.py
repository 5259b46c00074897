"""A small byte-level convolutional network for text classification.

Bytes are embedded and convolved in overlapping chunks that cover the text. Filter activations are max-pooled
per chunk and passed through a hidden layer, then averaged over all chunks to produce one probability.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 128
# Chunks overlap by more than the filter width, so every window is fully contained in at least one chunk.
CHUNK_STRIDE = 120
FILTER_WIDTH = 5
EMBEDDING_SIZE = 8
NUM_FILTERS = 32
HIDDEN_UNITS = 32
# This byte never occurs in UTF-8.
PADDING = b"\xff"
CHUNK_BATCH_SIZE = 64

TEXTS_PER_STEP = 32
CHUNKS_PER_STEP = 4
LEARNING_RATE = 0.01
AUGMENTED_TEXT_FRACTION = 0.75
# Augment only during this initial fraction of steps, so later steps can learn that gibberish is also a signal.
AUGMENTED_STEP_FRACTION = 0.5
LETTERS = np.frombuffer(string.ascii_letters.encode(), np.uint8).reshape(2, -1)
SYMBOLS = np.frombuffer(string.punctuation.encode().translate(None, b".,"), np.uint8)


class NetworkWeights(NamedTuple):
    """Network weights, ordered from input layer to output layer."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def chunk_text(text: bytes) -> np.ndarray:
    """Split ``text`` into overlapping chunks, one per row. The last chunk is end-aligned; short texts are padded."""
    data = np.frombuffer(text.ljust(CHUNK_BYTES, PADDING), np.uint8)
    last_offset = len(data) - CHUNK_BYTES
    return sliding_window_view(data, CHUNK_BYTES)[
        [*range(0, last_offset, CHUNK_STRIDE), last_offset]
    ]


def predict_probability(network: NetworkWeights, text: bytes) -> float:
    """Return the positive-class probability for the full ``text``."""
    chunks = chunk_text(text)
    hidden_sum = np.zeros(HIDDEN_UNITS)
    for start in range(0, len(chunks), CHUNK_BATCH_SIZE):
        _, feature_maps = _convolve(network, chunks[start : start + CHUNK_BATCH_SIZE])
        hidden_sum += _hidden_activations(network, feature_maps.max(axis=0)).sum(axis=0)
    return float(
        _sigmoid(hidden_sum / len(chunks) @ network.output + network.output_bias[0])
    )


def init_network(seed: int) -> NetworkWeights:
    """Initialize a network with a zeroed output layer, so it predicts 0.5 for every text."""
    rng = np.random.default_rng(seed)
    fan_in = FILTER_WIDTH * EMBEDDING_SIZE
    weights = (
        rng.normal(0, 0.5, (256, EMBEDDING_SIZE)),
        rng.normal(0, fan_in**-0.5, (fan_in, NUM_FILTERS)),
        rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.zeros(1),
    )
    return NetworkWeights(*(array.astype(np.float32) for array in weights))


def train(
    negatives: Sequence[np.ndarray],
    positives: Sequence[np.ndarray],
    steps: int,
    seed: int,
) -> NetworkWeights:
    """Train a network on chunked example texts using Adam and class-balanced batches."""
    rng = np.random.default_rng(seed)
    network = init_network(seed)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    per_class = TEXTS_PER_STEP // 2
    labels = np.repeat(np.float32([0, 1]), per_class)
    for step in range(1, steps + 1):
        texts = [
            examples[i]
            for examples in (negatives, positives)
            for i in rng.integers(len(examples), size=per_class)
        ]
        batch = np.stack(
            [
                chunks[rng.integers(len(chunks), size=CHUNKS_PER_STEP)]
                for chunks in texts
            ]
        )
        if step <= AUGMENTED_STEP_FRACTION * steps:
            _augment_batch(batch, rng)
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(
            network,
            compute_gradients(network, batch, labels),
            first_moments,
            second_moments,
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


def compute_gradients(
    network: NetworkWeights, batch: np.ndarray, labels: np.ndarray
) -> NetworkWeights:
    """Compute gradients of the mean cross-entropy loss on ``batch``, which has shape (texts, chunks, bytes)."""
    n_texts, chunks_per_text, _ = batch.shape
    chunks = batch.reshape(-1, CHUNK_BYTES)
    windows, feature_maps = _convolve(network, chunks)
    pooled = feature_maps.max(axis=0)
    max_positions = feature_maps.argmax(axis=0)
    hidden = _hidden_activations(network, pooled)
    mean_hidden = hidden.reshape(n_texts, chunks_per_text, -1).mean(axis=1)

    grad_logits = (
        _sigmoid(mean_hidden @ network.output + network.output_bias) - labels
    ) / n_texts
    grad_hidden = np.outer(
        grad_logits.repeat(chunks_per_text) / chunks_per_text, network.output
    ) * (hidden > 0)
    grad_pooled = grad_hidden @ network.hidden.T
    # Max pooling propagates the gradient only to each filter's argmax window.
    chunk_indices = np.arange(len(chunks))[:, None]
    grad_filters = np.einsum(
        "cfw,cf->wf", windows[max_positions, chunk_indices], grad_pooled
    )
    window_bytes = chunks[
        chunk_indices[..., None], max_positions[..., None] + np.arange(FILTER_WIDTH)
    ].ravel()
    grad_bytes = (grad_pooled[..., None] * network.filters.T).reshape(
        -1, EMBEDDING_SIZE
    )
    grad_embedding = np.stack(
        [np.bincount(window_bytes, column, 256) for column in grad_bytes.T], axis=1
    )
    return NetworkWeights(
        grad_embedding,
        grad_filters,
        pooled.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        grad_logits @ mean_hidden,
        grad_logits.sum(keepdims=True),
    )


def _augment_batch(batch: np.ndarray, rng: np.random.Generator) -> None:
    """Randomly remap letters and symbols in some texts, in place, so the model learns structure, not vocabulary."""
    for text_index in np.flatnonzero(rng.random(len(batch)) < AUGMENTED_TEXT_FRACTION):
        byte_map = np.arange(256, dtype=np.uint8)
        permutation = rng.permutation(LETTERS.shape[1])
        byte_map[LETTERS] = LETTERS[:, permutation]
        byte_map[SYMBOLS] = rng.permutation(SYMBOLS)
        batch[text_index] = byte_map[batch[text_index]]


def _convolve(
    network: NetworkWeights, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedded windows and their feature maps, both indexed by position and then by chunk."""
    embedded = network.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
    views = sliding_window_view(embedded, FILTER_WIDTH * EMBEDDING_SIZE, axis=1)[
        :, ::EMBEDDING_SIZE
    ]
    windows = np.ascontiguousarray(views.swapaxes(0, 1))
    feature_maps = windows.reshape(-1, windows.shape[2]) @ network.filters
    return windows, feature_maps.reshape(-1, len(chunks), NUM_FILTERS)


def _hidden_activations(network: NetworkWeights, pooled: np.ndarray) -> np.ndarray:
    return np.maximum(pooled @ network.hidden + network.hidden_bias, 0)


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logit / 2)
