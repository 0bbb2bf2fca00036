"""A convolutional text classifier in numpy (Kim, "Convolutional Neural Networks for Sentence Classification", 2014).

Words are hashed to buckets, and each bucket has an embedding. Filters of several widths are convolved
with the embeddings, followed by a ReLU, global max pooling and a logistic output unit. A filter's
position is the index of the first word in its window; texts are zero-padded on the right.

Max pooling only propagates gradients to the window with the highest activation, so after random
initialization the few informative words in a long text would rarely be updated. Training therefore starts
with log-sum-exp pooling, which propagates gradients to every window, and anneals it towards max pooling.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import ceil, sqrt

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from leaselens.llm.arrays import RaggedArray, sizes_to_offsets

_POSITIONS_PER_BATCH = 1 << 13

# Clamp softmax exponents: smaller terms are negligible and would produce slow denormal floats.
_MIN_EXPONENT = -30


@dataclass(frozen=True)
class TrainingSettings:
    """Model and training hyperparameters. A bucket must occur in ``min_texts`` training texts to get an embedding.

    Each step clips an embedding's update to a norm of ``max_move`` and shrinks its norm by ``shrinkage`` divided
    by the square root of the number of positive examples. Only consistently useful words keep nonzero embeddings,
    which limits overfitting on small samples. ``temperatures`` holds the initial and final pooling temperatures.
    """

    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    dimensions: int = 8
    min_texts: int = 3
    steps: int = 400
    batch_size: int = 32
    max_positives: int = 4
    learning_rate: float = 0.01
    embedding_rate: float = 100.0
    max_move: float = 0.1
    shrinkage: float = 0.024
    temperatures: tuple[float, float] = (1.0, 0.005)
    seed: int = 0


@dataclass
class ConvNet:
    """The weights of a convolutional text classifier.

    Row i + 1 of ``embeddings`` corresponds to ``buckets[i]``. Row 0 is the zero vector shared by all
    out-of-vocabulary buckets, which allows 2**32 buckets and makes hash collisions rare. ``kernels``
    has shape (width, dimensions, filters); narrower filters are zero-padded to the maximum width.
    """

    buckets: pd.Index
    embeddings: np.ndarray
    kernels: np.ndarray
    kernel_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Return the probability of class 1 for texts encoded as word buckets. An empty text activates no filters."""
        token_ids = self.buckets.get_indexer(texts.values) + 1
        pooled = np.array(
            [
                self.pool(token_ids[start:end])
                for start, end in zip(texts.bounds, texts.bounds[1:])
            ]
        )
        return _sigmoid(
            (pooled.astype(float) * self.output).sum(axis=1) + self.output_bias
        )

    def pool(self, token_ids: np.ndarray) -> np.ndarray:
        """Return each filter's maximum ReLU activation over one text."""
        width, _, n_filters = self.kernels.shape
        padded = np.concatenate([token_ids, np.zeros(width - 1, token_ids.dtype)])
        pooled = np.zeros(n_filters, np.float32)
        for start in range(0, len(token_ids), _POSITIONS_PER_BATCH):
            windows = padded[
                np.arange(start, min(start + _POSITIONS_PER_BATCH, len(token_ids)))[
                    :, None
                ]
                + np.arange(width)
            ]
            inputs = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
            pooled = np.maximum(
                pooled,
                (self.kernels.reshape(-1, n_filters).T @ inputs.T).max(axis=1)
                + self.kernel_bias,
            )
        return pooled

    def loss_and_gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray, temperature: float
    ) -> tuple[float, list[np.ndarray]]:
        """Return the mean log loss and ``weights`` gradients under soft pooling, for texts as embedding indices."""
        width, dimensions, n_filters = self.kernels.shape
        # Implement the ReLU by giving each text one extra position whose activation is fixed at zero.
        sizes = np.array([len(token_ids) + 1 for token_ids in texts])
        starts = sizes_to_offsets(sizes)[:-1]
        ends = np.cumsum(sizes) - 1
        windows = np.concatenate(
            [
                sliding_window_view(np.pad(token_ids, (0, width)), width)
                for token_ids in texts
            ]
        )
        inputs = self.embeddings[windows].reshape(len(windows), -1)
        kernels = self.kernels.reshape(-1, n_filters)
        activations = kernels.T @ inputs.T + self.kernel_bias[:, None]
        activations[:, ends] = 0

        maxima = np.maximum.reduceat(activations, starts, axis=1)
        exp_scores = np.exp(
            np.maximum(
                (activations - maxima.repeat(sizes, axis=1)) / temperature,
                _MIN_EXPONENT,
            )
        )
        exp_sums = np.add.reduceat(exp_scores, starts, axis=1)
        pooled = maxima + temperature * np.log(exp_sums / sizes)
        logits = self.output @ pooled + self.output_bias

        grad_logits = ((_sigmoid(logits) - labels) / len(labels)).astype(
            exp_scores.dtype
        )
        grad_activations = exp_scores * (
            self.output[:, None] * grad_logits / exp_sums
        ).repeat(sizes, axis=1)
        grad_activations[:, ends] = 0
        grad_inputs = (
            (kernels @ grad_activations).reshape(width, dimensions, -1).swapaxes(0, 1)
        )
        grad_embeddings = [
            np.bincount(windows.T.ravel(), grad.ravel(), len(self.embeddings))
            for grad in grad_inputs
        ]
        grad_kernels = (grad_activations @ inputs).T.reshape(self.kernels.shape)
        gradients = [
            np.transpose(grad_embeddings),
            grad_kernels,
            grad_activations.sum(axis=1),
            pooled @ grad_logits,
            grad_logits.sum(),
        ]
        return np.mean(np.logaddexp(0, logits) - labels * logits), gradients

    @property
    def weights(self) -> list[np.ndarray]:
        """The trainable parameters, starting with the embeddings."""
        return [
            self.embeddings,
            self.kernels,
            self.kernel_bias,
            self.output,
            self.output_bias,
        ]


def train(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    settings: TrainingSettings = TrainingSettings(),
) -> ConvNet:
    """Train a randomly initialized network by backpropagation on texts encoded as word buckets.

    The filters and output layer use Adam and the embeddings use SGD; both learning rates decay in the second half.
    Unless both classes are present, the network predicts the smoothed prior of class 1 for every text.
    """
    rng = np.random.default_rng(settings.seed)
    network = _init_network(texts, settings, rng)
    if len(set(labels)) < 2:
        network.output[:] = 0
        network.output_bias[:] = np.log(
            (labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)
        )
        return network

    flat_token_ids = (
        network.buckets.get_indexer(np.concatenate(texts)).astype(np.int32) + 1
    )
    token_ids = np.split(
        flat_token_ids, sizes_to_offsets([len(text) for text in texts])[1:-1]
    )
    # Sample fewer positives per batch when the class is small, to avoid oversampling the same texts.
    n_positives = min(ceil(sqrt(labels.sum()) / 4), settings.max_positives)
    network.output_bias[:] = np.log(n_positives / (settings.batch_size - n_positives))
    strata = (np.flatnonzero(labels), n_positives), (
        np.flatnonzero(labels == 0),
        settings.batch_size - n_positives,
    )
    kernel_mask = network.kernels != 0
    optimizer = _Adam(network.weights[1:])
    for step, temperature in enumerate(
        np.geomspace(*settings.temperatures, settings.steps).tolist()
    ):
        batch, lr_scale = np.concatenate(
            [rng.choice(*stratum) for stratum in strata]
        ), min(1, 2 - 2 * step / settings.steps)
        _, gradients = network.loss_and_gradients(
            [token_ids[i] for i in batch], labels[batch], temperature
        )
        grad_embeddings, grad_kernels, *other_grads = gradients
        optimizer.step(
            [grad_kernels * kernel_mask, *other_grads],
            lr_scale * settings.learning_rate,
        )
        network.embeddings -= lr_scale * _clip_row_norms(
            settings.embedding_rate * grad_embeddings, settings.max_move
        )
        network.embeddings -= _clip_row_norms(
            network.embeddings, lr_scale * settings.shrinkage / sqrt(labels.sum())
        )
        network.embeddings[0] = 0
    nonzero = network.embeddings[1:].any(axis=1)
    return replace(
        network,
        buckets=network.buckets[nonzero],
        embeddings=network.embeddings[np.append(True, nonzero)],
    )


def _init_network(
    texts: Sequence[np.ndarray], settings: TrainingSettings, rng: np.random.Generator
) -> ConvNet:
    """Initialize random weights, independent of the labels. Every filter starts with a positive output weight."""
    buckets, counts = np.unique(
        np.concatenate([np.empty(0, np.uint32), *map(np.unique, texts)]),
        return_counts=True,
    )
    buckets = pd.Index(buckets[counts >= settings.min_texts])
    embeddings = 0.01 * rng.standard_normal(
        (len(buckets) + 1, settings.dimensions), np.float32
    )
    embeddings[0] = 0

    widths = np.repeat(settings.widths, settings.filters_per_width)
    kernels = rng.standard_normal(
        (widths.max(), settings.dimensions, len(widths)), np.float32
    )
    kernels *= (np.arange(widths.max())[:, None, None] < widths) / np.sqrt(
        settings.dimensions * widths
    )
    output = 0.3 * np.abs(rng.standard_normal(len(widths), np.float32))
    return ConvNet(
        buckets,
        embeddings,
        kernels,
        np.zeros_like(output),
        output,
        np.zeros(1, np.float32),
    )


def _clip_row_norms(rows: np.ndarray, max_norm: float) -> np.ndarray:
    """Clip the L2 norm of each row to ``max_norm``."""
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]
    return rows * np.divide(
        max_norm, norms, out=np.ones_like(norms), where=norms > max_norm
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class _Adam:
    """An Adam optimizer that updates weights in place, with the standard decay rates of 0.9 and 0.999."""

    def __init__(self, weights: list[np.ndarray]) -> None:
        self._weights, self._steps = weights, 0
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for weights, (first_moment, second_moment), gradient in zip(
            self._weights, self._moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
