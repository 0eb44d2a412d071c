"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks that cover all of it. In each chunk, learned filters are
convolved over the byte embeddings and max-pooled, and a hidden layer maps the pooled values to
chunk features. The features are averaged over all chunks to produce one probability.

Filters only a few bytes wide cannot detect repeated words, so a learned repeat vector (``echo``) is
added to the embedding of any byte that starts a recently seen n-gram.
"""

import io
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, astuple, dataclass
from functools import cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 96
CHUNK_STRIDE = 88

_PADDING = 256
_VOCAB_SIZE = 257
_CHUNKS_PER_BATCH = 64
_REPEAT_NGRAM_BYTES = 8
_REPEAT_LOOKBACK = 32
_NGRAMS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class TrainingConfig:
    """Layer sizes and hyperparameters for training with Adam."""

    embedding: int = 8
    filter_width: int = 4
    filters: int = 32
    hidden: int = 32
    steps: int = 600
    texts_per_step: int = 64
    chunks_per_text: int = 3
    learning_rate: float = 0.01
    weight_decay: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class ByteCnn:
    """Model weights. ``filters`` has shape (filter width, embedding size, number of filters)."""

    embedding: np.ndarray
    echo: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each text ``data[offsets[i]:offsets[i + 1]]``.

        The last chunk is aligned to the end of its text. Texts shorter than a chunk are padded, so
        an empty text becomes a single chunk of padding.
        """
        _warm_up_blas()
        max_starts = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
        chunk_counts = -(-max_starts // CHUNK_STRIDE) + 1
        text_ids = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        chunk_ids = (
            np.arange(len(text_ids))
            - (np.cumsum(chunk_counts) - chunk_counts)[text_ids]
        )
        starts = offsets[text_ids] + np.minimum(
            chunk_ids * CHUNK_STRIDE, max_starts[text_ids]
        )
        ends = offsets[text_ids + 1]
        symbols = encode_symbols(data, offsets)
        chunk_logits = np.empty(len(text_ids))
        for batch_start in range(0, len(text_ids), _CHUNKS_PER_BATCH):
            batch = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
            pooled = self._convolve(
                self._windows(symbols, starts[batch], ends[batch])
            ).max(axis=0)
            chunk_logits[batch] = self._features(pooled) @ self.output
        return _sigmoid(
            np.bincount(text_ids, chunk_logits) / chunk_counts + self.output_bias
        )

    def to_bytes(self) -> bytes:
        stream = io.BytesIO()
        np.savez(stream, **asdict(self))
        return stream.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "ByteCnn":
        return cls(**np.load(io.BytesIO(content)))

    def _windows(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return sliding windows of symbols, with shape (positions, chunks, filter width)."""
        positions = starts + np.arange(CHUNK_BYTES)[:, None]
        chunks = symbols[np.where(positions < ends, positions, -1)]
        return sliding_window_view(chunks.astype(np.intp), len(self.filters), axis=0)

    def _convolve(self, windows: np.ndarray) -> np.ndarray:
        flat_filters = self.filters.reshape(-1, self.filters.shape[2])
        embedding_table = np.concatenate([self.embedding, self.embedding + self.echo])
        embedded = embedding_table.take(windows, axis=0).reshape(-1, len(flat_filters))
        return (embedded @ flat_filters).reshape(*windows.shape[:2], -1)

    def _features(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)

    def gradient(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        labels: np.ndarray,
    ) -> "ByteCnn":
        """Compute the gradient of the mean cross-entropy loss.

        ``starts`` has one row of chunk offsets per text.
        """
        n_texts, n_chunks = starts.shape
        windows = self._windows(symbols, starts.ravel(), np.repeat(ends, n_chunks))
        activations = self._convolve(windows)
        max_indices = activations.argmax(axis=0)
        pooled = activations.max(axis=0)
        features = self._features(pooled)
        mean_features = features.reshape(n_texts, n_chunks, -1).mean(axis=1)

        d_logit = (
            _sigmoid(mean_features @ self.output + self.output_bias) - labels
        ) / n_texts
        d_feature = np.outer(np.repeat(d_logit / n_chunks, n_chunks), self.output) * (
            features > 0
        )
        d_pooled = d_feature @ self.hidden.T
        # Only each filter's argmax window gets a gradient. Sum by position, symbol and filter.
        width, _, n_filters = self.filters.shape
        max_windows = windows[max_indices, np.arange(len(max_indices))[:, None]]
        bins = (
            np.arange(width) * 2 * _VOCAB_SIZE + max_windows
        ) * n_filters + np.arange(n_filters)[:, None]
        shape = width, 2, _VOCAB_SIZE, n_filters
        d_symbol = np.bincount(
            bins.ravel(), d_pooled.repeat(width), np.prod(shape)
        ).reshape(shape)
        d_byte = d_symbol.sum(axis=1)
        d_repeat = d_symbol[:, 1].sum(axis=1)
        return ByteCnn(
            embedding=(d_byte @ self.filters.swapaxes(1, 2)).sum(axis=0),
            echo=np.einsum("wf,wef->e", d_repeat, self.filters),
            filters=self.embedding.T @ d_byte + self.echo[:, None] * d_repeat[:, None],
            hidden=pooled.T @ d_feature,
            hidden_bias=d_feature.sum(axis=0),
            output=mean_features.T @ d_logit,
            output_bias=d_logit.sum(keepdims=True),
        )


def sample_chunks(text: bytes, count: int, seed: Sequence[int]) -> np.ndarray:
    """Sample ``count`` chunks at random offsets in a text and return their concatenated symbols."""
    symbols = encode_symbols(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    starts = np.random.default_rng(seed).integers(
        max(len(text) - CHUNK_BYTES, 0) + 1, size=count
    )
    return symbols.take(starts[:, None] + np.arange(CHUNK_BYTES), mode="clip").ravel()


def fit(
    labels: Sequence[int],
    sampler: Callable[[list[int]], Iterable[np.ndarray]],
    config: TrainingConfig = TrainingConfig(),
) -> ByteCnn:
    """Train a model on examples labelled 0 or 1, without requiring their full texts locally.

    Class-balanced batches are chosen up front for all steps. ``sampler`` receives the number of
    chunks needed per example and returns the ``sample_chunks`` output for each. If either class is
    missing, training is skipped and the model always predicts the smoothed prior of label 1.
    """
    rng = np.random.default_rng(config.seed)
    network, labels = _init_network(config, rng), np.array(labels, np.int64)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        network.output[:] = 0
        network.output_bias[:] = np.log(
            (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
        )
        return network

    per_class_shape = config.steps, config.texts_per_step // 2
    batches = np.hstack(
        [rng.choice(indices, per_class_shape) for indices in class_indices]
    )
    chunk_counts = (
        np.bincount(batches.ravel(), minlength=len(labels)) * config.chunks_per_text
    )
    symbols = np.concatenate(list(sampler(chunk_counts.tolist())))
    ranks = np.argsort(np.argsort(batches.ravel(), kind="stable")).reshape(
        *batches.shape, 1
    )
    starts = (
        ranks * config.chunks_per_text + np.arange(config.chunks_per_text)
    ) * CHUNK_BYTES
    optimizer = _Adam(list(vars(network).values()), config.weight_decay)
    ends = np.full(batches.shape[1], len(symbols))
    for step, indices in enumerate(batches):
        gradient = network.gradient(symbols, starts[step], ends, labels[indices])
        optimizer.step(
            astuple(gradient), config.learning_rate * (1 - step / config.steps)
        )
    return network


def encode_symbols(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Map each byte to its embedding table index and append one padding index.

    A byte is marked as a repeat if the n-gram it starts also starts within the preceding
    ``_REPEAT_LOOKBACK`` bytes of the same text.
    """
    symbols = np.append(data, np.uint16(_PADDING))
    ngrams = np.ndarray(
        max(0, len(data) - _REPEAT_NGRAM_BYTES + 1), np.uint64, data, strides=(1,)
    )
    for batch_start in range(0, len(ngrams), _NGRAMS_PER_BATCH):
        batch = ngrams[
            batch_start : batch_start + _NGRAMS_PER_BATCH + _REPEAT_LOOKBACK
        ].copy()
        for distance in range(1, _REPEAT_LOOKBACK + 1):
            matches = batch_start + np.flatnonzero(
                batch[distance:] == batch[:-distance]
            )
            text_ends = offsets[np.searchsorted(offsets, matches, "right")]
            repeats = (
                matches[matches + distance + _REPEAT_NGRAM_BYTES <= text_ends]
                + distance
            )
            symbols[repeats] = data[repeats] + np.uint16(_VOCAB_SIZE)
    return symbols


def _init_network(config: TrainingConfig, rng: np.random.Generator) -> ByteCnn:
    def init_weights(fan_in: int, *shape: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)

    width = config.filter_width
    embedding_dim = config.embedding
    return ByteCnn(
        embedding=init_weights(4, _VOCAB_SIZE, embedding_dim),
        echo=init_weights(1, embedding_dim),
        filters=init_weights(
            width * embedding_dim, width, embedding_dim, config.filters
        ),
        hidden=init_weights(config.filters, config.filters, config.hidden),
        hidden_bias=np.zeros(config.hidden, np.float32),
        output=init_weights(config.hidden, config.hidden),
        output_bias=np.zeros(1, np.float32),
    )


class _Adam:
    """Adam with decoupled weight decay (AdamW). Updates the weights in place."""

    def __init__(self, weights: list[np.ndarray], decay: float):
        self.weights = weights
        self.decay = decay
        self.steps = 0
        self.moments = [
            (np.zeros_like(weight), np.zeros_like(weight)) for weight in weights
        ]

    def step(self, gradients: Sequence[np.ndarray], lr: float) -> None:
        self.steps += 1
        for weight, gradient, (exp_avg, exp_avg_sq) in zip(
            self.weights, gradients, self.moments
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            scale = np.sqrt(exp_avg_sq / (1 - 0.99**self.steps)) + 1e-8
            weight -= lr * (
                exp_avg / (1 - 0.9**self.steps) / scale + self.decay * weight
            )


@cache
def _warm_up_blas() -> None:
    """Run one large matrix multiplication to warm up BLAS.

    On ARM, OpenBLAS is six times slower on thin matrices until it has multiplied a large one.
    """
    np.matmul(np.ones((512, 512), np.float32), np.ones((512, 512), np.float32))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
