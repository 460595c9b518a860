"""A small convolutional text classifier in NumPy (Kim, 2014).

Words are hashed, embedded and convolved with filters of several widths. Max pooling feeds each filter's top
activations to a logistic output, so a few indicative words are detected regardless of text length.
Using k-max pooling (Kalchbrenner et al., 2014) distinguishes an isolated match from repeated matches.
Longer texts have higher maxima by chance, so each activation must exceed a length-dependent threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

from inventally.llm.buffers import RaggedArray, split_words

# Prefix length used for stemming. A word's embedding is the sum of its full-word and stem hash embeddings.
STEM_LETTERS = 6

_IS_SEPARATOR = np.array(
    [value < 0x80 and not chr(value).isalnum() for value in range(256)]
)
_WINDOW_BATCH_SIZE = 2**13
_TEXT_BATCH_SIZE = 200
_TYPICAL_WORD_COUNT = 500
# Assumed positive rate among texts containing an indicative word. Set below 1 to allow for benign uses.
_INDICATIVE_POSITIVE_RATE = 0.8

Texts = Sequence[np.ndarray] | RaggedArray


@dataclass(frozen=True)
class ConvNetConfig:
    """Model and training hyperparameters. ``max_embeddings`` limits the size of the model sent to tasks."""

    dimensions: int = 12
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 6
    n_pooled: int = 4
    max_embeddings: int = 2**18
    steps: int = 600
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.3
    seed: int = 0


@dataclass
class ConvNet:
    """A fitted model. ``embeddings[i]`` corresponds to ``hashes[i]``; row 0 is a zero vector for unknown hashes."""

    hashes: np.ndarray
    embeddings: np.ndarray
    # Shape (n_filters, max_width, dimensions). Narrower filters are zero-padded.
    filters: np.ndarray
    # The next three arrays have shape (n_filters, n_pooled), ordered by activation rank.
    filter_biases: np.ndarray
    length_slopes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Predict the positive-class probability of each text, without truncation."""
        vocab_hashes, word_ids = _hash_distinct_words(texts)
        embedding_ids = self.rows_of(vocab_hashes)
        activations = [self.pool(embedding_ids[text])[0] for text in word_ids]
        return self._output(
            np.reshape(activations, (len(word_ids), *self.weights.shape)),
            word_ids.sizes,
        )[1]

    def rows_of(self, word_hashes: np.ndarray) -> np.ndarray:
        """Look up the two ``embeddings`` row indices (full word and stem) for each hashed word."""
        hashes = word_hashes.view(np.uint32).reshape(-1, 2)
        indices = np.searchsorted(self.hashes, hashes, "right") - 1
        return np.where(self.hashes[indices] == hashes, indices, 0).astype(np.int32)

    def pool(self, embedding_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's top activations for one text and the embedding ids of the matching windows."""
        (n_filters, width, _), n_pooled = self.filters.shape, self.weights.shape[1]
        n_windows = len(embedding_ids) + width - 1 + n_pooled
        padded = np.zeros((n_windows + width - 1, 2), embedding_ids.dtype)
        padded[width - 1 : width - 1 + len(embedding_ids)] = embedding_ids
        candidates = []
        for start in range(0, n_windows, _WINDOW_BATCH_SIZE):
            size = min(_WINDOW_BATCH_SIZE, n_windows - start)
            word_vectors = np.add(
                *self.embeddings.take(
                    padded[start : start + size + width - 1].T, axis=0
                )
            )
            windows = np.hstack(
                [word_vectors[shift : shift + size] for shift in range(width)]
            )
            top_values, positions = _pop_top_n(
                self.filters.reshape(n_filters, -1) @ windows.T, n_pooled
            )
            candidates.append((top_values, positions + start))
        top_values, positions = map(np.hstack, zip(*candidates))
        if len(candidates) > 1:
            top_values, candidate_indices = _pop_top_n(top_values, n_pooled)
            positions = np.take_along_axis(positions, candidate_indices, axis=1)
        return top_values, padded[positions[:, :, None] + np.arange(width)]

    def gradients(
        self, texts: Texts, labels: np.ndarray
    ) -> tuple[list, np.ndarray, np.ndarray]:
        """Return mean log loss gradients for ``dense_parameters`` and pooled embeddings, plus the embedding ids."""
        activations, embedding_ids = map(np.array, zip(*map(self.pool, texts)))
        n_words = np.array(list(map(len, texts)))
        features, scores = self._output(activations, n_words)
        errors = ((scores - labels) / len(labels)).astype(np.float32)
        activation_grads = errors[:, None, None] * self.weights * (features > 0)
        filter_grads = np.einsum(
            "tfk,tfkwhd->fwd", activation_grads, self.embeddings[embedding_ids]
        )
        threshold_grads = activation_grads.sum(axis=0), (
            activation_grads * _log_lengths(n_words)
        ).sum(axis=0)
        dense_grads = [
            filter_grads,
            *threshold_grads,
            np.tensordot(errors, features, 1),
            errors.sum(keepdims=True),
        ]
        return (
            dense_grads,
            np.einsum("tfk,fwd->tfkwd", activation_grads, self.filters)[..., None, :],
            embedding_ids,
        )

    @property
    def dense_parameters(self) -> list[np.ndarray]:
        return [
            self.filters,
            self.filter_biases,
            self.length_slopes,
            self.weights,
            self.bias,
        ]

    def _output(
        self, activations: np.ndarray, n_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(
            activations
            + self.filter_biases
            + self.length_slopes * _log_lengths(n_words),
            0,
        )
        return features, _sigmoid(
            (features * self.weights).sum(axis=(1, 2), dtype=np.float64) + self.bias
        )


def hash_words(texts: pa.Array) -> RaggedArray:
    """Hash each text's words, lowercased and without punctuation, packing two 32-bit hashes into each uint64."""
    vocab_hashes, word_ids = _hash_distinct_words(texts)
    return RaggedArray(vocab_hashes[word_ids.values], word_ids.offsets)


def fit(
    texts: Texts, labels: np.ndarray, config: ConvNetConfig = ConvNetConfig()
) -> ConvNet:
    """Train on the output of ``hash_words``. If either class is missing, the model predicts a constant score."""
    rng = np.random.default_rng(config.seed)
    widths = np.repeat(config.widths, config.filters_per_width)
    filter_mask = (widths[:, None] > np.arange(widths.max()))[:, :, None]
    model = _initialize_network(texts, labels, widths, config, rng)
    model.filters *= filter_mask
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        model.weights[:], model.bias[:] = 0, 10 if len(class_indices[1]) else -10
        return model

    # Allocate one large array: unlike thousands of small ones, its memory is returned to the OS when freed.
    sizes = list(map(len, texts))
    examples = list(RaggedArray.of_sizes(np.empty((sum(sizes), 2), np.int32), sizes))
    for example, text in zip(examples, texts):
        example[:] = model.rows_of(text)
    n_positive = max(config.batch_size // 4, 1)
    samples_per_class = config.batch_size - n_positive, n_positive
    optimizer = _Adam(model.dense_parameters)
    for step in range(config.steps):
        batch = np.concatenate(list(map(rng.choice, class_indices, samples_per_class)))
        dense_grads, embedding_grads, embedding_ids = model.gradients(
            [examples[i] for i in batch], labels[batch]
        )
        dense_grads[0] *= filter_mask
        lr_decay = 1 - step / config.steps
        optimizer.step(dense_grads, config.learning_rate * lr_decay)
        # Activations may only raise the score and length may only lower it, even beyond the lengths seen in training.
        model.weights.clip(min=0, out=model.weights)
        model.length_slopes.clip(max=0, out=model.length_slopes)
        # Plain SGD scales updates by how often a word contributes. Adam would overfit on rare words.
        np.subtract.at(
            model.embeddings,
            embedding_ids,
            config.embedding_rate * lr_decay * embedding_grads,
        )
        model.embeddings[0] = 0
    return model


def _initialize_network(
    texts: Texts,
    labels: np.ndarray,
    widths: np.ndarray,
    config: ConvNetConfig,
    rng: np.random.Generator,
) -> ConvNet:
    """Initialize small random weights, with embedding dimension 0 set to each hash's positive-class evidence.

    Max pooling only backpropagates to the top windows, so filters must start out sensitive to indicative words.
    """
    hashes, n_texts, n_positive = _count_document_frequencies(texts, labels)
    base_rate = min((n_positive.sum() + 1) / (n_texts.sum() + 2), 0.5)
    log_likelihood_ratio = n_positive * np.log(_INDICATIVE_POSITIVE_RATE / base_rate)
    log_likelihood_ratio += (n_texts - n_positive) * np.log(
        (1 - _INDICATIVE_POSITIVE_RATE) / (1 - base_rate)
    )
    vocab_indices = np.sort(
        np.argsort(-n_texts, kind="stable")[
            : min(config.max_embeddings, (n_texts > 1).sum())
        ]
    )

    embeddings = rng.normal(
        0, 0.01, (len(vocab_indices) + 1, config.dimensions)
    ).astype(np.float32)
    # One hash can reach this ratio by chance. Hashes far below it must start at zero, or they add up in long texts.
    noise_floor = np.log(len(vocab_indices) + 2)
    embeddings[1:, 0] = np.clip(
        log_likelihood_ratio[vocab_indices] / noise_floor - 0.5, 0, 1
    )
    embeddings[0] = 0
    filters = rng.normal(0, 0.1, (len(widths), widths.max(), config.dimensions))
    filters[np.arange(len(widths)), rng.integers(widths), 0] += 1
    pooled_shape = len(widths), config.n_pooled
    threshold_params = rng.uniform(-0.5, 0.1, pooled_shape), np.full(pooled_shape, -0.1)
    dense_params = (
        filters,
        *threshold_params,
        np.full(pooled_shape, 1 / len(widths)),
        np.array([-2.0]),
    )
    return ConvNet(
        np.insert(hashes[vocab_indices], 0, 0),
        embeddings,
        *(p.astype(np.float32) for p in dense_params),
    )


def _count_document_frequencies(
    texts: Texts, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes with their overall and positive-class document frequencies."""
    hashes = np.empty(0, np.uint32)
    n_texts = np.empty(0)
    n_positive = np.empty(0)
    examples = zip(texts, labels)
    while batch := [
        (np.unique(text.view(np.uint32)), label)
        for text, label in islice(examples, _TEXT_BATCH_SIZE)
    ]:
        hashes, inverse = np.unique(
            np.concatenate([hashes, *(terms for terms, _ in batch)]),
            return_inverse=True,
        )
        is_positive = np.concatenate(
            [np.full(len(terms), label) for terms, label in batch]
        )
        n_texts = np.bincount(inverse, np.append(n_texts, np.ones(len(is_positive))))
        n_positive = np.bincount(inverse, np.append(n_positive, is_positive))
    return hashes, n_texts, n_positive


class _Adam:
    def __init__(self, parameters: list[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._n_steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._n_steps += 1
        learning_rate *= np.sqrt(1 - 0.999**self._n_steps) / (1 - 0.9**self._n_steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def _pop_top_n(values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``n`` values (descending) and their indices, overwriting them with ``-inf`` in place."""
    rows = np.arange(len(values))
    top_values = np.empty((len(rows), n), values.dtype)
    top_indices = np.empty((len(rows), n), np.int64)
    for rank in range(n):
        top_indices[:, rank] = max_indices = values.argmax(axis=1)
        top_values[:, rank] = values[rows, max_indices]
        values[rows, max_indices] = -np.inf
    return top_values, top_indices


def _hash_distinct_words(texts: pa.Array) -> tuple[np.ndarray, RaggedArray]:
    """Dictionary-encode the words. Return the hashes of the distinct words and each text's indices into them."""
    words, word_offsets = split_words(RaggedArray.of_bytes(texts), _IS_SEPARATOR)
    encoded = words.to_binary().dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary.cast(pa.string())), r"[\pP\pZ\p{Cf}]", ""
    )
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(normalized, 0, STEM_LETTERS), "", "-"
    )
    word_forms = (
        form.cast(pa.binary()).to_numpy(zero_copy_only=False)
        for form in (normalized, stems)
    )
    hashes = np.column_stack(
        [
            np.fromiter(map(xxh32_intdigest, form), np.uint32, len(form))
            for form in word_forms
        ]
    )
    return hashes.view(np.uint64).ravel(), RaggedArray(
        encoded.indices.to_numpy(), word_offsets
    )


def _log_lengths(n_words: np.ndarray) -> np.ndarray:
    return np.log1p(n_words / _TYPICAL_WORD_COUNT)[:, None, None]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
