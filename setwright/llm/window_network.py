"""A small neural network that predicts a token from its context window, with backpropagation.

The concatenated context embeddings feed a single hidden layer. The output is a two-level hierarchical softmax that
predicts a token class and then a token within that class. This is exact and much cheaper than a full softmax.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Each half of a word's hash indexes an embedding row, so words that collide on one row still differ in the other.
_ROW_BITS = 15
HASH_BITS = 2 * _ROW_BITS

# Approximate number of output rows per update, so that their weights and gradients are still in the CPU cache.
_UPDATE_ROWS = 400
_CACHE_LINE_BYTES = 64


class _Layers(NamedTuple):
    """Per-layer views into a flat parameter or gradient vector.

    ``outputs`` has one row per token followed by one row per class, with the bias in the last column.
    """

    embeddings: np.ndarray
    hidden: np.ndarray
    outputs: np.ndarray
    hashed: np.ndarray


# Receives a layer name, distinct row indices and their gradients. May overwrite the gradients.
_GradientCallback = Callable[[str, slice | np.ndarray, np.ndarray], None]
# One softmax: its output slice, its example slice, and a matrix with a value per (example, output) pair.
_Block = tuple[slice, slice, np.ndarray]


class WindowNetwork:
    """The network architecture. Weights are stored in one flat vector so that tasks can copy, update and average them.

    Token IDs are assigned by descending frequency, with one extra ID reserved for padding. When a context token is
    shared by many words, the hash of the actual word is packed above the 32-bit token ID.
    """

    def __init__(
        self,
        frequencies: np.ndarray,
        context_size: int,
        embedding_size: int,
        hidden_size: int,
        n_classes: int,
    ):
        self._frequencies = frequencies
        # Binning tokens into classes of equal total sqrt(frequency) keeps the softmax small for a typical token.
        cumulative_mass = np.cumsum(np.sqrt(frequencies))
        last_tokens = np.searchsorted(
            cumulative_mass, np.linspace(0, cumulative_mass[-1], n_classes + 1)[1:]
        )
        self._class_bounds = np.unique([0, *last_tokens + 1])
        self._class_sizes = class_sizes = np.diff(self._class_bounds)
        self._class_of = np.repeat(
            np.arange(len(class_sizes), dtype=np.int16), class_sizes
        )
        n_outputs = len(frequencies) + len(class_sizes)
        self._softmax_outputs = [
            slice(*bounds)
            for bounds in pairwise([*self._class_bounds.tolist(), n_outputs])
        ]
        self._largest_softmax = max(*class_sizes.tolist(), len(class_sizes))
        self._shapes = [
            (len(frequencies) + 1, embedding_size),
            (context_size * embedding_size, hidden_size),
            (n_outputs, hidden_size + 1),
            (1 << _ROW_BITS, embedding_size),
        ]
        self._layer_bounds = [0, *np.cumsum(np.prod(self._shapes, axis=1)).tolist()]

    def initial_parameters(self, seed: int) -> np.ndarray:
        """Return initial weights equivalent to the unigram model: the output layer is zero except for its biases."""
        parameters = np.zeros(sum(map(np.prod, self._shapes)), np.float32)
        layers = self.layers(parameters)
        rng = np.random.default_rng(seed)
        frequencies = np.concatenate(
            [self._frequencies, np.bincount(self._class_of, self._frequencies)]
        )
        layers.outputs[:, -1] = np.log(frequencies / self._frequencies.sum())
        layers.embeddings[:] = rng.normal(0, 0.3, layers.embeddings.shape)
        layers.hidden[:] = rng.normal(
            0, len(layers.hidden) ** -0.5, layers.hidden.shape
        )
        return parameters

    def log_probabilities(
        self,
        parameters: np.ndarray,
        context_ids: np.ndarray,
        targets: np.ndarray,
        gradient: "np.ndarray | AdaGrad | None" = None,
    ) -> np.ndarray:
        """Return the log-probability of each target given its row of context tokens.

        If ``gradient`` is a vector, accumulate the gradient of their sum into it. If it is an optimizer, take one step.
        """
        layers = self.layers(parameters)
        class_order = self._class_of.take(targets).argsort(kind="stable")
        context_ids = context_ids.take(class_order, axis=0).ravel()
        targets = targets.take(class_order)
        tokens, (positions, rows) = context_ids & 0xFFFFFFFF, _get_hashed_row_indices(
            context_ids
        )
        context = _embed_tokens(layers, tokens, positions, rows).reshape(
            len(targets), -1
        )
        hidden = np.ones((len(targets), layers.outputs.shape[1]), np.float32)
        np.matmul(context, layers.hidden, out=hidden[:, :-1])
        np.maximum(hidden, np.zeros(hidden.shape, np.float32), out=hidden)
        log_probs = np.empty(len(targets))
        log_probs[class_order], errors = self._predict(
            layers.outputs, hidden, targets, with_errors=gradient is not None
        )
        if gradient is None:
            return log_probs

        update = (
            gradient.ascend
            if isinstance(gradient, AdaGrad)
            else partial(_accumulate_gradients, self.layers(gradient))
        )
        hidden_grads = self._through_outputs(layers.outputs, hidden, errors, update)
        del errors, hidden
        weight_grads = context.T @ hidden_grads
        grads = np.matmul(hidden_grads, layers.hidden.T, out=context).reshape(
            len(tokens), -1
        )
        update("hidden", slice(None), weight_grads)
        update(
            "hashed",
            *_sum_by_row(
                rows,
                grads.take(np.concatenate([positions, positions]), axis=0),
                1 << _ROW_BITS,
            )
        )
        update("embeddings", *_sum_by_row(tokens, grads, len(layers.embeddings)))
        return log_probs

    def layers(self, vector: np.ndarray) -> _Layers:
        """Split a flat vector with one value per weight into per-layer views."""
        parts = (vector[start:end] for start, end in pairwise(self._layer_bounds))
        return _Layers(
            *(part.reshape(shape) for shape, part in zip(self._shapes, parts))
        )

    def _predict(
        self,
        weights: np.ndarray,
        hidden: np.ndarray,
        targets: np.ndarray,
        with_errors: bool,
    ) -> tuple[np.ndarray, list[_Block]]:
        """Return log-probabilities for targets sorted by class, plus all logit gradients if ``with_errors`` is set."""
        softmax_slices, sizes, target_indices = self._choices(targets)
        starts = sizes.cumsum() - sizes
        target_indices += starts
        # Pack all softmaxes into one array, because NumPy's per-call overhead exceeds the work for a single class.
        scores = np.empty(starts[-1] + sizes[-1], np.float32)
        blocks = []
        end = 0
        for outputs, examples in softmax_slices:
            n_examples = examples.stop - examples.start
            n_outputs = outputs.stop - outputs.start
            start, end = end, end + n_examples * n_outputs
            block = scores[start:end].reshape(n_examples, n_outputs)
            blocks.append(
                (outputs, examples, hidden[examples].dot(weights[outputs].T, block))
            )
        scores -= np.maximum.reduceat(scores, starts).repeat(sizes)
        target_logits = scores.take(target_indices)
        totals = np.add.reduceat(np.exp(scores, out=scores), starts)
        target_logits -= np.log(totals)
        log_probs = np.add(
            target_logits[: len(targets)], target_logits[len(targets) :], dtype=float
        )
        if not with_errors:
            return log_probs, []
        scores *= (-1 / totals).repeat(sizes)
        scores[target_indices] += 1
        return log_probs, blocks

    def _through_outputs(
        self,
        weights: np.ndarray,
        hidden: np.ndarray,
        errors: list[_Block],
        update: _GradientCallback,
    ) -> np.ndarray:
        """Pass the output layer's gradients to ``update`` and return the hidden layer's pre-activation gradients."""
        token_grads = np.empty_like(hidden)
        hidden_grads = np.empty_like(hidden)
        pending_grads = np.empty(
            (_UPDATE_ROWS + self._largest_softmax, hidden.shape[1]), np.float32
        )
        start_row = 0
        for outputs, examples, block in errors:
            is_last = outputs.stop == len(weights)
            n_pending = outputs.stop - start_row
            block.dot(
                weights[outputs], hidden_grads if is_last else token_grads[examples]
            )
            block.T.dot(
                hidden[examples], pending_grads[outputs.start - start_row : n_pending]
            )
            if is_last or n_pending >= _UPDATE_ROWS:
                update(
                    "outputs", slice(start_row, outputs.stop), pending_grads[:n_pending]
                )
                start_row = outputs.stop
        hidden_grads += token_grads
        hidden_grads *= hidden > 0
        return hidden_grads[:, :-1]

    def _choices(
        self, targets: np.ndarray
    ) -> tuple[list[tuple[slice, slice]], np.ndarray, np.ndarray]:
        """Return the output and example slices of each softmax, for targets sorted by class.

        Also return the softmax size and target index for every token prediction, followed by every class prediction.
        """
        classes = self._class_of.take(targets).astype(np.intp)
        bounds = classes.searchsorted(np.arange(len(self._class_bounds))).tolist()
        softmax_slices = list(
            zip(
                self._softmax_outputs,
                [*map(slice, bounds, bounds[1:]), slice(0, len(targets))],
            )
        )
        sizes = np.concatenate(
            [
                self._class_sizes.take(classes),
                np.full(len(targets), len(self._class_sizes)),
            ]
        )
        return (
            softmax_slices,
            sizes,
            np.concatenate([targets - self._class_bounds.take(classes), classes]),
        )


class AdaGrad:
    """AdaGrad gradient ascent on a copy of a network's ``parameters``, with sparse embedding updates."""

    def __init__(
        self, network: WindowNetwork, parameters: np.ndarray, learning_rate: float
    ):
        self.parameters = _copy_cache_aligned(parameters)
        self._weights = network.layers(self.parameters)
        self._squares = network.layers(_copy_cache_aligned(np.ones_like(parameters)))
        self._rate = np.float32(learning_rate)

    def ascend(self, layer: str, rows: slice | np.ndarray, slopes: np.ndarray) -> None:
        """Apply a gradient ascent step to distinct ``rows`` of a layer. Overwrites the gradients in ``slopes``."""
        weights = getattr(self._weights, layer)
        accumulator = getattr(self._squares, layer)
        is_slice = isinstance(rows, slice)
        sum_squares = accumulator[rows] if is_slice else accumulator.take(rows, axis=0)
        scratch = slopes * slopes
        sum_squares += scratch
        slopes *= self._rate
        slopes /= np.sqrt(sum_squares, out=scratch)
        if is_slice:
            weights[rows] += slopes
        else:
            _put_rows(accumulator, rows, sum_squares)
            del sum_squares, scratch
            slopes += weights.take(rows, axis=0)
            _put_rows(weights, rows, slopes)


def _accumulate_gradients(
    gradient: _Layers, layer: str, rows: slice | np.ndarray, slopes: np.ndarray
) -> None:
    getattr(gradient, layer)[rows] += slopes


def _embed_tokens(
    layers: _Layers, tokens: np.ndarray, positions: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Look up each token's embedding, adding two hashed embedding ``rows`` at each of the given ``positions``."""
    context = layers.embeddings.take(tokens, axis=0)
    word_embeddings = layers.hashed.take(rows[: len(positions)], axis=0)
    word_embeddings += layers.hashed.take(rows[len(positions) :], axis=0)
    word_embeddings += context.take(positions, axis=0)
    _put_rows(context, positions, word_embeddings)
    return context


def _copy_cache_aligned(vector: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so that reading one embedding does not load two cache lines."""
    buffer = np.empty(vector.nbytes + _CACHE_LINE_BYTES, np.uint8)
    aligned = buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][: vector.nbytes].view(
        vector.dtype
    )
    aligned[:] = vector
    return aligned


def _get_hashed_row_indices(context_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of tokens with a word hash and their row indices: all high halves, then all low halves."""
    positions = (context_ids > 0xFFFFFFFF).nonzero()[0]
    hashes = context_ids.take(positions) >> 32
    return positions, np.concatenate(
        [hashes >> _ROW_BITS, hashes & ((1 << _ROW_BITS) - 1)]
    )


def _sum_by_row(
    rows: np.ndarray, values: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``rows`` and their summed values. Scatter-adds only duplicates, overwriting ``values``."""
    positions = np.arange(len(rows), dtype=np.int32)
    first_position_by_row = np.empty(n_rows, np.int32)
    first_position_by_row.put(rows[::-1], positions[::-1])
    first_positions = first_position_by_row.take(rows)
    unique_idx = (first_positions == positions).nonzero()[0]
    duplicate_idx = (first_positions != positions).nonzero()[0]
    # Indexing single elements is several times faster than indexing rows, and a complex element holds two floats.
    matrix = values if values.shape[1] % 2 else values.view(np.complex64)
    target_idx = first_positions.take(duplicate_idx).astype(np.intp)
    for sums, duplicate_values in zip(matrix.T, matrix.take(duplicate_idx, axis=0).T):
        np.add.at(sums, target_idx, duplicate_values)
    return rows.take(unique_idx), values.take(unique_idx, axis=0)


def _put_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Faster equivalent of ``matrix[rows] = values`` that copies each row as a single element."""
    row_dtype = np.dtype((np.void, matrix.shape[1] * matrix.itemsize))
    matrix.view(row_dtype).put(rows, values.view(row_dtype))
