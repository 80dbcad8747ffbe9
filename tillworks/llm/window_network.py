"""A small network that predicts a masked token from its left and right context.

Tokens are mapped to *symbols* in a square grid. The network predicts the row, and then the column given the row,
so each prediction is exactly normalised at the cost of two small softmaxes (a two-level hierarchical softmax).
"""

import numpy as np

from tillworks.llm.arrays import lengths_to_offsets, concat_ranges
from tillworks.llm.training import Weights, scatter_add_rows

SYMBOL_GRID_SIZE = 48
NUM_SYMBOLS = SYMBOL_GRID_SIZE * SYMBOL_GRID_SIZE

# Pads context windows that extend past either end of a text.
_PADDING_SYMBOL = NUM_SYMBOLS


def initial_weights(
    symbol_counts: np.ndarray, reach: int, width: int, hidden: int, seed: int
) -> Weights:
    """Initialise a network with ``reach`` context tokens per side to the unigram distribution of ``symbol_counts``."""
    weights = Weights(
        {
            "embedding": (NUM_SYMBOLS + 1, width),
            "hidden": (hidden, 2 * reach * width),
            "hidden_bias": (hidden, 1),
            "row": (SYMBOL_GRID_SIZE, hidden),
            "row_bias": (SYMBOL_GRID_SIZE, 1),
            "row_gate": (hidden, SYMBOL_GRID_SIZE),
            "column": (SYMBOL_GRID_SIZE, hidden),
            "column_bias": (SYMBOL_GRID_SIZE, SYMBOL_GRID_SIZE),
        }
    )
    rng = np.random.default_rng(seed)
    weights["embedding"] = rng.normal(0, 0.1, weights.shapes["embedding"])
    weights["hidden"] = rng.normal(
        0, (2 * reach * width) ** -0.5, weights.shapes["hidden"]
    )
    weights["row_gate"] = rng.choice([-1, 1], weights.shapes["row_gate"])
    grid = symbol_counts.reshape(SYMBOL_GRID_SIZE, SYMBOL_GRID_SIZE)
    weights["row_bias"] = np.log(grid.sum(axis=1, keepdims=True) / grid.sum())
    weights["column_bias"] = np.log(grid / grid.sum(axis=1, keepdims=True)).T
    return weights


def build_context_windows(
    weights: Weights,
    symbols: np.ndarray,
    lengths: np.ndarray,
    indices: np.ndarray | slice,
) -> np.ndarray:
    """Return the context of each token at ``indices``, excluding the token. ``lengths`` is each text's token count."""
    reach = weights.shapes["hidden"][1] // weights.shapes["embedding"][1] // 2
    positions = concat_ranges(lengths_to_offsets(lengths + reach)[:-1] + reach, lengths)
    padded = np.full(len(symbols) + reach * (len(lengths) + 1), _PADDING_SYMBOL)
    padded[positions] = symbols
    return padded[positions[indices, None] + np.r_[-reach:0, 1 : reach + 1]]


def _forward(
    weights: Weights, contexts: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the layer activations. All but the input have one column per token, which makes reductions fast."""
    inputs = weights["embedding"].take(contexts, axis=0).reshape(len(contexts), -1)
    hidden = np.tanh(weights["hidden"] @ inputs.T + weights["hidden_bias"])
    gates = weights["row_gate"].take(rows, axis=1)
    row_logits = weights["row"] @ hidden + weights["row_bias"]
    column_logits = weights["column"] @ (hidden * gates) + weights["column_bias"].take(
        rows, axis=1
    )
    return inputs, hidden, gates, row_logits, column_logits


def log_probabilities(
    weights: Weights, contexts: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    """Return the log-probability of each of ``symbols`` given its context window."""
    rows, columns = np.divmod(symbols, SYMBOL_GRID_SIZE)
    log_probs = np.zeros(len(symbols))
    for logits, targets in zip(_forward(weights, contexts, rows)[-2:], (rows, columns)):
        logits -= logits.max(axis=0)
        log_probs += logits[targets, np.arange(len(targets))]
        log_probs -= np.log(np.exp(logits, out=logits).sum(axis=0))
    return log_probs


def _softmax_error(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    error = np.exp(logits - logits.max(axis=0))
    error /= error.sum(axis=0) * len(targets)
    error[targets, np.arange(len(targets))] -= 1 / len(targets)
    return error


def compute_gradient(
    weights: Weights, contexts: np.ndarray, symbols: np.ndarray
) -> Weights:
    """Compute the gradient of the mean negative log-likelihood of ``symbols``."""
    rows, columns = np.divmod(symbols, SYMBOL_GRID_SIZE)
    inputs, hidden, gates, row_logits, column_logits = _forward(weights, contexts, rows)
    row_error = _softmax_error(row_logits, rows)
    column_error = _softmax_error(column_logits, columns)
    gated_error = weights["column"].T @ column_error
    hidden_error = (weights["row"].T @ row_error + gated_error * gates) * (
        1 - hidden**2
    )
    row_one_hot = np.eye(SYMBOL_GRID_SIZE, dtype=np.float32)[rows]

    grads = Weights(weights.shapes)
    grads["column"], grads["column_bias"] = (
        column_error @ (hidden * gates).T,
        column_error @ row_one_hot,
    )
    grads["row_gate"] = (gated_error * hidden) @ row_one_hot
    grads["row"], grads["row_bias"] = row_error @ hidden.T, row_error.sum(
        axis=1, keepdims=True
    )
    grads["hidden"], grads["hidden_bias"] = hidden_error @ inputs, hidden_error.sum(
        axis=1, keepdims=True
    )
    input_error = (hidden_error.T @ weights["hidden"]).reshape(contexts.size, -1)
    grads["embedding"] = scatter_add_rows(contexts, input_error, NUM_SYMBOLS + 1)
    return grads
