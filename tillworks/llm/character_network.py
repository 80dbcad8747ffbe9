"""A character-level CNN that classifies whether a candidate string is a secret, given its context."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillworks.llm.arrays import lengths_to_offsets, concat_ranges
from tillworks.llm.training import Adam, Weights, scatter_add_rows, sigmoid

CONTEXT_LENGTH = 20
_BODY_LENGTH = 44
_FRAME_LENGTH = CONTEXT_LENGTH + _BODY_LENGTH + CONTEXT_LENGTH
_BATCH_SIZE = 64

# Characters are encoded as ASCII, with 0 for padding and 127 for non-ASCII. Codes inside the candidate have 128 added.
_OTHER, _MARKED = 127, 128
_KERNEL = 5
_LEARNED = 8
_FILTERS = 32
_HIDDEN = 16

# Fixed features appended to the learned embedding: the character's class and whether it is inside the candidate.
_FIXED_FEATURES = np.array(
    [
        [
            predicate(chr(code % _MARKED))
            for predicate in (str.islower, str.isupper, str.isdigit)
        ]
        + [code >= _MARKED]
        for code in range(2 * _MARKED)
    ],
    np.float32,
)
_INPUT_DIM = _LEARNED + _FIXED_FEATURES.shape[1]
_WEIGHT_SHAPES = {
    "embedding": (2 * _MARKED, _LEARNED),
    "filters": (_KERNEL * _INPUT_DIM, _FILTERS),
    "filter_bias": (_FILTERS,),
    "hidden": (2 * _FILTERS, _HIDDEN),
    "hidden_bias": (_HIDDEN,),
    "output": (_HIDDEN,),
    "output_bias": (1,),
}


def frames(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Encode candidate byte ranges of ``data`` as fixed-width frames; return per-candidate offsets and the frames.

    Long candidates span as many frames as needed. Context never extends past the boundaries of the source text.
    """
    counts = (-(-(ends - starts) // _BODY_LENGTH)).clip(1)
    starts, ends, text_starts, text_ends = np.repeat(
        [starts, ends, text_starts, text_ends], counts, axis=1
    )[:, :, None]
    body_starts = np.minimum(
        starts + _BODY_LENGTH * concat_ranges(0, counts)[:, None],
        np.maximum(starts, ends - _BODY_LENGTH),
    )
    positions = body_starts - CONTEXT_LENGTH + np.arange(_FRAME_LENGTH)
    in_bounds = (positions >= text_starts) & (
        positions < np.minimum(text_ends, ends + CONTEXT_LENGTH)
    )
    codes = data.take(positions, mode="clip").clip(max=_OTHER) * in_bounds
    return lengths_to_offsets(counts), codes + np.uint8(_MARKED) * (
        (positions >= starts) & (positions < ends)
    )


def _forward(weights: Weights, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Run the forward pass: embedding, convolution, max and mean pooling, and one hidden layer."""
    embedded = (
        np.hstack([weights["embedding"], _FIXED_FEATURES])
        .take(inputs, axis=0)
        .reshape(len(inputs), -1)
    )
    windows = sliding_window_view(embedded, _KERNEL * _INPUT_DIM, axis=1)[
        :, ::_INPUT_DIM
    ].copy()
    activations = np.maximum(windows @ weights["filters"] + weights["filter_bias"], 0)
    pooled = np.hstack([activations.max(axis=1), activations.mean(axis=1)])
    hidden = np.tanh(pooled @ weights["hidden"] + weights["hidden_bias"])
    return (
        windows,
        activations,
        pooled,
        hidden,
        hidden @ weights["output"] + weights["output_bias"],
    )


def predict_logits(
    weights: Weights, offsets: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    """Return each candidate's maximum logit over its frames, given the output of ``frames``."""
    logits = [
        _forward(weights, inputs[start : start + _BATCH_SIZE])[-1]
        for start in range(0, len(inputs), _BATCH_SIZE)
    ]
    return np.maximum.reduceat(np.concatenate([[], *logits]), offsets[:-1])


def compute_gradient(
    weights: Weights, inputs: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean logistic loss by backpropagation."""
    windows, activations, pooled, hidden, logits = _forward(weights, inputs)
    logit_grad = ((sigmoid(logits) - labels) / len(inputs)).astype(np.float32)
    hidden_grad = np.outer(logit_grad, weights["output"]) * (1 - hidden**2)
    max_pool_grad, mean_pool_grad = np.split(
        (hidden_grad @ weights["hidden"].T)[:, None, :], 2, axis=2
    )
    is_max = (
        np.arange(activations.shape[1])[:, None]
        == activations.argmax(axis=1)[:, None, :]
    )
    conv_grad = (is_max * max_pool_grad + mean_pool_grad / activations.shape[1]) * (
        activations > 0
    )
    window_grad = (conv_grad @ weights["filters"].T.copy()).reshape(
        len(inputs), -1, _KERNEL, _INPUT_DIM
    )
    embedded_grad = np.zeros((*inputs.shape, _LEARNED), np.float32)
    for offset in range(_KERNEL):
        embedded_grad[:, offset : offset + activations.shape[1]] += window_grad[
            :, :, offset, :_LEARNED
        ]

    grads = Weights(_WEIGHT_SHAPES)
    grads["output"], grads["output_bias"] = logit_grad @ hidden, logit_grad.sum()
    grads["hidden"], grads["hidden_bias"] = pooled.T @ hidden_grad, hidden_grad.sum(
        axis=0
    )
    grads["filters"] = (windows.transpose(0, 2, 1) @ conv_grad).sum(axis=0)
    grads["filter_bias"] = conv_grad.sum(axis=(0, 1))
    grads["embedding"] = scatter_add_rows(inputs, embedded_grad, 2 * _MARKED)
    return grads


def initial_weights(seed: int) -> Weights:
    """Return randomly initialised weights."""
    weights = Weights(_WEIGHT_SHAPES)
    rng = np.random.default_rng(seed)
    weights["embedding"] = rng.normal(0, 0.1, _WEIGHT_SHAPES["embedding"])
    for name in ("filters", "hidden", "output"):
        weights[name] = rng.normal(
            0, _WEIGHT_SHAPES[name][0] ** -0.5, _WEIGHT_SHAPES[name]
        )
    return weights


def train(
    inputs: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int,
    start: Weights | None = None,
    progress_range: tuple[float, float] = (0, 1),
) -> Weights:
    """Train on ``inputs`` and binary ``labels`` for ``steps`` shuffled mini-batches, or one epoch if that is longer.

    The learning rate decays linearly over the full schedule, of which this call covers ``progress_range``.
    Training resumes from the ``start`` weights if given.
    """
    weights = Weights(_WEIGHT_SHAPES, (start or initial_weights(seed)).flat)
    rng = np.random.default_rng(seed)
    steps = max(steps, -(-len(inputs) // _BATCH_SIZE))
    order = np.concatenate(
        [
            rng.permutation(len(inputs))
            for _ in range(-(-steps * _BATCH_SIZE // len(inputs)))
        ]
    )
    optimiser = Adam(weights)
    for step, progress in enumerate(
        np.linspace(*progress_range, steps, endpoint=False).tolist()
    ):
        batch = order[step * _BATCH_SIZE : (step + 1) * _BATCH_SIZE]
        optimiser.step(
            compute_gradient(weights, inputs[batch], labels[batch]),
            0.01 * (1 - progress),
        )
    return weights
