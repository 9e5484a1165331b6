"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001)."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np

from tallyward.llm.batches import sizes_to_offsets, sizes_to_segment_ids

# The feature names at each position of a sequence.
Features = Sequence[Sequence[str]]


@dataclass(frozen=True)
class ChainCRF:
    """A binary linear-chain CRF.

    The score of a label sequence is the sum of the feature `weights` at positions labelled True, plus
    `transitions[from][to]` for each pair of adjacent labels.
    """

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, features: Features) -> list[bool]:
        """Return the highest-scoring label sequence using the Viterbi algorithm. Ties resolve to False."""
        (stay_off, switch_on), (switch_off, stay_on) = self.transitions
        off = on = 0.0
        backpointers = []
        for position, names in enumerate(features):
            if position:
                backpointers.append(
                    (on + switch_off > off + stay_off, on + stay_on > off + switch_on)
                )
                off, on = max(off + stay_off, on + switch_off), max(
                    off + switch_on, on + stay_on
                )
            on += sum(map(self.weights.get, names, repeat(0.0)))
        labels = [on > off] if features else []
        for pointers in reversed(backpointers):
            labels.append(pointers[labels[-1]])
        return labels[::-1]


def fit_chain_crf(
    examples: Sequence[tuple[Features, Sequence[bool]]], penalty: float = 0.5
) -> ChainCRF:
    """Fit a CRF to labelled sequences by maximum likelihood with an L2 `penalty`."""
    examples = [example for example in examples if example[0]]
    if not examples:
        raise ValueError("There are no labelled blocks to learn from")
    positions = [sorted(names) for features, _ in examples for names in features]
    names, feature_ids = np.unique(
        [name for names in positions for name in names], return_inverse=True
    )
    position_ids = sizes_to_segment_ids(np.array([len(names) for names in positions]))
    labels = np.concatenate([labels for _, labels in examples]).astype(int)
    bounds = sizes_to_offsets([len(labels) for _, labels in examples])
    non_initial = np.setdiff1d(np.arange(len(labels)), bounds)
    observed_counts = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = params[:-4], params[-4:]
        scores = np.bincount(position_ids, weights[feature_ids], len(labels))
        log_z, marginals, expected_counts = _forward_backward(
            scores, transitions.reshape(2, 2), bounds
        )
        loss = (
            log_z
            - scores @ labels
            - transitions @ observed_counts
            + penalty / 2 * params @ params
        )
        weight_gradient = np.bincount(
            feature_ids, (marginals - labels)[position_ids], len(names)
        )
        return (
            loss,
            np.append(weight_gradient, expected_counts.ravel() - observed_counts)
            + penalty * params,
        )

    best_params = _minimize(objective, np.zeros(len(names) + 4))
    weights = dict(zip(names.tolist(), best_params[:-4].tolist(), strict=True))
    return ChainCRF(weights, best_params[-4:].reshape(2, 2).tolist())


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> tuple:
    """Run the forward-backward algorithm on all sequences.

    Returns the log partition function, the marginal probability of True at each position, and the expected
    transition counts.
    """
    shift = scores.clip(min=0)
    emission = np.exp(np.column_stack([-shift, scores - shift]))
    exp_transitions = np.exp(transitions)
    lengths = np.diff(bounds)
    step_indices = [
        bounds[:-1][lengths > offset] + offset for offset in range(lengths.max())
    ]
    forward = np.empty_like(emission)
    backward = np.ones_like(emission)
    scale = np.empty(len(scores))
    for offset, idx in enumerate(step_indices):
        unscaled = emission[idx] * (forward[idx - 1] @ exp_transitions if offset else 1)
        scale[idx] = unscaled.sum(axis=1)
        forward[idx] = unscaled / scale[idx, None]
    expected_counts = np.zeros((2, 2))
    for idx in reversed(step_indices[1:]):
        message = emission[idx] * backward[idx] / scale[idx, None]
        backward[idx - 1] = message @ exp_transitions.T
        expected_counts += forward[idx - 1].T @ message * exp_transitions
    return (
        np.log(scale).sum() + shift.sum(),
        (forward * backward)[:, 1],
        expected_counts,
    )


def _minimize(
    objective: Callable, params: np.ndarray, tolerance: float = 1e-6
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=12)
    while True:
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
            direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        if -gradient @ direction <= tolerance * max(loss, 1):
            return params
        direction /= max(1, np.abs(direction).max())
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction /= 2
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
