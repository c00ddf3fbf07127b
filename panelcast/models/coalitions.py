"""Generate the feature coalitions and weights used to estimate Shapley values for a black-box model.

A *probe* is a synthetic row that uses the explained row's values for a coalition of features and a background row's
values for the rest. Each method is a fixed weighted sum of the model's predictions on its probes, so one seeded design
is reused for all explained rows and the result is independent of their partitioning. Coalitions are sampled separately
for each background row, which averages out the sampling error at no extra cost.
"""

from collections.abc import Callable
from math import comb
from typing import NamedTuple

import numpy as np

MAX_EXACT_FEATURES = 12
KERNEL_COALITIONS_PER_FEATURE = 2

# A (coalitions, features) mask, and the weight of each coalition's prediction in each feature's Shapley value.
Coalitions = tuple[np.ndarray, np.ndarray]


class ProbeDesign(NamedTuple):
    """Per-probe masks of the features ``taken`` from the explained row, ``background`` values and ``weights``.

    The weights have one column per feature, plus a final column for the expected value.
    """

    taken: np.ndarray
    background: np.ndarray
    weights: np.ndarray


def _exact_coalitions(
    width: int, effort: int, random: np.random.Generator
) -> Coalitions:
    """Enumerate all coalitions with their exact Shapley weights."""
    if width > MAX_EXACT_FEATURES:
        raise ValueError(
            f"Exact values for {width} features need 2^{width} predictions per background row"
        )
    masks = (np.arange(2**width)[:, None] >> np.arange(width) & 1).astype(bool)
    num_other_features = masks.sum(axis=1, keepdims=True) - masks
    size_weights = np.array(
        [1 / (width * comb(width - 1, size)) for size in range(width)]
    )
    return masks, np.where(masks, 1, -1) * size_weights[num_other_features]


def _permutation_coalitions(
    width: int, effort: int, random: np.random.Generator
) -> Coalitions:
    """Sample coalitions from random feature permutations and their reverses (Štrumbelj and Kononenko, 2014)."""
    permutations = [random.permutation(width) for _ in range(effort)]
    ranks = np.array([*permutations, *(width - 1 - rank for rank in permutations)])[
        :, None, :
    ]
    sizes = np.arange(width + 1)[None, :, None]
    weights = ((ranks == sizes - 1).astype(float) - (ranks == sizes)) / len(ranks)
    return (ranks < sizes).reshape(-1, width), weights.reshape(-1, width)


def _kernel_coalitions(
    width: int, effort: int, random: np.random.Generator
) -> Coalitions:
    """Solve Kernel SHAP's weighted least squares over coalitions and their complements (Lundberg and Lee, 2017)."""
    if width <= 3:
        return _exact_coalitions(width, effort, random)
    sizes = np.arange(2, width - 1)
    mass = 1 / (sizes * (width - sizes))
    samples = random.choice(
        sizes, effort * KERNEL_COALITIONS_PER_FEATURE * width, p=mass / mass.sum()
    )
    base_masks = np.vstack(
        [
            np.eye(width, dtype=bool),
            *(random.permutation(width) < size for size in samples),
        ]
    )
    kernel_weights = np.repeat(
        [1 / (width * (width - 1)), mass.sum() / (2 * len(samples))],
        [width, len(samples)],
    )
    masks = np.vstack(
        [np.zeros(width, bool), np.ones(width, bool), base_masks, ~base_masks]
    )
    contrasts = np.eye(len(masks)) - np.eye(len(masks))[0]
    weighted = masks[2:].T * np.tile(kernel_weights, 2)
    # The last equation is the efficiency constraint: the values must sum to the full prediction minus the baseline.
    normal_matrix = np.block(
        [
            [weighted @ masks[2:], np.ones((width, 1))],
            [np.ones((1, width)), np.zeros((1, 1))],
        ]
    )
    return (
        masks,
        np.linalg.solve(
            normal_matrix, np.vstack([weighted @ contrasts[2:], contrasts[1]])
        )[:width].T,
    )


METHODS: dict[str, Callable[[int, int, np.random.Generator], Coalitions]] = {
    "exact": _exact_coalitions,
    "permutation": _permutation_coalitions,
    "kernel": _kernel_coalitions,
}


def build_probe_design(
    background: np.ndarray, method: str, effort: int, seed: int
) -> ProbeDesign:
    """Build probes for a background matrix using one of ``METHODS``. ``effort`` scales the coalition sample size."""
    if method not in METHODS:
        raise ValueError(f"Unknown method {method!r}; choose from {', '.join(METHODS)}")
    random = np.random.default_rng(seed)
    row_designs = []
    for row in background:
        sampled_masks, sampled_weights = METHODS[method](len(row), effort, random)
        # Deduplicate coalitions so the model evaluates each one only once.
        masks, inverse = np.unique(sampled_masks, axis=0, return_inverse=True)
        weights = np.zeros(masks.shape)
        np.add.at(weights, inverse.ravel(), sampled_weights)
        weights = np.column_stack([weights, ~masks.any(axis=1)]) / len(background)
        row_designs.append((masks, np.broadcast_to(row, masks.shape), weights))
    return ProbeDesign(*map(np.vstack, zip(*row_designs)))
