"""Batched forward-backward algorithm for a linear-chain conditional random field."""

from typing import NamedTuple

import numpy as np

from panelcast.llm.words import counts_to_offsets


class Posterior(NamedTuple):
    """Per-position label marginals, and expected transition counts summed over all sequences."""

    marginals: np.ndarray
    transition_counts: np.ndarray


def forward_backward(
    scores: np.ndarray, codes: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> Posterior:
    """Compute the exact posterior for concatenated sequences with the given ``lengths``.

    Position ``i`` has the log potentials ``scores[codes[i]]``, and ``transitions[a, b]`` is the log potential of label
    ``b`` following ``a``. Positions are packed by time step, longest sequence first, so each step is one matrix product
    over the active sequences. Messages are rescaled at every step to prevent underflow on long sequences.
    """
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = counts_to_offsets(batch_sizes)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    step_indices = np.arange(len(codes)) - np.repeat(
        counts_to_offsets(lengths)[:-1], lengths
    )
    packed_indices = step_offsets[step_indices] + np.repeat(length_ranks, lengths)
    packed_codes = np.empty_like(codes)
    packed_codes[packed_indices] = codes

    transition_weights = np.exp(transitions - transitions.max()).astype(scores.dtype)
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True)).take(
        packed_codes, axis=0
    )
    forward = emissions.copy()
    ones = np.ones_like(transition_weights)
    starts = step_offsets.tolist()
    steps = list(zip([None, *starts], starts, batch_sizes.tolist()))
    for prev_start, start, count in steps:
        message = forward[start : start + count]
        if prev_start is not None:
            message *= forward[prev_start : prev_start + count].dot(transition_weights)
        normalizer = message.dot(ones)
        message /= normalizer
        emissions[start : start + count] /= normalizer

    backward = np.ones_like(forward)
    pair_sums = np.zeros(transition_weights.shape)
    for prev_start, start, count in reversed(steps[1:]):
        weighted_backward = (
            emissions[start : start + count] * backward[start : start + count]
        )
        backward[prev_start : prev_start + count] = weighted_backward.dot(
            transition_weights.T
        )
        pair_sums += forward[prev_start : prev_start + count].T.dot(weighted_backward)
    forward *= backward
    forward /= forward.dot(ones)
    return Posterior(
        forward.take(packed_indices, axis=0), pair_sums * transition_weights
    )
