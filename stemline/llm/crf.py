"""A linear-chain conditional random field with two tags, outside and inside.

The score of a tag sequence is the sum of the ``emissions`` of its inside tokens, plus ``coupling``
for each pair of adjacent inside tokens. Sequences are concatenated and processed as one batch.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np


class Posterior(NamedTuple):
    """Per-token marginals: P(token is inside) and P(token and its predecessor are both inside)."""

    inside: np.ndarray
    both_inside: np.ndarray
    log_partition: float


def forward_backward(
    emissions: np.ndarray, coupling: float, offsets: np.ndarray
) -> Posterior:
    """Compute the marginals of the sequences that start at ``offsets``."""
    weights = np.exp(np.clip(emissions, -50, 50))
    # Transition factor into each token; 1 at sequence boundaries to keep sequences independent.
    transitions = np.full(len(weights) + 1, math.exp(min(coupling, 50)))
    transitions[offsets] = 1
    forward = _forward_odds(weights, transitions[:-1])
    backward = _forward_odds(weights[::-1], transitions[:0:-1])[::-1]

    odds = forward * backward / weights
    inside = odds / (1 + odds)
    incoming_odds = np.append(0, forward) * transitions
    incoming_odds[offsets] = 0
    both_inside = inside * incoming_odds[:-1] / (1 + incoming_odds[:-1])
    return Posterior(inside, both_inside, float(np.log1p(forward).sum()))


def _forward_odds(weights: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute the odds that each token is inside, given the tokens up to and including it.

    The recurrence is sequential, so tokens are split into chunks and vectorized across chunks. A
    first pass computes each chunk's transfer matrix; chaining these gives each chunk's initial odds.
    """
    chunk_size = math.isqrt(len(weights)) // 2 + 1
    padding = -len(weights) % chunk_size
    chunks = [
        np.append(values, np.ones(padding)).reshape(-1, chunk_size).T.copy()
        for values in (weights, transitions)
    ]
    outside, inside = np.eye(2)[:, :, None].repeat(chunks[0].shape[1], axis=2)
    for weight, transition in zip(*chunks):
        scale = 1 / (outside[0] + inside[0])
        outside, inside = (outside + inside) * scale, (
            outside + inside * transition
        ) * (weight * scale)

    initial_odds = [0.0]
    for a, b, c, d in zip(*outside.tolist(), *inside.tolist()):
        initial_odds.append((c + d * initial_odds[-1]) / (a + b * initial_odds[-1]))

    result = np.empty_like(chunks[0])
    odds = np.array(initial_odds[:-1])
    for step, (weight, transition) in enumerate(zip(*chunks)):
        result[step] = odds = weight * (1 + transition * odds) / (1 + odds)
    return result.T.ravel()[: len(weights)]
