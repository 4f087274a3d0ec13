"""Brute-force reference implementations for validating the distributed algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby, pairwise

import numpy as np


def page_rank(nodes, edges, damping: float = 0.85) -> dict:
    """Compute PageRank by power iteration over (source, target, weight) edges."""
    index = {node: position for position, node in enumerate(nodes)}
    sources, targets = (
        np.array([index[edge[endpoint]] for edge in edges], dtype=int)
        for endpoint in (0, 1)
    )
    weights = np.array([edge[2] for edge in edges], dtype=float)
    transition_probs = weights / np.bincount(sources, weights, len(index))[sources]
    scores = np.ones(len(index)) / len(index)
    for _ in range(300 if index else 0):
        contributions = damping * np.bincount(
            targets, scores[sources] * transition_probs, len(index)
        )
        scores = contributions + (1 - contributions.sum()) / len(index)
    return dict(zip(index, scores))


def removal_effects(sessions) -> dict:
    """Compute each channel's Markov removal effect from (user, channel, converted) tuples sorted by user and time."""
    transitions = defaultdict(Counter)
    for _, user_sessions in groupby(sessions, key=lambda session: session[0]):
        path = ["start"]
        for _, channel, converted in user_sessions:
            path += [channel, "conversion", "start"] if converted else [channel]
        for state, next_state in pairwise(
            path if path[-1] == "start" else [*path, "loss"]
        ):
            transitions[state][next_state] += 1

    def compute_conversion_probability(removed_channel) -> float:
        probs = defaultdict(float, conversion=1.0)
        for _ in range(2000):
            for state in transitions.keys() - {removed_channel, "conversion"}:
                probs[state] = (
                    sum(
                        probs[next_state] * count
                        for next_state, count in transitions[state].items()
                    )
                    / transitions[state].total()
                )
        return probs["start"]

    channels = transitions.keys() - {"start", "conversion"}
    return {
        channel: 1
        - compute_conversion_probability(channel) / compute_conversion_probability(None)
        for channel in channels
    }


def area_under_curve(labels, scores) -> float:
    """Compute ROC AUC: the probability that a positive scores higher than a negative, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        float(np.mean(np.sign(scores[labels][:, None] - scores[~labels][None, :])) + 1)
        / 2
    )
