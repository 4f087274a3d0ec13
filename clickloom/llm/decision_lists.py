"""Ordered rejection rules, learned by sequential covering with reduced-error pruning.

Based on Cohen, "Fast Effective Rule Induction" (1995). Each rule is grown one threshold at a time on
two thirds of the remaining examples and pruned on the held-out third. It is accepted only if it has
enough support on the held-out set, after which the examples it covers are removed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]

# A rule must reject at least this many more bad examples than good ones in the held-out set.
MIN_SUPPORT = 2


@dataclass(frozen=True)
class Threshold:
    statistic: str
    above: bool
    value: float

    def holds(self, statistics: Examples | Column):
        values = statistics[self.statistic]
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value:g}"


Conjunction = tuple[Threshold, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules. A row is rejected by the first rule whose thresholds all hold, and kept if no rule matches."""

    rules: tuple[Conjunction, ...] = ()

    def rejection(self, statistics: Column) -> Column:
        """Build a CASE WHEN expression over a statistics struct that returns the first matching rule's text, or null."""
        reason = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            reason = reason.when(_evaluate_rule(rule, statistics), _format_rule(rule))
        return reason

    def __str__(self) -> str:
        return "\n".join(
            [*(f"reject if {_format_rule(rule)}" for rule in self.rules), "keep"]
        )


def learn_decision_list(examples: Examples, is_bad: np.ndarray) -> DecisionList:
    """Learn rules that reject the examples flagged by `is_bad`. If either class is too small, the list rejects nothing."""
    rules, remaining = [], np.arange(len(is_bad))
    while not is_bad.all() and (rule := _learn_next_rule(examples, is_bad, remaining)):
        rules.append(rule)
        remaining = remaining[~_evaluate_rule(rule, examples)[remaining]]
    return DecisionList(tuple(rules))


def _evaluate_rule(rule: Conjunction, statistics: Examples | Column):
    return reduce(and_, (threshold.holds(statistics) for threshold in rule))


def _format_rule(rule: Conjunction) -> str:
    return " and ".join(map(str, rule))


def _learn_next_rule(
    examples: Examples, is_bad: np.ndarray, remaining: np.ndarray
) -> Conjunction:
    """Try three stratified folds and return the first pruned rule with enough held-out support, or an empty rule."""
    sorted_by_class = remaining[np.argsort(is_bad[remaining], kind="stable")]
    for fold in range(3):
        holdout = sorted_by_class[fold::3]
        unpruned_rule = _grow_rule(examples, is_bad, np.setdiff1d(remaining, holdout))
        prefixes = [
            unpruned_rule[:length] for length in range(1, len(unpruned_rule) + 1)
        ]
        support = [
            np.where(is_bad, 1, -1)[
                holdout[_evaluate_rule(prefix, examples)[holdout]]
            ].sum()
            for prefix in prefixes
        ]
        if max(support, default=0) >= MIN_SUPPORT:
            return prefixes[np.argmax(support)]
    return ()


def _grow_rule(examples: Examples, is_bad: np.ndarray, rows: np.ndarray) -> Conjunction:
    """Greedily add the highest-gain threshold until no good example is covered or no threshold has positive gain."""
    rule = []
    while is_bad[rows].any() and not is_bad[rows].all():
        splits = [
            split
            for name in examples
            for split in _find_best_splits(name, examples[name][rows], is_bad[rows])
        ]
        gain, _, threshold = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        rule.append(threshold)
        rows = rows[threshold.holds(examples)[rows]]
    return tuple(rule)


def _find_best_splits(
    name: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[float, float, Threshold]]:
    """Return (FOIL gain, relative gap, threshold) for the best split in each direction. The gap is a tiebreaker."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    n_below = np.bincount(value_indices).cumsum()[:-1]
    n_bad_below = np.bincount(value_indices, is_bad).cumsum()[:-1]
    splits = []
    for above, n_covered, n_bad in (
        (True, len(is_bad) - n_below, is_bad.sum() - n_bad_below),
        (False, n_below, n_bad_below),
    ):
        gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
        low, high = unique_values[gains.argmax() :][:2]
        splits.append(
            (
                gains.max(),
                (high - low) / np.ptp(unique_values),
                Threshold(name, above, _round_midpoint(low, high)),
            )
        )
    return splits


def _round_midpoint(low: float, high: float) -> float:
    """Return a value near the midpoint with as few significant digits as possible."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        float(low),
    )
