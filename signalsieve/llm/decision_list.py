"""Learn an ordered list of threshold rules by sequential covering (IREP; Cohen, 1995)."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]

MAX_CONDITIONS = 4
FOLDS = 3


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``>`` if ``above`` is set, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, value: np.ndarray | Column) -> np.ndarray | Column:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Conjunctive rules evaluated in order; the first match is reported as the reason."""

    rules: tuple[Rule, ...] = ()

    def reasons(self) -> list[str]:
        """Format each rule as a SQL predicate."""
        return [" AND ".join(map(str, rule)) for rule in self.rules]

    def first_reason(self) -> Column:
        """Build a ``CASE WHEN`` that returns the text of the first matching rule, or null."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule, reason in zip(self.rules, self.reasons()):
            case_expr = case_expr.when(
                reduce(and_, (c.holds(F.col(c.feature)) for c in rule)), reason
            )
        return case_expr


def learn_decision_list(
    examples: Examples,
    positive: np.ndarray,
    max_rules: int = 20,
    false_positive_cost: float = 3,
) -> DecisionList:
    """Learn rules one at a time to cover the ``positive`` examples. Input should be shuffled.

    A rule's score is its true positive count minus ``false_positive_cost`` per false positive.
    Rules are grown on two thirds of the uncovered examples, then pruned of trailing conditions
    that don't improve the score on the remaining third. Each fold is held out once, and the best
    rule is selected with a penalty of 1 per condition. Learning stops when no candidate has a
    positive penalized score.
    """
    weights = np.where(positive, 1, -false_positive_cost)
    uncovered = np.ones(len(positive), dtype=bool)
    fold_ids = np.where(positive, np.cumsum(positive), np.cumsum(~positive)) % FOLDS

    def score_rule(rule: Rule, mask: np.ndarray) -> float:
        return weights[_covers(rule, examples, mask)].sum()

    def grow_and_prune(prune_mask: np.ndarray) -> Rule:
        full_rule = _grow_rule(examples, positive, uncovered & ~prune_mask)
        prefixes = (full_rule[:length] for length in range(1, len(full_rule) + 1))
        return max(
            prefixes,
            key=lambda rule: score_rule(rule, uncovered & prune_mask),
            default=(),
        )

    rules: list[Rule] = []
    while len(rules) < max_rules:
        candidates = (grow_and_prune(fold_ids == fold) for fold in range(FOLDS))
        gains = {
            rule: score_rule(rule, uncovered) - len(rule) for rule in candidates if rule
        }
        if max(gains.values(), default=0) <= 0:
            break
        rules.append(max(gains, key=gains.get))
        uncovered &= ~_covers(rules[-1], examples, uncovered)
    return DecisionList(tuple(rules))


def _covers(rule: Rule, examples: Examples, mask: np.ndarray) -> np.ndarray:
    return reduce(
        and_, (condition.holds(examples[condition.feature]) for condition in rule), mask
    )


def _grow_rule(examples: Examples, positive: np.ndarray, covered: np.ndarray) -> Rule:
    """Greedily add conditions until the rule covers no negatives or no split has positive gain."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS and 0 < positive[covered].sum() < covered.sum():
        splits = [
            _find_best_split(feature, above, values[covered], positive[covered])
            for feature, values in examples.items()
            for above in (True, False)
        ]
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        rule += (condition,)
        covered = _covers((condition,), examples, covered)
    return rule


def _find_best_split(
    feature: str, above: bool, values: np.ndarray, positive: np.ndarray
) -> tuple[float, float, Condition]:
    """Return the gain, normalized margin and condition of the split with the highest FOIL gain."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_positives = np.cumsum(positive[order])[:-1]
    precision = np.maximum(true_positives, 1) / np.arange(1, len(values))
    gains = (
        true_positives
        * np.log2(precision / positive.mean())
        * (values[1:] != values[:-1])
    )
    best_idx = gains.argmax()
    low, high = sorted(values[best_idx : best_idx + 2].tolist())
    margin = (high - low) / (values.std() or 1)
    return (
        gains[best_idx],
        margin,
        Condition(feature, above, _choose_round_threshold(low, high)),
    )


def _choose_round_threshold(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the range."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        number for number in rounded if abs(number - midpoint) <= (high - low) / 4
    )


def _prune_rule(
    rule: Rule, examples: Examples, positive: np.ndarray, prune_mask: np.ndarray
) -> Rule:
    """Drop trailing conditions that don't improve the score on the pruning set."""

    def score_prefix(prefix: Rule) -> int:
        covered = _covers(prefix, examples, prune_mask)
        return 2 * positive[covered].sum() - covered.sum()

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix)
