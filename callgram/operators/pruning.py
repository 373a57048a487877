"""Median pruning: stop a trial early if it scores below the median of previously completed trials."""

import heapq
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

# Scores within this tolerance are treated as equal.
TOLERANCE = 1e-12


@dataclass(frozen=True)
class PruningRule:
    """No trial is pruned before step ``warmup_steps``, or until ``min_peers`` trials have completed."""

    min_peers: int = 5
    warmup_steps: int = 3


class RunningMedian:
    """Running median backed by a max-heap for the lower half and a min-heap for the upper half."""

    def __init__(self) -> None:
        self._negated_lower: list[float] = []
        self._upper: list[float] = []

    def add(self, value: float) -> None:
        """Add a value and rebalance so the upper heap is the same size as the lower heap, or one larger."""
        heapq.heappush(self._negated_lower, -heapq.heappushpop(self._upper, value))
        if len(self._negated_lower) > len(self._upper):
            heapq.heappush(self._upper, -heapq.heappop(self._negated_lower))

    def value(self) -> float | None:
        """Return the median, averaging the middle two values for an even count, or ``None`` if empty."""
        if len(self._upper) > len(self._negated_lower):
            return self._upper[0]
        return (self._upper[0] - self._negated_lower[0]) / 2 if self._upper else None


def compute_running_means(fold_scores: Sequence[float]) -> list[float]:
    """Return the running mean of the fold scores, which a trial reports as its intermediate score at each step."""
    return [total / (step + 1) for step, total in enumerate(accumulate(fold_scores))]


class MedianPruner:
    """Track the per-step medians of a study's completed trials to decide whether to prune the next trial."""

    def __init__(self, rule: PruningRule = PruningRule()) -> None:
        self.rule = rule
        self.n_peers = 0
        self._medians: dict[int, RunningMedian] = defaultdict(RunningMedian)

    def add_peer(self, scores: Sequence[float]) -> None:
        """Record a completed trial and its intermediate scores."""
        self.n_peers += 1
        for step, score in enumerate(scores):
            self.add_report(step, score)

    def add_report(self, step: int, score: float) -> None:
        """Record one intermediate score from a completed trial."""
        self._medians[step].add(score)

    def median(self, step: int) -> float | None:
        """Return the median score at ``step`` across the completed trials that reached it."""
        return self._medians[step].value()

    def prunes(self, step: int, best_score: float) -> bool:
        """Return whether to prune a trial at ``step``, given its best intermediate score so far."""
        if step < self.rule.warmup_steps or self.n_peers < self.rule.min_peers:
            return False
        median = self.median(step)
        return median is not None and median - best_score > TOLERANCE

    def pruned_step(self, scores: Sequence[float]) -> int | None:
        """Return the first step at which a trial with these intermediate scores is pruned, or ``None``."""
        return next(
            (
                step
                for step, best in enumerate(accumulate(scores, max))
                if self.prunes(step, best)
            ),
            None,
        )
