"""Compute a bin-packing plan for training sequences from the histogram of piece lengths.

The configuration linear program minimises the fractional number of sequences whose *patterns* of
lengths cover the demand for every length. It is solved with multiplicative weights (Garg and
Könemann, 2007): each length has a price, a knapsack solver finds the highest-value patterns, and
adding an amount of a pattern lowers the prices of its lengths by the fraction of their demand that
it covers. The solution is rounded to whole sequences, and best-fit decreasing packs the remainder.

The cost depends on the sequence length, not on the number of pieces.
"""

from collections import Counter, defaultdict
from math import exp

import numpy as np

Pattern = tuple[int, ...]
Plan = Counter[Pattern]

# Maximum fraction of any length's demand covered in one step.
_STEP = 0.1
# Patterns within this fraction of the best value are used before the knapsack is solved again.
_SLACK = 0.001
# The LP is solved once for each of these price premiums on long pieces, which are harder to pack.
_PREMIUMS = (0.05, 0.3, 1.0)
# Rounding settings to try: (scale of the fractional solution, minimum fill ratio of a pattern).
_ROUNDINGS = ((1.0, 0.0), (1.0, 1.0), (0.9, 1.0), (0.7, 1.0))


def plan_sequences(demand: np.ndarray) -> Plan:
    """Return sequence counts per pattern that pack exactly ``demand[length]`` pieces per length.

    The last index of ``demand`` is the sequence capacity.
    """
    solutions = (solve_fractional(demand, premium) for premium in _PREMIUMS)
    plans = (
        _round_fractional_plan(solution, demand, *rounding)
        for solution in solutions
        for rounding in _ROUNDINGS
    )
    return min(plans, key=Counter.total)


def solve_fractional(demand: np.ndarray, premium: float) -> dict[Pattern, float]:
    """Return fractional pattern counts that cover the demand with a near-minimal total.

    A length's price starts at ``length ** (1 + premium)`` and decays faster with a higher premium.
    """
    capacity = len(demand) - 1
    demand_counts = demand.tolist()
    uncovered = [float(count > 0) for count in demand_counts]
    prices = [
        length ** (1 + premium) * fraction for length, fraction in enumerate(uncovered)
    ]
    amounts = defaultdict(float)

    def take_step(pattern: Pattern) -> None:
        length_counts = Counter(pattern).items()
        amount = min(
            min(_STEP, uncovered[length]) * demand_counts[length] / n
            for length, n in length_counts
        )
        amounts[pattern] += amount
        for length, n in length_counts:
            covered = amount * n / demand_counts[length]
            uncovered[length] = (
                uncovered[length] - covered
                if uncovered[length] > covered + 1e-12
                else 0
            )
            prices[length] *= exp(-premium * covered / 3) if uncovered[length] else 0

    def evaluate_pattern(pattern: Pattern) -> float:
        piece_prices = [prices[length] for length in pattern]
        return sum(piece_prices) if all(piece_prices) else 0

    while any(uncovered):
        best_values, last_lengths = _knapsack(np.array(prices))
        threshold = (1 - _SLACK) * best_values[capacity]
        # One knapsack solve gives the best pattern containing each length, not just the best overall.
        for length in range(capacity, 0, -1):
            if (
                uncovered[length]
                and prices[length] + best_values[capacity - length] >= threshold
            ):
                pattern = _best_pattern(length, last_lengths, uncovered)
                while evaluate_pattern(pattern) >= threshold:
                    take_step(pattern)
    return amounts


def _knapsack(prices: np.ndarray) -> tuple[list[float], list[int]]:
    """Solve the unbounded knapsack, returning the best value and last length for each capacity."""
    best_values = np.zeros(len(prices))
    last_lengths = [0]
    for capacity in range(1, len(prices)):
        candidate_values = prices[capacity:0:-1] + best_values[:capacity]
        remainder = int(candidate_values.argmax())
        best_values[capacity] = candidate_values[remainder]
        last_lengths.append(capacity - remainder)
    return best_values.tolist(), last_lengths


def _best_pattern(
    length: int, last_lengths: list[int], uncovered: list[float]
) -> Pattern:
    """Reconstruct the best pattern containing ``length``, omitting lengths with no unmet demand."""
    lengths = [length]
    free_space = len(last_lengths) - 1 - length
    while free_space:
        lengths.append(last_lengths[free_space])
        free_space -= last_lengths[free_space]
    return tuple(sorted((size for size in lengths if uncovered[size]), reverse=True))


def _round_fractional_plan(
    fractional: dict[Pattern, float], demand: np.ndarray, scale: float, min_fill: float
) -> Plan:
    remaining, plan = demand.tolist(), Counter()
    for pattern, amount in sorted(fractional.items(), key=lambda item: -item[1]):
        length_counts = Counter(pattern)
        count = min(
            round(scale * amount),
            *(remaining[size] // n for size, n in length_counts.items())
        )
        if count and sum(pattern) >= min_fill * (len(demand) - 1):
            plan[pattern] = count
            for length in pattern:
                remaining[length] -= count
    return best_fit_decreasing(remaining, plan)


def best_fit_decreasing(demand: list[int], initial_plan: Plan) -> Plan:
    """Add pieces in decreasing length order, each to the fullest sequence that can fit it.

    Sequences with the same pattern are filled as a batch.
    """
    capacity = len(demand) - 1
    by_free_space: list[list[tuple[Pattern, int]]] = [[] for _ in demand]
    for pattern, count in initial_plan.items():
        by_free_space[capacity - sum(pattern)].append((pattern, count))
    by_free_space[capacity].append(((), sum(demand)))
    for length in range(capacity, 0, -1):
        remaining = demand[length]
        while remaining:
            free_space = next(
                free_space
                for free_space in range(length, capacity + 1)
                if by_free_space[free_space]
            )
            pattern, count = by_free_space[free_space].pop()
            n_copies = min(free_space // length, remaining)
            n_filled = min(count, remaining // n_copies)
            if n_filled < count:
                by_free_space[free_space].append((pattern, count - n_filled))
            by_free_space[free_space - n_copies * length].append(
                (pattern + (length,) * n_copies, n_filled)
            )
            remaining -= n_copies * n_filled
    plan = Counter()
    for pattern, count in (
        entry for entries in by_free_space[:capacity] for entry in entries
    ):
        plan[tuple(sorted(pattern, reverse=True))] += count
    return plan
