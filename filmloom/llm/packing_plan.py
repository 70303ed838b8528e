"""Plan the bin packing of pieces into sequences using only their length histogram.

A configuration is a multiset of lengths that fits into one sequence. The configuration linear
program (LP) minimizes the fractional number of sequences that cover the demand for every length.
It is solved with multiplicative weights: each length has a price, a knapsack solver finds the most
valuable configurations, a small amount of each is added to the solution, and prices decrease in
proportion to the demand just covered. The solution is rounded, the LP is solved again for the
residual demand, and any leftover pieces are placed by best-fit decreasing. Runtime depends on the
capacity, not on the number of pieces.
"""

from collections import Counter, defaultdict
from itertools import chain

import numpy as np

N_PHASES = 3
N_ITERATIONS = 200
N_WARM_UP_ITERATIONS = 50
LEARNING_RATE = 0.01
PRICE_TOLERANCE = 0.02
N_SCALINGS = 3

Configuration = tuple[int, ...]


def plan_packing(demand: np.ndarray) -> Counter[Configuration]:
    """Return the sequence count per configuration, given ``demand[n]`` pieces of length ``n``.

    The capacity is ``len(demand) - 1``. The plan has exactly one slot for every piece, and each
    configuration lists its lengths in descending order.
    """
    capacity = len(demand) - 1
    remaining = np.array(demand, np.int64)
    plan = Counter()
    for _ in range(N_PHASES):
        if remaining.any():
            _round_into_plan(plan, solve_fractional(remaining), remaining)
    return _add_by_best_fit(plan, remaining, capacity)


def solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[Configuration]]:
    """Solve the unbounded knapsack, returning the best value and configuration per capacity."""
    values, solutions = np.zeros(len(prices)), [()]
    for capacity in range(1, len(prices)):
        candidate_values = prices[capacity:0:-1] + values[:capacity]
        residual = int(candidate_values.argmax())
        values[capacity] = candidate_values[residual]
        solutions.append(
            (capacity - residual, *solutions[residual])
            if prices[capacity - residual]
            else solutions[residual]
        )
    return values, solutions


def solve_fractional(demand: np.ndarray) -> Counter[Configuration]:
    """Return fractional sequence counts per configuration that approximately cover ``demand``."""
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)
    prices = np.where(demand > 0, np.arange(capacity + 1) / capacity, 0)
    totals = Counter()
    for iteration in range(N_ITERATIONS):
        # A single knapsack table gives the best configuration containing each length.
        values, solutions = solve_knapsack(prices)
        best_values = prices[lengths] + values[capacity - lengths]
        best_lengths = lengths[best_values >= (1 - PRICE_TOLERANCE) * values[capacity]]
        selected = [
            (length, *solutions[capacity - length]) for length in best_lengths.tolist()
        ]
        amounts, coverage = _scale_to_demand(selected, demand[best_lengths], demand)
        prices *= np.exp(-LEARNING_RATE * coverage) / values[capacity]
        if iteration >= N_WARM_UP_ITERATIONS:
            for configuration, amount in zip(selected, amounts.tolist()):
                totals[tuple(sorted(configuration, reverse=True))] += amount
    total_tokens = sum(
        sum(configuration) * amount for configuration, amount in totals.items()
    )
    scale = int(demand @ np.arange(capacity + 1)) / total_tokens
    return Counter(
        {configuration: amount * scale for configuration, amount in totals.items()}
    )


def _scale_to_demand(
    configurations: list[Configuration], amounts: np.ndarray, demand: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Scale amounts so that no length exceeds its demand; return them and the coverage ratios."""
    sizes = np.array([len(configuration) for configuration in configurations])
    lengths = np.fromiter(chain.from_iterable(configurations), np.int64)

    def compute_coverage() -> np.ndarray:
        return np.bincount(
            lengths, np.repeat(amounts, sizes), len(demand)
        ) / np.maximum(demand, 1)

    for _ in range(N_SCALINGS):
        amounts = amounts / np.maximum.reduceat(
            compute_coverage()[lengths], np.cumsum(sizes) - sizes
        )
    return amounts, compute_coverage()


def _round_into_plan(plan: Counter, fractional: Counter, remaining: np.ndarray) -> None:
    """Round the fractional solution, updating ``plan`` and ``remaining`` in place.

    Rounding error carries over to the next configuration, which is similar in sort order. Counts
    are capped by the remaining demand.
    """
    carry = 0.5
    for configuration in sorted(fractional, reverse=True):
        rounded, carry = divmod(carry + fractional[configuration], 1)
        if rounded:
            required = Counter(configuration)
            n = int(
                min(
                    rounded,
                    *(remaining[length] // count for length, count in required.items())
                )
            )
            plan[configuration] += n
            for length, count in required.items():
                remaining[length] -= n * count


def _add_by_best_fit(plan: Counter, remaining: np.ndarray, capacity: int) -> Counter:
    """Place the remaining pieces by best-fit decreasing and return the completed plan."""
    by_free_space = defaultdict(Counter)
    for configuration, n in (+plan).items():
        by_free_space[capacity - sum(configuration)][configuration] = n
    for length in np.flatnonzero(remaining)[::-1].tolist():
        n_pieces = int(remaining[length])
        while n_pieces:
            space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            configuration, n_open = (
                by_free_space[space].popitem() if space < capacity else ((), n_pieces)
            )
            per_sequence = min(space // length, n_pieces)
            n = min(n_open, n_pieces // per_sequence)
            if configuration and n < n_open:
                by_free_space[space][configuration] = n_open - n
            extended = tuple(
                sorted(configuration + (length,) * per_sequence, reverse=True)
            )
            by_free_space[space - per_sequence * length][extended] += n
            n_pieces -= n * per_sequence
    return Counter(
        dict(chain.from_iterable(group.items() for group in by_free_space.values()))
    )
