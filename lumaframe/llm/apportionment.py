"""Weighted allocation: exact shares with caps, and integer seats by the Sainte-Lague method."""

import heapq
from collections.abc import Sequence
from fractions import Fraction
from numbers import Rational


def capped_shares(
    total: Rational, weights: Sequence[Rational], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the others by weight.

    If the caps of all entries with non-zero weight sum to less than the total, each gets its cap.
    """
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    nonzero_indices = [i for i, weight in enumerate(weights) if weight]
    for i in sorted(nonzero_indices, key=lambda i: Fraction(caps[i], weights[i])):
        shares[i] = min(
            Fraction(caps[i]), Fraction(total * weights[i], remaining_weight)
        )
        total = total - shares[i]
        remaining_weight = remaining_weight - weights[i]
    return shares


def sainte_lague(votes: Sequence[Rational], n_seats: int) -> list[int]:
    """Allocate ``n_seats`` to the highest quotients ``votes / (2 * seats + 1)``; ties go to the first.

    Increasing ``n_seats`` never reduces an allocation. Quotients above a conservative divisor are
    counted in one step, so the running time depends on the number of parties, not of seats.
    """
    total_votes = sum(votes)
    if not total_votes:
        return [0] * len(votes)
    initial_scale = max(0, 2 * n_seats - len(votes))
    seats = [
        (vote * initial_scale + total_votes) // (2 * total_votes) for vote in votes
    ]

    def next_quotient(i: int) -> tuple[Fraction, int]:
        return -Fraction(votes[i], 2 * seats[i] + 1), i

    quotients = sorted(map(next_quotient, range(len(votes))))
    for _ in range(n_seats - sum(seats)):
        _, winner = quotients[0]
        seats[winner] += 1
        heapq.heapreplace(quotients, next_quotient(winner))
    return seats
