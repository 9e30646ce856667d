"""Closed-form deficit round-robin scheduling, so each task can compute its tokens' output positions independently.

In each round, every non-empty queue is credited its quantum and emits as many whole tokens as its credit covers. The
fractional remainder is its deficit, which carries over to the next round. The number of tokens a queue has emitted
after any number of rounds is therefore its cumulative credit rounded down, so no rounds need to be simulated.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallycast.llm.arrays import find_sequence_indices

# Credit is fixed-point, in units of 1/65,536 of a token, which allows up to 2 ** 47 tokens per queue.
FRACTION_BITS = 16


@dataclass(frozen=True)
class RoundRobinSchedule:
    """A schedule of rounds grouped into phases. A phase ends when a queue is drained and its quantum is redistributed.

    ``credits`` and ``quanta`` have one row per phase and one column per queue.
    """

    totals: np.ndarray
    first_rounds: np.ndarray
    credits: np.ndarray
    quanta: np.ndarray

    @classmethod
    def of(
        cls, totals: np.ndarray, weights: np.ndarray, round_tokens: int
    ) -> RoundRobinSchedule:
        """Schedule queues of ``totals`` tokens in proportion to positive ``weights``, at ``round_tokens`` per round."""
        required_credit = totals << FRACTION_BITS
        credit = np.zeros_like(totals)
        first_round = 0
        phases = []
        while (is_active := credit < required_credit).any():
            exact_quantum = (
                weights[is_active]
                / weights[is_active].sum()
                * (round_tokens << FRACTION_BITS)
            )
            quantum = np.zeros_like(totals)
            quantum[is_active] = np.maximum(np.rint(exact_quantum), 1)
            phases.append((first_round, credit, quantum))
            num_rounds = (
                (required_credit - credit - 1)[is_active] // quantum[is_active]
            ).min() + 1
            first_round = first_round + num_rounds
            credit = credit + num_rounds * quantum
        return cls(totals, *map(np.array, zip(*phases)))

    def least_turn(self, queue: int) -> int:
        """Return the minimum number of tokens ``queue`` emits per round, ignoring empty rounds and its last round."""
        return max(int(self.quanta[0, queue]) >> FRACTION_BITS, 1)

    def served(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens ``queue`` has emitted before each of ``rounds``."""
        phase = find_sequence_indices(self.first_rounds, rounds)
        credit = (
            self.credits[phase, queue]
            + (rounds - self.first_rounds[phase]) * self.quanta[phase, queue]
        )
        return np.minimum(credit >> FRACTION_BITS, self.totals[queue])

    def round_of(self, queue: int, tokens: np.ndarray) -> np.ndarray:
        """Return the zero-based round in which ``queue`` emits each of ``tokens``."""
        required_credit = (tokens + 1) << FRACTION_BITS
        phase = np.searchsorted(self.credits[:, queue], required_credit) - 1
        return (
            self.first_rounds[phase]
            + (required_credit - self.credits[phase, queue] - 1)
            // self.quanta[phase, queue]
        )

    def position_of(self, queue: int, tokens: np.ndarray) -> np.ndarray:
        """Return the zero-based position in the interleaved output of each of the ``tokens`` of ``queue``."""
        rounds = self.round_of(queue, tokens)
        other_queues = (other for other in range(len(self.totals)) if other != queue)
        return tokens + sum(
            self.served(other, rounds + (other < queue)) for other in other_queues
        )
