"""Closed-form deficit round-robin scheduling over token queues (Shreedhar and Varghese, 1995).

In each round every queue is credited its quantum (its share of one window) and sends as many whole
packets as its credit covers. The remaining credit is its deficit and carries over to the next round.
Credit is cumulative, so the state at any round can be computed from the round number. Each task can
therefore place its own tokens independently, with the same deficits as a single sequential run.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

# Credit uses fixed-point arithmetic so that all tasks compute bit-identical results.
CREDIT_PER_TOKEN = 1 << 16


@dataclass(frozen=True)
class DeficitRoundRobin:
    """A phased schedule: from ``first_round[p]``, queue ``q`` adds ``quantum[p, q]`` per round to ``credit[p, q]``."""

    totals: np.ndarray
    first_round: np.ndarray
    credit: np.ndarray
    quantum: np.ndarray
    packet: int

    @classmethod
    def through(cls, milestones: np.ndarray, window: int, packet_size: int) -> Self:
        """Build a schedule with quanta chosen to reach each of ``milestones`` in order.

        Each row holds a target cumulative token count per queue. The last row holds the queue totals.
        """
        start_round = 0
        credit = np.zeros(milestones.shape[1], np.int64)
        phases = [(start_round, credit, credit)]
        for milestone in milestones:
            shortfall = np.maximum(
                _ceil_div(milestone, packet_size) * packet_size * CREDIT_PER_TOKEN
                - credit,
                0,
            )
            if shortfall.any():
                quantum = np.ceil(
                    shortfall / shortfall.sum() * window * CREDIT_PER_TOKEN
                ).astype(np.int64)
                phases.append((start_round, credit, quantum))
                n_rounds = _ceil_div(shortfall, np.maximum(quantum, 1)).max()
                start_round = start_round + n_rounds
                credit = credit + n_rounds * quantum
        return cls(milestones[-1], *map(np.array, zip(*phases)), packet_size)

    def round_of(self, queues: np.ndarray, packets: np.ndarray) -> np.ndarray:
        """Return the round in which each packet is sent, given its queue and its index in that queue."""
        rounds = np.empty(len(packets), np.int64)
        for queue in np.flatnonzero(np.bincount(queues)):
            in_queue = queues == queue
            required_credit = (packets[in_queue] + 1) * self.packet * CREDIT_PER_TOKEN
            phase = np.searchsorted(self.credit[:, queue], required_credit) - 1
            n_rounds = _ceil_div(
                required_credit - self.credit[phase, queue], self.quantum[phase, queue]
            )
            rounds[in_queue] = self.first_round[phase] + n_rounds - 1
        return rounds

    def sent_by_others(self, queues: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """For each queue and round, count the tokens sent by all other queues before that queue is served."""
        phase = np.searchsorted(self.first_round, rounds, "right") - 1
        elapsed_rounds = rounds - self.first_round[phase]
        sent = np.zeros(len(rounds), np.int64)
        for other, total in enumerate(self.totals):
            credit = (
                self.credit[phase, other]
                + (elapsed_rounds + (other < queues)) * self.quantum[phase, other]
            )
            tokens = np.minimum(
                credit // (self.packet * CREDIT_PER_TOKEN) * self.packet, total
            )
            sent += np.where(queues == other, 0, tokens)
        return sent


def weighted_milestones(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return weighted milestones, one at each point where a queue is exhausted. Zero-weight queues come last."""
    finish_times = np.unique(totals[weights > 0] / weights[weights > 0])
    return np.vstack(
        [
            np.minimum(np.rint(np.outer(finish_times, weights)), totals).astype(
                np.int64
            ),
            totals,
        ]
    )


def _ceil_div(dividend: np.ndarray, divisor: np.ndarray | int) -> np.ndarray:
    return -(-dividend // divisor)
