"""Closed-form deficit round-robin scheduling (Shreedhar and Varghese, "Efficient Fair Queuing", 1995).

In every round, each queue is credited its *quantum* (its target share of a window) and sends as many
whole tokens as its credit covers. The fractional remainder is its deficit and carries over to the next
round. The number of tokens a queue has sent is therefore the floor of its cumulative credit, so any
task can resume the schedule at any round, with the correct deficits, without replaying earlier rounds.

Targets are set for a few *groups*, and each group's quantum is split among its queues in proportion to
their sizes. This keeps the schedule small, since per-queue state is stored alongside the queue's tokens.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from leaselens.llm.arrays import expand_ranges


class Queues(NamedTuple):
    """Parallel arrays of each queue's ``group``, ``total`` token count and initial ``deficit``."""

    group: np.ndarray
    total: np.ndarray
    deficit: np.ndarray

    def take(self, indices: np.ndarray) -> "Queues":
        """Return the queues at the given indices."""
        return Queues(*(field[indices] for field in self))


class ScheduledChunks(NamedTuple):
    """Token runs split by period: each chunk's ``run`` index, ``period``, queue offset (``place``) and ``size``."""

    run: np.ndarray
    period: np.ndarray
    place: np.ndarray
    size: np.ndarray


@dataclass(frozen=True)
class MixtureSchedule:
    """A deficit round-robin schedule, divided into phases because an exhausted group's quantum is redistributed.

    ``totals`` holds each group's token count, and ``firsts`` the first round of each phase; the last phase marks
    the end of the schedule. ``credits`` (at phase start) and ``quanta`` have a row per phase and a column per group.
    """

    totals: np.ndarray
    firsts: np.ndarray
    credits: np.ndarray
    quanta: np.ndarray

    def sent(self, queues: Queues, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has sent before the corresponding round."""
        phases = np.searchsorted(self.firsts, rounds, side="right") - 1
        groups = queues.group
        group_credit = (
            self.credits[phases, groups]
            + (rounds - self.firsts[phases]) * self.quanta[phases, groups]
        )
        queue_credit = (
            group_credit * queues.total / self.totals[groups] + queues.deficit
        ).astype(np.int64)
        return np.where(
            group_credit < self.totals[groups],
            np.minimum(queue_credit, queues.total),
            queues.total,
        )

    def round_of(self, queues: Queues, token_offsets: np.ndarray) -> np.ndarray:
        """Binary search for the round in which each queue sends the token at the corresponding offset."""
        low = np.zeros_like(token_offsets)
        high = np.full_like(token_offsets, self.firsts[-1])
        while (high - low > 1).any():
            middle = (low + high) // 2
            is_pending = self.sent(queues, middle) <= token_offsets
            low = np.where(is_pending, middle, low)
            high = np.where(is_pending, high, middle)
        return low

    def cut(
        self, queues: Queues, offsets: np.ndarray, sizes: np.ndarray, rounds: int = 1
    ) -> ScheduledChunks:
        """Split the token runs at the given queue ``offsets`` into one chunk per period of ``rounds`` rounds.

        A very small source sends nothing in most periods, so a run with fewer tokens than periods looks up
        each token's period instead of enumerating them all.
        """
        first_periods, last_periods = (
            self.round_of(queues, offset) // rounds
            for offset in (offsets, offsets + sizes - 1)
        )
        runs, steps = expand_ranges(
            np.zeros_like(sizes), np.minimum(last_periods - first_periods, sizes - 1)
        )
        periods = first_periods[runs] + steps
        is_sparse = (last_periods - first_periods >= sizes)[runs]
        run_queues = queues.take(runs)
        periods[is_sparse] = (
            self.round_of(
                run_queues.take(is_sparse), (offsets[runs] + steps)[is_sparse]
            )
            // rounds
        )
        starts = np.maximum(self.sent(run_queues, periods * rounds), offsets[runs])
        ends = np.minimum(
            self.sent(run_queues, (periods + 1) * rounds), (offsets + sizes)[runs]
        )
        is_valid = ((steps == 0) | (np.diff(periods, prepend=0) > 0)) & (ends > starts)
        return ScheduledChunks(
            runs[is_valid],
            periods[is_valid],
            starts[is_valid],
            (ends - starts)[is_valid],
        )


def build_schedule(
    totals: np.ndarray, weights: np.ndarray, window: int
) -> MixtureSchedule:
    """Build a schedule that drains groups of the given sizes at ``window`` tokens per round, by positive ``weights``."""
    phase_starts = [0]
    credits = [np.zeros(len(totals))]
    quanta = []
    while (is_active := credits[-1] < totals).any():
        quantum = window * np.where(is_active, weights, 0) / weights[is_active].sum()
        phase_rounds = int(
            np.ceil(((totals - credits[-1])[is_active] / quantum[is_active]).min())
        )
        phase_starts.append(phase_starts[-1] + phase_rounds)
        credits.append(credits[-1] + phase_rounds * quantum)
        quanta.append(quantum)
    return MixtureSchedule(
        totals,
        np.array(phase_starts),
        np.array(credits),
        np.array([*quanta, np.zeros(len(totals))]),
    )
