"""K-way merge using a loser tree (tournament tree), with one comparison per level for each item."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

Item = TypeVar("Item")


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs, buffering one item per run. Ties go to the earlier run."""
    iterators = [iter(run) for run in runs]

    def next_entry(run_idx: int) -> tuple:
        """Return an entry ordered by the run's next item, or a sentinel that sorts last if exhausted."""
        for item in iterators[run_idx]:
            return False, item, run_idx
        return (True,)

    # Node n has children 2n and 2n + 1. The runs are the leaves, starting at node k.
    k = len(iterators)
    winners = [(True,)] * k + [next_entry(run_idx) for run_idx in range(k)]
    losers = winners[:k]
    for node in reversed(range(1, k)):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    winner = winners[1] if k else (True,)
    while not winner[0]:
        _, item, run_idx = winner
        yield item
        winner = next_entry(run_idx)
        node = (k + run_idx) // 2
        while node:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
            node //= 2
