"""K-way merge of sorted runs using a loser tree (Knuth, "Sorting and Searching", 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence


def merge_runs[T](runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Yield all items in ascending order, breaking ties by run index. Items must not be None.

    Each internal node stores the run that lost the comparison at that node. After an item is
    yielded, only the path from its run to the root is updated, which takes log2(k) comparisons.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def precedes(i: int, j: int) -> bool:
        if heads[i] is None or heads[j] is None:
            return heads[j] is None
        return heads[i] <= heads[j] if i < j else heads[i] < heads[j]

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (winner + num_runs) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
