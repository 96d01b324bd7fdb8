"""Fill the word quotas of overlapping sources by solving a minimum-cost flow problem.

A *pattern* is a group of documents that belong to the same set of sources. Words flow from each pattern to its
sources, up to their quotas. A pattern's supply is split into equal steps with increasing cost per word. The cost of
repetition is therefore convex, and the optimal flow repeats data as little and as evenly as the overlaps allow.

Only supply edges have a cost, so in the successive shortest path algorithm, any augmenting path from the cheapest
available step is a shortest path. A breadth-first search is enough to find one.
"""

from collections import Counter
from collections.abc import Hashable, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

STEPS_PER_EPOCH = 16


class Pattern(NamedTuple):
    sources: Sequence[Hashable]
    size: int


class _FlowNetwork:
    """Tracks the current flow as word counts, keyed by source and then by pattern index."""

    def __init__(self, patterns: Sequence[Pattern], quotas: Mapping[Hashable, int]):
        self.patterns = patterns
        self.wanted = dict(quotas)
        self.flows: dict[Hashable, Counter[int]] = {
            source: Counter() for source in quotas
        }
        # Sources with no path to an unfilled quota. Later augmentations cannot create one.
        self._closed: set[Hashable] = set()

    def _path(self, start_idx: int) -> list[tuple[int, Hashable]]:
        """Find an augmenting path of (pattern index, source) edges, or return an empty list if there is none.

        Each pattern sends more flow to its paired source. All but the first divert it from the preceding source.
        """
        paths = [
            [(start_idx, source)]
            for source in self.patterns[start_idx].sources
            if source not in self._closed
        ]
        visited = {path[-1][1] for path in paths}
        for path in paths:
            if self.wanted[last_source := path[-1][1]]:
                return path
            for pattern_idx in self.flows[last_source]:
                for source in self.patterns[pattern_idx].sources:
                    if source not in visited and source not in self._closed:
                        visited.add(source)
                        paths.append([*path, (pattern_idx, source)])
        self._closed |= visited
        return []

    def supply(self, pattern_idx: int, num_words: int) -> None:
        """Push up to ``num_words`` words from a pattern to unfilled quotas along augmenting paths."""
        while num_words and (path := self._path(pattern_idx)):
            reverse_edges = [(idx, source) for (_, source), (idx, _) in pairwise(path)]
            delta = min(
                num_words,
                self.wanted[path[-1][1]],
                *(self.flows[source][idx] for idx, source in reverse_edges),
            )
            for idx, source in path:
                self.flows[source][idx] += delta
            for idx, source in reverse_edges:
                self.flows[source][idx] -= delta
                if not self.flows[source][idx]:
                    del self.flows[source][idx]
            self.wanted[path[-1][1]] -= delta
            num_words -= delta


def route(
    patterns: Sequence[Pattern], quotas: Mapping[Hashable, int], max_epochs: int
) -> list[list[int]]:
    """Return each pattern's word allocation per source, filling the quotas as far as possible at minimum cost."""
    network = _FlowNetwork(patterns, quotas)
    for step in range(max_epochs * STEPS_PER_EPOCH):
        for idx, (_, size) in enumerate(patterns):
            network.supply(
                idx,
                size * (step + 1) // STEPS_PER_EPOCH - size * step // STEPS_PER_EPOCH,
            )
    return [
        [network.flows[source][idx] for source in sources]
        for idx, (sources, _) in enumerate(patterns)
    ]
