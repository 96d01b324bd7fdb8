"""Row counts collected as observed metrics during a write, avoiding a second job to rescan the data."""

from collections import Counter

from pyspark.sql import Column, DataFrame, Observation


class NamedCounters:
    """Named counters aggregated over one or more DataFrames.

    Spark records metrics from a job's final stage once per partition, but counts earlier stages again whenever they
    are rerun. Observe after the last shuffle, and carry any columns needed for counting through that shuffle.
    """

    def __init__(self) -> None:
        self._observations: list[Observation] = []

    def of(self, df: DataFrame, **metrics: Column) -> DataFrame:
        """Return ``df`` with an observation that collects the aggregate ``metrics`` on its first write."""
        self._observations.append(Observation())
        return df.observe(
            self._observations[-1],
            *(metric.alias(name) for name, metric in metrics.items())
        )

    def totals(self) -> Counter[str]:
        """Block until all observed DataFrames are written, then sum the counts by name. Unknown names default to 0."""
        totals: Counter[str] = Counter()
        for observation in self._observations:
            totals.update({name: count or 0 for name, count in observation.get.items()})
        return totals
