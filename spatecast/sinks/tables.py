"""Versioned result tables on plain Parquet that support overwrites and upserts with concurrent readers.

Overwriting a directory deletes it first, so a job that fails midway would lose the table. Instead each write
goes to a new version directory and is committed by a ``_SUCCESS`` marker. A keyed table is partitioned into
buckets by a hash of the first key and, if a key is a date, also by period. An upsert writes only the changed
keys, and a lookup or compaction touches only their partitions, so the cost of a daily upsert does not grow
with the table's history.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date
from functools import reduce
from itertools import chain, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from spatecast.runtime import hadoop_path, task_count
from spatecast.settings import STORAGE_PERIOD

# A version replaces the whole table, the partitions it contains, or the keys it contains, respectively.
_FULL = "full"
_COMPACTED = "compacted"
_CHANGES = "changes"
_BUCKET_COLUMN = "key_bucket"

# Length of the ISO date prefix that identifies a period.
_PERIOD_WIDTHS = {"year": 4, "month": 7}


class _Layout(NamedTuple):
    """A table's partitioning scheme, encoded in each partition name: ``2026_3of8``, or ``3of8`` without periods."""

    period_width: int
    buckets: int

    @classmethod
    def of(cls, partition: str) -> "_Layout":
        period, _, bucket = partition.rpartition("_")
        return cls(len(period), int(bucket.partition("of")[2]))

    def period(self, date_col: str) -> Column:
        return F.rpad(
            F.coalesce(F.col(date_col).cast("string"), F.lit("")),
            self.period_width,
            "0",
        )

    def bucket(self, key_col: str) -> Column:
        """Return the bucket name. The key is hashed as a string so that all integer types hash the same."""
        bucket_id = F.pmod(
            F.xxhash64(F.col(key_col).cast("string")), F.lit(self.buckets)
        )
        return F.concat(bucket_id.cast("string"), F.lit(f"of{self.buckets}"))


class _Version(NamedTuple):
    number: int
    kind: str
    label: str

    @property
    def folder(self) -> str:
        return f"{self.number:010d}-{self.kind}-{self.label}".rstrip("-")

    @classmethod
    def of(cls, folder: str) -> "_Version":
        number, kind, *label = folder.split("-", 2)
        return cls(int(number), kind, "".join(label))


class _TableSnapshot:
    """The current state of a table, derived from the listings of its version directories.

    ``live`` maps each partition to its active directories, oldest first. An unpartitioned table uses the key "".
    """

    def __init__(self, entries: dict[str, list[str]]):
        versions = sorted(map(_Version.of, entries))
        self.next_number = versions[-1].number + 1 if versions else 1
        self.finished = [
            version for version in versions if "_SUCCESS" in entries[version.folder]
        ]
        self.live: dict[str, list[str]] = {}
        self._parts: dict[str, set[str]] = {}
        for version in self.finished:
            partition_dirs = {
                f"{version.folder}/{name}"
                for name in entries[version.folder]
                if name.startswith(_BUCKET_COLUMN)
            }
            self._parts[version.folder] = partition_dirs
            if version.kind == _FULL:
                self.live = {} if partition_dirs else {"": [version.folder]}
            for path in sorted(partition_dirs):
                name = path.rpartition("=")[2]
                self.live[name] = (
                    [*self.live.get(name, []), path]
                    if version.kind == _CHANGES
                    else [path]
                )
        self.layout = next((_Layout.of(name) for name in self.live if name), None)

    def superseded(self) -> Iterator[str]:
        """Yield superseded directories, as whole versions where possible.

        The latest committed version holds the label, so it is retained even if empty.
        """
        retained = {
            *chain.from_iterable(self.live.values()),
            *(latest.folder for latest in self.finished[-1:]),
        }
        for folder, partition_dirs in self._parts.items():
            yield from (
                sorted(partition_dirs - retained)
                if (partition_dirs | {folder}) & retained
                else [folder]
            )


def _date_range_predicate(date_col: str, date_bounds: list[Row]) -> str:
    """Build a SQL predicate covering each period's earliest to latest requested date across all buckets."""
    dates_by_period: dict[str, list[date]] = {}
    for period, _, min_date, max_date in date_bounds:
        if min_date:
            dates_by_period.setdefault(period, []).extend((min_date, max_date))
    ranges = (
        f"`{date_col}` BETWEEN DATE'{min(dates)}' AND DATE'{max(dates)}'"
        for dates in dates_by_period.values()
    )
    return " OR ".join(ranges) or "false"


class StoredTable:
    """A versioned, single-writer Parquet table.

    ``keys`` are the upsert key columns; a key may have many rows. If ``schema`` is given, a table that was never
    written reads as empty. A partition is compacted after ``max_updates`` upserts. The ``period`` (``year`` or
    ``month``) and the number of ``buckets`` take effect on a full write, and upserts preserve them. By default the
    bucket count is proportional to the session's task count.

    Superseded data written by this instance is deleted one write later, which gives readers time to finish.
    Data written by other runs is never deleted, but ``superseded`` lists it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        schema: StructType | str | None = None,
        max_updates: int = 16,
        buckets: int | None = None,
        period: str = STORAGE_PERIOD,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.max_updates = max_updates
        self._buckets = buckets
        self._period_width = _PERIOD_WIDTHS[period]
        self._written: set[str] = set()

    @property
    def label(self) -> str | None:
        """The label of the last committed write, which tells a restarted job what it has already applied."""
        committed = self._contents().finished
        return committed[-1].label if committed else None

    def read(
        self, matching: DataFrame | None = None, *, whole_periods: bool = False
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``matching``.

        ``matching`` holds a subset of the key columns. It is evaluated twice, first for partition pruning.
        With ``whole_periods``, each of its dates matches every date in the same period.
        """
        snapshot = self._contents()
        if not snapshot.finished:
            if self.schema is None:
                raise FileNotFoundError(f"No table has been written to {self.path}.")
            return self.spark.createDataFrame([], self.schema).limit(0)
        if matching is None:
            return self._merge(list(snapshot.live.values()))
        return self._look_up(snapshot, matching, whole_periods)

    def read_between(
        self, start_date: date = date.min, end_date: date = date.max
    ) -> DataFrame:
        """Read the current rows whose date key is in the given inclusive range. Other periods are not scanned."""
        start = start_date.isoformat()
        end = end_date.isoformat()
        partitions = (
            (name.rpartition("_")[0], history)
            for name, history in self._contents().live.items()
        )
        histories = [
            history
            for period, history in partitions
            if start[: len(period)] <= period <= end[: len(period)]
        ]
        rows = self._merge(histories) if histories else self.read().limit(0)
        if (date_col := self._date_key(rows)) is None:
            raise ValueError(f"None of the keys of {self.path} is a date.")
        return rows.filter(F.col(date_col).between(start, end))

    def replace(
        self, rows: DataFrame, label: str = "", *, by_period: bool = False
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result.

        Set ``by_period`` if the rows are already partitioned by period, to write them without a shuffle.
        """
        self._write(rows, _FULL, label, self._contents(), by_period)
        return self.read()

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Replace all stored rows for each key in ``rows``, leaving other keys unchanged.

        An upsert with the same label as the last write is treated as a replay and skipped.
        """
        snapshot = self._contents()
        if label and snapshot.finished and snapshot.finished[-1].label == label:
            return
        if not snapshot.finished:
            self._write(rows, _FULL, label, snapshot)
        elif "" in snapshot.live:
            self._write(
                rows.unionByName(self.read().join(rows, self.keys, "left_anti")),
                _FULL,
                label,
                snapshot,
            )
        else:
            self._write(rows, _CHANGES, label, snapshot)
            snapshot = self._contents()
            if to_compact := [
                history
                for history in snapshot.live.values()
                if len(history) > self.max_updates
            ]:
                self._write(self._merge(to_compact), _COMPACTED, label, snapshot)

    def superseded(self) -> list[str]:
        """List the directories that are no longer read, for the storage retention job."""
        return [f"{self.path}/{folder}" for folder in self._contents().superseded()]

    def _date_key(self, rows: DataFrame) -> str | None:
        return next(
            (
                key
                for key in self.keys
                if key in rows.columns and rows.schema[key].dataType == DateType()
            ),
            None,
        )

    def _look_up(
        self, snapshot: _TableSnapshot, matching: DataFrame, whole_periods: bool
    ) -> DataFrame:
        layout = snapshot.layout or _Layout(0, 0)
        date_col = self._date_key(matching)
        wildcard = F.lit("*")
        period = (
            layout.period(date_col) if date_col and layout.period_width else wildcard
        )
        bucket = (
            layout.bucket(self.keys[0])
            if layout.buckets and self.keys[0] in matching.columns
            else wildcard
        )
        dates = F.col(date_col) if date_col else F.lit(None).cast("date")
        date_bounds = (
            matching.groupBy(period, bucket).agg(F.min(dates), F.max(dates)).collect()
        )
        requested_partitions = {row[:2] for row in date_bounds}
        histories = []
        for partition, history in snapshot.live.items():
            partition_period, _, partition_bucket = partition.rpartition("_")
            if requested_partitions.intersection(
                product((partition_period, "*"), (partition_bucket, "*"))
            ):
                histories.append(history)
        if not histories:
            return self._scan(next(iter(snapshot.live.values()))).limit(0)

        def filter_matching(df: DataFrame) -> DataFrame:
            if whole_periods:
                period_expr = layout._replace(
                    period_width=layout.period_width or self._period_width
                ).period(date_col)
                periods = matching.withColumn(_BUCKET_COLUMN, period_expr).drop(
                    date_col
                )
                return (
                    df.withColumn(_BUCKET_COLUMN, period_expr)
                    .join(periods, periods.columns, "left_semi")
                    .select(df.columns)
                )
            # Files are sorted by date, so predicate pushdown skips most row groups within a period.
            in_range_df = (
                df.filter(_date_range_predicate(date_col, date_bounds))
                if date_col
                else df
            )
            return in_range_df.join(matching, matching.columns, "left_semi").select(
                df.columns
            )

        return self._merge(histories, filter_matching)

    def _divided(
        self, rows: DataFrame, layout: _Layout | None, by_period: bool
    ) -> DataFrame:
        """Add the partition column, then rebalance if needed and sort to produce well-sized output files."""
        date_col = self._date_key(rows)
        num_tasks = task_count(self.spark)
        if layout is None:
            # A period holds only a fraction of the rows, so it needs fewer buckets.
            buckets = self._buckets or (
                max(1, num_tasks // 256) if date_col else max(8, num_tasks // 16)
            )
            layout = _Layout(self._period_width if date_col else 0, buckets)
        date_cols = [date_col] if layout.period_width else []
        partitioned_df = rows.withColumn(
            _BUCKET_COLUMN,
            F.concat_ws(
                "_", *map(layout.period, date_cols), layout.bucket(self.keys[0])
            ),
        )
        if (
            not by_period
            and rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        ):
            partitioned_df = partitioned_df.hint("rebalance", _BUCKET_COLUMN)
        return partitioned_df.sortWithinPartitions(_BUCKET_COLUMN, *date_cols)

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        label: str,
        snapshot: _TableSnapshot,
        by_period: bool = False,
    ) -> None:
        folder, self.schema = (
            _Version(snapshot.next_number, kind, label).folder,
            rows.schema,
        )
        hadoop_fs, path = hadoop_path(self.spark, f"{self.path}/{folder}")

        def write_parquet(
            df: DataFrame, *partition_cols: str, mode: str = "errorifexists"
        ) -> None:
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
            )
            writer.partitionBy(*partition_cols).parquet(f"{self.path}/{folder}", mode)

        if not self.keys:
            write_parquet(rows)
        else:
            write_parquet(
                self._divided(
                    rows, None if kind == _FULL else snapshot.layout, by_period
                ),
                _BUCKET_COLUMN,
            )
            if kind == _FULL and not hadoop_fs.listStatus(path):
                # An empty partitioned write produces no files, so write an empty one to preserve the schema.
                write_parquet(
                    self.spark.createDataFrame([], rows.schema).limit(0), mode="append"
                )
        hadoop_fs.create(path.suffix("/_SUCCESS")).close()
        self._written.add(folder)
        for superseded_dir in snapshot.superseded():
            if superseded_dir.partition("/")[0] in self._written:
                hadoop_fs.delete(path.getParent().suffix(f"/{superseded_dir}"), True)

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _merge(
        self,
        histories: list[list[str]],
        row_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Merge each partition's base rows with its latest changes. Unchanged partitions are read without a join."""
        unchanged_dirs = [
            base_dir for base_dir, *change_dirs in histories if not change_dirs
        ]
        updated_histories = [history for history in histories if len(history) > 1]
        dfs = [row_filter(self._scan(unchanged_dirs))] if unchanged_dirs else []
        if updated_histories:
            base_df = row_filter(
                self._scan(history[0] for history in updated_histories)
            )
            changes_df = self._scan(
                folder for history in updated_histories for folder in history[1:]
            )
            changes_df = row_filter(
                changes_df.selectExpr(
                    "*", "split_part(_metadata.file_path, '/', -3) AS written_in"
                )
            )
            latest_version = F.max("written_in").over(Window.partitionBy(*self.keys))
            dfs.append(
                changes_df.withColumn("newest", latest_version)
                .filter("written_in = newest")
                .select(base_df.columns)
            )
            dfs.append(base_df.join(changes_df, self.keys, "left_anti"))
        return reduce(lambda acc, df: acc.unionByName(df), dfs)

    def _list(self, pattern: str) -> list[list[str]]:
        hadoop_fs, glob_path = hadoop_path(self.spark, f"{self.path}/{pattern}")
        depth = 1 + pattern.count("/")
        return [
            entry.getPath().toString().split("/")[-depth:]
            for entry in hadoop_fs.globStatus(glob_path) or []
        ]

    def _contents(self) -> _TableSnapshot:
        entries = {folder: [] for (folder,) in self._list("[0-9]*-*")}
        for folder, name in self._list(f"[0-9]*-*/{{_SUCCESS,{_BUCKET_COLUMN}=*}}"):
            entries.setdefault(folder, []).append(name)
        return _TableSnapshot(entries)
