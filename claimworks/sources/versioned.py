"""A keyed Parquet table that can be updated while it is being read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimworks.sources.storage import (
    exists,
    join_path,
    list_names,
    empty_dataframe,
    touch,
)

_COMMIT_MARKER = "_COMMITTED"
_CHANGES, _WHOLE = "changes", "whole"


class VersionedTable:
    """A merge-on-read table of numbered versions, each a full snapshot or a delta of changed rows.

    A version is committed once its marker file exists, so an interrupted write leaves the table
    unchanged. An upsert writes only its delta; after `compact_after` deltas, the table is compacted
    into a new snapshot. Assumes a single writer. This class never deletes data: `superseded` lists
    the folders that a retention policy may remove.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        keys: list[str],
        compact_after: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        self.ddl = ddl
        self.keys = keys
        self.compact_after = compact_after

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if the table has no commits."""
        return max(map(_parse_commit_version, self._live()), default=-1) + 1

    def read(self) -> DataFrame:
        """Return the latest row for each key.

        The base version is usually by far the largest. It is only anti-joined against the changed
        keys, which avoids a shuffle as long as they are few enough to broadcast.
        """
        active_commits = self._live()
        if not active_commits:
            return empty_dataframe(self.spark, self.ddl)
        base = self._rows_of(active_commits[0])
        if len(active_commits) == 1:
            return base
        changes = reduce(
            DataFrame.union,
            (
                self._rows_of(name).withColumn(
                    "_version", F.lit(_parse_commit_version(name))
                )
                for name in active_commits[1:]
            ),
        )
        join_conditions = [base[key].eqNullSafe(changes[key]) for key in self.keys]
        latest_row = F.max_by(F.struct(*base.columns), "_version").alias("newest")
        latest_changes = changes.groupBy(*self.keys).agg(latest_row).select("newest.*")
        return base.join(changes, join_conditions, "left_anti").union(latest_changes)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Commit `df` as a full snapshot. It is safe to derive `df` from `read()`."""
        self._commit(df, self._new_version(version), _WHOLE)

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Commit one new or changed row per key, as the next version or a given later one.

        Returns the rows read back from storage, so that callers avoid recomputing them.
        """
        version = self._new_version(version)
        self._commit(df, version, _CHANGES)
        if len(self._live()) > self.compact_after:
            self._commit(self.read(), version, _WHOLE)
        return self._rows_of(_format_commit_name(version, _CHANGES))

    def superseded(self) -> list[str]:
        """List the folders of older versions that new readers no longer need."""
        base_commit = min(self._live(), default="")
        return [
            join_path(self.path, name)
            for name in self._versions()
            if name < base_commit
        ]

    def _rows_of(self, version: str) -> DataFrame:
        return self.spark.read.schema(self.ddl).parquet(join_path(self.path, version))

    def _new_version(self, requested: int | None) -> int:
        min_version = self.next_version()
        if requested is not None and requested < min_version:
            raise ValueError(f"{self.path} is already past version {requested}")
        return min_version if requested is None else requested

    def _versions(self) -> list[str]:
        names = list_names(self.spark, self.path)
        return sorted(name for name in names if name.endswith((_CHANGES, _WHOLE)))

    def _live(self) -> list[str]:
        """List the latest committed snapshot and the deltas committed after it, oldest first."""
        active_commits = []
        for name in reversed(self._versions()):
            if exists(self.spark, join_path(self.path, name, _COMMIT_MARKER)):
                active_commits.insert(0, name)
                if name.endswith(_WHOLE):
                    break
        return active_commits

    def _commit(self, df: DataFrame, version: int, commit_type: str) -> None:
        name = _format_commit_name(version, commit_type)
        df.write.parquet(join_path(self.path, name), mode="overwrite")
        touch(self.spark, join_path(self.path, name, _COMMIT_MARKER))


def _format_commit_name(version: int, commit_type: str) -> str:
    return f"{version:012d}-{commit_type}"


def _parse_commit_version(commit: str) -> int:
    return int(commit.partition("-")[0])
