"""A Parquet table with atomic commits.

Spark's overwrite modes delete data before committing, so an interrupted job can leave a table
incomplete. Here each write goes to a new directory and is visible only once a commit lists it::

    data/write=w1f0c.../month=2015-01/part-....parquet
    commits/00/00/00/01/0000000102.json     active data directories and applied batch IDs

Commits are stored 100 per directory, so finding the latest takes five small listings regardless of
history length. Nothing is deleted, so concurrent readers are safe; ``unused_paths`` lists what a
retention policy may remove. Only one writer per table is supported at a time.
"""

from __future__ import annotations

import json
import logging
import math
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adtally.storage import folders

MAX_LOOSE_BATCHES = 64

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

logger = logging.getLogger(__name__)


class _Part(NamedTuple):
    path: str
    partition: str | None
    batch: int | None


class _Commit(NamedTuple):
    number: int = 0
    schema: dict | None = None
    partition_by: Sequence[str] = ()
    last_batch: int | None = None
    # Applied batch IDs, as inclusive [first, last] ranges.
    applied: Sequence[Sequence[int]] = ()
    parts: Sequence[_Part] = ()


class StoredTable:
    """A snapshot of the table in ``folder`` when opened, plus this instance's own writes.

    A *partition* is one value of the first ``partition_by`` column, which must be a string. Batch
    IDs make writes idempotent and may arrive in any order.

    Writes are rebalanced so small partitions produce few files and large ones use many tasks.
    Disable ``rebalance`` to avoid that shuffle when the input is already well partitioned.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ):
        self._spark = spark
        self._data = f"{folder}/data"
        self._commits = f"{folder}/commits"
        self._commit = self._latest_commit()
        self._partition_by = self._commit.partition_by if self.exists else partition_by
        self._rebalance = rebalance

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return self._commit.number > 0

    @property
    def last_batch(self) -> int | None:
        """The most recently committed batch ID, if any."""
        return self._commit.last_batch

    def partitions(self, batch: int | None = None) -> set[str | None]:
        """Return the non-empty partitions, optionally only those with rows written by ``batch``."""
        return {
            part.partition for part in self._commit.parts if batch in (None, part.batch)
        }

    def has_applied(self, batch: int | None) -> bool:
        """Return whether this batch ID has already been committed."""
        return batch is not None and any(
            low <= batch <= high for low, high in self._commit.applied
        )

    def read(self, partitions: Collection[str | None] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        self._require_commit()
        selected = self.partitions() if partitions is None else partitions
        return self._read_parts(
            [part for part in self._commit.parts if part.partition in selected]
        )

    def touched_by(self, df: DataFrame) -> dict[str | None, int]:
        """Return the row count of ``df`` for each table partition that it affects."""
        return dict(df.groupBy(self._partition_by[0]).count().collect())

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append rows, replacing any previous attempt at the same batch.

        Once enough batches accumulate, they are compacted into one directory, each at most once,
        so that a long-running stream does not degrade table performance.
        """
        retained = [
            part for part in self._commit.parts if batch is None or part.batch != batch
        ]
        self._write(df, retained, batch)
        uncompacted = [part for part in self._commit.parts if part.batch is not None]
        self._gather(uncompacted, more_than=MAX_LOOSE_BATCHES)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str | None] | None = None,
        batch: int | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table by default."""
        replaced = self.partitions() if partitions is None else partitions
        retained = [
            part for part in self._commit.parts if part.partition not in replaced
        ]
        self._write(df, retained, batch)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: int | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``changes`` with ``merge_fn(existing, changes)``."""
        if not self.exists:
            self.replace(merge_fn(changes.limit(0), changes), batch=batch)
        elif self.has_applied(batch):
            logger.warning("batch %s skipped: %s has it already", batch, self._data)
        elif affected := self.touched_by(changes):
            self.replace(merge_fn(self.read(affected), changes), affected, batch)

    def compact(self) -> None:
        """Compact each partition that appends have fragmented across multiple directories."""
        self._gather(self._commit.parts, more_than=1)

    def unused_paths(self) -> list[str]:
        """List superseded or uncommitted paths. Call only while no job is writing."""
        self._require_commit()
        paths = folders.list_names(self._spark, self._data)
        if self._partition_by:
            paths = [
                path
                for subdir in paths
                for path in self._partition_paths(subdir) or [subdir]
            ]
        active_paths = {part.path for part in self._commit.parts}
        _, *earlier_commits = self._commit_files(self._commits)
        return [
            *(f"{self._data}/{path}" for path in paths if path not in active_paths),
            *reversed(earlier_commits),
        ]

    def _gather(self, parts: Sequence[_Part], more_than: int) -> None:
        # Exclude the latest batch from compaction so that a retry can still replace it.
        eligible = [
            part
            for part in parts
            if part.batch is None or part.batch != self.last_batch
        ]
        part_counts = Counter(part.partition for part in eligible)
        to_compact = {
            part for part in eligible if part_counts[part.partition] > more_than
        }
        if to_compact:
            retained = [part for part in self._commit.parts if part not in to_compact]
            self._write(self._read_parts(to_compact), retained, batch=None)

    def _require_commit(self) -> None:
        if not self.exists:
            raise FileNotFoundError(f"no table has been committed in {self._commits}")

    def _read_parts(self, parts: Collection[_Part]) -> DataFrame:
        schema = StructType.fromJson(self._commit.schema)
        if not parts:
            return self._spark.createDataFrame([], schema).limit(0)
        reader = self._spark.read.schema(schema).option("basePath", self._data)
        df = reader.parquet(*(f"{self._data}/{part.path}" for part in parts))
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _partition_paths(self, write_dir: str) -> list[str]:
        names = folders.list_names(self._spark, f"{self._data}/{write_dir}")
        return [f"{write_dir}/{name}" for name in names]

    def _write(self, df: DataFrame, retained: list[_Part], batch: int | None) -> None:
        write_dir = f"write=w{uuid4().hex}"
        output_df = df.hint("rebalance", *self._partition_by) if self._rebalance else df
        output_df.write.partitionBy(*self._partition_by).parquet(
            f"{self._data}/{write_dir}"
        )
        if self._partition_by:
            paths = self._partition_paths(write_dir)
            new_parts = [
                _Part(path, _parse_partition_value(path), batch) for path in paths
            ]
        else:
            new_parts = [_Part(write_dir, None, batch)]
        commit = _Commit(
            number=self._commit.number + 1,
            schema=df.schema.toNullable().jsonValue(),
            partition_by=self._partition_by,
            last_batch=self.last_batch if batch is None else batch,
            applied=_add_batch_to_ranges(self._commit.applied, batch),
            parts=retained + new_parts,
        )
        digits = f"{commit.number:010d}"
        name = "/".join(
            [*(digits[i : i + 2] for i in range(0, 8, 2)), f"{digits}.json"]
        )
        folders.publish_small_text(
            self._spark, self._commits, name, json.dumps(commit._asdict())
        )
        self._commit = commit

    def _latest_commit(self) -> _Commit:
        latest_path = next(self._commit_files(self._commits), None)
        if latest_path is None:
            return _Commit()
        fields = json.loads(
            folders.read_small_text(self._spark, latest_path, max_bytes=math.inf)
        )
        return _Commit(
            **{**fields, "parts": [_Part(*part) for part in fields["parts"]]}
        )

    def _commit_files(self, folder: str) -> Iterator[str]:
        """Yield commit file paths under ``folder``, newest first, listing directories lazily."""
        for name in reversed(folders.list_names(self._spark, folder)):
            if name.endswith(".json"):
                yield f"{folder}/{name}"
            else:
                yield from self._commit_files(f"{folder}/{name}")


def _add_batch_to_ranges(
    ranges: Sequence[Sequence[int]], batch: int | None
) -> Sequence[Sequence[int]]:
    if batch is None:
        return ranges
    to_merge = [span for span in ranges if span[0] - 1 <= batch <= span[1] + 1]
    bounds = [batch, *(bound for span in to_merge for bound in span)]
    return [
        *(span for span in ranges if span not in to_merge),
        [min(bounds), max(bounds)],
    ]


def _parse_partition_value(path: str) -> str | None:
    value = path.rpartition("=")[2]
    return None if value == _NULL_PARTITION else unquote(value)
