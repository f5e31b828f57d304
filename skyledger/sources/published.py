"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new one, so a job that fails midway leaves nothing to read.
Here every write goes to a new folder, and a small versioned manifest, written last, lists the folders that make up the
table. Writes never delete data: readers of an earlier version are unaffected, and a failed write is never visible.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc
from pyspark.sql.types import StructType

from skyledger.clocks import SYSTEM_CLOCK, Clock
from skyledger.sources.files import Folder

GRAINS = ("day", "month", "year")

# Every append adds a folder to each partition it writes to. Compact a partition once it has this many.
SCATTERED_FOLDERS = 64

# The partition for rows with a null date, and Spark's folder name for it.
UNDATED = "undated"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def quote_identifier(name: str) -> str:
    """Quote and escape ``name`` as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class DatePartitions:
    """Partitions a table by the day, month or year of a column. Each partition is named after its start date."""

    column: str
    grain: str = "month"

    def __post_init__(self) -> None:
        if self.grain not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}, not {self.grain!r}")

    def first_date(self) -> Column:
        """Return the start date of each row's partition, or null if the row has no date."""
        day = col(self.column).cast("date")
        return day if self.grain == "day" else trunc(day, self.grain)

    def of_date(self, day: date | None) -> str:
        """Return the name of the partition containing ``day``."""
        if day is None:
            return UNDATED
        start_dates = {
            "day": day,
            "month": day.replace(day=1),
            "year": day.replace(month=1, day=1),
        }
        return start_dates[self.grain].isoformat()

    def covering(self, start_date: date, end_date: date) -> list[str]:
        """Return the partitions covering ``start_date`` through ``end_date``, inclusive."""
        return sorted(
            {
                self.of_date(start_date + timedelta(days))
                for days in range((end_date - start_date).days + 1)
            }
        )

    def count_rows(self, df: DataFrame) -> dict[str, int]:
        """Count the rows per partition, collecting at most one entry per calendar day."""
        return {
            self.of_date(start_date): count
            for start_date, count in df.groupBy(self.first_date()).count().collect()
        }


def _get_version_folders(manifest: dict) -> list[str]:
    """Return all folders a version references: its data folders, plus its output folder if the write was empty."""
    data_folders = [
        folder for folders in manifest["partitions"].values() for folder in folders
    ]
    return (
        [*data_folders, manifest["empty_write"]]
        if manifest.get("empty_write")
        else data_folders
    )


class PublishedTable:
    """A versioned table at ``path`` that supports one writer at a time and any number of readers.

    Every write accepts keyword ``labels``, which are committed atomically with its rows. Jobs record their progress
    in them, so progress and data stay consistent after a crash.

    Rows are rebalanced by partition before a write, which avoids small files and splits a skewed partition across
    tasks. Pass ``regroup=False`` to skip the shuffle when the rows are already roughly in date order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: DatePartitions | None = None,
        regroup: bool = True,
        clock: Clock = SYSTEM_CLOCK,
    ) -> None:
        self.spark = spark
        self.partitioning = partitioning
        self._regroup = regroup
        self._clock = clock
        self._folder = Folder(spark, path)
        self._own_folders: set[str] = set()
        self._version = 0
        self._listing = {"partitions": {}, "labels": {}}

    def _current(self) -> dict:
        """Return the latest manifest. Versions are contiguous, so an exponential search finds it in a few probes."""
        cached_version, step = self._version, 1
        while step:
            if self._folder.exists(self._listing_name(self._version + step)):
                self._version += step
                step *= 2
            else:
                step //= 2
        if self._version > cached_version:
            self._listing = self._load(self._version)
        return self._listing

    def _load(self, version: int) -> dict:
        return json.loads(self._folder.read_text(self._listing_name(version)))

    @staticmethod
    def _listing_name(version: int) -> str:
        return f"versions/{version:08d}.json"

    @property
    def version(self) -> int:
        """The number of committed writes, or 0 if the table doesn't exist yet."""
        self._current()
        return self._version

    @property
    def labels(self) -> dict:
        """The labels of the latest write."""
        return dict(self._current()["labels"])

    def labels_at(self, version: int) -> dict:
        """Return the labels of ``version``, or an empty dict if it doesn't exist."""
        return self._load(version)["labels"] if 1 <= version <= self.version else {}

    @property
    def partitions(self) -> list[str]:
        """The stored partitions, oldest first."""
        return sorted(self._current()["partitions"])

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the current version's data folders, which any Parquet reader can load."""
        partition_folders = self._current()["partitions"]
        names = partition_folders if partitions is None else sorted(set(partitions))
        return [
            f"{self._folder.path}/{folder}"
            for name in names
            for folder in partition_folders.get(name, [])
        ]

    def superseded_folders(self) -> list[str]:
        """Return folders the current version doesn't reference. They can be deleted while no job is using the table."""
        in_use = set(self.folders())
        write_dirs = (
            f"data/{write_id}" for write_id in self._folder.subfolders("data")
        )
        all_folders = (
            f"{self._folder.path}/{folder}"
            for write_dir in write_dirs
            for folder in self._written(write_dir).values()
        )
        return [folder for folder in all_folders if folder not in in_use]

    def expired_folders(self, now: datetime, grace: timedelta) -> list[str]:
        """Return existing folders referenced only by versions superseded more than ``grace`` before ``now``."""
        retained = set()
        expired = set()
        superseded_at = None
        for version in range(self.version, 0, -1):
            manifest = self._load(version)
            is_retained = (
                superseded_at is None
                or now - datetime.fromisoformat(superseded_at) <= grace
            )
            (retained if is_retained else expired).update(
                _get_version_folders(manifest)
            )
            superseded_at = manifest.get("published_at", superseded_at)
        return [
            f"{self._folder.path}/{folder}"
            for folder in sorted(expired - retained)
            if self._folder.exists(folder)
        ]

    def reclaim(self, now: datetime, grace: timedelta) -> list[str]:
        """Delete the :meth:`expired_folders` written by this instance. Call again to resume an interrupted cleanup.

        Returns the expired folders from earlier runs. A stored manifest alone isn't enough proof of ownership to
        delete them safely, so they are left to the storage administrator.
        """
        expired = set(self.expired_folders(now, grace))
        for folder in sorted(self._own_folders):
            if (path := f"{self._folder.path}/{folder}") in expired:
                self._folder.remove(folder)
                self._own_folders.remove(folder)
                expired.remove(path)
        return sorted(expired)

    def is_readable(self, version: int) -> bool:
        """Return whether ``version`` exists and all its folders are still in storage."""
        return 1 <= version <= self.version and all(
            map(self._folder.exists, _get_version_folders(self._load(version)))
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the current version, optionally limited to ``partitions``. Later writes don't affect it."""
        if not self.version:
            raise FileNotFoundError(
                f"no table has been published at {self._folder.path}"
            )
        return self._read_folders(self.folders(partitions), self._listing)

    def read_since(self, start_date: date) -> DataFrame:
        """Read the rows on or after ``start_date``. Earlier partitions are pruned without listing their folders."""
        return self.read(self.partitions_since(start_date)).filter(
            col(self.partitioning.column).cast("date") >= start_date
        )

    def read_version(self, version: int) -> DataFrame:
        """Read the table as of ``version``."""
        if not self.is_readable(version):
            raise FileNotFoundError(
                f"version {version} of {self._folder.path} is not in storage"
            )
        manifest = self._load(version)
        return self._read_folders(
            [
                f"{self._folder.path}/{folder}"
                for folder in _get_version_folders(manifest)
            ],
            manifest,
        )

    def _read_folders(self, folders: list[str], manifest: dict) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        if folders:
            return self.spark.read.schema(schema).parquet(*folders)
        return (
            self.spark.range(1)
            .select([lit(None).cast(c.dataType).alias(c.name) for c in schema])
            .limit(0)
        )

    def as_sql(self) -> str:
        """Return a Spark SQL query that reads the current version without this library, for use in a catalog view."""
        columns = self.read().dtypes
        base_path = self._folder.path
        if folders := [
            folder.removeprefix(f"{base_path}/") for folder in self.folders()
        ]:
            path_glob = f"{self._folder.uri}/{{{','.join(folders)}}}"
            return f"SELECT {', '.join(quote_identifier(name) for name, _ in columns)} FROM parquet.{quote_identifier(path_glob)}"
        return f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS {quote_identifier(name)}' for name, dtype in columns)} WHERE false"

    def partitions_since(self, start_date: date) -> list[str]:
        """Return the stored partitions that can contain dates on or after ``start_date``."""
        return [
            name
            for name in self.partitions
            if name != UNDATED and name >= self.partitioning.of_date(start_date)
        ]

    def partitions_changed_after(self, version: int) -> list[str]:
        """Return the stored partitions modified since ``version``."""
        previous = self._load(version)["partitions"] if version else {}
        return [
            name
            for name, folders in self._current()["partitions"].items()
            if folders != previous.get(name)
        ]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that the rows of ``df`` belong to."""
        return (
            sorted(self.partitioning.count_rows(df)) if self.partitioning else [UNDATED]
        )

    def replace(self, df: DataFrame, **labels) -> None:
        """Overwrite the entire table with ``df``."""
        self._current()
        self._publish(df, {}, labels)

    def replace_partitions(
        self, partitions: Iterable[str], df: DataFrame, **labels
    ) -> None:
        """Atomically drop ``partitions`` and append ``df``. Files in other partitions are not rewritten."""
        if self.version and self._listing["layout"] != self._layout(df):
            raise ValueError(
                f"{self._folder.path} holds {self._listing['layout']}, not {self._layout(df)}"
            )
        dropped = set(partitions)
        retained = {
            name: folders
            for name, folders in self._listing["partitions"].items()
            if name not in dropped
        }
        self._publish(df, retained, labels)

    def append(self, df: DataFrame, **labels) -> None:
        """Append ``df`` to the table."""
        self.replace_partitions([], df, **labels)

    def upsert(self, df: DataFrame, keys: Sequence[str], **labels) -> None:
        """Upsert ``df`` on ``keys``, rewriting only the affected partitions.

        A key must always map to the same partition. Key comparison is null-safe. ``df`` is evaluated more than once.
        """
        if not self.version:
            self.replace(df, **labels)
            return
        affected_partitions = self.partitions_of(df)
        target_df = self.read(affected_partitions)
        unmatched_df = target_df.join(
            df,
            [target_df[column].eqNullSafe(df[column]) for column in keys],
            "left_anti",
        )
        self.replace_partitions(
            affected_partitions, unmatched_df.unionByName(df), **labels
        )

    def compact(self, min_folders: int = SCATTERED_FOLDERS) -> None:
        """Compact each partition that has at least ``min_folders`` folders, preserving rows and labels."""
        fragmented = [
            name
            for name, folders in self._current()["partitions"].items()
            if len(folders) >= min_folders
        ]
        if fragmented:
            self.replace_partitions(fragmented, self.read(fragmented), **self.labels)

    def roll_back(self) -> None:
        """Roll back the latest write by republishing the previous version's rows and labels."""
        version = self.version
        if version > 1 and not self.is_readable(version - 1):
            raise FileNotFoundError(
                f"version {version - 1} of {self._folder.path} has been reclaimed"
            )
        previous = (
            self._load(version - 1)
            if version > 1
            else {**self._load(version), "partitions": {}, "labels": {}}
        )
        self._commit(version + 1, previous)

    def _commit(self, version: int, manifest: dict) -> None:
        timestamped_manifest = {
            **manifest,
            "published_at": self._clock.now().isoformat(),
        }
        self._folder.create_text(
            self._listing_name(version), json.dumps(timestamped_manifest, indent=1)
        )

    def _layout(self, df: DataFrame) -> str:
        partitioning = self.partitioning
        return df.schema.simpleString() + (
            f" by {partitioning.grain} of {partitioning.column}" if partitioning else ""
        )

    def _written(self, write_dir: str) -> dict[str, str]:
        """Map each partition written under ``write_dir`` to its folder."""
        partition_folders = {
            name.removeprefix("part=").replace(
                _NULL_PARTITION, UNDATED
            ): f"{write_dir}/{name}"
            for name in self._folder.subfolders(write_dir)
        }
        return (
            partition_folders
            if partition_folders or self.partitioning
            else {UNDATED: write_dir}
        )

    def _publish(
        self, df: DataFrame, retained: dict[str, list[str]], labels: dict
    ) -> None:
        version = self._version + 1
        write_dir = f"data/{uuid.uuid4().hex}"
        if self.partitioning is None:
            writer = df.write
        else:
            output_df = df.withColumn("part", self.partitioning.first_date())
            writer = (
                output_df.hint("rebalance", "part") if self._regroup else output_df
            ).write.partitionBy("part")
        writer.parquet(f"{self._folder.path}/{write_dir}")
        new_folders = self._written(write_dir)
        self._own_folders.update(new_folders.values() or [write_dir])
        updated = {
            name: [*retained.get(name, []), folder]
            for name, folder in new_folders.items()
        }
        manifest = {
            "schema": df.schema.jsonValue(),
            "layout": self._layout(df),
            "partitions": {**retained, **updated},
            "empty_write": None if new_folders else write_dir,
            "labels": labels,
        }
        self._commit(version, manifest)
