"""A Parquet table that supports upserts, for clusters without a transactional table format."""

import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from cinelake.operators.joins import lookup
from cinelake.operators.keys import Keys, as_key_list, key_range_predicate
from cinelake.operators.ranking import first_per_group
from cinelake.sources.folders import Folder, ManagedFolder

_COMMIT_MARKER = re.compile(
    r"(?P<path>.*/v(?P<version>\d+)-(?P<kind>[a-z]+)-(from(?P<first>\d+)-)?\w+)/_SUCCESS"
)
_METADATA_FIELDS = [
    StructField("_deleted", BooleanType()),
    StructField("_version", LongType()),
]


class _Commit(NamedTuple):
    """A commit folder covering versions ``first`` through ``version``."""

    first: int
    version: int
    kind: str
    path: str


class KeyedTable:
    """A merge-on-read table stored as a full snapshot plus deltas, each in a versioned folder.

    A merge writes only the changed keys, and a key may have multiple rows. A commit becomes visible
    once Spark writes its ``_SUCCESS`` marker, so a failed write leaves the table unchanged. The
    caller assigns version numbers and already committed versions are skipped, which makes reruns
    and replayed micro-batches idempotent. Concurrent writers are not supported.

    Files are sorted by key to enable data skipping. When a read needs more than ``max_changes``
    commits, the small ones are compacted; a large one is included only once later commits total
    half its size. The latest two versions stay readable. Commits that neither needs are deleted if
    this instance wrote them; ``superseded`` lists those left by earlier runs.

    Set ``one_row_per_key`` only if keys are unique within every version. Reads then deduplicate
    with one scan and one shuffle, avoiding the joins needed to handle skewed keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Keys,
        max_changes: int = 16,
        one_row_per_key: bool = False,
    ):
        self.spark = spark
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.keys = as_key_list(keys)
        self._folder = Folder(spark, Folder(spark, path).absolute())
        self._max_changes = max_changes
        self._one_row_per_key = one_row_per_key
        self._written: dict[str, ManagedFolder] = {}

    @property
    def latest_version(self) -> int | None:
        return max((commit.version for commit in self._commits()), default=None)

    def has(self, version: int) -> bool:
        """Return whether this version or a later one has been committed."""
        return any(commit.version >= version for commit in self._commits())

    def read(
        self, version: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest). A table with no commits is empty.

        ``only`` filters the rows with a semi join on its columns, which must be the first key
        column or all key columns. Range predicates on the first key are pushed down to the scans.
        """
        df = self._combine(_resolve_commits(self._commits(), version), only)
        return df.where(~F.col("_deleted")).select(self.schema.names)

    def replace(
        self, df: DataFrame, version: int, range_partition: bool = True
    ) -> None:
        """Overwrite the table with ``df``, range-partitioned by key.

        Disabling ``range_partition`` avoids the shuffle. Each file is still sorted, so key lookups
        can skip parts of files, but not whole files.
        """
        self._commit(self._live(df), version, "full", range_partition)

    def append(self, df: DataFrame, version: int) -> None:
        """Append rows whose keys are known to be new. Reading them back requires no join."""
        self._commit(self._live(df), version, "added")

    def merge(
        self, df: DataFrame, version: int, deleted: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all rows for each key, and delete the keys in ``deleted``."""
        changes = self._live(df)
        if deleted is not None:
            tombstones = deleted.select(*self.keys, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(changes, version, "changes")

    def superseded(self) -> list[str]:
        """Return commit paths that the latest two versions do not need. They are safe to delete."""
        commits = self._commits()
        latest_two = sorted({commit.version for commit in commits})[-2:]
        needed = {
            commit
            for version in latest_two
            for commit in _resolve_commits(commits, version)
        }
        return [commit.path for commit in commits if commit not in needed]

    def _commit(
        self, df: DataFrame, version: int, kind: str, range_partition: bool = False
    ) -> None:
        if self.has(version):
            return
        self._write(
            df, version, kind, 0 if kind == "full" else version, range_partition
        )
        self._fold_if_due(version)
        for path in self._written.keys() & self.superseded():
            self._written.pop(path).remove()

    def _fold_if_due(self, version: int) -> None:
        retained = _resolve_commits(self._commits(), version)
        if len(retained) <= self._max_changes:
            return
        sizes = {
            commit: Folder(self.spark, commit.path).size_in_bytes()
            for commit in retained
        }
        # Appends never supersede snapshot rows, so rewriting the snapshot would gain nothing.
        min_retained = retained[0].kind == "full" and all(
            commit.kind == "added" for commit in retained[1:]
        )
        to_compact = [retained.pop()]
        while len(retained) > min_retained and (
            len(retained) > self._max_changes // 2
            or sizes[retained[-1]] <= 2 * sum(map(sizes.get, to_compact))
        ):
            to_compact.insert(0, retained.pop())
        compacted = self._combine(to_compact, None)
        if retained:
            kind = (
                "added"
                if all(commit.kind == "added" for commit in to_compact)
                else "changes"
            )
            self._write(compacted, version, kind, to_compact[0].first)
        else:
            self._write(compacted.where(~F.col("_deleted")), version, "full", 0)

    def _live(self, df: DataFrame) -> DataFrame:
        return df.to(self.schema).withColumn("_deleted", F.lit(False))

    def _write(
        self,
        df: DataFrame,
        version: int,
        kind: str,
        first_version: int,
        range_partition: bool = True,
    ) -> None:
        if range_partition:
            # Salt with the source partition ID so a skewed key can be split across several tasks.
            df = df.withColumn("_origin", F.spark_partition_id())
            df = df.repartitionByRange(*self.keys, "_origin").drop("_origin")
        df = df.withColumn("_version", F.lit(version).cast("bigint"))
        path = f"{self._folder.path}/v{version:010d}-{kind}-from{first_version}-{uuid.uuid4().hex}"
        self._written[path] = ManagedFolder(self.spark, path, lasting=True)
        writer = df.sortWithinPartitions(self.keys).write.mode("append")
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)

    def _commits(self) -> list[_Commit]:
        """List commits in version order, with each compacted commit after those it replaces."""
        commits = []
        for marker in filter(
            None, map(_COMMIT_MARKER.fullmatch, self._folder.glob("v*/_SUCCESS"))
        ):
            first_version = (
                0
                if marker["kind"] == "full"
                else int(marker["first"] or marker["version"])
            )
            commits.append(
                _Commit(
                    first_version,
                    int(marker["version"]),
                    marker["kind"],
                    marker["path"],
                )
            )
        return sorted(commits, key=lambda commit: (commit.version, -commit.first))

    def _combine(self, commits: list[_Commit], only: DataFrame | None) -> DataFrame:
        """Return the latest rows for each key in ``commits``, including tombstones."""
        reader = self.spark.read.schema(StructType([*self.schema, *_METADATA_FIELDS]))
        range_filter = (
            key_range_predicate(only, self.keys[0])
            if commits and only is not None
            else None
        )

        def scan(selected_commits: list[_Commit]) -> DataFrame:
            df = reader.parquet(*(commit.path for commit in selected_commits))
            if range_filter is None:
                return df
            return lookup(df.where(range_filter), only, only.columns, "left_semi")

        later_kinds = [*(commit.kind for commit in commits[1:]), "changes"]
        n_base_commits = later_kinds.index("changes") + 1
        if self._one_row_per_key and n_base_commits < len(commits):
            return first_per_group(scan(commits), self.keys, [F.desc("_version")])
        base = scan(commits[:n_base_commits])
        delta_commits = commits[n_base_commits:]
        if not delta_commits:
            return base
        deltas = scan(delta_commits)
        latest_versions = deltas.groupBy(self.keys).agg(
            F.max("_version").alias("_version")
        )
        if len(delta_commits) > 1:
            deltas = lookup(
                deltas, latest_versions, [*self.keys, "_version"], "left_semi"
            )
        return lookup(
            base, latest_versions.select(self.keys), self.keys, "left_anti"
        ).unionByName(deltas)


def _resolve_commits(commits: list[_Commit], version: int | None) -> list[_Commit]:
    """Return the minimal list of commits needed to reconstruct the table as of ``version``."""
    needed = []
    for commit in commits:
        if version is None or commit.version <= version:
            needed = [
                *(older for older in needed if older.version < commit.first),
                commit,
            ]
        elif commit.first <= version and commit.version < commits[-1].version:
            raise LookupError(f"version {version} is no longer kept")
    return needed
