"""A warehouse of Parquet tables with atomic commits and snapshot isolation.

Committed files are immutable. Every write goes to a new directory, and then a small versioned commit file
lists the directories that make up each table. A job that stops before committing has no visible effect, and a
reader that started before a commit keeps its snapshot. A warehouse supports only one writer at a time.

Reading a table's directory directly as Parquet fails by design, rather than mixing old and current versions.
"""

import json
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.joins import null_safe_join
from orderlake.schemas import to_ddl
from orderlake.sources.files import Files
from orderlake.sources.parallel import run_in_parallel
from orderlake.sources.scratch import scratch_folder
from orderlake.sources.tables import FolderBounds, Table, may_contain

# Direct Parquet reads skip the underscore-prefixed directory and fail on the non-Parquet notice file next to it.
_VERSIONS_FOLDER = "_versions"
_NOTICE_FILE = "READ-THIS-TABLE-THROUGH-ITS-WAREHOUSE.txt"


class MissingTableError(LookupError):
    """Raised when a required table has not been created."""


class Snapshot:
    """A view of the warehouse tables, pinned to the latest commit at the time it was created."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = root
        self._files = Files(spark, root)
        latest_commit_path = self._files.last_match(f"{root}/_commits/[0-9]*.json")
        commit = (
            json.loads(self._files.read_text(latest_commit_path))
            if latest_commit_path
            else {}
        )
        self.version: int = commit.get("version", 0)
        self.stream_batches: dict[str, int] = commit.get("stream_batches", {})
        self._folders: dict[str, FolderBounds] = commit.get("folders", {})

    def exists(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._folders

    def read(self, table: Table) -> DataFrame:
        """Read all rows of a table."""
        return self._scan(table, self._folders_of(table)).select(*table.columns)

    def look_up(self, table: Table, **values: int) -> DataFrame:
        """Read the rows with the given column values, pruning partitions by their min/max bounds."""
        df = self._scan(
            table,
            [
                name
                for name, bounds in self._folders_of(table).items()
                if may_contain(bounds, values)
            ],
        )
        for column, value in values.items():
            df = df.filter(F.col(column) == value)
        return df.select(*table.columns)

    def read_matching(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Semi-join the table to ``keys_df`` on all columns of ``keys_df``, pruning partitions that cannot match.

        The join is null-safe, and a missing table is treated as empty. ``keys_df`` is evaluated twice, so stage it.
        """
        df = self._scan(table, self._folders_holding(table, keys_df)).select(
            *table.columns
        )
        return null_safe_join(df, keys_df, keys_df.columns, "left_semi")

    def absent(
        self, table: Table, df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table. ``df`` should already be staged."""
        return null_safe_join(
            df,
            self.read_matching(table, df.select(*join_keys)).select(*join_keys),
            join_keys,
            "left_anti",
        )

    def extent(self, table: Table, column: str) -> tuple[int, int] | None:
        """Return the min and max of a range-partitioning column, or None if the table is empty."""
        endpoints = [
            endpoint
            for bounds in self._folders_of(table).values()
            for endpoint in bounds[column]
        ]
        return (min(endpoints), max(endpoints)) if endpoints else None

    def create_views(self, tables: Iterable[Table]) -> None:
        """Register each table as a temporary view under its own name, skipping tables that do not exist."""
        for table in filter(self.exists, tables):
            self.read(table).createOrReplaceTempView(table.name)

    def superseded_folders(self) -> list[str]:
        """List the directories that this snapshot does not reference, for a retention policy to expire."""
        partitions_by_base = {
            self._base(name): partitions for name, partitions in self._folders.items()
        }
        referenced_dirs = {
            f"{base}/{name}"
            for base, partitions in partitions_by_base.items()
            for name in partitions
        }
        parent_dirs = {
            *partitions_by_base,
            *(path.rpartition("/")[0] for path in referenced_dirs),
        }
        existing_dirs = {
            f"{parent}/{name}"
            for parent in parent_dirs
            for name in self._files.subfolders(parent)
        }
        return sorted(existing_dirs - referenced_dirs - parent_dirs)

    def _base(self, table_name: str) -> str:
        return f"{self._root}/{table_name}/{_VERSIONS_FOLDER}"

    def _folders_of(self, table: Table) -> FolderBounds:
        if not self.exists(table):
            raise MissingTableError(f"there is no {table.name} table in {self._root}")
        return self._folders[table.name]

    def _folders_holding(self, table: Table, keys_df: DataFrame) -> list[str]:
        partitions = self._folders.get(table.name, {})
        return (
            table.layout.holding(partitions, keys_df)
            if partitions and table.layout
            else list(partitions)
        )

    def _scan(self, table: Table, partitions: Collection[str]) -> DataFrame:
        columns = dict(table.columns)
        if table.layout:
            columns[table.layout.name] = table.layout.data_type
        if not partitions:
            return self.spark.createDataFrame([], to_ddl(columns)).limit(0)
        base_path = self._base(table.name)
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{partition}" for partition in partitions))


class Transaction(Snapshot):
    """Changes to any number of tables, committed atomically. A transaction reads its own writes."""

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self._folders.setdefault(table.name, {})

    def replace(self, table: Table, df: DataFrame) -> None:
        """Create or overwrite a table."""
        self._folders[table.name] = self._write(table, df)

    def replace_all(self, tables: Mapping[Table, DataFrame]) -> None:
        """Overwrite several independent tables, running their Spark jobs concurrently."""
        run_in_parallel(self.spark, self.replace, tables.keys(), tables.values())

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without rewriting existing files, creating the table if needed."""
        self._swap(table, [], df)

    def merge(self, table: Table, df: DataFrame, replacing: DataFrame) -> None:
        """Upsert by deleting the existing rows that match a key in ``replacing``, then inserting ``df``.

        All columns of ``replacing`` form the key. Only partitions that may contain a match are read and rewritten.
        """
        affected_partitions = self._folders_holding(table, replacing)
        is_partition_overwrite = table.layout is not None and replacing.columns == [
            table.layout.name
        ]
        if affected_partitions and not is_partition_overwrite:
            unmatched_df = null_safe_join(
                self._scan(table, affected_partitions),
                replacing,
                replacing.columns,
                "left_anti",
            )
            df = table.conform(unmatched_df).unionByName(table.conform(df))
        self._swap(table, affected_partitions, df)

    def combine(
        self,
        table: Table,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        reach: DataFrame | None = None,
    ) -> None:
        """Rewrite the affected partitions by applying ``merge_fn`` to the union of their existing rows and ``df``.

        The rows of ``df`` determine the affected partitions, unless ``reach`` provides rows to use instead.
        """
        affected_partitions = self._folders_holding(
            table, df if reach is None else reach
        )
        self._swap(
            table,
            affected_partitions,
            merge_fn(
                df.unionByName(
                    self._scan(table, affected_partitions).select(df.columns)
                )
            ),
        )

    def compact(self, table: Table) -> None:
        """Rewrite a table to compact the small files left by repeated appends."""
        self.replace(table, self.read(table))

    def commit(self) -> None:
        """Commit the changes. Fails if another writer has committed since this transaction began."""
        version = self.version + 1
        commit = {
            "version": version,
            "stream_batches": self.stream_batches,
            "folders": self._folders,
        }
        try:
            self._files.create_file(
                f"{self._root}/_commits/{version:012d}.json",
                json.dumps(commit).encode(),
            )
        except FileExistsError:
            # Roll back only on a conflict. After any other error the commit may have succeeded, so keep its data.
            self.abandon()
            raise

    def abandon(self) -> None:
        """Roll back by deleting the uncommitted directories that this transaction wrote."""
        self._files.remove_own_folders()

    def _swap(self, table: Table, old_partitions: list[str], df: DataFrame) -> None:
        partitions = self._folders.get(table.name, {})
        retained_partitions = {
            name: partitions[name]
            for name in sorted(partitions.keys() - old_partitions)
        }
        self._folders[table.name] = retained_partitions | self._write(table, df)

    def _write(self, table: Table, df: DataFrame) -> FolderBounds:
        load_path = self._files.new_folder(self._base(table.name), "load=v")
        table.write(df, load_path)
        if not self._files.exists(
            notice_path := f"{self._root}/{table.name}/{_NOTICE_FILE}"
        ):
            self._files.create_file(
                notice_path,
                b"The files in _commits beside this folder say which version is current.\n",
            )
        load_name = load_path.rpartition("/")[2]
        if not table.layout:
            return {load_name: {}}
        partition_names = self._files.subfolders(load_path)
        bounds = (
            table.layout.measure(lambda: self._scan(table, [load_name]))
            if partition_names
            else {}
        )
        return {f"{load_name}/{name}": bounds.get(name, {}) for name in partition_names}


class Warehouse:
    """A collection of tables stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse that is deleted when the application exits."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def snapshot(self) -> Snapshot:
        """Return a consistent snapshot of all committed tables."""
        return Snapshot(self.spark, self.root)

    def read(self, table: Table) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(table)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite a single table and commit."""
        with self.transaction() as transaction:
            transaction.replace(table, df)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction that commits on success and rolls back on error."""
        transaction = Transaction(self.spark, self.root)
        try:
            yield transaction
        except BaseException:
            transaction.abandon()
            raise
        transaction.commit()
