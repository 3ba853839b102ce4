"""The six code-history tables as one handle.

``History.load`` reads ``<folder>/<table>.parquet`` (or another Spark file
format) with the declared schemas of :mod:`codetrail.schema`.  Reading is lazy:
only the columns and rows that a query needs are scanned, because Catalyst
prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass, field, fields

from pyspark.sql import DataFrame, SparkSession

from codetrail import schema as S

TABLE_NAMES = tuple(S.TABLES)


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet",
               strict: bool = False) -> DataFrame:
    """Read one history table with its declared schema.

    With ``strict`` the stored schema is compared with the declared one first
    (a footer read, no data scan) and a mismatch raises :class:`SchemaMismatch`.
    """
    declared = S.TABLES[name]
    path = table_path(folder, name, fmt)
    if strict:
        stored = spark.read.format(fmt).load(path).schema
        if not S.same_columns(stored, declared):
            raise SchemaMismatch(
                f"{name}: stored schema {stored.simpleString()} "
                f"differs from declared {declared.simpleString()}")
    return spark.read.format(fmt).schema(declared).load(path)


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The current main-branch files of a folder that holds such a listing beside its history."""
    return spark.read.schema(S.SNAPSHOT_FILES).parquet(table_path(folder, "snapshot_files"))


@dataclass(frozen=True)
class History:
    """DataFrames of one collection of repositories.

    ``main_files`` and ``head_files`` may hold already materialised file sets
    (see :func:`codetrail.operators.navigation.main_files`); queries then read
    them instead of deriving them again from the full tree_entries table.
    """

    repositories: DataFrame
    refs: DataFrame
    commits: DataFrame
    tree_entries: DataFrame
    blobs: DataFrame
    nodes: DataFrame
    main_files: DataFrame | None = field(default=None)
    head_files: DataFrame | None = field(default=None)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, fmt: str = "parquet",
             strict: bool = False) -> "History":
        return cls(**{n: read_table(spark, folder, n, fmt, strict) for n in TABLE_NAMES})

    @classmethod
    def of(cls, spark: SparkSession, source: "str | History") -> "History":
        """Accept either a folder of tables or an already loaded History."""
        if isinstance(source, History):
            return source
        return cls.load(spark, source)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "History":
        """A copy with some tables swapped; materialised file sets are dropped
        unless given again, since they derive from the tables."""
        current = {n: getattr(self, n) for n in TABLE_NAMES}
        current.update(tables)
        return History(**current)

    def with_file_sets(self, main_files: DataFrame | None = None,
                       head_files: DataFrame | None = None) -> "History":
        current = {f.name: getattr(self, f.name) for f in fields(self)}
        current.update(main_files=main_files, head_files=head_files)
        return History(**current)
