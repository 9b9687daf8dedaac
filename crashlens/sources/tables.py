"""The six crash tables as lazily read DataFrames.

:class:`CrashTables` maps table names to DataFrames.  A table is read on
first use only, so an analysis that needs two tables never touches the other
four.  Reading is lazy in Spark's sense too: only the columns and filters an
analysis asks for reach the Parquet scan.

:func:`crash_query` lets every analysis be called either on a
:class:`CrashTables` or as ``analysis(spark, folder)`` on a folder holding one
``<table>.parquet`` per table.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from crashlens import schema

# The (table, path) pairs of each session whose files are known to have all columns.
_complete: WeakKeyDictionary[SparkSession, set[tuple[str, str]]] = WeakKeyDictionary()


class CrashTables:
    """Named crash tables, read on demand.

    Build with :meth:`from_folder` (one Parquet file or folder per table),
    :meth:`from_paths` (explicit paths and a format), or :meth:`of` (existing
    DataFrames, e.g. rows a test builds).
    """

    def __init__(self, spark: SparkSession | None, loaders: Mapping[str, Callable[[], DataFrame]]):
        self.spark = spark
        self._loaders = dict(loaders)
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, fmt: str = "parquet",
                    declared: bool = True) -> CrashTables:
        folder = folder.rstrip("/")
        paths = {t: f"{folder}/{t}.{fmt}" for t in schema.TABLES}
        return cls.from_paths(spark, paths, fmt, declared=declared)

    @classmethod
    def from_paths(cls, spark: SparkSession, paths: Mapping[str, str], fmt: str = "parquet",
                   options: Mapping[str, str] | None = None, declared: bool = True) -> CrashTables:
        """Tables stored at ``paths`` in format ``fmt``.

        With ``declared`` (the default) each table is read with its declared
        schema, and a file whose types differ fails at the scan instead of
        yielding other types.  Spark would fill a column that the files lack
        with NULL; a glance at their footer, once per path and session, raises
        :class:`crashlens.schema.MissingColumnError` instead.  Pass
        ``declared=False`` to take the schema from the files.
        """
        opts = dict(options or {})

        def loader(table: str, path: str) -> Callable[[], DataFrame]:
            def load() -> DataFrame:
                reader = spark.read.format(fmt).options(**opts)
                if declared and table in schema.COLUMN_TYPES:
                    wanted = schema.struct_type(table)
                    complete = _complete.setdefault(spark, set())
                    if fmt in ("parquet", "orc") and (table, path) not in complete:
                        schema.require_columns(reader.load(path), table, wanted.names)
                        complete.add((table, path))
                    reader = reader.schema(wanted)
                return reader.load(path)
            return load

        return cls(spark, {t: loader(t, p) for t, p in paths.items()})

    @classmethod
    def of(cls, **frames: DataFrame) -> CrashTables:
        spark = next((f.sparkSession for f in frames.values()), None)
        return cls(spark, {t: (lambda f=f: f) for t, f in frames.items()})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in self._loaders:
                raise KeyError(f"no table {name!r}")
            self._frames[name] = self._loaders[name]()
        return self._frames[name]

    def names(self) -> list[str]:
        return list(self._loaders)

    def opened(self) -> list[str]:
        """The tables asked for so far."""
        return list(self._frames)

    @property
    def units(self) -> DataFrame:
        return self.table(schema.UNITS)

    @property
    def persons(self) -> DataFrame:
        return self.table(schema.PERSONS)

    @property
    def charges(self) -> DataFrame:
        return self.table(schema.CHARGES)

    @property
    def damages(self) -> DataFrame:
        return self.table(schema.DAMAGES)

    @property
    def endorsements(self) -> DataFrame:
        return self.table(schema.ENDORSEMENTS)

    @property
    def restrictions(self) -> DataFrame:
        return self.table(schema.RESTRICTIONS)


def crash_query(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Accept ``(tables, ...)`` or ``(spark, folder, ...)`` as the first arguments."""

    @functools.wraps(fn)
    def run(source, *args, **kwargs) -> DataFrame:
        if not isinstance(source, CrashTables):
            folder, *args = args
            source = CrashTables.from_folder(source, folder)
        return fn(source, *args, **kwargs)

    return run
