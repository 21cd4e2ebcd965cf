"""A folder of named Parquet tables whose replacements are all-or-nothing.

The weekly load replaces tables: the extended dimensions, the merged fact, the
rejects, the integrity report and the backups.  A reader must never see a
half-written table, a stopped load must be restartable, and a table cannot be
overwritten while it is being read.  So every replacement writes complete new
files into a folder of its own, and only then appends rows to the store's
commit log naming them.  Readers take the newest committed version of each
table.  Files written by a stopped run were never committed, so they are never
read; nothing is deleted.

A version is one folder, or for a large table a set of parts (for the fact,
one part per sale month).  A new version of a partitioned table rewrites only
the parts that changed and names the unchanged parts of the previous version
again, so a load that touches a few months rewrites only those months.

Layout under the store root::

    <root>/<table>/<write id>/part-*.parquet             a whole-table version
    <root>/<table>/<write id>/<part column>=<part>/...   parts of a partitioned version
    <root>/_commits/part-*.parquet                       table, seq, part, path
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("seq", T.LongType(), False),
    T.StructField("part", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
])

# The part name of a whole-table version (or of rows not yet split into parts).
WHOLE = ""

Version = tuple[int, dict[str, str]]


class TableStore:
    """Named tables under ``root``; see the module docstring for the layout."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[str, Version] | None = None

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def _commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self._log)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def refresh(self) -> dict[str, Version]:
        """Read the commit log again (after another process committed).

        The log holds a few rows per table and load; the rows of each table's
        newest version (one per part) are read on the driver.
        """
        log = self._commits()
        newest = log.groupBy("table_name").agg(F.max("seq").alias("seq"))
        rows = log.join(newest, ["table_name", "seq"]).collect()
        known: dict[str, Version] = {}
        for r in rows:
            seq, parts = known.get(r["table_name"], (r["seq"], {}))
            parts[r["part"]] = r["path"]
            known[r["table_name"]] = (seq, parts)
        self._known = known
        return known

    def current(self) -> dict[str, Version]:
        """Newest committed version of every table: name -> (seq, {part: path})."""
        if self._known is None:
            self.refresh()
        return {name: (seq, dict(parts)) for name, (seq, parts) in self._known.items()}

    def tables(self) -> list[str]:
        return sorted(self.current())

    def has(self, name: str) -> bool:
        return name in self.current()

    def parts(self, name: str) -> dict[str, str]:
        """The parts of the newest version of ``name``: part -> path."""
        versions = self.current()
        if name not in versions:
            raise KeyError(f"table {name!r} has no committed version in {self.root}")
        return versions[name][1]

    def read(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """The newest committed version of ``name``, or only the given parts of it."""
        chosen = self.parts(name)
        if parts is not None:
            chosen = {p: path for p, path in chosen.items() if p in set(parts)}
        if not chosen:
            raise KeyError(f"table {name!r} has none of the parts {parts}")
        return self.spark.read.parquet(*chosen.values())

    def _commit(self, versions: dict[str, dict[str, str]]) -> None:
        """Make the given versions visible together: one append to the commit log."""
        seq = max((s for s, _ in self.current().values()), default=0) + 1
        rows = [(name, seq, part, path)
                for name, parts in versions.items() for part, path in parts.items()]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(self._log)
        known = self.current()
        known.update({name: (seq, dict(parts)) for name, parts in versions.items()})
        self._known = known

    def _new_folder(self, name: str) -> str:
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new version of ``name``, commit it and return it read back."""
        return self.replace_many({name: df})[name]

    def replace_many(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write new versions of several tables and commit them at once.

        Readers see either all the old versions or all the new ones.  Returns
        each table read back from its new version.
        """
        paths = {}
        for name, df in tables.items():
            paths[name] = self._new_folder(name)
            df.write.mode("errorifexists").parquet(paths[name])
        self._commit({name: {WHOLE: path} for name, path in paths.items()})
        return {name: self.spark.read.schema(tables[name].schema).parquet(path)
                for name, path in paths.items()}

    def replace_parts(self, name: str, df: DataFrame, part_column: str,
                      keep: dict[str, str],
                      together: dict[str, DataFrame] | None = None) -> DataFrame:
        """Commit a version of ``name`` made of ``keep`` and the parts written from ``df``.

        ``df`` holds the rewritten rows with their part name in ``part_column``
        (dropped from the stored rows); each distinct part becomes a part of
        the new version.  ``keep`` names unchanged parts of the previous
        version, which are carried over without being read or copied.
        ``together`` holds whole tables to replace in the same commit.
        """
        folder = self._new_folder(name)
        # Rebalance by part: adaptive execution writes each part from few tasks,
        # splitting a large part into pieces of the advisory size, so parts get
        # few, well-sized files instead of one file per part and task.
        (df.hint("rebalance", part_column)
         .write.mode("errorifexists").partitionBy(part_column).parquet(folder))
        # The declared schema keeps part names as text and reads a folder without parts as empty.
        written = (self.spark.read.schema(df.schema).parquet(folder).select(part_column)
                   .distinct().collect())
        fresh = {str(r[0]): f"{folder}/{part_column}={r[0]}" for r in written}
        versions = {}
        if keep or fresh:
            versions[name] = {**keep, **fresh}
        else:
            whole = self._new_folder(name)
            df.drop(part_column).write.mode("errorifexists").parquet(whole)
            versions[name] = {WHOLE: whole}
        for other, table in (together or {}).items():
            path = self._new_folder(other)
            table.write.mode("errorifexists").parquet(path)
            versions[other] = {WHOLE: path}
        self._commit(versions)
        return self.read(name)

    def adopt(self, name: str, path: str) -> None:
        """Commit an existing Parquet folder or file as the new version of ``name``.

        The store only reads from ``path``; later replacements write elsewhere.
        This starts a store from tables kept outside it without copying them.
        """
        self.adopt_many({name: path})

    def adopt_many(self, paths: dict[str, str]) -> None:
        """``adopt`` for several tables, committed at once."""
        self._commit({name: {WHOLE: path} for name, path in paths.items()})
