"""Where jobs keep their tables: Parquet folders under a root."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Conditions under which a folder holds no table yet: it is missing, or a first write never finished.
_NO_TABLE = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}
#: The log of commits, beside the tables.
COMMITS = "table-commits"


class TableStore:
    """Named Parquet tables under ``root`` (a folder every executor can reach).

    Replacing tables writes a new version folder for each and then adds one file to the store's log of
    commits, which names all of them. Tables that are replaced together thus change together: a run that
    stops half-way leaves every one of them as it was. Results read from an earlier version stay readable.
    One writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, list[str]] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self) -> dict[str, tuple[int, str]]:
        """Number of the latest commit and folder of every table that was ever replaced."""
        if not self._readable(self.path(COMMITS)):
            return {}
        last = self.spark.read.parquet(self.path(COMMITS)).groupBy("name").agg(F.max(F.struct("number", "folder")).alias("v"))
        return {r["name"]: tuple(r["v"]) for r in last.collect()}

    def location(self, name: str) -> str:
        """The folder that holds the table's current rows; a table that was never replaced has its plain folder."""
        return self._versions().get(name, (0, self.path(name)))[1]

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the whole table with ``df``; returns the written rows."""
        return self.replace_all({name: df})[name]

    def replace_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several tables at once, or none of them; returns the written rows of each."""
        number = 1 + max((n for n, _ in self._versions().values()), default=0)
        folders = {name: f"{self.path(name)}/version-{number}-{uuid.uuid4().hex}" for name in tables}
        for name, df in tables.items():
            self._written.setdefault(name, []).append(folders[name])
            df.write.parquet(folders[name])
        commit = self.spark.createDataFrame([(number, *x) for x in folders.items()], "number long, name string, folder string")
        commit.coalesce(1).write.mode("append").parquet(self.path(COMMITS))
        return {name: self.spark.read.parquet(folder) for name, folder in folders.items()}

    def read_all(self, names: list[str]) -> dict[str, DataFrame]:
        """Several tables as one and the same commit left them."""
        versions = self._versions()
        return {name: self.spark.read.parquet(versions[name][1]) for name in names}

    def remove_superseded(self, keep: int = 1) -> list[str]:
        """Delete versions that this object wrote and has since replaced, but for the last ``keep`` of each table.

        Call it when results read from them are no longer used. Versions of earlier runs are never touched;
        the log of commits names them. Returns the deleted folders."""
        versions, removed = self._versions(), []
        for name, folders in self._written.items():
            old = [f for f in folders if f != versions.get(name, (0, ""))[1]]
            for folder in old[: len(old) - keep]:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                folders.remove(folder)
                removed.append(folder)
        return removed

    def replace_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> None:
        """Replace only the partitions present in ``df``; others stay as they are."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.location(name))
        )

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.location(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))

    def exists(self, name: str) -> bool:
        return self._readable(self.location(name))

    def _readable(self, folder: str) -> bool:
        try:
            self.spark.read.parquet(folder)
            return True
        except AnalysisException as error:
            if error.getCondition() in _NO_TABLE:
                return False
            raise
