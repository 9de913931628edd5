"""Parquet tables whose rows lie in buckets by their business key.

An append must find out which of its keys are stored already. The stored rows lie
where Spark would shuffle them for that join, so none of them is moved, and for a few
keys only the buckets that can hold them are read. The session's catalog merely
describes the folder, so a later session describes it again.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# Payloads and other texts take about half the space that they take with Spark's default.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class KeyedTable:
    """A folder of files with ``schema``, in as many ``buckets`` by ``key`` as when it was first written."""

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    buckets: int

    def _described(self) -> str:
        """The table's name in the catalog, where it is described first if need be."""
        name = f"default.keyed_{hashlib.sha256(self.path.encode()).hexdigest()[:24]}"
        if self.spark.catalog.tableExists(name):
            self.spark.catalog.refreshTable(name)  # other sessions may have added files
            return name
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema)
        folder = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (compression '{COMPRESSION}') "
            f"CLUSTERED BY (`{self.key}`) INTO {self.buckets} BUCKETS LOCATION '{folder}'"
        )
        return name

    def read(self) -> DataFrame:
        return self.spark.table(self._described())

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Rows as they are appended: the table's columns, one task per bucket, so that each gets one file."""
        return rows.select(*self.schema.fieldNames()).repartition(self.buckets, self.key)

    def append(self, dealt: DataFrame) -> None:
        dealt.write.insertInto(self._described())
