"""Tables that are replaced as a whole behind one path, also by several writers at once.

Each version is a folder ``v=<number>`` below the path. A writer prepares its
version in a folder of its own and then gives it the number after the version
that it was made from, in one step that fails if the number is taken. So a
version never undoes one that its writer did not see, and readers, who take the
newest number, always see a complete table.

The step is a rename that does not replace: HDFS and local disks offer it;
object stores need a file system that does.
"""

from __future__ import annotations

import random
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stratus.functions import files


class Outdated(Exception):
    """Another writer has made a newer version in the meantime."""


def _number(folder: str) -> int:
    return int(folder.rstrip("/").rpartition("/")[2].removeprefix("v="))


class VersionedTable:
    """The table at ``path``. Only a missing folder counts as no table; any other error is raised.

    With ``partitions``, every version is laid out by these columns. With
    ``schema``, versions are read by it: columns that came later are null in
    older versions, and partition values keep their type.
    """

    def __init__(self, path: str, schema: StructType | None = None, partitions: tuple[str, ...] = ()):
        self.path = path.rstrip("/")
        self.schema = schema
        self.partitions = partitions
        self.own: set[int] = set()

    def _open(self, spark: SparkSession, version: str) -> DataFrame:
        if self.schema is None:
            return spark.read.parquet(version)
        return spark.read.schema(self.schema).parquet(version).select(self.schema.names)

    def newest(self, spark: SparkSession, below: int | None = None) -> str | None:
        """The folder of the newest complete version, of those numbered ``below`` if given."""
        done = [_number(p.rpartition("/")[0]) for p in files.matching(spark, f"{self.path}/v=*/_SUCCESS")]
        done = [v for v in done if below is None or v < below]
        return f"{self.path}/v={max(done)}" if done else None

    def read(self, spark: SparkSession) -> DataFrame | None:
        version = self.newest(spark)
        return self._open(spark, version) if version else None

    def replace(self, df: DataFrame, base: str | None) -> DataFrame:
        """Write ``df``, made from the version in folder ``base`` (None: from no table), as the next one and return it.

        Raises Outdated, and leaves the table as it is, if ``base`` is no longer
        the newest version. ``df`` may read the version that it replaces, which
        stays for readers that have opened it.
        """
        spark = df.sparkSession
        number = _number(base) + 1 if base else 0
        prepared, version = f"{self.path}/_new-{uuid.uuid4().hex}", f"{self.path}/v={number}"
        df.write.partitionBy(*self.partitions).parquet(prepared)
        if not files.claim(spark, prepared, version):
            files.remove(spark, prepared)
            raise Outdated(version)
        self.own.add(number)
        return self._open(spark, version)

    def update(self, spark: SparkSession, change: Callable[[DataFrame | None], DataFrame], attempts: int = 100) -> DataFrame:
        """Replace the table by ``change`` of it, anew from the newest version whenever another writer was faster."""
        for attempt in range(attempts):
            base = self.newest(spark)
            try:
                return self.replace(change(self._open(spark, base) if base else None), base)
            except Outdated:
                time.sleep(random.uniform(0, 0.1 * min(attempt + 1, 20)))
        raise Outdated(f"{self.path}: {attempts} attempts")

    def retire(self, spark: SparkSession, keep: int) -> list[int]:
        """Remove all but the newest ``keep`` versions, of those that this writer made; return the numbers removed."""
        if keep < 1:
            raise ValueError("keep at least one version")
        there = sorted(_number(p.rpartition("/")[0]) for p in files.matching(spark, f"{self.path}/v=*/_SUCCESS"))
        old = [v for v in there[:-keep] if v in self.own]
        for version in old:
            files.remove(spark, f"{self.path}/v={version}")
            self.own.remove(version)
        return old
