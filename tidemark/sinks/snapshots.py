"""Partitioned files whose current version is named by one small file.

Every write goes to a folder of its own.  A version file then says which of these folders
each partition consists of, and appears by one rename: readers see the old version or the new
one, and a job that dies before leaves the old one as it was.  Files of earlier versions stay
where they are until the storage's own retention rules remove them.  There is one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass
class Version:
    """The folders of each partition (``key=value/...``), and what a job notes beside them."""
    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class SnapshotStore:
    def __init__(self, spark: SparkSession, path: str, schema: str | T.StructType, keys: list[str]):
        """``schema`` names all columns, those in ``keys`` too, by which the files are partitioned."""
        self.spark, self.path, self.keys = spark, path.rstrip("/"), keys
        self.schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def version(self) -> Version:
        """The version committed last; an empty one if there is none."""
        folder = self._path(f"{self.path}/versions")
        if not self._files.exists(folder):
            return Version()
        numbers = [int(f.getPath().getName()) for f in self._files.listStatus(folder) if f.getPath().getName().isdigit()]
        if not numbers:
            return Version()
        state = self.spark.read.text(f"{self.path}/versions/{max(numbers)}", wholetext=True).first()[0]
        return Version(max(numbers), **json.loads(state))

    def write(self, rows: DataFrame, options: dict[str, str] | None = None) -> dict[str, str]:
        """Write ``rows`` to a new folder, which no version names yet; the folder of each partition written."""
        run = f"{self.path}/data/run={uuid.uuid4().hex}"
        rows.select(*self.schema.names).write.options(**(options or {})).partitionBy(*self.keys).parquet(run)
        files = self.spark.read.schema(self.schema).parquet(run).inputFiles()
        name = run.rsplit("/", 1)[1]
        folders = {unquote(f).split(f"/{name}/", 1)[1].rsplit("/", 1)[0] for f in files}
        return {partition: f"{name}/{partition}" for partition in folders}

    def commit(self, new: Version) -> None:
        """Make ``new`` the current version, one above the version it was made from."""
        target = self._path(f"{self.path}/versions/{new.number + 1}")
        draft = self._path(f"{self.path}/versions/draft-{uuid.uuid4().hex}")
        out = self._files.create(draft, False)
        out.write(json.dumps({"folders": new.folders, "notes": new.notes}).encode())
        out.close()
        if self._files.exists(target) or not self._files.rename(draft, target):
            raise RuntimeError(f"{self.path} was changed by another writer")

    def read(self, version: Version | None = None, partitions=None) -> DataFrame:
        """The rows of a version (the current one by default), of all or some of its partitions."""
        version = version or self.version()
        chosen = version.folders if partitions is None else {p: version.folders[p] for p in partitions if p in version.folders}
        paths = [f"{self.path}/data/{folder}" for folders in chosen.values() for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", f"{self.path}/data").parquet(*paths).select(*self.schema.names)
