"""Stored tables whose rows are replaced label by label, in versions that appear all at once."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class Store:
    """Small files of a folder on any file system that Spark reaches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.jvm = spark.sparkContext._jvm
        self.hadoop = self.jvm.org.apache.hadoop.fs
        self.files = self.hadoop.Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def at(self, name: str):
        return self.hadoop.Path(f"{self.path}/{name}".rstrip("/"))

    def exists(self, name: str) -> bool:
        return self.files.exists(self.at(name))

    def names(self, folder: str) -> list[str]:
        """The names in a folder; none if it doesn't exist."""
        if not self.exists(folder):
            return []
        return sorted(f.getPath().getName() for f in self.files.listStatus(self.at(folder)))

    def read_text(self, name: str) -> str:
        stream = self.files.open(self.at(name))
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a file aside and rename it, so that it appears whole; fails if the name is taken."""
        aside = f"{name}.{uuid.uuid4().hex}.new"
        stream = self.files.create(self.at(aside), False)
        stream.write(bytearray(text.encode()))
        stream.close()
        keep = self.spark.sparkContext._gateway.new_array(getattr(self.hadoop, "Options$Rename"), 0)
        context = self.hadoop.FileContext.getFileContext(self.files.getUri(), self.files.getConf())
        context.rename(self.at(aside), self.at(name), keep)


class StoredTable:
    """A table in parts: each label (a month, a period, a year) has its rows in one Parquet folder.

    ``versions/<n>.json`` says which part holds each label. A load writes new
    parts and then its version file, which is renamed into place last. Readers
    see the version before or the one after, never a half-written one, and a
    load that stops early changes nothing. Parts are never altered, so older
    versions stay readable. Two loads at once can't both take one number: the
    later one fails.
    """

    def __init__(self, spark: SparkSession, path: str, by: str, *within: str):
        self.spark, self.by, self.within = spark, by, within  # columns that divide a label's rows into folders
        self.store = Store(spark, path)

    def version(self) -> int:
        """The number of the newest version, 0 before the first load."""
        return max([int(n[:-5]) for n in self.store.names("versions") if n.endswith(".json")], default=0)

    def _manifest(self, version: int | None) -> dict:
        version = self.version() if version is None else version
        return json.loads(self.store.read_text(f"versions/{version:08d}.json")) if version else {"parts": {}}

    def labels(self, version: int | None = None) -> list[str]:
        """The labels that have been loaded, also those without rows."""
        return sorted(self._manifest(version)["parts"])

    def read(self, version: int | None = None) -> DataFrame | None:
        """The rows of a version, by default the newest; nothing before the first load."""
        manifest = self._manifest(version)
        if not manifest["parts"]:
            return None
        schema, parts = StructType.fromJson(manifest["schema"]), {}
        for label, part in manifest["parts"].items():
            parts.setdefault(part, []).append(label)
        tables = [self.spark.read.schema(schema).parquet(f"{self.store.path}/parts/{p}").where(F.col(self.by).isin(labels)) for p, labels in parts.items()]
        return reduce(DataFrame.unionByName, tables).select(*schema.names)

    def replace(self, rows: DataFrame, labels: list[str], accept: Callable[[int], bool] | None = None) -> int | None:
        """Replace all rows of ``labels`` by those of ``rows``; returns how many were stored.

        The rows are counted while they are written. If ``accept`` turns that
        count down, the new version isn't published and the result is None.
        """
        number, manifest, part = self.version(), self._manifest(None), uuid.uuid4().hex
        counted = Observation()
        found = rows.where(F.col(self.by).isin(labels)).observe(counted, F.count(F.lit(1)).alias("rows"))
        found.write.partitionBy(self.by, *self.within).parquet(f"{self.store.path}/parts/{part}")
        stored = counted.get.get("rows", 0)
        if accept is not None and not accept(stored):
            return None
        parts = {**manifest["parts"], **dict.fromkeys(labels, part)}
        self.store.publish_text(f"versions/{number + 1:08d}.json", json.dumps({"schema": rows.schema.jsonValue(), "parts": parts}))
        return stored
