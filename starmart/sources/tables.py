"""Parquet tables in a folder: reading inputs and publishing outputs.

A table ``name`` under ``root`` is stored at ``{root}/{name}.parquet``.
Outputs are published by writing a complete new copy and then adding a small
commit marker that names it, so readers never see a half-written table and a
re-run after a stop replaces, never doubles, what an earlier attempt wrote.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def hadoop_fs(spark: SparkSession, path: str):
    """The file system that holds ``path``, and ``path`` as it names it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return fs.exists(p)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; an existing file is left untouched (error)."""
    fs, p = hadoop_fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def read_text(spark: SparkSession, path: str) -> str:
    """Content of a small text file."""
    fs, p = hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


#: Folder of the markers that publish several tables together.
SETS = "_sets"


class TableStore:
    """Versioned Parquet tables under one folder.

    ``publish`` writes the rows to a fresh version folder and then adds a
    commit marker naming it (and recording its schema, so readers skip the
    footer scan); ``read`` follows the newest marker. A stopped write leaves
    only an unreferenced version, never a mixed table. Replaced versions are
    left in place for the operator's retention policy to remove.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _markers(self, name: str) -> list[str]:
        return [m for m in list_names(self.spark, f"{self.root}/{name}") if m.startswith("_commit-")]

    def _published(self, name: str) -> tuple[str, str] | None:
        """Version and schema text of ``name`` in its newest commit, alone or in a set."""
        own, sets = self._markers(name)[-1:], self._markers(SETS)[::-1]
        for marker in sets:
            if own and own[0] > marker:
                break
            tables = json.loads(read_text(self.spark, f"{self.root}/{SETS}/{marker}"))
            if name in tables:
                return tuple(tables[name])
        if not own:
            return None
        version, _, schema = read_text(self.spark, f"{self.root}/{name}/{own[0]}").partition("\n")
        return version, schema

    def current(self, name: str) -> str | None:
        found = self._published(name)
        return f"{self.root}/{name}/{found[0]}" if found else None

    def versions(self, name: str) -> list[str]:
        """Folders of all versions of ``name`` committed on their own, oldest first."""
        return [f"{self.root}/{name}/{m.split('-', 2)[2]}" for m in self._markers(name)]

    def exists(self, name: str) -> bool:
        return self._published(name) is not None

    def read(self, name: str) -> DataFrame:
        found = self._published(name)
        if found is None:
            raise FileNotFoundError(f"table {name} has not been published under {self.root}")
        reader = self.spark.read
        if found[1]:
            reader = reader.schema(T.StructType.fromJson(json.loads(found[1])))
        return reader.parquet(f"{self.root}/{name}/{found[0]}")

    def write_version(self, name: str, df: DataFrame, version: str | None = None,
                      partition_by: list[str] | None = None) -> str:
        """Write ``df`` as an unpublished version of ``name``; returns the version."""
        version = version or f"v-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{name}/{version}")
        return version

    def commit(self, name: str, version: str, schema: T.StructType | None = None) -> None:
        """Make ``version`` the published content of ``name``."""
        stamp = f"{time.time_ns():020d}"
        body = version if schema is None else f"{version}\n{schema.json()}"
        write_text(self.spark, f"{self.root}/{name}/_commit-{stamp}-{version}", body)

    def commit_set(self, tables: dict[str, tuple[str, T.StructType]]) -> None:
        """Publish one version of each table at once: readers see all of them or none."""
        body = json.dumps({name: [version, schema.json()] for name, (version, schema) in tables.items()})
        write_text(self.spark, f"{self.root}/{SETS}/_commit-{time.time_ns():020d}-{uuid.uuid4().hex}", body)

    def publish(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the new full content of table ``name``; returns its path."""
        version = self.write_version(name, df, partition_by=partition_by)
        # Partition columns move to the end on read, so only flat tables record a schema.
        self.commit(name, version, None if partition_by else df.schema)
        return f"{self.root}/{name}/{version}"

    def publish_parts(self, name: str, parts: dict[str, DataFrame]) -> str:
        """Publish several frames as one version of ``name`` (one sub-folder each).

        Readers see either all parts of the new version or none of them.
        """
        version = f"v-{uuid.uuid4().hex}"
        path = f"{self.root}/{name}/{version}"
        for part, df in parts.items():
            df.write.mode("errorifexists").parquet(f"{path}/{part}")
        self.commit(name, version)
        return path
