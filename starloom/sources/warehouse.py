"""Versioned Parquet warehouse with publish markers and load manifests.

Layout under a root folder (any Hadoop file system):

    <root>/<table>/<load_id>/a-<attempt>/  one write attempt of a table version (Parquet)
    <root>/<table>/<load_id>/_PUBLISHED    written last; names the finished attempt, the
                                           partitions kept of earlier attempts, the schema
                                           and the input fingerprint
    <root>/_manifests/<load_id>.json       a committed load: table -> version, input, time
    <root>/_manifests/<load_id>.expired    marks a load whose data may be gone
    <root>/_staged/<name>/<load_id>.json   loads of a build that are published together, or never

Every write goes to a new attempt folder and nothing is overwritten: a table
without its marker is unfinished and never read, and a retried write simply starts
another attempt. The manifest is written after every table is published, so a failed
load leaves the previous star current. Re-running a load with the same id and
fingerprint skips published tables. Only ``remove_unused`` deletes anything.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
import uuid
from functools import reduce
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..tables import SPECS

MARKER = "_PUBLISHED"
MANIFESTS = "_manifests"

# Attempt folders written by this process, the only ones that it may delete.
_written: set[str] = set()


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, staging: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.staging = staging
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    # -- file system helpers -------------------------------------------------
    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._Path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            reader = self.spark._jvm.java.io.BufferedReader(
                self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def _list(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p))

    def _sizes(self, attempt: str) -> dict[str, int]:
        """Bytes of each file of a write attempt, named ``partition/file``; Spark lists them in parallel."""
        listed = (self.spark.read.format("binaryFile").option("recursiveFileLookup", True)
                  .option("pathGlobFilter", "*.parquet").load(attempt).select("path", "length"))
        return {"/".join(path.split("/")[-2:]): size for path, size in listed.collect()}

    # -- tables --------------------------------------------------------------
    def path(self, table: str, version: str) -> str:
        return f"{self.root}/{table}/{version}"

    def _marker(self, table: str, version: str) -> dict | None:
        marker = f"{self.path(table, version)}/{MARKER}"
        if not self._exists(marker):
            return None
        return json.loads(self._read_text(marker))

    def is_published(self, table: str, version: str, fingerprint: str | None = None) -> bool:
        m = self._marker(table, version)
        return m is not None and (fingerprint is None or m["fingerprint"] == fingerprint)

    def data_path(self, table: str, version: str) -> str:
        """Folder of the published attempt of a table version."""
        m = self._marker(table, version)
        if m is None:
            raise FileNotFoundError(f"{table} version {version} is not published")
        return f"{self.path(table, version)}/{m['attempt']}"

    def schema(self, table: str, version: str) -> StructType:
        return StructType.fromJson(self._marker(table, version)["schema"])

    def write(self, df: DataFrame, table: str, version: str, fingerprint: str = "",
              partition_by: Iterable[str] = (), options: dict[str, str] | None = None,
              kept: dict[str, list[str]] | None = None) -> None:
        """Write one table version into a new attempt folder and publish it.

        ``kept`` names partitions and files of earlier attempts, as ``partitions`` returns
        them, that belong to the new version as they are.
        """
        attempt = f"a-{uuid.uuid4().hex[:12]}"
        path = f"{self.path(table, version)}/{attempt}"
        writer = df.write.mode("errorifexists")
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        _written.add(path)
        writer.parquet(path)
        self._write_text(f"{self.path(table, version)}/{MARKER}", json.dumps(
            {"fingerprint": fingerprint, "attempt": attempt, "schema": df.schema.jsonValue(),
             "kept": {a: names for a, names in (kept or {}).items() if names}}))

    def partitions(self, table: str, version: str) -> dict[str, list[str]]:
        """Partition folders and single files of a version, by the attempt (``version/attempt``) that wrote them."""
        marker = self._marker(table, version)
        own = f"{version}/{marker['attempt']}"
        return {own: [n for n in self._list(f"{self.root}/{table}/{own}") if "=" in n], **marker["kept"]}

    def partition_sizes(self, table: str, version: str) -> dict[str, int]:
        """Bytes of each partition folder of a version, named ``version/attempt/partition``."""
        size = lambda name: self._fs.getContentSummary(self._Path(f"{self.root}/{table}/{name}")).getLength()
        return {f"{attempt}/{name}": size(f"{attempt}/{name}")
                for attempt, names in self.partitions(table, version).items() for name in names}

    def files(self, table: str, version: str) -> dict[str, int]:
        """Files of a partitioned version with their bytes, named ``version/attempt/partition/file``."""
        return {f"{attempt}/{name}": size for attempt, names in self.partitions(table, version).items() if names
                for name, size in self._sizes(f"{self.root}/{table}/{attempt}").items()
                if name in names or name.split("/")[0] in names}

    def read(self, table: str, version: str, file_col: str = "", apart_from: str = "") -> DataFrame:
        """A published version: what it wrote, and what it keeps of earlier ones.

        ``file_col`` adds the name of each row's file, as ``files`` gives it. ``apart_from``
        names another version of a partitioned table, whose files are left out where both share them.
        """
        own, marker = self.data_path(table, version), self._marker(table, version)
        schema, wanted, parts = StructType.fromJson(marker["schema"]), marker["kept"], []
        if apart_from:
            wanted = {}
            for file in self.files(table, version).keys() - self.files(table, apart_from).keys():
                load, attempt, name = file.split("/", 2)
                wanted.setdefault(f"{load}/{attempt}", []).append(name)
        else:
            parts.append(self.spark.read.schema(schema).parquet(own))
        for attempt, names in wanted.items():
            base = f"{self.root}/{table}/{attempt}"
            parts.append(self.spark.read.schema(schema).option("basePath", base).parquet(
                *[f"{base}/{n}" for n in names]))
        if file_col:
            name = F.substring_index("_metadata.file_path", "/", -4)
            parts = [part.select("*", name.alias(file_col)) for part in parts]
        return reduce(DataFrame.unionByName, parts or [self.spark.createDataFrame([], schema)])

    # -- manifests -----------------------------------------------------------
    def staged(self) -> Warehouse:
        """This warehouse as one build sees it: its loads are committed out of sight until ``publish``."""
        return Warehouse(self.spark, self.root, f"_staged/{uuid.uuid4().hex[:12]}")

    def publish(self, source: str) -> None:
        """Make the tables of a staged build current for everyone, with one write."""
        versions, load_id = self.manifest(), self.next_load_id()
        Warehouse(self.spark, self.root).commit(load_id, versions, source)

    def load_ids(self) -> list[str]:
        folders = [MANIFESTS, *[self.staging] * bool(self.staging)]
        return sorted(n[:-5] for f in folders for n in self._list(f"{self.root}/{f}") if n.endswith(".json"))

    def expired_ids(self) -> set[str]:
        """Loads whose data may be gone."""
        return {n[:-8] for n in self._list(f"{self.root}/{MANIFESTS}") if n.endswith(".expired")}

    def expire(self, load_id: str) -> None:
        self._write_text(f"{self.root}/{MANIFESTS}/{load_id}.expired", "")

    def current_load(self) -> str | None:
        ids = self.load_ids()
        return ids[-1] if ids else None

    def next_load_id(self) -> str:
        current = self.current_load()
        n = int(current[1:]) + 1 if current else 1
        return f"L{n:06d}"

    def commit(self, load_id: str, versions: dict[str, str], source: str = "", restores: str = "") -> None:
        """Make table versions current, all at once.

        ``source`` names the input they came from, ``restores`` an earlier load whose tables these are.
        """
        now, last = dt.datetime.now(dt.timezone.utc).isoformat(), self.current_load()
        if last:
            now = max(now, self.load_record(last)["committed_at"])
        self._write_text(f"{self.root}/{self.staging or MANIFESTS}/{load_id}.json", json.dumps(
            {"load_id": load_id, "tables": versions, "source": source, "committed_at": now, "restores": restores},
            sort_keys=True))

    def load_record(self, load_id: str) -> dict:
        """What a committed load recorded: its tables, source and time."""
        own = f"{self.root}/{self.staging}/{load_id}.json"
        return json.loads(self._read_text(
            own if self.staging and self._exists(own) else f"{self.root}/{MANIFESTS}/{load_id}.json"))

    def manifest(self, load_id: str | None = None) -> dict[str, str]:
        load_id = load_id or self.current_load()
        return self.load_record(load_id)["tables"] if load_id else {}

    def table(self, name: str, load_id: str | None = None) -> DataFrame:
        """Read a table as of a committed load (the latest by default)."""
        versions = self.manifest(load_id)
        if name not in versions:
            if name in SPECS:
                return SPECS[name].empty(self.spark)
            raise KeyError(name)
        return self.read(name, versions[name])

    # -- clean-up --------------------------------------------------------------
    def remove_unused(self, kept: list[str]) -> list[str]:
        """Delete what none of the ``kept`` loads reads; returns what only its writer may delete.

        Versions later than the current load may still be written and stay. Of an attempt
        that kept loads share in part, only the other partitions and files go. Only
        attempts written by this process are deleted; those of others are listed.
        """
        used = {(table, version) for load in kept for table, version in self.manifest(load).items()}
        shared: dict[str, set[str]] = {}
        for table, version in used:
            for attempt, names in self._marker(table, version)["kept"].items():
                shared.setdefault(f"{table}/{attempt}", set()).update(names)
        left, newest = [], self.current_load() or ""
        for table in (t for t in self._list(self.root) if not t.startswith("_")):
            for version in self._list(f"{self.root}/{table}"):
                if (table, version) in used or version > newest:
                    continue
                for attempt in (a for a in self._list(self.path(table, version)) if a.startswith("a-")):
                    needed = shared.get(f"{table}/{version}/{attempt}", set())
                    for path in self._unneeded(f"{self.path(table, version)}/{attempt}", needed):
                        if f"{self.path(table, version)}/{attempt}" in _written:
                            self._fs.delete(self._Path(f"{self.path(table, version)}/{MARKER}"), False)
                            self._fs.delete(self._Path(path), True)
                        else:
                            left.append(path)
        return left

    def _unneeded(self, attempt: str, needed: set[str]) -> list[str]:
        """The whole attempt if nothing of it is needed, else its partitions and files that are not."""
        if not needed:
            return [attempt]
        whole = [n for n in self._list(attempt) if "=" in n and not any(k.split("/")[0] == n for k in needed)]
        some = [n for n in self._sizes(attempt) if n not in needed and n.split("/")[0] not in {*needed, *whole}]
        return [f"{attempt}/{name}" for name in whole + some]


def open_warehouse(spark: SparkSession, root: str | Warehouse) -> Warehouse:
    """The warehouse at a root folder; one that is open already is returned as it is."""
    return root if isinstance(root, Warehouse) else Warehouse(spark, root)


def input_fingerprint(df: DataFrame) -> str:
    """Identify a file-backed input by its files, sizes and modification times.

    Inputs without files get a new value each time, so they never count as seen before.
    """
    spark = df.sparkSession
    Path = spark._jvm.org.apache.hadoop.fs.Path
    conf = spark._jsc.hadoopConfiguration()
    parts = []
    for f in sorted(df.inputFiles()):
        p = Path(f)
        st = p.getFileSystem(conf).getFileStatus(p)
        parts.append(f"{f}:{st.getLen()}:{st.getModificationTime()}")
    if not parts:
        return uuid.uuid4().hex
    return hashlib.sha256("\n".join(parts).encode("utf-8")).hexdigest()
