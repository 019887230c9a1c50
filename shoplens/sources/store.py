"""Published tables on shared storage: replaced as a whole, or changed part by part.

A versioned table is a folder of numbered versions ``v000001/``, ``v000002/``, ...; a
version is complete once its ``_COMMITTED`` marker exists, and readers always open the
highest complete version. A writer builds the next version beside the current one and
writes the marker last, so readers switch in one step and never see a partial or empty
table; a failed write leaves an incomplete version that readers ignore and the next
attempt overwrites. File-system calls go through Hadoop's FileSystem API, so the same
code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "_COMMITTED"
VERSION = re.compile(r"^v(\d{6,})$")
PART = "_part"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    fs, hpath = _fs(spark, f"{path}/{MARKER}")
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, f"{path}/{MARKER}")
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


class VersionedTable:
    """A table replaced as a whole by writing a new complete version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for name in list_names(self.spark, self.root):
            m = VERSION.match(name)
            if m and exists(self.spark, f"{self.root}/{name}/{MARKER}"):
                out.append(int(m.group(1)))
        return sorted(out)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def path(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def read(self, part: str = "data", version: int | None = None) -> DataFrame | None:
        version = self.current_version() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.path(version)}/{part}")

    def note(self, version: int | None = None) -> str | None:
        version = self.current_version() if version is None else version
        return None if version is None else read_marker(self.spark, self.path(version))

    def commit(self, parts: dict, note: str = "", version: int | None = None) -> int:
        """Write ``parts`` (name -> DataFrame, or a function returning one, called after the
        parts before it are written) as the next version and publish it."""
        if version is None:
            current = self.current_version()
            version = 1 if current is None else current + 1
        base = self.path(version)
        for name, part in parts.items():
            df = part() if callable(part) else part
            df.write.mode("overwrite").parquet(f"{base}/{name}")
        write_marker(self.spark, base, note)
        return version


def newest(key: list[str], order: str) -> Callable[[DataFrame], DataFrame]:
    """Keeps the row with the greatest ``order`` of each key."""
    return lambda rows: (rows.groupBy(*key).agg(F.max_by(F.struct(*rows.columns), order).alias("_row")).select("_row.*"))


class PartedTable:
    """A table kept in parts, such as months, and changed by numbered batches.

    A batch adds files to the parts that its rows fall in and leaves all others alone. ``merge``
    says which rows of a part count (for example the newest of each key); it is applied when
    reading, and when a part has more than ``files_per_part`` batches' files, which are then
    written anew as one. So the work of a batch follows what it changes, not the table's size.

    One manifest per batch lists the live files of every part. It is written last: a batch that
    was stopped before leaves nothing visible and can be repeated, one that is repeated after it
    changes nothing. Files that no manifest names any more may be removed at any time.
    """

    def __init__(self, spark: SparkSession, root: str, part: Column, merge: Callable[[DataFrame], DataFrame],
                 files_per_part: int = 20):
        self.spark, self.root, self.part = spark, root.rstrip("/"), part
        self.merge, self.files_per_part = merge, files_per_part

    def _manifest(self, batch: int | None = None) -> dict:
        """The manifest of a batch, by default of the last complete one."""
        folder = f"{self.root}/manifests"
        names = list_names(self.spark, folder)[::-1] if batch is None else [f"{batch:012d}"]
        for name in names:
            if exists(self.spark, f"{folder}/{name}/{MARKER}"):
                return json.loads(read_marker(self.spark, f"{folder}/{name}"))
        return {"batch": -1, "parts": {}, "touched": [], "note": "", "schema": None}

    def last_batch(self) -> int:
        return self._manifest()["batch"]

    def note(self) -> str:
        """The text that the last complete batch left."""
        return self._manifest()["note"]

    def parts(self) -> list[str]:
        return sorted(self._manifest()["parts"])

    def _rows(self, schema: str, files: Iterable[str]) -> DataFrame:
        paths = [f"{self.root}/files/{f}" for f in files]
        struct = T.StructType.fromJson(json.loads(schema))
        return self.spark.read.schema(struct).parquet(*paths) if paths else self.spark.createDataFrame([], struct)

    def read(self, parts: Iterable[str] | None = None) -> DataFrame | None:
        """The rows that count in the given parts, or in all; None before the first batch."""
        state = self._manifest()
        if state["schema"] is None:
            return None
        wanted = state["parts"] if parts is None else [p for p in parts if p in state["parts"]]
        return self.merge(self._rows(state["schema"], [f"{f}/{p}" for p in wanted for f in state["parts"][p]]))

    def write(self, rows: DataFrame, batch: int, note: str = "", drop: Iterable[str] = ()) -> list[str]:
        """Adds the rows of a batch, forgets the parts in ``drop``, and returns the parts changed."""
        state = self._manifest()
        if state["batch"] >= batch:
            return self._manifest(batch)["touched"]
        parts = {p: files for p, files in state["parts"].items() if p not in set(drop)}
        folder = f"{self.root}/files/{batch:012d}"
        rows.withColumn(PART, self.part).write.mode("overwrite").partitionBy(PART).parquet(folder)
        touched = [n for n in list_names(self.spark, folder) if n.startswith(f"{PART}=")]
        for name in touched:
            parts[name] = [*parts.get(name, ()), f"{batch:012d}"]
        schema = rows.schema.json()
        full = [p for p in touched if len(parts[p]) > self.files_per_part]
        if full:
            merged = self.merge(self._rows(schema, [f"{f}/{p}" for p in full for f in parts[p]]))
            merged.withColumn(PART, self.part).write.mode("overwrite").partitionBy(PART).parquet(f"{folder}-merged")
            parts |= {p: [f"{batch:012d}-merged"] for p in full}
        write_marker(self.spark, f"{self.root}/manifests/{batch:012d}", json.dumps(
            {"batch": batch, "parts": parts, "touched": touched, "note": note, "schema": schema}))
        return touched
