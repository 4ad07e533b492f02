"""The lake: one root folder with a subfolder per zone and one per table.

Zones are 'silver' (cleaned sources), 'rejected' (rows that failed validation)
and 'gold' (the star schema). A table's folder holds a subfolder ``version=N``
per write and a manifest per commit. The manifest names the versions that make
up the table and how they merge, so every reader sees the same rows, whether
the table was replaced in full or only its changed rows were added. A write
that fails before its manifest leaves the table as it was, and a job may
replace a table that it reads. Older versions stay until an operator removes
them, and older manifests still read them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.ordering import Order
from tidemark.operators.dedup import deduplicate

ZONES = ("silver", "rejected", "gold")
VERSION = "version"
MANIFESTS = "_manifests"


@dataclass(frozen=True)
class Manifest:
    """The rows of a table: a full first version and later ones that hold only changed or new rows.

    Rows of one ``key`` come from the newest version that has the key, or, with
    an ``order``, are the first row of that order over all versions. Without a
    key the rows of all versions count. ``marks`` are values that the writing
    job wants back, stored in the same commit.
    """

    number: int
    versions: tuple[int, ...]
    key: tuple[str, ...] = ()
    order: tuple[Order, ...] = ()
    marks: dict = field(default_factory=dict)


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path`` and the path in its terms."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{VERSION}={version}"


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = file_system(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def _next_version(spark: SparkSession, path: str) -> int:
    """One more than any version with a folder, whether it was committed or not."""
    return max((int(n.split("=")[1]) for n in _names(spark, path) if n.startswith(f"{VERSION}=")), default=0) + 1


def manifest(spark: SparkSession, path: str, number: int | None = None) -> Manifest | None:
    """The newest manifest of the table at ``path``, or an earlier one; None before the first write."""
    if number is None:
        numbers = [int(n.removesuffix(".json")) for n in _names(spark, f"{path}/{MANIFESTS}") if n.endswith(".json")]
        if not numbers:
            return None
        number = max(numbers)
    fs, file = file_system(spark, f"{path}/{MANIFESTS}/{number}.json")
    stream = fs.open(file)
    try:
        stored = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    order = tuple(Order(**o) for o in stored.pop("order"))
    return Manifest(versions=tuple(stored.pop("versions")), key=tuple(stored.pop("key")), order=order, **stored)


def _commit(spark: SparkSession, path: str, new: Manifest) -> None:
    """Make ``new`` the table's manifest; it appears whole, under its final name, or not at all."""
    fs, draft = file_system(spark, f"{path}/{MANIFESTS}/.{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(json.dumps(asdict(new)).encode())
    stream.close()
    _, final = file_system(spark, f"{path}/{MANIFESTS}/{new.number}.json")
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another job has changed the table at {path}")


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    max_records_per_file: int | None = None,
    marks: dict | None = None,
) -> str:
    """Replace the Parquet table at ``path`` with the rows of ``df``; returns the new version's folder.

    Readers move to the new version when it commits, and a lost executor makes
    its tasks rerun, not duplicate.
    """
    spark = df.sparkSession
    version = _next_version(spark, path)
    before = manifest(spark, path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(version_path(path, version))
    _commit(spark, path, Manifest(before.number + 1 if before else 1, (version,), marks=marks or {}))
    return version_path(path, version)


def add_changes(df: DataFrame, path: str, key: list[str], order: list[Order] | None = None, marks: dict | None = None) -> Manifest:
    """Add changed rows to the table at ``path``, which readers merge by ``key``; returns the new manifest.

    ``df`` holds all rows of every key in it. Without ``order`` they replace
    the key's older rows, with it they replace only rows that come later in the
    order. The first write makes the table. Partitioned tables must be written
    in full.
    """
    return _add_version(df, path, tuple(key), tuple(order or ()), marks)


def append_rows(df: DataFrame, path: str, marks: dict | None = None) -> Manifest:
    """Add the rows of ``df`` to the table at ``path``, repeated ones included; returns the new manifest."""
    before = manifest(df.sparkSession, path)
    if before is not None and before.key:
        raise ValueError(f"rows of the table at {path} are merged by {before.key}")
    return _add_version(df, path, (), (), marks)


def _add_version(df: DataFrame, path: str, key: tuple[str, ...], order: tuple[Order, ...], marks: dict | None) -> Manifest:
    spark = df.sparkSession
    version = _next_version(spark, path)
    before = manifest(spark, path)
    df.write.mode("errorifexists").parquet(version_path(path, version))
    versions = (*before.versions, version) if before else (version,)
    new = Manifest(before.number + 1 if before else 1, versions, key, order, marks or {})
    _commit(spark, path, new)
    return new


def read_version(spark: SparkSession, path: str, version: int) -> DataFrame:
    """The rows that one write stored."""
    return spark.read.parquet(version_path(path, version))


def _same_key(a: DataFrame, b: DataFrame, key: tuple[str, ...]):
    return reduce(lambda x, y: x & y, [a[k].eqNullSafe(b[k]) for k in key])


def read_table(spark: SparkSession, path: str, number: int | None = None) -> DataFrame:
    """The table's current rows, or those of an earlier manifest.

    Changed rows are merged among themselves. The first version, usually by far the
    largest, is only checked against their keys, which Spark broadcasts
    if they are measured to be small.
    """
    current = manifest(spark, path, number)
    if current is None:
        raise FileNotFoundError(f"no committed version at {path}")
    first = read_version(spark, path, current.versions[0])
    if len(current.versions) == 1:
        return first
    key = current.key
    if not key:
        return spark.read.schema(first.schema).parquet(*[version_path(path, v) for v in current.versions])
    later = spark.read.schema(first.schema).parquet(*[version_path(path, v) for v in current.versions[1:]])
    changed = later.select(*key).distinct()
    untouched = first.join(changed, _same_key(first, changed, key), "left_anti")
    if current.order:
        touched = first.join(changed, _same_key(first, changed, key), "left_semi")
        return untouched.unionByName(deduplicate(touched.unionByName(later), list(key), list(current.order)))
    written = F.regexp_extract(F.col("_metadata.file_path"), f"{VERSION}=([0-9]+)/[^/]*$", 1).cast("int")
    newest = F.max("_written").over(Window.partitionBy(*key))
    merged = later.select("*", written.alias("_written")).withColumn("_newest", newest).where("_written = _newest")
    return untouched.unionByName(merged.drop("_written", "_newest"))


def fold(spark: SparkSession, path: str) -> str:
    """Merge the table's versions into one, if it has several; returns the folder with all of its rows.

    For readers that take one folder, such as the catalog, and now and then
    to keep merging reads short.
    """
    current = manifest(spark, path)
    if current is None:
        raise FileNotFoundError(f"no committed version at {path}")
    if len(current.versions) == 1:
        return version_path(path, current.versions[0])
    return write_table(read_table(spark, path), path, marks=current.marks)


@dataclass(frozen=True)
class Lake:
    """Locations of the warehouse's tables below one root URI."""

    root: str

    def path(self, zone: str, name: str) -> str:
        if zone not in ZONES:
            raise ValueError(f"unknown zone {zone!r}")
        return f"{self.root.rstrip('/')}/{zone}/{name}"

    def write(self, df: DataFrame, zone: str, name: str, **kwargs) -> str:
        """Replace a table; returns the folder of its new version."""
        return write_table(df, self.path(zone, name), **kwargs)

    def read(self, spark: SparkSession, zone: str, name: str) -> DataFrame:
        return read_table(spark, self.path(zone, name))
