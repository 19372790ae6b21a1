"""Stored reporting tables: whole-table replacement, partition overwrite and keyed merge.

Whole-table replacement never overwrites in place. Each replacement writes a new
version folder ``<location>/<table>/v<epoch ns>-<id>``; Spark's job commit writes the
``_SUCCESS`` marker only after every file is in place, and readers resolve the newest
version that has the marker. A failed or interrupted write therefore leaves the
previous version current and complete, and a rerun simply writes a newer version.

Partitioned tables (``replace_partitions``, ``merge_by_key``) are laid out by a date or an
id range. A change writes the new content of the partitions it touches to a new folder,
then commits a one-row list of the current folder of every partition, itself a replaced
table. So a change becomes visible in one step, a stop at any point loses nothing, and
reads open only the partitions they need. One writer per table at a time. ``append_rows``
adds rows without touching stored ones; ``fold_appended`` later moves them to their partitions.

Superseded files stay for readers until ``KEPT_VERSIONS`` newer versions exist; then the
process that wrote them removes them. It never removes what another run has written.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"
KEPT_VERSIONS = 10

# Folders written by this process, and those of them that newer versions replaced, by table.
_written: set[str] = set()
_superseded: dict[str, list[list[str]]] = {}


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def committed_versions(spark: SparkSession, location: str, table: str) -> list[str]:
    """Committed version folders of a stored table, oldest first."""
    fs, root = _fs_path(spark, f"{location.rstrip('/')}/{table}")
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v"):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)
            if fs.exists(marker):
                versions.append(status.getPath().toString())
    return sorted(versions, key=lambda v: v.rsplit("/", 1)[-1])


def current_version(spark: SparkSession, location: str, table: str) -> str | None:
    versions = committed_versions(spark, location, table)
    return versions[-1] if versions else None


def _number(version: str | None) -> int:
    """Number of a version, higher than those of all versions before it; 0 for none."""
    return int(version.rsplit("/v", 1)[1].split("-")[0]) if version else 0


def replace_table(df: DataFrame, location: str, table: str) -> str:
    """Replace the stored table with ``df`` as a new committed version; return its path.

    Readers see either the previous version or this one, never a partial table.
    """
    spark = df.sparkSession
    previous = current_version(spark, location, table)
    # Later than the current version even where this machine's clock is behind.
    number = max(time.time_ns(), _number(previous) + 1)
    version = f"{location.rstrip('/')}/{table}/v{number:020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    if not path_exists(spark, f"{version}/{SUCCESS_MARKER}"):
        raise RuntimeError(f"write of {table} finished without a commit marker at {version}")
    name = version.rsplit("/", 1)[1]
    _written.add(name)
    if previous:
        _supersede(spark, f"{location.rstrip('/')}/{table}", [previous.rsplit("/", 1)[1]])
    return version


def _supersede(spark: SparkSession, table: str, folders: list[str]) -> None:
    """Note replaced folders of ``table``; remove those that enough versions have followed."""
    generations = _superseded.setdefault(table, [])
    generations.append([f for f in folders if f in _written])
    while len(generations) > KEPT_VERSIONS:
        for folder in generations.pop(0):
            fs, p = _fs_path(spark, f"{table}/{folder}")
            fs.delete(p, True)
            _written.discard(folder)


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """The current (newest committed) version of a stored table."""
    version = current_version(spark, location, table)
    if version is None:
        raise FileNotFoundError(f"no committed version of table {table} under {location}")
    return spark.read.parquet(version)


def replace_and_read(df: DataFrame, location: str, table: str, view: bool = True) -> DataFrame:
    """Replace the stored table and return a DataFrame over exactly the version written.

    With ``view`` the session's temporary view named ``table`` is repointed to the new
    version once it is committed, so SQL in the session switches over only after a
    successful write.
    """
    stored = df.sparkSession.read.parquet(replace_table(df, location, table))
    if view:
        stored.createOrReplaceTempView(table)
    return stored


def id_range(col: str, width: int = 1_000_000) -> Column:
    """Range of an ever-growing id (``width`` ids per range): new rows land in recent ranges."""
    return F.floor(F.col(col) / F.lit(width)).cast("long")


PART_COL = "key_part"
NO_PART = "none"
APPENDED = "appended-"


def _part(layout: Column) -> Column:
    return F.coalesce(layout.cast("string"), F.lit(NO_PART))


def _current_parts(spark: SparkSession, path: str) -> tuple[dict[str, str], StructType | None]:
    """Folder of every partition, below ``path``, and the columns of the table."""
    if current_version(spark, path, "parts") is None:
        return {}, None
    row = read_table(spark, path, "parts").first()
    return dict(row["folders"]), StructType.fromJson(json.loads(row["columns"]))


def _read_parts(spark: SparkSession, path: str, folders: list[str], schema: StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{f}" for f in sorted(folders)])


def replace_partitions(
    spark: SparkSession, path: str, rows: DataFrame, layout: Column, parts: list[str] | None = None
) -> None:
    """Make ``rows`` the whole content of ``parts``, or of the whole table without ``parts``.

    ``layout`` is a date or a whole number; ``parts`` names its values as text. A named
    partition without rows is emptied. ``rows`` may read the table itself.
    """
    path = path.rstrip("/")
    current, _ = _current_parts(spark, path)
    touched = set(current) if parts is None else set(parts)
    folder = f"data-{uuid.uuid4().hex}"
    # Spark sizes the files: small partitions are written by one task, large ones by many.
    # Micro-batches of streaming aggregations run without adaptive execution, which that
    # needs; there a partition is written by one task.
    spread = rows.withColumn(PART_COL, _part(layout))
    adaptive = rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    spread = spread.hint("rebalance", PART_COL) if adaptive else spread.repartition(PART_COL)
    spread.write.partitionBy(PART_COL).parquet(f"{path}/{folder}")
    fs, root = _fs_path(spark, f"{path}/{folder}")
    names = [status.getPath().getName() for status in fs.listStatus(root)]
    new = {n.split("=", 1)[1]: f"{folder}/{n}" for n in names if n.startswith(f"{PART_COL}=")}
    _written.update(new.values())
    if parts is not None and not touched.issuperset(new):
        raise ValueError(f"rows outside the partitions to replace: {sorted(set(new) - touched)[:5]}")
    _commit_parts(spark, path, {p: f for p, f in current.items() if p not in touched} | new, rows.schema)
    _supersede(spark, path, [current[p] for p in touched if p in current])


def _commit_parts(spark: SparkSession, path: str, folders: dict[str, str], schema: StructType) -> None:
    listing = spark.createDataFrame([(folders, schema.json())], "folders map<string,string>, columns string")
    replace_table(listing.coalesce(1), path, "parts")


def append_rows(spark: SparkSession, path: str, rows: DataFrame, number: str) -> int:
    """Add ``rows`` to a partitioned table without reading or moving the stored ones.

    They form a partition of their own until ``fold_appended`` is called. Column ``number``
    is added to them; it is higher than in all rows that were appended before. Returns how
    many such partitions the table has now.
    """
    path = path.rstrip("/")
    current, _ = _current_parts(spark, path)
    n = _number(current_version(spark, path, "parts"))
    rows = rows.withColumn(number, F.lit(n).cast("long"))
    folder = f"data-{uuid.uuid4().hex}"
    rows.write.parquet(f"{path}/{folder}")
    _written.add(folder)
    folders = current | {f"{APPENDED}{n}": folder}
    _commit_parts(spark, path, folders, rows.schema)
    return sum(p.startswith(APPENDED) for p in folders)


def fold_appended(spark: SparkSession, path: str, layout: Column, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Move appended rows to the partitions of ``layout``.

    Each partition they belong to gets the rows that ``combine`` makes of its stored and
    appended ones; the others stay as they are.
    """
    path = path.rstrip("/")
    current, schema = _current_parts(spark, path)
    appended = [p for p in current if p.startswith(APPENDED)]
    new = _read_parts(spark, path, [current[p] for p in appended], schema)
    parts = appended + [r[0] for r in new.select(_part(layout)).distinct().collect()]
    rows = _read_parts(spark, path, [current[p] for p in parts if p in current], schema)
    replace_partitions(spark, path, combine(rows), layout, parts)


def _with_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on all columns of ``keys``; a NULL matches a NULL."""
    other = keys.select(*[F.col(k).alias(f"__key_{k}") for k in keys.columns])
    same = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(other[f"__key_{k}"]) for k in keys.columns])
    return rows.join(other, same, how)


def merge_by_key(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    key_cols: list[str],
    layout: Column,
    combine=None,
    keys: DataFrame | None = None,
) -> list[str]:
    """Upsert ``updates`` into the partitioned table at ``path``, replacing whole keys.

    Keys match NULL-safely. The stored rows of every key in ``keys`` (default: those of
    ``updates``) are replaced by ``combine(their stored rows, updates)`` (default: the
    updates alone); other keys keep their rows. ``layout`` is the partition of a key, a
    date or an id range. Only partitions that hold such keys are read and rewritten;
    their names are returned. Re-applying the same updates gives the same table when ``combine`` is idempotent.
    """
    updates = updates.select(*updates.columns).persist()
    try:
        found = (updates if keys is None else keys).select(*key_cols)
        parts = [r[0] for r in found.select(_part(layout)).distinct().collect()]
        current, _ = _current_parts(spark, path)
        folders = [current[p] for p in parts if p in current]
        stored, keys = _read_parts(spark, path, folders, updates.schema), found.distinct()
        # Where nothing is stored yet, there are no keys to look for.
        of_keys = _with_keys(stored, keys, "left_semi") if folders else stored
        content = combine(of_keys, updates) if combine else updates
        if folders:
            content = _with_keys(stored, keys, "left_anti").unionByName(content)
        replace_partitions(spark, path, content, layout, parts)
        return parts
    finally:
        updates.unpersist()


def union_distinct(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Combine rule for stores of distinct rows: applying a batch twice changes nothing."""
    return stored.unionByName(new).distinct()


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a partitioned table."""
    folders, schema = _current_parts(spark, path)
    if schema is None:
        raise FileNotFoundError(f"no committed table at {path}")
    return _read_parts(spark, path, list(folders.values()), schema)


def read_partitions(spark: SparkSession, path: str, parts: list[str]) -> DataFrame:
    """All rows of the named partitions."""
    folders, schema = _current_parts(spark, path)
    return _read_parts(spark, path, [folders[p] for p in parts if p in folders], schema)


def read_keys(
    spark: SparkSession, path: str, keys: DataFrame, key_cols: list[str], layout: Column
) -> DataFrame:
    """Rows of a partitioned table whose key is among ``keys``; only their partitions are read."""
    folders, schema = _current_parts(spark, path)
    wanted = keys.select(*key_cols).distinct()
    parts = [r[0] for r in wanted.select(_part(layout)).distinct().collect()]
    stored = _read_parts(spark, path, [folders[p] for p in parts if p in folders], schema)
    return _with_keys(stored, wanted, "left_semi")
