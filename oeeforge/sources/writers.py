"""Table maintenance without a table format.

Parquet has no UPDATE, DELETE or MERGE, so every mutation is a DataFrame
transformation followed by a write:

* :func:`insert_if_absent` appends only keys the target lacks;
* :func:`upsert` replaces the rows of the keys in a batch and keeps the
  rest, rewriting only the partitions the batch touches;
* :func:`full_refresh` truncates and reloads;
* :func:`snapshot` writes a backup copy that refuses to overwrite.

A target that is also read by the same job is first materialised with a
reliable ``checkpoint()`` in the shared folder named by
``spark.checkpoint.dir``, which cuts the lineage so that the write never
overwrites files it is still reading, and survives lost executors.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (possibly distributed) file system."""
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir``.  Without it a session inside one
    process gets a fresh local folder; on a cluster, whose machines would not
    see each other's files, that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not conf:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        conf = tempfile.mkdtemp(prefix="oeeforge-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/oeeforge-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Reliable, eager checkpoint: computes ``df`` once into the shared
    checkpoint folder and returns a DataFrame reading it back."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the checkpoint folder
    and read it back: the lineage ends there, so lost executors cost no
    recomputation, and Spark knows the table's size for its joins."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _key_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def _anti(batch: DataFrame, existing: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key is absent from ``existing`` (NULL-safe)."""
    ex = existing.select(*keys).distinct()
    return batch.join(ex, _key_match(batch, ex, keys), "left_anti")


def reject_duplicate_keys(batch: DataFrame, keys: list[str]) -> None:
    """Raise when a batch holds one key twice (an upsert could not decide
    which row wins)."""
    dup = batch.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"batch hits key {[dup[0][k] for k in keys]} more than once")


def stored_rows(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table at ``path`` with the schema of ``like``, which also reads a
    table that no row was ever written to."""
    return spark.read.schema(like.schema).parquet(path)


@contextmanager
def replacing_partitions(spark: SparkSession) -> Iterator[None]:
    """Within this block an overwrite replaces only the partitions that it
    has rows for."""
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _write(df: DataFrame, path: str, mode: str, partition_by: list[str] | None) -> None:
    if partition_by:
        # Few files for each partition; adaptive execution splits large ones.
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add the rows of ``df``, whose keys the table at ``path`` lacks."""
    _write(df, path, "append", partition_by)


def _within_batch_range(existing: DataFrame, batch: DataFrame, range_keys: list[str]) -> DataFrame:
    """Stored rows whose ``range_keys`` lie within the batch's min/max:
    the only ones that can share a key with it.  The bounds are literal
    filters, so Parquet skips row groups (and partitions) outside them."""
    if not range_keys:
        return existing
    b = batch.agg(*[F.min(k).alias(f"lo_{k}") for k in range_keys], *[F.max(k).alias(f"hi_{k}") for k in range_keys]).first()
    for k in range_keys:
        lo, hi = b[f"lo_{k}"], b[f"hi_{k}"]
        if lo is None:
            return existing.limit(0)
        existing = existing.where(F.col(k).between(F.lit(lo), F.lit(hi)))
    return existing


def insert_if_absent(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    keys: list[str],
    partition_by: list[str] | None = None,
    range_keys: list[str] | None = None,
) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: existing rows win.

    ``batch`` must already hold one row per key.  ``range_keys`` (key
    columns, not NULL) narrow the lookup of stored keys to the batch's
    value range, which prunes partitions and Parquet row groups when the
    stored data is laid out along them.  Returns the rows that were
    inserted (read back from the checkpoint, not recomputed).
    """
    if path_exists(spark, path):
        batch = materialize(batch)
        existing = _within_batch_range(stored_rows(spark, path, batch), batch, range_keys or [])
        new_rows = materialize(_anti(batch, existing, keys))
    else:
        new_rows = materialize(batch)
    _write(new_rows, path, "append", partition_by)
    return new_rows


def upsert(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    keys: list[str],
    partition_by: list[str] | None = None,
    replace_keys: DataFrame | None = None,
    check_keys: bool = True,
) -> None:
    """``INSERT ... ON CONFLICT DO UPDATE``: batch rows replace stored rows
    of the same key, other stored rows stay.  Keys are never deleted.

    With ``partition_by`` only the partitions the batch touches are read,
    merged and rewritten (dynamic partition overwrite); the others are not
    opened.  A batch hitting one key twice is rejected.

    ``replace_keys`` (optional, with the key columns) lists keys whose
    stored rows are dropped unless the batch holds them again: a recomputed
    slice of the table that may have lost rows.  Its partitions must be
    among the batch's or listed in it.

    ``check_keys=False`` skips the duplicate check (one aggregation pass
    over the batch) for batches whose keys are grouping keys by
    construction.
    """
    if check_keys:
        reject_duplicate_keys(batch, keys)
    if not path_exists(spark, path):
        _write(batch, path, "overwrite", partition_by)
        return
    existing = stored_rows(spark, path, batch)
    drop_keys = batch.select(*keys)
    if replace_keys is not None:
        drop_keys = drop_keys.unionByName(replace_keys.select(*keys))
    if partition_by:
        touched = batch.select(*partition_by)
        if replace_keys is not None and all(c in replace_keys.columns for c in partition_by):
            touched = touched.unionByName(replace_keys.select(*partition_by))
        existing = existing.join(touched.distinct(), partition_by, "left_semi")
    merged = materialize(_anti(existing, drop_keys, keys).unionByName(batch))
    if partition_by:
        with replacing_partitions(spark):
            _write(merged, path, "overwrite", partition_by)
    else:
        _write(merged, path, "overwrite", None)
    if partition_by and len(partition_by) == 1 and replace_keys is not None:
        # A partition that has lost all its rows is in no batch: overwrite it with none.
        column = partition_by[0]
        emptied = touched.distinct().join(merged.select(column).distinct(), column, "left_anti").dropna()
        for (value,) in emptied.collect():
            folder = f"{path}/{column}={value}"
            if path_exists(spark, folder):
                _write(merged.drop(column).limit(0), folder, "overwrite", None)


def full_refresh(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Truncate and reload ``path`` with ``df``.  ``df`` is materialised
    first, so it may read the table it replaces."""
    _write(materialize(df), path, "overwrite", partition_by)


def _day_digests(df: DataFrame, day_col: str) -> DataFrame:
    """One row for each day, equal for equal multisets of rows."""
    row = F.xxhash64(*sorted(df.columns))
    return df.groupBy(day_col).agg(
        F.count(F.lit(1)).alias("_n"), F.bit_xor(row).alias("_xor"), F.sum(row.cast("decimal(38,0)")).alias("_sum")
    )


def write_time_partitioned(df: DataFrame, path: str, day_col: str = "start_day", whole: bool = False) -> None:
    """Lay facts out by day so that day-range reads prune to matching
    folders.  Of the days in ``df`` only those whose rows differ from the
    stored ones are written.  Stored days that ``df`` lacks stay, unless it is
    the ``whole`` table: they then become empty."""
    spark = df.sparkSession
    if path_exists(spark, path):
        df = materialize(df)
        new, old = _day_digests(df, day_col), materialize(_day_digests(stored_rows(spark, path, df), day_col))
        gone = old.select(day_col).join(new.select(day_col), day_col, "left_anti").dropna()
        for (day,) in gone.collect() if whole else []:  # one row for each day, at most
            _write(df.drop(day_col).limit(0), f"{path}/{day_col}={day}", "overwrite", None)
        df = df.join(_anti(new, old, new.columns).select(day_col), day_col, "left_semi")
    with replacing_partitions(spark):
        _write(df, path, "overwrite", [day_col])


def snapshot(df: DataFrame, path: str) -> DataFrame:
    """Immutable backup copy of ``df`` at ``path``; fails if it exists.
    Returns one row with the backup's row count, read from the copy."""
    spark = df.sparkSession
    _write(df, path, "errorifexists", None)
    return spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
