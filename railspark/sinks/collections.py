"""Writing documents and files: collections, converted tables and numbered files.

A collection is any Spark data source named by format and options: JSON or
Parquet folders here, or a document store whose connector is on the
classpath (passed through untested).  Writes append and never overwrite.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railspark.operators.ordinal import place_in_order


def scan_collection(
    spark: SparkSession, fmt: str, options: Mapping[str, str], schema: StructType | None = None
) -> DataFrame:
    """Load a collection.  With a schema, fields outside it are dropped and missing ones are NULL."""
    reader = spark.read.format(fmt).options(**dict(options))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load()


def append_collection(docs: DataFrame, fmt: str, options: Mapping[str, str]) -> None:
    """Append documents to a collection: no update, no deduplication, no generated id."""
    docs.write.format(fmt).options(**dict(options)).mode("append").save()


def append_batches(
    docs: DataFrame,
    fmt: str,
    options: Mapping[str, str],
    batch_col: str = "batch",
    order: Sequence[str] = ("seq",),
) -> int:
    """Append a batched table to a collection, batch after batch, in one distributed write.

    Rows are placed in even ranges of the (dense) batch number, so every
    batch is written whole by exactly one task and the tasks cover the
    batches in ascending order; inside a task rows go out in ``order``.  Batches have a
    bounded size, so no task holds more than a few of them, and nothing is
    gathered on the driver.  Returns the number of documents written,
    counted by an observation during the write rather than by another pass.
    """
    from pyspark.sql import Observation

    seen = Observation("appended")
    ordered = place_in_order(docs, batch_col).sortWithinPartitions(batch_col, *order)
    append_collection(ordered.observe(seen, F.count(F.lit(1)).alias("rows")), fmt, options)
    return int(seen.get["rows"])


def json_to_parquet(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Convert a folder of JSON lines to Parquet with an inferred, nested schema.

    The default save mode makes an existing target an error, so nothing is
    ever overwritten.  Returns the Parquet table read back.
    """
    spark.read.json(source).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the file or folder exists, in any file system that Spark reads."""
    fs, where = _hadoop_fs(spark, path)
    return fs.exists(where)


def write_files_by_key(
    df: DataFrame,
    out_dir: str,
    key: str,
    fmt: str = "json",
    order: Sequence[str] = (),
    file_name: Callable[[str], str] = lambda value: f"{value}.json",
    options: Mapping[str, str] | None = None,
    columns: Sequence[str] | None = None,
) -> list[str]:
    """Write one file per distinct ``key`` value, named by ``file_name(value)``.

    All rows of a key go to one task, sorted by ``order`` inside it, and the
    partitioned writer makes one part file per key.  The part files are then renamed into ``out_dir`` through the
    Hadoop file system, a metadata operation per file.  The key column is not
    written; ``columns`` picks the written columns (all others by default).  Use it only with keys whose groups are bounded, such as fixed
    size batches.  Returns the written paths.
    """
    staging = f"{out_dir.rstrip('/')}/_staging"
    # Dealt by a digest: Spark leaves out a repartition on the key itself after a join on
    # that key, and may then read the join's output in pieces that cut a key's rows apart.
    placed = df.repartition(F.xxhash64(key)).sortWithinPartitions(key, *order)
    if columns is not None:
        placed = placed.select(key, *columns)
    (
        placed.write.format(fmt)
        .options(**dict(options or {}))
        .partitionBy(key)
        .mode("errorifexists")
        .save(staging)
    )
    fs, staging_path = _hadoop_fs(df.sparkSession, staging)
    jvm = df.sparkSession.sparkContext._jvm
    moves = []
    for status in fs.listStatus(staging_path):
        name = status.getPath().getName()
        if not status.isDirectory() or "=" not in name:
            continue
        value = unquote(name.split("=", 1)[1])
        parts = [s.getPath() for s in fs.listStatus(status.getPath()) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one file for {key}={value}, found {len(parts)}")
        moves.append((parts[0], jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/{file_name(value)}")))

    def move(pair):
        source, target = pair
        if not fs.rename(source, target):
            raise RuntimeError(f"could not move {source} to {target}")
        return target.toString()

    # Renames are metadata calls to the file system; a few run at a time.
    with ThreadPoolExecutor(max_workers=16) as pool:
        written = list(pool.map(move, moves))
    # The staging folder was made by this call and now holds only markers.
    fs.delete(staging_path, True)
    return written
