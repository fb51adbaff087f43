"""Structured Streaming jobs that keep study tables current as raw records arrive.

Every job follows one pattern. What a key holds is the greatest of its records by some order (the time of a record first),
so late records are never dropped, and a late older record loses to a newer one. ``foreachBatch`` finds the greatest record
of each key in a micro-batch and appends it to a stored table as a partition of its own; the greatest of those is the key's
current row. So a batch costs what its own records cost, however many came before. A re-run batch replaces its partition, and
table and checkpoint have fixed places for each input folder, so a job that stops goes on where it
was, and one that runs again takes in only new files. If a file that was already read is replaced or
removed, its rows can't be taken back, so the job starts afresh in a new place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlab.session import is_directory, path_exists, stored_path
from clusterlab.sources import sinks
from clusterlab.sources.tables import SCHEMAS, table_path


# Files are taken in by batches of about this size, so that a stopped job repeats little and small files share a batch.
BATCH_BYTES = 1 << 30


def stream_table(spark: SparkSession, base_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stream over one input table's files, in file order, with the declared schema.

    A table stored as a folder of files is streamed file by file; a table stored as a single file
    is picked out of its folder by name.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", batch_bytes)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(base_dir)


def stream_path(spark: SparkSession, base_dir: str, table: str, name: str) -> str:
    """Where a stream over ``table`` keeps its result ``name``: the same place as long as files are only added.

    The path, size and time of the files are kept beside the result. They are listed by Spark, which doesn't open them.
    """
    root = stored_path(spark, base_dir, name)
    listed = spark.read.format("binaryFile").load(table_path(base_dir, table)).select("path", "length", "modificationTime")
    version = 0
    if path_exists(spark, f"{root}_files"):
        seen = spark.read.parquet(f"{root}_files")
        version = seen.agg(F.max("version")).first()[0]
        seen = seen.where(F.col("version") == version).drop("version")
        if seen.exceptAll(listed).isEmpty():
            listed = listed.exceptAll(seen)
        else:
            version += 1
    if not listed.isEmpty():
        listed.withColumn("version", F.lit(version)).write.mode("append").parquet(f"{root}_files")
    return f"{root}-{version}" if version else root


def run_upserting_stream(records: DataFrame, keys: list[str], order: Column, path: str) -> DataFrame:
    """Take in ``records`` to the end of the available input and return ``keys + [held]``, the greatest ``order`` of each key.

    Each micro-batch appends what it holds for its keys as its own partition of ``path``; running a batch again replaces that
    partition. Null keys are keys like others; ``held`` is NULL where ``order`` always is.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        greatest = batch.groupBy(*keys).agg(F.max(order).alias("held"))
        sinks.overwrite_partitions(greatest.withColumn("batch", F.lit(batch_id)), path, ["batch"])

    query = records.writeStream.option("checkpointLocation", f"{path}_ckpt").foreachBatch(each).trigger(availableNow=True).start()
    query.awaitTermination()
    return records.sparkSession.read.parquet(path).groupBy(*keys).agg(F.max("held").alias("held"))


def held_cells(spark: SparkSession, base_dir: str, width: int, name: str = "stream_held_cells") -> DataFrame:
    """Stream ``term_entries`` into a stored table of held cells ``(row_id, feature, loaded_at, load_id, value)``.

    A cell holds its latest valid entry (ties: larger load_id, then larger value). ``value`` is NULL for a key with no valid
    entry, so that a row whose entries are all invalid is still a row of the matrix; a held 0 means an emptied cell.
    """
    from clusterlab.operators.matrix import entry_reason

    entries = stream_table(spark, base_dir, "term_entries")
    latest = F.when(entry_reason(width).isNull(), F.struct("loaded_at", "load_id", "value"))
    stored = run_upserting_stream(entries, ["row_id", "feature"], latest, stream_path(spark, base_dir, "term_entries", name))
    return stored.select("row_id", "feature", "held.loaded_at", "held.load_id", "held.value")


def quarantine_stream(spark: SparkSession, base_dir: str, width: int) -> str:
    """Append invalid entries with their reason to a quarantine table as they stream in."""
    from clusterlab.operators.matrix import entry_reason

    entries = stream_table(spark, base_dir, "term_entries")
    bad = entries.withColumn("reason", entry_reason(width)).where(F.col("reason").isNotNull())
    path = stream_path(spark, base_dir, "term_entries", "stream_quarantine")
    query = (
        bad.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", f"{path}_ckpt")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return path
