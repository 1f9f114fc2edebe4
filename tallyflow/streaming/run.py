"""Starting streaming queries and reading back what they wrote.

Every sink here is restartable from its checkpoint without loss or double
output:

* ``to_files`` is Spark's append-only file sink; its ``_spark_metadata`` commit
  log lists the files of committed batches only.
* ``to_batch_log`` writes each micro-batch under ``batch_id=N``. A batch that
  runs again after a failure overwrites its own folder, so the log holds every
  committed emission exactly once. It accepts ``update`` and ``complete``
  output, which the file sink does not.

Readers turn a batch log into the final table: the latest emission per key for
update output, or the last batch for complete output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Bytes of a log of partial results, as stored, that one task adds up.
PARTITION_BYTES = 8 << 20


@contextmanager
def state_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Start streaming queries inside this block with ``n`` shuffle and state partitions.

    A stateful query fixes its partition count in its checkpoint when it first
    starts and keeps it across restarts, and adaptive execution does not
    coalesce streaming shuffles. Size it for the cluster's cores rather than
    inheriting the batch default. Queries copy the setting when they start, so
    it is restored as soon as the block ends.
    """
    if n is None:
        yield
        return
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@contextmanager
def plain_checkpoints(spark: SparkSession, path: str) -> Iterator[None]:
    """Run streaming queries inside this block, from start to end, with cheap checkpoints on a local or mounted disk.

    By default Spark looks up links around every checkpoint file it writes, and
    without Hadoop's native library each look-up starts a process. It also keeps
    the log files of consumed and written files for ten minutes and lists them
    in every micro-batch, so a long run of small ones gets slower and slower.
    Here log files older than the recoverable micro-batches go at once. Settings
    made by the user stay, and on other file systems nothing changes.
    """
    settings = {
        "spark.sql.streaming.checkpointFileManagerClass":
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
        "spark.sql.streaming.fileSource.log.cleanupDelay": "1s",
        "spark.sql.streaming.fileSink.log.cleanupDelay": "1s",
    }
    local = _file_system(spark, path)[0].getUri().getScheme() == "file"
    ours = [name for name in settings if local and name not in spark.conf.getAll]
    for name in ours:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in ours:
            spark.conf.unset(name)


def _trigger(writer: DataStreamWriter, every: str | None, available_now: bool) -> DataStreamWriter:
    if available_now:
        return writer.trigger(availableNow=True)
    if every:
        return writer.trigger(processingTime=every)
    return writer


def to_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "json",
    partition_by: Sequence[str] = (),
    every: str | None = None,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Append rows to files at ``path``; only committed batches are visible to readers."""
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, every, available_now).start()


def _file_system(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder on whatever file system it is on; none if there is no such folder."""
    system, folder = _file_system(spark, path)
    return [f.getPath().getName() for f in system.listStatus(folder)] if system.exists(folder) else []


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder; callers pass only folders that they wrote themselves."""
    system, folder = _file_system(spark, path)
    system.delete(folder, True)


def batch_writer(path: str, extra: Callable[[DataFrame, int], None] | None = None, keep: int | None = None):
    """A ``foreachBatch`` function writing each batch under ``batch_id=N``, idempotently.

    With ``keep``, only that many of the newest batches it wrote stay; for
    output that repeats everything in each batch. Batches of earlier runs are
    left alone.
    """
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        if extra is not None:
            extra(batch, batch_id)
        if keep is not None:
            written.append(batch_id)
            while len(written) > keep:
                remove(batch.sparkSession, f"{path}/batch_id={written.pop(0)}")

    return write


def to_batch_log(
    df: DataFrame,
    path: str,
    checkpoint: str,
    mode: str = "update",
    every: str | None = None,
    available_now: bool = False,
    name: str | None = None,
    printed: int = 0,
) -> StreamingQuery:
    """Write every emission of a query, in any output mode, under ``path``.

    The first ``printed`` rows of each emission are also printed, read back
    from what was written so that the batch is computed once.

    Complete output repeats the whole table each time, so only its last two
    emissions stay: the newest and the one that readers may still be on.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"batch {batch_id}")
        batch.sparkSession.read.schema(batch.schema).parquet(f"{path}/batch_id={batch_id}").show(printed, truncate=False)

    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(batch_writer(path, show if printed else None, keep=2 if mode == "complete" else None))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, every, available_now).start()


def to_partial_log(
    df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    path: str,
    checkpoint: str,
    every: str | None = None,
    available_now: bool = False,
    rejects: Callable[[DataFrame], DataFrame] | None = None,
    rejects_path: str = "",
) -> StreamingQuery:
    """Aggregate each micro-batch on its own and log the partial result per ``batch_id``.

    No state is kept between batches; readers combine the partials, which
    works for any aggregate that adds up (counts, sums). No row is ever too
    late: it lands in a later partial of the same group. ``rejects`` picks the
    rows of a micro-batch that go to the quarantine log at ``rejects_path``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if rejects is None:
            aggregate(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
            return
        batch.persist()
        try:
            aggregate(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
            rejects(batch).write.mode("overwrite").parquet(f"{rejects_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, every, available_now).start()


def to_split_log(
    df: DataFrame,
    good_path: str,
    bad_path: str,
    checkpoint: str,
    reason: str = "reason",
    good_columns: Sequence[str] = (),
    bad_columns: Sequence[str] = (),
    every: str | None = None,
    available_now: bool = False,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Route each micro-batch of tagged rows: good rows to one log, rejected rows to a quarantine log.

    ``transform`` turns a micro-batch into tagged rows when that needs batch
    operations (such as numbering lines). Both writes are per ``batch_id``
    and idempotent. The tagged batch is cached while it is written twice, so
    the source is read once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if transform is not None:
            # The transform may read its input twice (counts, then rows); read the files once.
            batch.persist()
        tagged = transform(batch) if transform is not None else batch
        tagged.persist()
        try:
            good = tagged.where(F.col(reason).isNull()).select(*good_columns)
            bad = tagged.where(F.col(reason).isNotNull()).select(*bad_columns)
            good.write.mode("overwrite").parquet(f"{good_path}/batch_id={batch_id}")
            bad.write.mode("overwrite").parquet(f"{bad_path}/batch_id={batch_id}")
        finally:
            tagged.unpersist()
            batch.unpersist()

    writer = df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, every, available_now).start()


def to_console(
    df: DataFrame,
    mode: str = "update",
    rows: int = 20,
    every: str | None = None,
    available_now: bool = False,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Print each micro-batch, for watching a live feed."""
    writer = df.writeStream.format("console").outputMode(mode).option("numRows", rows).option(
        "truncate", False
    )
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return _trigger(writer, every, available_now).start()


def finish(queries: Sequence[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait for queries started with ``available_now`` and surface any failure."""
    for q in queries:
        q.awaitTermination(timeout_s)
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Every emission in a batch log, with its ``batch_id``."""
    return spark.read.parquet(path)


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The final table of an update-mode log: the newest emission of each key.

    ``max_by`` over ``batch_id`` is a plain aggregate, combined map-side, so a
    key emitted in every batch costs one partial row per task.
    """
    log = read_log(spark, path)
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return best.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def last_emission(spark: SparkSession, path: str) -> DataFrame:
    """The final table of a complete-mode log: all rows of its last batch."""
    log = read_log(spark, path)
    last = log.agg(F.max("batch_id")).first()[0]
    return log.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def summed_partials(spark: SparkSession, path: str, keys: Sequence[str], counts: Sequence[str]) -> DataFrame:
    """Combine per-batch partial counts and sums into totals per key.

    A long log is dealt over as many partitions as its size asks for, so the
    groups that one task holds stay few however long the stream has run.
    """
    log = read_log(spark, path)
    system, folder = _file_system(spark, path)
    partitions = -(-system.getContentSummary(folder).getLength() // PARTITION_BYTES)
    if partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        log = log.repartition(partitions, *keys)
    return log.groupBy(*keys).agg(*[F.sum(c).cast(log.schema[c].dataType).alias(c) for c in counts])
