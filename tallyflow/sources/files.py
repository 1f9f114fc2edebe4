"""Batch and streaming readers for text lines, delimited records and dropped files.

Dropped files are watched folders that producers add whole files to. As a
table they are rows of ``(file_path, line_no, modified_at, value)``; as a
stream they are read one file (or a few) per micro-batch in modification-time
order, line by line, with line numbers recovered per micro-batch where a job
needs them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import split_drop_trailing

DROPPED_LINE_COLUMNS = ("file_path", "line_no", "modified_at", "value")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``, empty lines kept."""
    return spark.read.text(path)


def from_lines(spark: SparkSession, lines: Sequence[str]) -> DataFrame:
    """A small in-memory list of lines as a one-column table."""
    return spark.createDataFrame([(line,) for line in lines], "value string")


def read_csv(spark: SparkSession, path: str, schema: str, header: bool = False) -> DataFrame:
    """CSV files with a declared schema; bad values become null."""
    return spark.read.schema(schema).option("header", header).option("mode", "PERMISSIVE").csv(path)


def parse_delimited(
    lines: DataFrame,
    sep: str,
    fields: Sequence[tuple[int, str, str]],
    col: str = "value",
    strict: bool = True,
) -> DataFrame:
    """Pick fields by zero-based position and cast them.

    ``fields`` lists ``(index, name, type)``. With ``strict`` a short line or a
    value that does not cast fails the job, as a positional parser would;
    otherwise such fields become null.
    """
    pieces = split_drop_trailing(F.col(col), sep)
    cols: list[Column] = []
    for index, name, dtype in fields:
        piece = pieces[index] if strict else F.get(pieces, index)
        cols.append((piece.cast(dtype) if strict else piece.try_cast(dtype)).alias(name))
    return lines.select(*cols)


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str,
    fields: Sequence[tuple[int, str, str]],
    strict: bool = True,
) -> DataFrame:
    """Delimited text files read by field position."""
    return parse_delimited(read_lines(spark, path), sep, fields, strict=strict)


def dropped_lines(file_drops: DataFrame, prefix: str, suffix: str | None = None) -> DataFrame:
    """Lines of the dropped files under one folder prefix, optionally one extension."""
    cond = F.col("file_path").startswith(prefix)
    if suffix:
        cond = cond & F.col("file_path").endswith(suffix)
    return file_drops.where(cond)


def _archived(reader, archive_dir: str | None):
    if archive_dir:
        return reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader


def stream_lines(
    spark: SparkSession,
    path: str | None = None,
    host: str | None = None,
    port: int | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """A stream of text lines with their arrival time ``ts``.

    Reads new files in a folder, or a TCP text socket when ``host`` and
    ``port`` are given (the socket source keeps no replayable offsets, so it is
    for watching, not for restartable jobs).
    """
    if host is not None and port is not None:
        reader = spark.readStream.format("socket").option("host", host).option("port", port)
        lines = reader.load()
    else:
        reader = spark.readStream.format("text")
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        lines = reader.load(path)
    return lines.select("value", F.current_timestamp().alias("ts"))


def stream_json(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    max_files: int | None = 1,
    archive_dir: str | None = None,
) -> DataFrame:
    """JSON-lines files dropped into a folder, oldest first, ``max_files`` per batch.

    Without ``schema`` the schema is inferred from the files present when the
    stream starts (columns in alphabetical order).
    """
    reader = spark.readStream.format("json")
    if schema:
        reader = reader.schema(schema)
    else:
        spark.conf.set("spark.sql.streaming.schemaInference", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _archived(reader, archive_dir).load(path)


def stream_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    header: bool = False,
    max_files: int | None = 1,
    archive_dir: str | None = None,
) -> DataFrame:
    """CSV files dropped into a folder with a declared schema, ``max_files`` per batch."""
    reader = spark.readStream.format("csv").schema(schema).option("header", header)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _archived(reader, archive_dir).load(path)


def stream_dropped_files(
    spark: SparkSession,
    folder: str,
    max_files: int | None = 1,
    archive_dir: str | None = None,
) -> DataFrame:
    """Stream the lines of files dropped into ``folder``.

    Files are taken oldest first, ``max_files`` per micro-batch. Lines are read
    as plain text, so a large file is split across tasks like any other input.
    Each row carries ``file_path`` (folder and file name), ``modified_at``,
    ``block_start`` (the byte offset of the split that read it) and ``value``;
    ``number_lines`` turns these into 1-based line numbers within a batch.
    With ``archive_dir`` consumed files are moved there once their batch has
    committed.
    """
    reader = spark.readStream.format("text")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    reader = _archived(reader.option("pathGlobFilter", "[!._]*"), archive_dir)
    return _with_file(reader.load(folder))


def _with_file(lines: DataFrame) -> DataFrame:
    """Lines of a text read with the file, its modification time and the split they come from."""
    return lines.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+)$", 1).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("block_start"),
        "value",
    )


def read_dropped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all files in the folders directly below ``folder``, with the columns of ``stream_dropped_files``.

    Only a line feed ends a line, so a carriage return stays in its line.
    """
    reader = spark.read.option("lineSep", "\n").option("pathGlobFilter", "[!._]*")
    return _with_file(reader.text(f"{folder.rstrip('/')}/*"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, the 1-based line number of each row within its file.

    ``lines`` must come straight from a file read of whole files (a batch
    read, or one micro-batch of ``stream_dropped_files``), with no shuffle in
    between: within a split, rows keep file order and get consecutive ids.
    A split's first line number is the number of lines in the file's earlier
    splits, found from one count per split, so no task has to hold a whole
    file. Lines that all come from one split are numbered as they are read.
    """
    with_id = lines.withColumn("_row", F.monotonically_increasing_id())
    if lines.rdd.getNumPartitions() == 1:
        in_file = Window.partitionBy("file_path").orderBy("_row")
        numbered = with_id.coalesce(1).withColumn("line_no", F.row_number().over(in_file))
        return numbered.drop("_row", "block_start")
    blocks = with_id.groupBy("file_path", "block_start").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = blocks.select(
        "file_path", "block_start", "_first",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
    )
    # One row per input split of this read: bounded by the read's own task count.
    numbered = with_id.join(F.broadcast(offsets), ["file_path", "block_start"])
    line_no = (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("int")
    return numbered.select(*[c for c in lines.columns if c != "block_start"], line_no.alias("line_no"))
