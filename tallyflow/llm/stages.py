"""Helpers shared by the corpus operators: written intermediate tables and
columns computed from whole texts, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tallyflow.tables import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    later steps see one fixed set of rows.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or with underscores before it if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_own_columns(docs: DataFrame, choose: Callable[[DataFrame], DataFrame], *added: str) -> DataFrame:
    """The rows that ``choose`` makes of ``docs``, with the columns and values of ``docs``.

    Columns of ``docs`` named like one that ``choose`` adds are kept from it under other names.
    """
    aside = {c: free_name(docs, f"own_{c}") for c in docs.columns if c.lower() in added}
    chosen = choose(docs.withColumnsRenamed(aside))
    return chosen.select(*(F.col(aside.get(c, c)).alias(c) for c in docs.columns))


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns that an operator is about to add."""
    return df.drop(*names)


def add_text_columns(
    docs: DataFrame,
    start: Callable[[], Callable[..., list]],
    fields: list[T.StructField],
    *inputs: str,
) -> DataFrame:
    """``docs`` with columns computed from each whole text in Arrow batches.

    ``start`` runs once per task and returns the function that maps one list of
    values per column of ``inputs`` to one list (or array) per field. Columns
    of ``docs`` that have the name of a new field are replaced.
    """
    kept = without(docs, *(f.name for f in fields))
    schema = T.StructType([*kept.schema.fields, *fields])
    new = to_arrow_schema(T.StructType(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            values = compute(*(batch.column(c).to_pylist() for c in inputs))
            arrays = [pa.array(v, type=kind) for v, kind in zip(values, new.types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], names=[*batch.schema.names, *new.names])

    return kept.mapInArrow(run, schema)
