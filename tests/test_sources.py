"""Readers and the split rule, checked against plain-Python statements of the same rules."""

from __future__ import annotations

import os
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyflow.functions.text import split_drop_trailing
from tallyflow.plans import logs
from tallyflow.sources.files import from_lines, parse_delimited, read_csv, read_delimited, stream_lines
from tallyflow.streaming.run import finish, last_emission, to_batch_log


def jvm_split(s: str, sep: str) -> list[str]:
    """Every separator cuts; empty pieces at the end are dropped; '' stays one empty piece."""
    if s == "":
        return [""]
    pieces = s.split(sep)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.text(alphabet="a,: \t", max_size=8), min_size=1, max_size=60),
       sep=st.sampled_from([",", " ", ":", "::"]))
def test_split_matches_the_jvm_rule(spark, texts, sep):
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    got = [r[0] for r in df.select(split_drop_trailing(F.col("value"), sep)).collect()]
    assert got == [jvm_split(t, sep) for t in texts]


def test_level_counts_from_an_in_memory_list(spark):
    # Made-up log lines for the test.
    lines = from_lines(spark, ["WARN: disk at 80%", "ERROR : lost node", "ERROR : lost node again", "error: x"])
    got = {r.level: r["count"] for r in logs.log_level_counts(lines).collect()}
    assert got == {"WARN": 1, "ERROR ": 2, "error": 1}


def test_delimited_fields_by_position(spark):
    folder = tempfile.mkdtemp(prefix="tallyflow-delim-")
    # Made-up people for the test.
    with open(os.path.join(folder, "people.txt"), "w") as fh:
        fh.write("0::Orla Quist::41::120\n1::Bem Tadu::19::7\n")
    fields = [(1, "name", "string"), (2, "age", "int"), (3, "connections", "int")]
    got = [tuple(r) for r in read_delimited(spark, folder, "::", fields).collect()]
    assert got == [("Orla Quist", 41, 120), ("Bem Tadu", 19, 7)]


def test_strict_parse_fails_on_a_short_row_and_lenient_gives_null(spark):
    lines = spark.createDataFrame([("a,1",), ("b",)], "value string")
    fields = [(0, "key", "string"), (1, "n", "int")]
    assert [tuple(r) for r in parse_delimited(lines, ",", fields, strict=False).collect()] == [("a", 1), ("b", None)]
    with pytest.raises(PySparkException):
        parse_delimited(lines, ",", fields, strict=True).collect()


def test_csv_with_header_and_declared_schema(spark):
    folder = tempfile.mkdtemp(prefix="tallyflow-csv-")
    # Made-up card holder rows for the test.
    with open(os.path.join(folder, "cards.csv"), "w") as fh:
        fh.write("card_id,member_id,country\n5100000000000001,900000000000001,United States\nx,2,\n")
    got = [tuple(r) for r in read_csv(spark, folder, "card_id BIGINT, member_id BIGINT, country STRING", True).collect()]
    assert got == [(5100000000000001, 900000000000001, "United States"), (None, 2, None)]


def test_line_stream_from_a_folder(spark):
    folder = tempfile.mkdtemp(prefix="tallyflow-lines-")
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("big data\nbig\n")
    out = tempfile.mkdtemp(prefix="tallyflow-lines-out-")
    lines = stream_lines(spark, folder)
    counts = lines.select(F.explode(F.split("value", " ")).alias("word")).groupBy("word").count()
    finish([to_batch_log(counts, f"{out}/c", f"{out}/ck", "complete", available_now=True)])
    assert sorted(tuple(r) for r in last_emission(spark, f"{out}/c").collect()) == [("big", 2), ("data", 1)]


def test_decode_json_keeps_well_typed_fields(spark):
    from tallyflow.functions.decode import decode_json

    df = spark.createDataFrame([('{"a": 1, "b": "x"}',), ('{"a": "1", "b": 2}',), ("[1]",)], "value string")
    got = [tuple(r) for r in decode_json(df, "a INT, b STRING").collect()]
    assert got == [(1, "x"), (None, "2"), (None, None)]


def test_console_sink_prints_a_stream(spark, capfd):
    from tallyflow.streaming.run import to_console

    folder = tempfile.mkdtemp(prefix="tallyflow-console-")
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("hello\n")
    q = to_console(stream_lines(spark, folder).select("value"), "append", available_now=True,
                   checkpoint=tempfile.mkdtemp(prefix="tallyflow-console-ck-"))
    finish([q])
    assert q.lastProgress["numInputRows"] == 1


def test_files_read_in_one_split_are_numbered_without_a_shuffle(spark):
    from tallyflow.sources.files import number_lines

    rows = [(f"orders/{name}", 0, f"{name}{i}") for name in "ba" for i in range(1, 30)]
    numbered = number_lines(spark.createDataFrame(rows, "file_path string, block_start long, value string").coalesce(1))
    assert "Exchange" not in numbered._jdf.queryExecution().executedPlan().toString()
    assert {(r.file_path[-1] + str(r.line_no)) == r.value for r in numbered.collect()} == {True}
    assert numbered.columns == ["file_path", "value", "line_no"] and numbered.count() == len(rows)


def test_line_numbers_across_many_splits_of_one_file(spark):
    from tallyflow.sources.files import number_lines

    folder = tempfile.mkdtemp(prefix="tallyflow-split-")
    os.makedirs(os.path.join(folder, "orders"))
    with open(os.path.join(folder, "orders", "big.json"), "w") as fh:
        for i in range(1, 3001):
            fh.write("" if i % 7 == 0 else f'{{"line": {i}}}')
            fh.write("\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = spark.read.text(os.path.join(folder, "orders")).select(
            F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+)$", 1).alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            "value",
        )
        assert lines.rdd.getNumPartitions() > 5
        rows = number_lines(lines).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 3000
    assert all(r.file_path == "orders/big.json" for r in rows)
    assert sorted(r.line_no for r in rows) == list(range(1, 3001))
    assert all(r.value == ("" if r.line_no % 7 == 0 else f'{{"line": {r.line_no}}}') for r in rows)
