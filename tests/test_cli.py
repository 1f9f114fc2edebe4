"""The command line runs batch jobs to Parquet and stream jobs over a folder."""

from __future__ import annotations

import os
import tempfile

from tallyflow.__main__ import main


def test_batch_job_writes_parquet(spark, tiny):
    out = os.path.join(tempfile.mkdtemp(prefix="tallyflow-cli-"), "age_flag")
    assert main(["run", "age_flag", "--tables", tiny, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["person_id", "name", "age", "city", "flag"]
    assert written.count() == spark.read.parquet(os.path.join(tiny, "people.parquet")).count()


def test_stream_job_over_a_feed_folder(spark, tiny):
    src = tempfile.mkdtemp(prefix="tallyflow-cli-src-")
    run = tempfile.mkdtemp(prefix="tallyflow-cli-run-")
    feed = spark.read.parquet(os.path.join(tiny, "text_feed.parquet"))
    feed.write.mode("overwrite").parquet(src)
    args = ["stream", "running_word_totals", "--tables", tiny, "--source", src, "--run", run, "--available-now"]
    assert main(args) == 0
    totals = spark.read.parquet(os.path.join(run, "totals"))
    assert totals.count() > 0
