"""The keyed table and the bounded log of complete emissions."""

from __future__ import annotations

import os
import tempfile
from tallyflow.streaming.run import batch_writer, last_emission

SCHEMA = "k bigint, at int, v string"


def _rows(table):
    return sorted(tuple(r) for r in table.read().collect())


def test_complete_emissions_do_not_pile_up(spark):
    path = tempfile.mkdtemp(prefix="tallyflow-log-")
    write = batch_writer(path, keep=2)
    for batch_id in range(5):
        write(spark.range(batch_id + 1), batch_id)
    assert sorted(os.listdir(path)) == ["batch_id=3", "batch_id=4"]
    assert last_emission(spark, path).count() == 5
