"""Raw folders checked, loaded and read by a batch job from the command line."""

from __future__ import annotations

import os
import tempfile

from tallyflow.__main__ import main
from tallyflow.plans.raw_files import raw_file_report

# Made-up raw files: text, then (lines, blank, good, bad).
FILES = {
    "orders/a.json": ('{"order_id": 1, "order_status": "NEW"}\n\n{"order_id": 2\n[1]\n \t\n', (5, 2, 1, 2)),
    "weather/w.csv": (
        'DateTime,Temperature,Humidity,WindSpeed,Pressure,Summary\nt,-5.5,1,2,3,Clear\nt,5,1,2,3,"Dry, calm"\n'
        't,5,1,2,3,Dry, calm\nt,"5.",1,2,3,"say ""hi"""\nt,x,1,2,3,\nt,5,1,2,3,\n', (7, 0, 4, 3)),
    "logs/app.log": ("INFO: x\nno colon\n", (2, 0, 1, 1)),
    "logs/b.csv": ("INFO,2024-03-01 10:00:00\nINFO,,\nINFO\n,,\n,x", (5, 0, 2, 3)),
    "campaigns/c.csv": ("p,c,g,m,1,2,3,4,5,6,+7.5,USD\np,c,g,m,1,2,3,4,5,6,--\np,c\np,c,g,m,1,2,3,4,5,6,7\r\n", (4, 0, 1, 3)),
    "Orders/a.json": ('{"order_id": 1}\n', (1, 0, 0, 1)),
}


def _raw_folder() -> str:
    root = tempfile.mkdtemp(prefix="tallyflow-raw-")
    for path, (text, _) in FILES.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w", newline="") as fh:
            fh.write(text)
    return root


def test_lines_are_counted_by_the_format_of_their_folder(spark):
    got = {r.file_path: (r.lines, r.blank, r.good, r.bad) for r in raw_file_report(spark, _raw_folder()).collect()}
    assert got == {path: counts for path, (_, counts) in FILES.items()}


def test_raw_files_can_be_loaded_and_read_by_a_job(spark, capsys):
    root, tables = _raw_folder(), tempfile.mkdtemp(prefix="tallyflow-tables-")
    out = f"{tables}/out"
    assert main(["load-files", "--source", root, "--tables", tables]) == 0
    assert main(["run", "latest_order_status", "--tables", tables, "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert [(r.order_id, r.order_status, r.file_path, r.line_no) for r in rows] == [(1, "NEW", "orders/a.json", 1)]
    assert main(["check-files", "--source", root]) == 0
    assert "campaigns/c.csv" in capsys.readouterr().out
