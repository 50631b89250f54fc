"""Text logs get exact line numbers however the scan splits them."""

from __future__ import annotations

import os
import tempfile

from logkiln.operators import parse
from logkiln.sources import read_text_logs, text_file_table, union_logs


def test_text_line_numbers_exact(spark):
    folder = tempfile.mkdtemp(prefix="run-text-")
    expected = {}
    for f in range(3):
        path = os.path.join(folder, f"dev-{f}_main_20240105T000000.log")
        with open(path, "w", encoding="utf-8") as fh:
            for i in range(1, 400 + 37 * f):
                line = f"01-05 10:{i % 60:02d}:00.000  {100 + f}  {200 + f} I Tag{f}: line {i} café"
                fh.write(line + "\n")
                expected[(os.path.basename(path), i)] = line
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        rows = read_text_logs(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {(os.path.basename(r.file), r.line_no): r.value for r in rows}
    assert got == expected
    assert len({r.file_id for r in rows}) == 3


def test_text_logs_feed_the_parser(spark):
    folder = tempfile.mkdtemp(prefix="run-text-")
    with open(os.path.join(folder, "dev-a_main_20231231T230000.log"), "w", encoding="utf-8") as fh:
        fh.write("--------- beginning of main\n12-31 23:59:59.999  1  2 W Net: a=1\n01-01 00:00:00.001  1  2 E Net: b=2\n")
    lines = read_text_logs(spark, [folder])
    timed = parse.timed_lines(lines.drop("file"), text_file_table(lines, 2023), levels=None).collect()
    assert sorted(str(r.line_time) for r in timed) == ["2023-12-31 23:59:59.999000", "2024-01-01 00:00:00.001000"]
    both = union_logs([lines, lines])
    assert both.count() == 6
