"""Restoring what delivered files lost. Names and lines are made up for the test."""

from __future__ import annotations

import os
import tempfile

from logkiln.operators import repair
from logkiln.plans import jobs
from logkiln.storage import read_latest

FILES = [
    (1, 7, "a_main_20231218.log", 2023), (2, None, "a_main_20240229.log", None),  # both restored
    (3, 8, "b_main_20240101.log", 2024), (4, 9, "b_main_20240102.log", 2024), (5, None, "b_main_20240103.log", 2022),  # two devices
    (6, None, "a_main_2024.log", None), (7, None, "a_main_20240101_main_20240102", None),  # names that don't serve
    (8, None, "A_main_20240101.log", None)]  # another device's name
LINE = "{} 10:00:00.000  1  2 I Net: up"


def test_lost_values_return_to_files_and_lines(spark):
    files = spark.createDataFrame([(*f, None, None, None) for f in FILES + FILES[:2]],
                                  "file_id long, device_id long, file_name string, capture_year int, uploaded_at timestamp, device_model string, os_build string")
    lines = spark.createDataFrame([(2, 1, LINE.format("02-29")), (2, 1, LINE.format("02-29")), (2, 2, LINE.format("02-30")), (2, 3, None),
                                   (5, 1, LINE.format("02-29")), (6, 1, LINE.format("01-01"))], "file_id long, line_no int, value string")
    restored = repair.restored_files(files)
    assert sorted((r.file_id, r.device_id, r.capture_year) for r in restored.collect()) == [
        (1, 7, 2023), (2, 7, 2024), (3, 8, 2024), (4, 9, 2024), (5, None, 2022), (6, None, None), (7, None, None), (8, None, 2024)]
    assert restored.exceptAll(repair.restored_files(restored)).isEmpty()

    out = tempfile.mkdtemp(prefix="run-repair-")
    before = {(r.file_id, r.line_no): r for r in jobs.run_log_ingest(lines, files.distinct(), out).collect()}
    report = {r.file_id: (r.lines, r.redated_lines) for r in jobs.run_log_repair(lines, files.distinct(), out).collect()}
    assert report == {1: (0, 0), 2: (2, 1), 3: (0, 0), 4: (0, 0), 5: (1, 0), 6: (1, 0), 7: (0, 0), 8: (0, 0)}
    after = {(r.file_id, r.line_no): r for r in read_latest(spark, f"{out}/table").collect()}
    assert before.keys() == after.keys() and all(before[k] == after[k] for k in before if k[0] != 2)
    assert {k: (r.device_id, str(r.line_time)) for k, r in after.items() if k[0] == 2} == {
        (2, 1): (7, "2024-02-29 10:00:00"), (2, 2): (7, "None")}


def test_first_repair_writes_the_table_once(spark):
    files = spark.createDataFrame([(*f, None, None, None) for f in FILES],
                                  "file_id long, device_id long, file_name string, capture_year int, uploaded_at timestamp, device_model string, os_build string")
    lines = spark.createDataFrame([(2, 1, LINE.format("02-29")), (2, 1, LINE.format("02-29")), (2, 2, None), (3, 1, LINE.format("01-02")), (3, 2, "cut off"), (3, 2, "cut off")],
                                  "file_id long, line_no int, value string")
    out = tempfile.mkdtemp(prefix="run-repair-")
    jobs.run_log_repair(lines, files, out)
    table = {(r.file_id, r.line_no, r.device_id, str(r.line_time)) for r in read_latest(spark, f"{out}/table").collect()}
    assert table == {(2, 1, 7, "2024-02-29 10:00:00"), (3, 1, 8, "2024-01-02 10:00:00")}
    assert sorted((r.file_id, r.line_no, r.value) for r in read_latest(spark, f"{out}/quarantine").collect()) == [(2, 2, None), (3, 2, "cut off")]
    assert sorted(os.listdir(out)) == ["quarantine", "table"]
    assert len([run for run in os.listdir(f"{out}/table") if run.startswith("run=")]) == 1
