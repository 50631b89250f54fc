"""Command-line entry points for the batch jobs.

    python -m logkiln.cli ingest        (--tables DIR | --logs PATH... [--year Y]) --out DIR
    python -m logkiln.cli train-levels  (--tables DIR | --logs PATH...) --out DIR [--stop-words WORD...]
    python -m logkiln.cli score-levels  --model DIR --input PATH [--csv] --out DIR
    python -m logkiln.cli detect-bursts (--tables DIR | --logs PATH... --year Y) --out DIR
                                        [--slot-minutes N] [--window ROWS] [--multiplier X]

Inputs are either a folder of the collector's Parquet tables or raw logcat
text files (with the capture year they were recorded in). Each job adds a
new run of its tables and reports under ``--out`` (nothing there is
removed), which also serves as the Spark checkpoint folder when the session
has none.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from logkiln.plans import classifier, jobs
from logkiln.sources import load_model, read_csv, read_table, read_text_logs, text_file_table
from logkiln.storage import publish

ENTRY_SCHEMA = "entry_id long, logged_at string, pid int, tid int, tag string, message string"


def _inputs(spark: SparkSession, args):
    if args.tables:
        lines = read_table(spark, args.tables, "log_lines", ["file_id", "line_no", "value"])
        files = read_table(spark, args.tables, "log_files")
        return lines, files
    text = read_text_logs(spark, args.logs)
    return text.drop("file"), text_file_table(text, args.year)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logkiln")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("ingest", "train-levels", "detect-bursts"):
        p = sub.add_parser(name)
        src = p.add_mutually_exclusive_group(required=True)
        src.add_argument("--tables", help="folder of log_lines / log_files Parquet tables")
        src.add_argument("--logs", nargs="+", help="logcat text files or folders")
        p.add_argument("--year", type=int, help="capture year of text logs")
        p.add_argument("--out", required=True)
        if name == "train-levels":
            p.add_argument("--stop-words", nargs="+", default=[], help="words to leave out besides English stop words")
        if name == "detect-bursts":
            p.add_argument("--slot-minutes", type=int, default=60, help="length of a time slot; must divide a day")
            p.add_argument("--window", type=int, default=6, help="rows of the rolling mean and deviation")
            p.add_argument("--multiplier", default="0.5", help="deviations above the mean that make a burst")
    p = sub.add_parser("score-levels")
    p.add_argument("--model", required=True, help="folder of a saved level model")
    p.add_argument("--input", required=True, help="entries to label (Parquet, or CSV with --csv)")
    p.add_argument("--csv", action="store_true")
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"logkiln {args.command}").getOrCreate()
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(f"{args.out}/checkpoints")

    if args.command == "score-levels":
        model = load_model(args.model)
        entries = read_csv(spark, args.input, ENTRY_SCHEMA) if args.csv else spark.read.parquet(args.input)
        publish(classifier.score_entries(model, entries), f"{args.out}/labeled")
        return
    lines, files = _inputs(spark, args)
    if args.command == "ingest":
        jobs.run_log_ingest(lines, files, args.out)
    elif args.command == "train-levels":
        classifier.run_level_classifier(spark, lines, args.out, extra_stop_words=args.stop_words)
    else:
        jobs.run_burst_detection(spark, lines, files, args.out, slot_minutes=args.slot_minutes, window=args.window,
                                 multiplier=args.multiplier)


if __name__ == "__main__":
    main()
