"""Command line: run a job over a folder of input tables and store its result.

    python -m centwise allocate  --tables DIR --out DIR [--rounding half_even]
    python -m centwise bonus     --tables DIR --out DIR [--significant-digits 2]
    python -m centwise words     --tables DIR --out DIR
    python -m centwise words-stream --lines DIR --out DIR [--glob 'text_lines*.parquet'] [--hourly] [--show] [--once]
    python -m centwise words-stream --socket HOST:PORT --out DIR

Outputs are Parquet folders; an existing output folder is an error. Run it with
spark-submit (or plain python for a local session).
"""

from __future__ import annotations

import argparse

from centwise.functions.numeric import HALF_UP, ROUNDING_MODES
from centwise.operators import rates, words
from centwise.plans.allocation import run_allocation_job
from centwise.session import build_session
from centwise.sources.tables import read_table
from centwise.streaming import lines as stream


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="centwise")
    jobs = parser.add_subparsers(dest="job", required=True)

    allocate = jobs.add_parser("allocate", help="exact cent allocation; stores events, control totals")
    allocate.add_argument("--tables", required=True)
    allocate.add_argument("--out", required=True)
    allocate.add_argument("--rounding", choices=ROUNDING_MODES, default=HALF_UP)

    bonus = jobs.add_parser("bonus", help="bonus per employee from department rates")
    bonus.add_argument("--tables", required=True)
    bonus.add_argument("--out", required=True)
    bonus.add_argument("--significant-digits", type=int, default=None)

    batch_words = jobs.add_parser("words", help="ranked word counts over text_lines")
    batch_words.add_argument("--tables", required=True)
    batch_words.add_argument("--out", required=True)

    stream_words = jobs.add_parser("words-stream", help="running word counts over arriving line files")
    lines = stream_words.add_mutually_exclusive_group(required=True)
    lines.add_argument("--lines", help="folder where Parquet line files arrive")
    lines.add_argument("--socket", metavar="HOST:PORT", help="server that sends lines; they can't be read again after a failure")
    stream_words.add_argument("--out", required=True)
    stream_words.add_argument("--glob", default=None, help="only file names matching this pattern")
    stream_words.add_argument("--hourly", action="store_true", help="count per hour of arrival instead")
    stream_words.add_argument("--show", action="store_true", help="print the whole ranking after each batch")
    stream_words.add_argument("--once", action="store_true", help="stop when caught up")

    args = parser.parse_args(argv)
    if args.job == "words-stream" and args.socket and args.hourly:
        parser.error("lines from a socket have no time of arrival to count by")
    spark = build_session()
    if args.job == "allocate":
        events = read_table(spark, args.tables, "weighted_events")
        groups = read_table(spark, args.tables, "value_groups")
        run_allocation_job(spark, events, groups, args.out, args.rounding, groups.count())
    elif args.job == "bonus":
        employees = read_table(spark, args.tables, "employees")
        rate_table = read_table(spark, args.tables, "dept_rates")
        if args.significant_digits:
            result = rates.bonus_significant(employees, rate_table, args.significant_digits)
        else:
            result = rates.bonus_to_cents(employees, rate_table)
        result.write.mode("errorifexists").parquet(args.out)
    elif args.job == "words":
        words.word_count(read_table(spark, args.tables, "text_lines")).write.mode("errorifexists").parquet(args.out)
    else:
        if args.socket:
            host, _, port = args.socket.rpartition(":")
            source = stream.stream_lines(spark, source="socket", host=host, port=int(port))
        else:
            source = stream.stream_lines(spark, args.lines, file_glob=args.glob)
        if args.hourly:
            query = stream.start_hourly_word_count(source, f"{args.out}/hours", f"{args.out}/checkpoint", available_now=args.once)
        else:
            query = stream.start_running_word_count(source, f"{args.out}/checkpoint", available_now=args.once, show=args.show)
        query.awaitTermination()


if __name__ == "__main__":
    main()
