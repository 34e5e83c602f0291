"""Command-line entry point: run one register report from an input path to an output path.

    spark-submit --py-files polytally.zip -m polytally REPORT INPUT OUTPUT [--input-format F]

``REPORT`` is ``origin`` (names per origin), ``origin_count`` (names per
number of origins), ``gender`` (names per gender), ``gender_pct`` (percentage
per gender) or ``bundle`` (all four, one folder each). ``INPUT`` is a file,
folder or glob of ``;``-separated text lines (``--input-format text``, the
default) or a register folder holding ``name_lines`` and ``name_files``
Parquet tables (``--input-format tables``). ``OUTPUT`` must not exist. A
malformed line fails the job with a non-zero exit status.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from polytally.plans.outputs import REPORTS, run_report
from polytally.session import tune
from polytally.sources.register import register_lines
from polytally.sources.text_files import read_lines


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="polytally", description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=[*REPORTS, "bundle"])
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--input-format", choices=["text", "tables"], default="text")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = tune(SparkSession.builder.appName(f"polytally-{args.report}").getOrCreate())
    if args.input_format == "text":
        lines = read_lines(spark, args.input)
    else:
        lines = register_lines(spark, args.input, ())
    run_report(spark, args.report, lines, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
