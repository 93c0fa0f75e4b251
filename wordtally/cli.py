"""Command-line word-count jobs: ``python -m wordtally.cli <job> IN OUT [...]``.

Jobs:

* ``count IN OUT`` - plain word count;
* ``combined IN OUT PARTIALS`` - partial counts per input file stored as a
  Parquet table under PARTIALS, then merged;
* ``compressed IN OUT`` - bzip2 output;
* ``parallel IN OUT MAPS REDUCES`` - M input splits and R hash shards,
  printing wall time;
* ``restartable IN OUT`` - atomic commit; rerun after a stop or a success.

``--no-combine`` makes ``compressed`` and ``parallel`` shuffle every
``(word, 1)`` pair, to measure what map-side combining saves.

IN is a text file, folder or glob (``.gz`` and ``.bz2`` are decompressed),
or, with ``--table COL``, a Parquet table whose column COL holds text of one
or more lines; ``--key KEY`` then keeps one row per KEY (redelivered copies). The exit status is 0 on success and 1 on any failure,
including an existing output folder or bad task counts. The session is
taken from the launcher (``spark-submit``); the master is never set here.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.plans import jobs
from wordtally.sources.files import read_lines
from wordtally.sources.tables import unique_by_key


def _input(
    spark: SparkSession, path: str, table_col: str | None, key: str | None = None, chunk: str | None = None
) -> tuple[DataFrame, bool]:
    if table_col:
        table = spark.read.parquet(path)
        kept = [F.col(chunk).alias("chunk")] if chunk else []
        if key:
            table = unique_by_key(table.select(*{key, table_col, chunk or key}), key)
        return table.select(F.col(table_col).alias("line"), *kept), True
    return read_lines(spark, path), False


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wordtally")
    parser.add_argument("job", choices=["count", "combined", "compressed", "parallel", "restartable"])
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("extra", nargs="*")
    parser.add_argument("--table", metavar="COL", default=None)
    parser.add_argument("--key", metavar="KEY", default=None)
    parser.add_argument("--chunk", metavar="COL", default=None, help="table column to count by first (combined)")
    parser.add_argument(
        "--no-combine",
        action="store_true",
        help="shuffle every (word, 1) pair, as a job without a combiner does (compressed, parallel)",
    )
    try:
        args = parser.parse_args(argv)
    except SystemExit:
        return 1
    try:
        spark = SparkSession.builder.appName(f"wordtally-{args.job}").getOrCreate()
        if args.job == "parallel":
            if len(args.extra) != 2:
                raise ValueError("parallel needs MAPS and REDUCES")
            maps, reduces = jobs.check_task_counts(*args.extra)
            if args.table:
                sized = jobs.session_with_splits(spark, args.input, maps)
                lines, multiline = _input(sized, args.input, args.table, args.key)
            else:
                lines, multiline = jobs.read_lines_in_splits(spark, args.input, maps), False
            run = jobs.run_word_count_parallel(
                lines, args.output, maps, reduces, combine=not args.no_combine, multiline=multiline,
                spread=False, input_shuffles=int(bool(args.table and args.key)),
            )
            print(
                f"wall_ms={run.wall_ms} maps={run.maps} reduces={run.reduces} "
                f"map_task_ms={run.map_ms} reduce_task_ms={run.reduce_ms}"
            )
            return 0
        if args.job == "combined" and args.table and not args.chunk:
            raise ValueError("combined needs --chunk COL for a table")
        lines, multiline = _input(spark, args.input, args.table, args.key, args.chunk)
        if args.job == "count":
            jobs.run_word_count(lines, args.output, multiline=multiline)
        elif args.job == "combined":
            if len(args.extra) != 1:
                raise ValueError("combined needs a PARTIALS folder")
            chunked = lines if args.table else lines.withColumn("chunk", F.col("_metadata.file_path"))
            jobs.run_word_count_combined(chunked, args.output, args.extra[0], ("chunk",), multiline=multiline)
        elif args.job == "compressed":
            jobs.run_word_count_compressed(
                lines, args.output, combine=not args.no_combine, multiline=multiline
            )
        else:
            jobs.run_word_count_restartable(lines, args.output, multiline=multiline)
        return 0
    except Exception as exc:
        print(f"wordtally: {type(exc).__name__}: {exc}", file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main())
