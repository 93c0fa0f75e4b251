"""The four word-count jobs agree with each other and with the basic fixture."""

from __future__ import annotations

import os

import pytest

from wordtally.operators.counting import merge_partials, partial_counts, sum_by_key, word_counts

BASIC = {"a": 2, "b": 2, "c": 1}


@pytest.fixture()
def basic_lines(spark):
    return spark.createDataFrame([("a b a\nb c\n",)], "line string")


def as_dict(df):
    return {r.word: r.cnt for r in df.collect()}


def test_partial_counts_merge_to_totals(spark):
    lines = spark.createDataFrame([("x", "a b a"), ("y", "b c")], "chunk string, line string")
    parts = sorted(tuple(r) for r in partial_counts(lines, ("chunk",)).collect())
    assert parts == [("x", "a", 2), ("x", "b", 1), ("y", "b", 1), ("y", "c", 1)]
    assert as_dict(merge_partials(partial_counts(lines, ("chunk",)))) == BASIC


def test_sums_do_not_wrap(spark):
    df = spark.createDataFrame([("a", 2147483647), ("a", 1), ("b", None)], "word string, cnt long")
    assert as_dict(sum_by_key(df)) == {"a": 2147483648}


def test_counts_do_not_depend_on_partitioning(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/corpus_lines.parquet").select("line_id", "line").distinct()
    a = as_dict(word_counts(lines.repartition(1)))
    b = as_dict(word_counts(lines.repartition(7, "line_id")))
    assert a == b


def test_cli_exit_codes_and_phase_times(tmp_path):
    import subprocess
    import sys

    import pyspark

    import wordtally

    repo = os.path.dirname(os.path.dirname(os.path.abspath(wordtally.__file__)))
    submit = os.path.join(os.path.dirname(pyspark.__file__), "bin", "spark-submit")
    cli = os.path.join(repo, "wordtally", "cli.py")
    (tmp_path / "in.txt").write_text("a b a\nb c\n")
    env = dict(os.environ, PYTHONPATH=repo, PYSPARK_PYTHON=sys.executable)
    confs = ["--conf", "spark.ui.enabled=false"]

    def run(*args):
        return subprocess.run(
            [submit, *confs, cli, *args], env=env, capture_output=True, text=True, timeout=600
        )

    ok = run("parallel", str(tmp_path / "in.txt"), str(tmp_path / "par"), "2", "3")
    assert ok.returncode == 0, ok.stderr[-2000:]
    report = dict(kv.split("=") for kv in ok.stdout.strip().splitlines()[-1].split())
    assert report["maps"] == "2" and report["reduces"] == "3"
    assert int(report["map_task_ms"]) > 0 and int(report["reduce_task_ms"]) > 0
    again = run("parallel", str(tmp_path / "in.txt"), str(tmp_path / "par"), "2", "3")
    assert again.returncode == 1
    bad = run("parallel", str(tmp_path / "in.txt"), str(tmp_path / "other"), "0", "3")
    assert bad.returncode == 1 and not (tmp_path / "other").exists()
