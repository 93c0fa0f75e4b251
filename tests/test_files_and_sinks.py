"""Folder scans, tables of file bytes, and the word<TAB>count writer."""

from __future__ import annotations

import bz2
import gzip
import os

import pytest
from wordtally.sources.files import file_lines, file_report, read_file_table, read_lines


def make_folder(root: str) -> None:
    os.makedirs(root)
    files = {
        "a.txt": b"\xef\xbb\xbfa b\r\nc\rd\n\ne",
        "bad.txt": b"\xff x\n\xfe x\n",
        "z.gz": gzip.compress(b"gz\n"),
        "z.bz2": bz2.compress(b"bz\n"),
        "empty": b"",
        "_h": b"hid\n",
        ".h": b"hid\n",
    }
    for name, data in files.items():
        with open(os.path.join(root, name), "wb") as f:
            f.write(data)


EXPECTED = sorted(["a b", "c", "d", "", "e", "� x", "� x", "gz", "bz"])


def test_text_scan_of_folder(spark, tmp_path):
    root = str(tmp_path / "in")
    make_folder(root)
    got = sorted(r.line for r in read_lines(spark, root).collect())
    assert got == EXPECTED
    assert sorted(r.line for r in read_lines(spark, f"{root}/z.*").collect()) == ["bz", "gz"]


def test_file_table_matches_text_scan(spark, tmp_path):
    root = str(tmp_path / "in")
    make_folder(root)
    # a truncated gzip file (made up for the test) must contribute nothing
    with open(os.path.join(root, "cut.gz"), "wb") as f:
        f.write(gzip.compress(b"lost line\n" * 50)[:-12])
    files = read_file_table(spark, root)
    got = sorted(r.line for r in file_lines(files).collect())
    assert got == EXPECTED
    report = {(os.path.basename(r.path), r.reason) for r in file_report(files).collect()}
    assert report == {("cut.gz", "incomplete")}


def test_hidden_folders_are_skipped(spark):
    rows = [
        (1, "landing/b/f.txt", b"x\n"),
        (2, "landing/_tmp/f.txt", b"y\n"),
        (3, "landing/.cache/f.txt", b"y\n"),
        (4, "landing/b/_SUCCESS", b""),
        (5, "landing/b/nested/g.txt", b"z"),
    ]
    df = spark.createDataFrame(rows, "blob_id long, path string, content binary")
    got = sorted((r.blob_id, r.line_no, r.line) for r in file_lines(df, keep=("blob_id",)).collect())
    assert got == [(1, 1, "x"), (5, 1, "z")]
    hidden = sorted(r.blob_id for r in file_report(df, keep=("blob_id",)).collect())
    assert hidden == [2, 3, 4]


def _part_bytes(folder: str, suffix: str = "") -> bytes:
    parts = sorted(n for n in os.listdir(folder) if n.startswith("part-") and n.endswith(suffix))
    data = b""
    for p in parts:
        with open(os.path.join(folder, p), "rb") as f:
            data += f.read()
    return data


def test_malformed_bytes_count_as_one_word(spark, tmp_path):
    from wordtally.operators.counting import word_counts

    root = str(tmp_path / "in")
    make_folder(root)
    counts = {r.word: r.cnt for r in word_counts(read_lines(spark, root), multiline=False).collect()}
    assert counts["�"] == 2 and counts["x"] == 2
    assert all(r.ok for r in read_lines(spark, root).selectExpr("is_valid_utf8(line) AS ok").collect())


def test_positions_across_many_splits(spark, tmp_path):
    from wordtally.operators.position import with_position

    path = tmp_path / "lines.txt"
    path.write_text("".join(f"line {i:06d}\n" for i in range(40000)))
    small = spark.newSession()
    small.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    df = small.read.text(str(path))
    assert df.rdd.getNumPartitions() > 4
    got = with_position(df).collect()
    assert sorted((r.pos, r.value) for r in got) == [(i + 1, f"line {i:06d}") for i in range(40000)]
