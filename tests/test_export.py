"""Exported corpus files: their bytes, their order over many parts, and counts from them."""

from __future__ import annotations

import bz2
import gzip
import re
from collections import defaultdict
from pathlib import Path

import pytest

from wordtally.operators.counting import word_counts
from wordtally.plans import corpus
from wordtally.plans.export import export_corpus, export_files
from wordtally.sources.files import read_lines

LINES = "line_id bigint, file_id bigint, byte_offset bigint, line string"
FILES = "file_id bigint, path string, codec string"
OPENERS = {".gz": gzip.decompress, ".bz2": bz2.decompress}


def written(path: Path) -> bytes:
    parts = sorted(p for p in path.iterdir() if not p.name.startswith(".")) if path.is_dir() else [path]
    return b"".join(OPENERS.get(p.suffix, bytes)(p.read_bytes()) for p in parts)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_exported_files_hold_their_lines_in_order(spark, data_root, tmp_path, size):
    folder, out = f"{data_root}/{size}", tmp_path / "out"
    report = {r.file_id: r for r in export_corpus(spark, folder, str(out)).collect()}
    files = spark.read.parquet(f"{folder}/corpus_files.parquet").collect()
    rows = spark.read.parquet(f"{folder}/corpus_lines.parquet").select(*re.findall(r"(\w+) \w+", LINES)).distinct().collect()
    texts = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.byte_offset, r.line_id)):
        if r.line:
            texts[r.file_id] += re.split("\r\n|\r|\n", re.sub("(\r\n|\r|\n)\\Z", "", r.line))
    assert set(report) == {f.file_id for f in files}
    paths = defaultdict(bytes)
    for f in sorted(files, key=lambda f: f.file_id):
        text = "".join(f"{line}\n" for line in texts[f.file_id]).encode()
        assert (report[f.file_id].path, report[f.file_id].n_lines) == (f.path, len(texts[f.file_id]))
        assert report[f.file_id].text_bytes == len(text)
        paths[f.path] += text
    for path, text in paths.items():
        place = out / path.strip("/")
        assert written(place) == text if text else not place.exists()
    with pytest.raises(FileExistsError):
        export_corpus(spark, folder, str(out))


def test_counting_an_exported_file_gives_its_counts(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    listed = {r.path: r.file_id for r in export_corpus(spark, sf001, out).where("n_lines > 0").collect()}
    by_file = corpus.word_count_by_file(spark, sf001).cache()
    for suffix in (".gz", ".bz2", ""):
        path = next(p for p in sorted(listed) if p.endswith(suffix) and not set("[] ") & set(p))
        got = {tuple(r) for r in word_counts(read_lines(spark, f"{out}/{path.strip('/')}"), multiline=False).collect()}
        want = by_file.where(by_file.file_id == listed[path]).select("word", "cnt").collect()
        assert got == {tuple(r) for r in want}


def test_a_large_file_has_parts_and_shared_paths_keep_all(spark, tmp_path):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = [(i, 1, 10 * (i * 7919 % 20_000), f"line {i * 7919 % 20_000}") for i in range(20_000)]
    lines += [(30_000, 5, 0, "second"), (30_001, 4, 0, "first\r\nof two"), (30_002, 6, 0, None), (30_003, 7, 0, "unlisted")]
    files = [(1, "big.txt.gz", "gzip"), (5, "a b/[x].txt", "none"), (4, "a b/[x].txt", "none"), (6, "none.txt", "none")]
    got = export_files(spark.createDataFrame(lines, LINES), spark.createDataFrame(files, FILES), str(tmp_path / "o"))
    assert {(r.file_id, r.n_lines) for r in got.collect()} == {(1, 20_000), (5, 1), (4, 2), (6, 0)}
    assert (tmp_path / "o" / "big.txt.gz").is_dir()
    assert written(tmp_path / "o" / "big.txt.gz").decode().split("\n")[:-1] == [f"line {i}" for i in range(20_000)]
    assert written(tmp_path / "o" / "a b" / "[x].txt") == b"first\nof two\nsecond\n"
    assert {p.name for p in (tmp_path / "o").iterdir() if not p.name.startswith(".")} == {"big.txt.gz", "a b"}
    assert [p.name for p in tmp_path.iterdir()] == ["o"]
    with pytest.raises(ValueError):
        export_files(spark.createDataFrame([], LINES), spark.createDataFrame([(1, "../x", "none")], FILES), str(tmp_path / "p"))
