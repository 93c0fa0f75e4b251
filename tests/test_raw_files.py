"""Queries over stored file bytes against a plain-Python decoding of the same rows."""

from __future__ import annotations

import bz2
import collections
import gzip
import re
import zlib

import duckdb
import pytest

from wordtally.plans import files, intake


def decode(path: str, content: bytes) -> str | None:
    try:
        if path.endswith(".gz"):
            content = gzip.decompress(content)
        elif path.endswith(".bz2"):
            content = bz2.decompress(content)
    except (EOFError, OSError, ValueError, zlib.error):
        return None
    if content.startswith(b"\xef\xbb\xbf"):
        content = content[3:]
    return content.decode("utf-8", "replace")


def brute_lines(folder: str):
    rows = duckdb.sql(f"SELECT blob_id, path, content FROM '{folder}/raw_files.parquet'").fetchall()
    out, stats = [], collections.defaultdict(lambda: [0, 0, 0])
    for blob_id, path, content in rows:
        text = decode(path, content)
        codec = "gzip" if path.endswith(".gz") else "bzip2" if path.endswith(".bz2") else None
        if codec and text is not None:
            s = stats[codec]
            s[0] += 1
            s[1] += len(content)
            s[2] += len(gzip.decompress(content) if codec == "gzip" else bz2.decompress(content))
        if re.search(r"(^|/)[_.]", path) or text is None or text == "":
            continue
        body = re.sub(r"(\r\n|\r|\n)\Z", "", text)
        for i, line in enumerate(re.split(r"\r\n|\r|\n", body), start=1):
            out.append((blob_id, path, i, line))
    return out, stats


def tokens(line: str) -> list[str]:
    if line == "":
        return [""]
    if line.rstrip(" ") == "":
        return []
    return line.rstrip(" ").split(" ")


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_raw_file_queries_match_python(spark, data_root, name):
    folder = f"{data_root}/{name}"
    lines, stats = brute_lines(folder)
    got = sorted(tuple(r) for r in files.scan_lines(spark, folder).collect())
    assert got == sorted(lines)
    counts = collections.Counter(w for *_, ln in lines for w in tokens(ln))
    got_counts = {r.word: r.cnt for r in files.word_count_from_files(spark, folder).collect()}
    assert got_counts == dict(counts)
    ratio = {r.codec: (r.n_files, r.stored_bytes, r.plain_bytes) for r in files.compression_ratio(spark, folder).collect()}
    assert ratio == {k: tuple(v) for k, v in stats.items()}


def test_scan_report_lists_hidden_and_unreadable(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    rows = duckdb.sql(f"SELECT blob_id, path, content FROM '{folder}/raw_files.parquet'").fetchall()
    expected = set()
    for blob_id, path, content in rows:
        if re.search(r"(^|/)[_.]", path):
            expected.add((blob_id, "hidden"))
        elif decode(path, content) is None:
            expected.add((blob_id, "incomplete"))
    report = str(tmp_path / "report")
    files.scan_lines(spark, folder, report_out=report).count()
    got = {(r.blob_id, r.reason) for r in spark.read.parquet(report).collect()}
    assert got == expected


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_landing_intake_counts_each_file_once(spark, data_root, tmp_path, name):
    folder, store = f"{data_root}/{name}", str(tmp_path / "store")
    lines, _ = brute_lines(folder)
    per_file = collections.defaultdict(list)
    for blob_id, _, _, line in lines:
        per_file[blob_id].append(tokens(line))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    landed = f"FROM '{folder}/raw_files.parquet'"
    rows = con.execute(f"SELECT CAST(modified_time AS DATE), blob_id, path, content {landed} ORDER BY 1").fetchall()
    want, known = {}, set()
    for day, blob_id, path, content in rows:
        hidden = re.search(r"(^|/)[_.]", path) is not None
        lost = not hidden and decode(path, content) is None
        counts = want.setdefault(day, [0] * 6)
        words = [w for line in per_file[blob_id] for w in line]
        more = (not (hidden or lost), hidden, lost, len(per_file[blob_id]), len(words), len(set(words) - known))
        known.update(words)
        want[day] = [a + b for a, b in zip(counts, more, strict=True)]

    # A first intake of some files, and what a stopped one leaves behind.
    table = spark.read.parquet(f"{folder}/raw_files.parquet")
    intake.take_in(table.where("blob_id % 3 = 0"), store)
    table.limit(1).write.parquet(f"{store}/staging-stopped/ledger")
    for _ in range(2):
        got = intake.landing_intake(spark, folder, store)
        assert got.columns == ["day", "n_read", "n_hidden", "n_unreadable", "n_lines", "n_tokens", "n_new_words"]
        assert {r.day: list(r)[1:] for r in got.collect()} == want
    assert intake.finished_intakes(spark, store) == [1, 2]
    totals = {r.word: r.cnt for r in intake.read_totals(spark, store).collect()}
    assert totals == dict(collections.Counter(w for *_, line in lines for w in tokens(line)))
