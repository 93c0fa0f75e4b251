"""Files withdrawn from stored word totals, against counting what is left."""

from __future__ import annotations

from wordtally.operators.counting import word_counts
from wordtally.plans import withdrawal


def pairs(counts) -> dict:
    return {r.word: r.cnt for r in counts.collect()}


def test_totals_equal_a_count_of_the_remaining_files(spark, tmp_path):
    rows = [(1, "a b b"), (1, "only here"), (2, "a c"), (3, "b  c"), (3, None), (None, "a z"), (4, None)]
    lines = spark.createDataFrame(rows, "file_id bigint, line string")
    table = f"{tmp_path}/totals"
    withdrawal.store_totals(word_counts(lines), table)
    whole = pairs(withdrawal.stored_totals(spark, table))
    assert whole == pairs(word_counts(lines))
    for _ in range(2):  # withdrawing again changes nothing
        report = withdrawal.withdraw_files(lines, table, [1])
        got = {r.word: (r.cnt_before, r.cnt_after) for r in report.collect()}
        assert got == {"a": (3, 2), "b": (3, 1), "only": (1, 0), "here": (1, 0)}
        left = pairs(word_counts(lines.where("file_id IS NULL OR file_id <> 1")))
        assert pairs(withdrawal.stored_totals(spark, table)) == left
    assert withdrawal.withdraw_files(lines, table, [4, 99]).count() == 0
    withdrawal.withdraw_files(lines, table, [2, 3])
    assert pairs(withdrawal.stored_totals(spark, table)) == {"a": 1, "z": 1}
