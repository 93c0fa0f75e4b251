"""Run times with other numbers of slots, against starting the tasks one by one."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wordtally.operators.slots import phase_lengths
from wordtally.plans import tasks

SLOTS = (1, 2, 4, 8, 16, 32)


def length(times: list[int], slots: int) -> int:
    free = [0] * slots
    for ms in times:
        i = free.index(min(free))
        free[i] += ms
    return max(free)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.integers(0, 50), min_size=1, max_size=40), min_size=1, max_size=8))
def test_phases_take_as_long_as_step_by_step(spark, phases):
    rows = [(f"r{r}", "map", i, ms) for r, times in enumerate(phases) for i, ms in enumerate(times)]
    table = spark.createDataFrame(rows[::-1], "run_id string, phase string, task_index int, run_ms bigint")
    got = {(r.run_id, r.slots): r.ms for r in phase_lengths(table, SLOTS).collect()}
    assert got == {(f"r{r}", s): length(times, s) for r, times in enumerate(phases) for s in SLOTS}


def test_a_phase_longer_than_a_batch(spark):
    table = spark.range(30_000).selectExpr("'r' AS run_id", "'map' AS phase", "id AS task_index", "id % 7 AS run_ms")
    got = {r.slots: r.ms for r in phase_lengths(table, (1, 3)).collect()}
    assert got == {s: length([i % 7 for i in range(30_000)], s) for s in (1, 3)}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_forecast_of_recorded_runs(spark, data_root, size):
    folder = f"{data_root}/{size}"
    status = {r.run_id: r.status for r in spark.read.parquet(f"{folder}/job_runs.parquet").collect()}
    best = {}
    for r in spark.read.parquet(f"{folder}/task_attempts.parquet").collect():
        if r.status == "SUCCEEDED" and r.run_ms is not None and status.get(r.run_id) == "SUCCEEDED":
            phases = best.setdefault(r.run_id, {"map": {}, "reduce": {}})
            phases[r.phase][r.task_index] = min(r.run_ms, phases[r.phase].get(r.task_index, r.run_ms))
    want = {
        (run, s, sum(length([p[i] for i in sorted(p)], s) for p in phases.values()))
        for run, phases in best.items() if all(phases.values()) for s in SLOTS
    }
    got = tasks.slot_forecast(spark, folder)
    assert got.columns == ["run_id", "slots", "est_ms"]
    rows = [tuple(r) for r in got.collect()]
    assert want and set(rows) == want and len(rows) == len(want)


def test_slots_must_be_positive(spark):
    with pytest.raises(ValueError):
        phase_lengths(spark.range(1), (0, 1))
