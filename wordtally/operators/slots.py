"""How long recorded tasks would take with another number of task slots."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heapreplace

import pandas as pd
from pyspark.sql import DataFrame


def phase_lengths(tasks: DataFrame, slots: Sequence[int]) -> DataFrame:
    """``(run_id, phase, slots, ms)``: the time from a phase's start to the end of its last task.

    ``tasks`` has ``run_id, phase, task_index, run_ms``, one row per task. Tasks
    start in the order of ``task_index``, each as soon as a slot is free. When a
    slot gets free depends on all tasks before, so a phase is read in order by one
    Spark task. That task keeps only the slots' end times, however long the phase is.
    """
    if not slots or min(slots) < 1:
        raise ValueError("every number of slots must be at least 1")

    def lengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        phase, busy_until = None, {}

        def ended() -> list[tuple]:
            return [(*phase, s, max(ends)) for s, ends in busy_until.items()] if phase else []

        for batch in batches:
            done = []
            for *of, ms in zip(batch["run_id"], batch["phase"], batch["run_ms"].tolist()):
                if of != phase:
                    done += ended()
                    phase, busy_until = of, {s: [0] * s for s in slots}
                for ends in busy_until.values():
                    heapreplace(ends, ends[0] + ms)
            yield pd.DataFrame(done, columns=columns)
        yield pd.DataFrame(ended(), columns=columns)

    columns = ["run_id", "phase", "slots", "ms"]
    in_order = tasks.repartition("run_id", "phase").sortWithinPartitions("run_id", "phase", "task_index")
    return in_order.select("run_id", "phase", "run_ms").mapInPandas(
        lengths, "run_id string, phase string, slots int, ms bigint"
    )
