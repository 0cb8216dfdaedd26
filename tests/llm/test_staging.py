"""What Python workers keep after a task."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np

from liftlog.llm.staging import returning_memory


def _megabytes() -> float:
    return int(re.search(r"Pss_Anon:\s+(\d+)", Path("/proc/self/smaps_rollup").read_text())[1]) / 1024


def test_memory_of_a_task_goes_back_to_the_system():
    @returning_memory
    def work(batches):
        for batch in batches:
            held = [np.ones(8_000) for _ in range(4_000)]  # 256 MB in blocks too small to be mapped one by one
            pins.append(np.ones(8_000))  # stands behind them, so that they are not at the end of the heap
            yield batch + len(held)

    pins, before = [], _megabytes()
    assert list(work(iter([1, 2]))) == [4_001, 4_002]
    assert _megabytes() - before < 60
