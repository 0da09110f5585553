"""Ordered per-key scans for rules that depend on what was decided before.

Some rules (debouncing, peak streaks with cooldowns, exponential smoothing) are recurrences:
whether a row fires depends on earlier decisions, which no window frame can express. They
run here as one pass over rows that Spark has hash-partitioned by key and sorted within each
partition. Each task streams Arrow batches through a small per-key state machine, so memory
stays at one batch plus O(1) state per key however long a key's history is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


class KeyState:
    """A per-key state machine: ``step`` receives one row (a namedtuple) and returns the
    output rows (tuples in the output schema's order) it produces."""

    def step(self, row) -> list[tuple]:
        raise NotImplementedError


def scan_sorted(df: DataFrame, keys: list[str], order: list[str],
                new_state: Callable[[], KeyState], schema: T.StructType) -> DataFrame:
    """Feed every key's rows, in ``order``, through a fresh ``new_state()``."""
    names = schema.fieldNames()
    key_count = len(keys)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, machine = None, None
        for pdf in batches:
            out: list[tuple] = []
            for row in pdf.itertuples(index=False):
                key = row[:key_count]
                if key != current:
                    current, machine = key, new_state()
                out.extend(machine.step(row))
            if out:
                yield pd.DataFrame(out, columns=names)

    ordered = df.select(*keys, *[c for c in df.columns if c not in keys])
    return (ordered.repartition(*keys).sortWithinPartitions(*keys, *order)
                   .mapInPandas(run, schema))
