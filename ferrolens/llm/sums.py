"""Sums of vectors by name over a whole table, with little for one process to hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SUMS = "name string, total binary, number long"
#: Tasks that add up what all other tasks have summed.
MERGING_TASKS = 8


class VectorSums(dict):
    """For each name the sum of its vectors and their number."""

    def add(self, name: str | None, total: np.ndarray, number: int) -> None:
        before, held = self.get(name, (0.0, 0))
        self[name] = before + total, held + number

    def table(self) -> pd.DataFrame:
        """The sums as rows of ``SUMS``."""
        return pd.DataFrame([(name, np.asarray(total, float).tobytes(), number) for name, (total, number) in self.items()],
                            columns=["name", "total", "number"])


def merged(batches: Iterator[pd.DataFrame]) -> VectorSums:
    sums = VectorSums()
    for batch in batches:
        for name, total, number in zip(batch["name"], batch["total"], batch["number"]):
            sums.add(name if isinstance(name, str) else None, np.frombuffer(total), int(number))
    return sums


def summed(parts: DataFrame) -> VectorSums:
    """Add up the rows of ``SUMS`` that the tasks of ``parts`` return."""
    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield merged(batches).table()

    return merged([parts.repartition(MERGING_TASKS).mapInPandas(merge, SUMS).toPandas()])
