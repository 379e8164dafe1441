"""Who is reached from where within a time limit, over one day's trains.

Trains are taken in the order of time. For every commune and every start the
latest departure is kept from which a journey has arrived so far. A train takes
over these times where it leaves, drops those that are too long ago when it
arrives, and brings the rest to where it goes. So one pass over the day answers
for all starts and all times of departure.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

NEVER = np.iinfo(np.int32).min
#: Numbers held for the trains under way; with more trains fewer starts are followed at once.
HELD = 2 ** 26


def _followed(trains: pa.Table, limit: int, wait: int) -> Iterator[pa.RecordBatch]:
    """Counts for one share of the starts; ``trains`` are those of the day, with the share in ``part`` of ``parts``."""
    trains = trains.sort_by("leaves")
    codes = pc.unique(pa.chunked_array(trains["dep"].chunks + trains["arr"].chunks))
    codes = codes.take(pc.sort_indices(codes))
    dep, arr = (pc.index_in(trains[c], codes).to_numpy() for c in ("dep", "arr"))
    leaves, arrives = (trains[c].to_numpy() for c in ("leaves", "arrives"))
    people = np.zeros(len(codes))
    people[arr] = trains["people"].to_numpy()
    times, first = np.unique(leaves, return_index=True)
    first = np.append(first, len(dep))

    # Passengers can go on from the first departure time that leaves them long enough to change.
    onward = np.searchsorted(times, arrives + wait)
    at_once = np.zeros(len(times) + 1, bool)  # some train takes no time, and neither does a change
    at_once[onward[times[np.minimum(onward, len(times) - 1)] == leaves]] = True
    order = np.lexsort((arr, onward))
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    onward, to = onward[order], arr[order]
    starts = np.flatnonzero(np.append(True, (onward[1:] != onward[:-1]) | (to[1:] != to[:-1])))
    to, groups = to[starts], np.searchsorted(onward[starts], np.arange(len(times) + 2))
    starts = np.append(starts, len(order))

    part, parts = trains["part"][0].as_py(), trains["parts"][0].as_py()
    share = np.unique(dep)[part::parts]
    width = int(np.clip(HELD // len(dep), 32, 1024))
    for begin in range(0, len(share), width):
        chosen = share[begin:begin + width]
        own = chosen, np.arange(len(chosen))
        latest = np.full((len(codes), len(chosen)), NEVER, np.int32)
        aboard = np.full((len(dep), len(chosen)), NEVER, np.int32)
        for i in range(len(times) + 1):
            a, b, now = groups[i], groups[i + 1], slice(*first[i:i + 2])
            while True:
                if a < b:
                    brought = np.maximum.reduceat(aboard[starts[a]:starts[b]], starts[a:b] - starts[a], axis=0)
                    latest[to[a:b]] = np.maximum(latest[to[a:b]], brought)
                if i == len(times):
                    break
                latest[own] = times[i]
                taken = latest[dep[now]]
                np.copyto(taken, NEVER, where=taken < (arrives[now] - limit)[:, None])
                settled = not at_once[i] or np.array_equal(taken, aboard[place[now]])
                aboard[place[now]] = taken
                if settled:
                    break
        reached = latest > NEVER
        reached[own] = False
        yield pa.RecordBatch.from_pydict({"dep": codes.take(pa.array(chosen)), "nb": reached.sum(0), "people": people @ reached})


def reach(trains: DataFrame, limit: int, wait: int) -> DataFrame:
    """How many other communes, and people in them, are reached from each commune that trains leave.

    trains: ``dep, arr, leaves, arrives`` in seconds and ``people``, the
    population of ``arr``; none takes longer than ``limit``. Every task gets the
    day's trains and follows its own share of the starts, some at a time, so its
    memory does not grow with their number. Returns ``dep, nb, people``.
    """
    parts = 3 * trains.sparkSession.sparkContext.defaultParallelism

    def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            yield from _followed(pa.Table.from_batches(held), limit, wait)
    return (trains.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(parts).alias("parts"),
                          "dep", "arr", "leaves", "arrives", "people")
            .repartitionById(parts, "part").mapInArrow(followed, "dep string, nb long, people double"))
