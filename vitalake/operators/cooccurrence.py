"""Co-occurrence counts of small-alphabet items across many holders, without pair rows.

The count of holders sharing items a and b is entry (a, b) of the Gram matrix AᵀA of the
holder × item incidence matrix A. Spark splits the holders over partitions; each task
multiplies blocks of A with numpy, adds them into one matrix and emits at most one row per
item pair, and the tasks' matrices are summed with a grouped sum. A holder with many items
is one matrix row, so no group ever expands into all of its pairs.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK = 2048

# Functions of this module run inside Python tasks; shipping them by value means executors
# need only numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _gram_partition(alphabet: int):
    """Per task: sum the block Gram matrices into one alphabet x alphabet matrix and emit its
    non-zero upper triangle once, so each task sends at most one row per item pair."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((alphabet, alphabet), dtype=np.int64)
        for batch in batches:
            for lo in range(0, len(batch), _BLOCK):
                items = batch["items"].iloc[lo:lo + _BLOCK]
                lengths = items.map(len).to_numpy()
                if lengths.sum() == 0:
                    continue
                flat = np.concatenate([np.asarray(x, dtype=np.int64) for x in items if len(x)])
                present, cols = np.unique(flat, return_inverse=True)
                rows = np.repeat(np.arange(len(items)), lengths)
                block = np.zeros((len(items), len(present)), dtype=np.float32)
                block[rows, cols] = 1.0
                total[np.ix_(present, present)] += np.rint(block.T @ block).astype(np.int64)
        a, b = np.nonzero(np.triu(total, k=1))
        yield pd.DataFrame({"item_a": a.astype(np.int64), "item_b": b.astype(np.int64), "holders": total[a, b]})

    return run


def pair_holder_counts(holder_items: DataFrame, holder: str, item: str, alphabet: int) -> DataFrame:
    """(item_a, item_b, holders) for item_a < item_b, from distinct (holder, item) rows.

    ``item`` must be an integer index in ``[0, alphabet)``; the per-task matrix holds
    ``alphabet**2`` counts (53 MB for 2,600 items).
    """
    per_holder = holder_items.groupBy(holder).agg(F.collect_set(F.col(item).cast("bigint")).alias("items"))
    blocks = per_holder.select("items").mapInPandas(_gram_partition(alphabet),
                                                    "item_a bigint, item_b bigint, holders bigint")
    return blocks.groupBy("item_a", "item_b").agg(F.sum("holders").alias("holders"))
