"""Sums of large arrays over all rows of a table, merged in a tree.

Each task folds its Arrow batches into one flat array for every key and writes
it as a single binary row.  Tasks' arrays are then added up in two steps: first
side by side for groups of tasks, then the few sums that are left.  The number
of shuffled rows follows the tasks, whatever the arrays' size, and the caller
receives one array for every key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sums that are left after the first step.
FIRST_MERGE = 64


def add_block(blocks: dict[int, np.ndarray], key: int, values: np.ndarray) -> None:
    """Add one flat array to the sum kept under ``key``."""
    if key in blocks:
        blocks[key] += values
    else:
        blocks[key] = values.copy()


def summed_blocks(df: DataFrame, fold: Callable[[pa.RecordBatch], dict[int, np.ndarray]],
                  dtype: str = "float64") -> dict[int, np.ndarray]:
    """Add up, for every key, the flat arrays that ``fold`` returns for the table's batches.

    ``fold`` must return arrays of one length for each key.  A key that no batch
    brings is missing from the result; an empty table gives an empty one.
    """
    schema = pa.schema([("key", pa.int64()), ("block", pa.binary())])

    def as_rows(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.int64()),
                                           pa.array([b.tobytes() for b in blocks.values()], pa.binary())], schema=schema)

    def fold_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows:
                for key, values in fold(batch).items():
                    add_block(blocks, key, np.asarray(values, dtype))
        yield as_rows(blocks)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, block in zip(batch.column("key").to_pylist(), batch.column("block")):
                add_block(blocks, key, np.frombuffer(block.as_buffer(), dtype))
        yield as_rows(blocks)

    ddl = "key long, block binary"
    tasks = df.mapInArrow(fold_task, ddl).withColumn("slot", F.spark_partition_id() % FIRST_MERGE)
    groups = tasks.repartition("slot").select("key", "block").mapInArrow(merge, ddl)
    rows = groups.repartition(1).mapInArrow(merge, ddl).collect()
    return {row["key"]: np.frombuffer(row["block"], dtype) for row in rows}
