"""Shuffle numbers in packed blocks instead of single rows.

A task that yields millions of hashes sorts them, cuts them by ranges of the hash and sends each
range as one row of bytes. The receiving partition gets whole columns back. Ranges are spread
over all shuffle partitions, so a partition's share is the data divided by that setting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Hashes a task gathers before it deals them out.
DEALT_AT_ONCE = 4_000_000
#: Bytes of packed rows that Spark receives together, or one longer row.
SENT_AT_ONCE = 1 << 23


def pack(columns: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """Rows of equal-length columns packed by the part of the hash range their first falls in.

    Takes the columns out of the list one by one, so that only one of them is there twice.
    """
    order = np.argsort(columns[0])
    hashes = columns.pop(0)[order]
    # The smallest hash of each part, by its upper 32 bits.
    first = -(-(np.arange(parts, dtype=np.int64) << 32) // parts).astype(hashes.dtype)
    first <<= np.array(hashes.dtype.itemsize * 8 - 32, hashes.dtype)
    cuts = np.append(np.searchsorted(hashes, first), len(hashes))
    part = np.flatnonzero(np.diff(cuts))
    cuts = np.append(cuts[part], len(hashes))
    packed = [_cut(hashes, cuts)]
    while columns:
        packed.append(_cut(columns.pop(0)[order], cuts))
    return pa.RecordBatch.from_pydict({"part": pa.array(part, pa.int64()), **{
        f"c{i}": p for i, p in enumerate(packed)}})


def _cut(column: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of the column between each two cuts, without a copy."""
    ends = (cuts * column.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(ends), pa.py_buffer(column)])


def _joined(held: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    """The columns as one each; what was held goes as they are made."""
    parts = [list(column) for column in zip(*held)]
    held.clear()
    return [np.concatenate(parts.pop(0)) for _ in range(len(parts))]


def _sent(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in pieces, as Spark holds each piece whole outside its heap."""
    step = max(1, batch.num_rows * SENT_AT_ONCE // max(1, batch.nbytes))
    for row in range(0, batch.num_rows, step):
        yield batch.slice(row, step)


def packed(rows: Iterator[tuple[np.ndarray, ...]], parts: int,
           at_once: int = DEALT_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Gather columns until there are enough to deal out, then pack them."""
    held, n = [], 0
    for columns in rows:
        held.append(columns)
        n += len(columns[0])
        del columns
        if n >= at_once:
            yield from _sent(pack(_joined(held), parts))
            n = 0
    if n:
        yield from _sent(pack(_joined(held), parts))


def deal(frame: DataFrame, rows: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
         n_columns: int, at_once: int = DEALT_AT_ONCE) -> DataFrame:
    """Deal out what ``rows`` yields for each partition: columns, the first one hashes.

    A task that needs its memory for other work too can gather fewer ``at_once``.
    """
    parts = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "part long, " + ", ".join(f"c{i} binary" for i in range(n_columns))
    return (frame.mapInArrow(lambda batches: packed(rows(batches), 4 * parts, at_once), schema)
            .repartition(parts, "part"))


def unpack(batches: Iterator[pa.RecordBatch], kinds: list) -> list[np.ndarray]:
    """The whole columns that one partition received."""
    found = [b for b in batches if b.num_rows]
    return [np.frombuffer(b"".join(x for b in found for x in b.column(f"c{i}").to_pylist()), kind)
            for i, kind in enumerate(kinds)]
