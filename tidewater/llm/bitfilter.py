"""A bit filter of fixed size for joins in which few rows of a large side find a partner.

The keys of the small side are marked in ``BITS`` bits, kept as rows of 64 bits
(at most 4 MB of numbers), so the filter can be broadcast whatever the size of
the input. It lets every wanted row through and a few others, which an exact
join or a stricter step then drops.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24
# Keys that a task packs at once.
PACK_ROWS = 1 << 19
# A packed key: its upper 28 bits and 36 bits of its owner's hash. Its next 12 bits are the bucket.
OWNER_BITS = np.uint64(36)


def _bit(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def _mask(bit: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(bit, F.lit(64)).cast("int"))


def mark_keys(keys: DataFrame, key: str) -> DataFrame:
    """The filter of the non-null values of ``keys[key]``."""
    bits = keys.where(F.col(key).isNotNull()).select(_bit(F.col(key)).alias("bit"))
    return bits.groupBy(F.shiftright("bit", 6).alias("_word")).agg(F.bit_or(_mask(F.col("bit"))).alias("_marks"))


def flag_marked(rows: DataFrame, key: Column, marks: DataFrame, name: str) -> DataFrame:
    """``rows`` with a boolean column ``name``: false only where ``key`` is null or surely not marked."""
    rows = rows.withColumn("_bit", _bit(key)).withColumn("_known", key.isNotNull())
    found = rows.join(F.broadcast(marks), F.shiftright(rows["_bit"], 6) == marks["_word"], "left")
    hit = F.coalesce(F.col("_marks"), F.lit(0)).bitwiseAND(_mask(F.col("_bit"))) != 0
    return found.withColumn(name, F.col("_known") & hit).drop("_bit", "_known", "_word", "_marks")


def _short(key: Column) -> Column:
    return key.bitwiseAND(F.lit(-1 << 24))


def pack_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The columns ``key`` and ``mark`` (a hash of key and owner) as few rows: ``bucket`` and its packed keys.

    A key keeps two marks at most of those packed at once: more owners say no more.
    """
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= PACK_ROWS:
            yield _packed(held)
            held, rows = [], 0
    if rows:
        yield _packed(held)


def _packed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    key, mark = (np.concatenate([b.column(name).to_numpy() for b in batches]).view(np.uint64) for name in ("key", "mark"))
    value = key >> OWNER_BITS << OWNER_BITS | mark >> np.uint64(64) - OWNER_BITS
    bucket = (key >> np.uint64(24) & np.uint64(0xFFF)).astype(np.uint16)
    order = np.argsort(value)
    order = order[np.argsort(bucket[order], kind="stable")]
    value, bucket = value[order], bucket[order]
    name = value >> OWNER_BITS
    first = np.concatenate(([True], (name[1:] != name[:-1]) | (bucket[1:] != bucket[:-1])))
    kept = first | np.append(first[1:], True)
    value, bucket = value[kept], bucket[kept]
    starts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    ends = (8 * np.append(starts, len(value))).astype(np.int32)
    values = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(value)])
    return pa.RecordBatch.from_arrays([pa.array(bucket[starts].astype(np.int32)), values], names=["bucket", "values"])


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The upper 40 bits of the keys with more than one mark; rows come ordered by bucket."""
    rows = (row for batch in batches for row in zip(batch.column("bucket").to_pylist(), batch.column("values").to_pylist()))
    for bucket, own in groupby(rows, key=itemgetter(0)):
        value = np.sort(np.frombuffer(b"".join(values for _, values in own), np.uint64))
        name = value >> OWNER_BITS
        several = (name[1:] == name[:-1]) & (value[1:] != value[:-1])
        found = np.unique(name[1:][several]) << OWNER_BITS | np.uint64(bucket << 24)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["key"])


def mark_shared(rows: DataFrame, key: str, owner: str) -> DataFrame:
    """The filter of the values of ``rows[key]``, a hash, that come with more than one ``owner``.

    For :func:`flag_shared`. Most keys have one owner, and all of them have to be
    moved to find the others. So they go packed, many in a row and 8 bytes each:
    a hash table of single keys would fill the memory of a task and merge next to none.
    """
    marked = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.xxhash64(owner, key).alias("mark"))
    packed = marked.mapInArrow(pack_keys, "bucket int, values binary")
    shared = packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_shared_keys, "key long")
    return mark_keys(shared, "key")


def flag_shared(rows: DataFrame, key: str, marks: DataFrame, name: str) -> DataFrame:
    """``rows`` with a boolean column ``name``: false only where ``key`` surely has one owner."""
    return flag_marked(rows, _short(F.col(key)), marks, name)
