"""Even shards by histogram sort: exact byte counts below probed key boundaries, then one exchange."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.session import materialize

KEY_BITS = 63
#: Low bits of the sort key that order the copies of one text.
COPY_BITS = 24


def sort_key(text, doc_id):
    """A 63-bit key: rows of equal text are neighbours, and a large group of copies can still be cut."""
    within = F.xxhash64(doc_id).bitwiseAND(F.lit((1 << COPY_BITS) - 1))
    return F.shiftrightunsigned(F.xxhash64(text), 64 - KEY_BITS + COPY_BITS) * F.lit(1 << COPY_BITS) + within


def below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a key below each probe (ascending); one number per probe reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, rows = np.zeros(len(probes) + 1, "int64"), np.zeros(len(probes) + 1, "int64")
        for batch in batches:
            at = np.searchsorted(probes, batch.column(0).to_numpy(), side="right")
            np.add.at(size, at, batch.column(1).to_numpy())
            np.add.at(rows, at, 1)
        some = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(size[some]), pa.array(rows[some])], names=["at", "size", "rows"])

    size, rows = np.zeros(len(probes) + 1, "int64"), np.zeros(len(probes) + 1, "int64")
    parts = keys.select("key", "size").mapInArrow(count, "at long, size long, rows long")
    for r in parts.groupBy("at").agg(F.sum("size").alias("size"), F.sum("rows").alias("rows")).collect():
        size[r["at"]], rows[r["at"]] = r["size"], r["rows"]
    return np.cumsum(size)[:-1], np.cumsum(rows)[:-1]


def _between(low: int, high: int, count: int) -> list[int]:
    """Up to ``count`` evenly spaced keys between two keys, at the borders of texts where the range is wide."""
    keys = [low + (high - low) * k // (count + 1) for k in range(1, count + 1)]
    if high - low > (4 * count) << COPY_BITS:
        keys = [k >> COPY_BITS << COPY_BITS for k in keys]
    return [k for k in keys if low < k < high]


def splitters(keys: DataFrame, pieces: int, total: int, tolerance: float, probes_each: int = 16) -> np.ndarray:
    """``pieces - 1`` ascending key boundaries that cut ``total`` bytes evenly.

    Every boundary starts with the whole key range.  A round counts the exact
    bytes below evenly spaced probes of all ranges at once and narrows each
    range to the two probes around its wanted byte count; it ends once each
    boundary is within ``tolerance`` of a piece's bytes, or no key lies between
    its two probes.  Probes stand between texts until a range lies within the
    copies of one text.
    """
    wanted = total * np.arange(1, pieces) // pieces
    allowed = max(1, int(total / pieces * tolerance))
    low, high = np.zeros(pieces - 1, "int64"), np.full(pieces - 1, (1 << KEY_BITS) - 1, "int64")
    best, error = low.copy(), wanted.copy()
    while (open_ := (error > allowed) & (high - low > 1)).any():
        ranges = {(int(a), int(b)) for a, b in zip(low[open_], high[open_], strict=True)}
        probes = np.array(sorted({p for a, b in ranges for p in _between(a, b, probes_each)}), "int64")
        size, _ = below(keys, probes)
        for i in np.flatnonzero(open_):
            own = (probes > low[i]) & (probes < high[i])
            at, bytes_ = probes[own], size[own]
            if not len(at):
                low[i] = high[i]
                continue
            k = int(np.argmin(np.abs(bytes_ - wanted[i])))
            if abs(bytes_[k] - wanted[i]) < error[i]:
                best[i], error[i] = at[k], abs(bytes_[k] - wanted[i])
            over = int(np.searchsorted(bytes_, wanted[i], side="right"))
            low[i] = at[over - 1] if over else low[i]
            high[i] = at[over] if over < len(at) else high[i]
    return np.maximum.accumulate(best)


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", tolerance: float = 0.002, piece_bytes: int = 256 << 20) -> DataFrame:
    """The documents with the columns size, shard and slot: ``shards`` shards of nearly equal bytes.

    A document's size is its text's UTF-8 bytes plus 8.  Slots number the rows
    of a shard from 0 without gaps.  Equal texts are neighbours in one shard
    unless their group is too large for a shard.

    Only keys and sizes are read while the boundaries are found.  The documents
    then move once, to tasks of about ``piece_bytes`` (several for a large
    shard), each sorted by key.

    A null text has no bytes; rows repeated under one id are counted one by one;
    an empty table gives no rows.  The columns size, shard and slot replace
    columns of the same names.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.drop("size", "shard", "slot").withColumns({"_key": sort_key(text, F.col(id_col)), "size": F.octet_length(text).cast("long") + 8})
    keys = materialize(keyed.select(F.col("_key").alias("key"), "size"), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    each = max(1, -(-total // (shards * piece_bytes)))
    cuts = splitters(keys, shards * each, total, tolerance) if total else np.zeros(shards * each - 1, "int64")
    before = np.concatenate([[0], below(keys, cuts)[1]]) if total else np.zeros(shards * each, "int64")
    start = before - before[np.arange(len(before)) // each * each]  # rows of the same shard in earlier pieces

    @F.pandas_udf("piece int, start long")
    def place(key: pd.Series) -> pd.DataFrame:
        piece = np.searchsorted(cuts, key.to_numpy(), side="right")
        return pd.DataFrame({"piece": piece.astype("int32"), "start": start[piece]})

    placed = keyed.withColumn("_at", place("_key")).repartitionById(shards * each, F.col("_at.piece")).sortWithinPartitions("_key", id_col)
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumns({"shard": F.floor(F.col("_at.piece") / each).cast("int"), "slot": F.col("_at.start") + row}).drop("_key", "_at")
