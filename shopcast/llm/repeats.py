"""Remove passages that repeat anywhere in a corpus, with suffix arrays of the passages that may repeat."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.session import materialize

#: Bytes of a repeated string.
LENGTH = 100
#: Bytes of an anchor, the short string that brings equal strings together.
ANCHOR = 16
#: Anchors in a string.
_IN = LENGTH - ANCHOR + 1
#: A text is searched in pieces of so many starts.
_PIECE = 1 << 22
#: Bytes of passages that are sorted together.
BUCKET_BYTES = 2_000_000


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes at each place as one big-endian number; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(8, "u1")])
    return np.ndarray(len(text) + 1, ">u8", padded, strides=(1,)).astype("u8")[: len(text)]


def anchors(text: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each piece of ``text``, its place and the (anchor, start, count) of its runs of string starts that share their anchor.

    The anchor of a string of LENGTH bytes is its ANCHOR bytes with the lowest
    hash, the first of equal ones.  Equal strings therefore have equal anchors at
    the same place within them.
    """
    for low in range(0, max(0, len(text) - LENGTH + 1), _PIECE):
        part = text[low : low + _PIECE + LENGTH - 1]
        words = _words(np.frombuffer(part, "u1"))
        mixed = (words[: len(part) - ANCHOR + 1] * np.uint64(0x9E3779B97F4A7C15)) ^ (words[8:][: len(part) - ANCHOR + 1] * np.uint64(0xC2B2AE3D27D4EB4F))
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(32)
        least = mixed >> np.uint64(24) << np.uint64(24) | np.arange(len(mixed), dtype="u8")
        width = 1
        while width * 2 <= _IN:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = _IN - width
        least = np.minimum(least[: len(least) - rest], least[rest:])
        place = (least & np.uint64(0xFFFFFF)).astype("int64")
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        yield low, mixed[place[first]].view("i8"), first, np.diff(np.append(first, len(place)))


def passages(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, digest, start, count): ``count`` successive string starts that share their anchor, and the digest of all their bytes."""
    out = []
    for low, anchor, first, count in anchors(text):
        digest = np.fromiter((xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip((first + low).tolist(), (first + low + count + LENGTH - 1).tolist())), "u8", len(first))
        out.append((anchor, digest.view("i8"), first + low, count))
    return tuple(np.concatenate([x[i] for x in out]) if out else np.zeros(0, "int64") for i in range(4))


def suffix_array(text: np.ndarray, places: np.ndarray | None = None) -> np.ndarray:
    """``places`` of ``text`` (all, if none are given) ordered by the LENGTH bytes that begin there."""
    places = np.arange(len(text)) if places is None else places
    beginnings = np.ndarray(len(text), f"S{LENGTH}", np.concatenate([text, np.zeros(LENGTH, "u1")]), strides=(1,))
    return places[beginnings[places].argsort()]


def _may_repeat(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Those ``starts`` whose strings agree with another one in a hash of five of their words."""
    mixed = np.zeros(len(starts), "u8")
    for at in range(0, LENGTH - 7, (LENGTH - 8) // 4):
        mixed = (mixed ^ (mixed >> np.uint64(29)) ^ words[starts + at]) * np.uint64(0x9E3779B97F4A7C15)
    ordered = np.sort(mixed)
    several = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(several):
        return starts[:0]
    return starts[several[np.minimum(np.searchsorted(several, mixed), len(several) - 1)] == mixed]


def repeated_starts(parts: list[bytes], order: np.ndarray) -> list[np.ndarray]:
    """For each passage, which of its string starts also occur earlier.

    ``order`` ranks the passages' places in the corpus.  Neighbours in the suffix
    array that have LENGTH bytes in common are one string; its earliest start stays.
    """
    sizes = np.fromiter(map(len, parts), "int64", len(parts)) + 1
    text = np.frombuffer(b"\xff".join(parts) + b"\xff", "u1")  # no UTF-8 text has this byte
    words = _words(np.concatenate([text, np.zeros(8, "u1")]))
    ends = np.cumsum(sizes)
    begins, strings = ends - sizes, np.maximum(sizes - LENGTH, 0)
    starts = np.arange(strings.sum()) + np.repeat(begins - np.cumsum(strings) + strings, strings)
    places = suffix_array(text, _may_repeat(words, starts))
    part = np.searchsorted(ends, places, side="right")
    same = np.arange(1, len(places))
    for at in [*range(0, LENGTH - 8, 8), LENGTH - 8]:  # common prefixes of neighbours, eight bytes at a time
        same = same[words[places[same] + at] == words[places[same - 1] + at]]
    fresh = np.ones(len(places), bool)
    fresh[same] = False
    string = np.cumsum(fresh) - 1
    ranked = np.lexsort((places, order[part], string))
    later = np.zeros(len(text), bool)
    repeated = np.concatenate([[False], string[ranked][1:] == string[ranked][:-1]]) if len(ranked) else np.zeros(0, bool)
    later[places[ranked[repeated]]] = True
    return [np.flatnonzero(later[a:b]) for a, b in zip(begins, ends)]


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Successive starts as (first, count)."""
    first = np.flatnonzero(np.concatenate([[True], np.diff(starts) != 1])) if len(starts) else np.zeros(0, "int64")
    return starts[first], np.diff(np.append(first, len(starts)))


def _union(start: np.ndarray, count: np.ndarray, size: int) -> list[tuple[int, int]]:
    """The bytes that the strings of these runs of starts cover in a text of ``size`` bytes, as separate spans (start, end)."""
    order = np.argsort(start)
    start, end = np.minimum(start[order], size), np.minimum(np.maximum.accumulate((start + count + LENGTH - 1)[order]), size)
    new = np.flatnonzero(start[1:] > end[:-1]) + 1
    return [(a, z) for a, z in zip(start[[0, *new]].tolist(), end[[*(new - 1), -1]].tolist(), strict=True) if a < z]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, 500 at a time."""
    return (batch.slice(at, 500) for at in range(0, len(batch), 500))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(id, start, count): starts of LENGTH-byte strings that begin earlier too; ``docs`` has the columns id and text.

    Texts are cut into ``passages``.  Only passages whose anchor occurs several
    times go on.  Of equal passages the first stays, and the starts of all
    others are repeated.  Where different passages share an anchor, the first
    of each is fetched from its text, and a suffix array of them finds the
    strings that they have in common.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for rows in _slices(b):
                found = [passages((t.as_py() or "").encode()) for t in rows["text"]]
                ids = np.repeat(np.arange(len(rows)), [len(f[0]) for f in found])
                columns = [pa.array(np.concatenate([f[i] for f in found])) for i in range(4)]
                yield pa.RecordBatch.from_arrays([rows["id"].take(pa.array(ids)), *columns], names=["id", "anchor", "digest", "start", "count"])

    def only_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for rows in _slices(b):
                found = [anchor for t in rows["text"] for _, anchor, _, _ in anchors((t.as_py() or "").encode())]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], names=["anchor"])

    every = docs.mapInArrow(cut, "id long, anchor long, digest long, start long, count long")
    several = docs.select("text").mapInArrow(only_anchors, "anchor long").groupBy("anchor").agg(F.count("*").alias("n"))
    several = materialize(several.where("n > 1").select("anchor"), "repeat-anchors")
    shared = materialize(every.join(several, "anchor", "left_semi"), "repeat-shared")
    first = F.min(F.struct("id", "start", "count")).alias("first")
    distinct = materialize(shared.groupBy("anchor", "digest").agg(first, F.count("*").alias("rows")), "repeat-passages")
    copies = shared.join(distinct.where("rows > 1").select("anchor", "digest", "first"), ["anchor", "digest"])
    copies = copies.where("id <> first.id or start <> first.start").select("id", "start", "count")
    mixed = materialize(distinct.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeat-mixed")
    unsure = distinct.join(mixed, "anchor", "left_semi").select("anchor", "first.*")
    buckets = max(1, unsure.count() * (LENGTH + _IN // 2) // BUCKET_BYTES)
    wanted = unsure.groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "count")).alias("wanted"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for rows in _slices(b):
                wanted = rows["wanted"]
                anchor, start, count = (wanted.flatten().field(i) for i in range(3))
                row = pc.list_parent_indices(wanted)
                raw = [t.as_py().encode() for t in rows["text"]]
                found = [raw[i][a : a + n + LENGTH - 1] for i, a, n in zip(row.to_pylist(), start.to_pylist(), count.to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([anchor, rows["id"].take(row), start, pa.array(found, pa.binary())], names=["anchor", "id", "start", "bytes"])

    def compare(group: pa.Table) -> pa.Table:
        ids, starts = group["id"].to_numpy(), group["start"].to_numpy()
        order = np.empty(len(ids), "int64")
        order[np.lexsort((starts, ids))] = np.arange(len(ids))
        out = [(i, *_runs(found)) for i, found in enumerate(repeated_starts(group["bytes"].to_pylist(), order)) if len(found)]
        row = np.repeat([o[0] for o in out], [len(o[1]) for o in out]).astype("int64")
        start, count = (np.concatenate([o[k] for o in out]) if out else np.zeros(0, "int64") for k in (1, 2))
        return pa.table({"id": ids[row], "start": starts[row] + start, "count": count})

    texts = docs.join(wanted, "id", "left").mapInArrow(fetch, "anchor long, id long, start long, bytes binary")
    met = texts.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(buckets)).alias("bucket")).applyInArrow(compare, "id long, start long, count long")
    return copies.union(met)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that lies in a LENGTH-byte string which also starts earlier in the corpus.

    Earlier means a smaller id, or an earlier start in the same text.  Strings
    may overlap, never cross texts, and are judged on the input.  Columns: the
    id, n_bytes, spans (start and end of each removed run, in bytes) and kept,
    the other bytes, which may begin or end within a character.

    A null text is empty.  An id stands for one text: equal rows repeated under
    it are one document, and each gets that document's result; a null id is
    ignored.  An empty table gives no rows; other columns are ignored.
    """
    own = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = repeated_spans(own).groupBy("id").agg(F.collect_list(F.struct("start", "count")).alias("found"))

    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for rows in _slices(b):
                sizes, spans, kept = [], [], []
                for text, parts in zip(rows["text"], rows["found"], strict=True):
                    raw = text.as_py().encode()
                    runs = _union(*(parts.values.field(i).to_numpy() for i in (0, 1)), len(raw)) if parts.is_valid else []
                    edges = [0, *(edge for run in runs for edge in run), len(raw)]
                    sizes.append(len(raw))
                    spans.append([{"start": a, "end": z} for a, z in runs])
                    kept.append(b"".join(raw[a:z] for a, z in zip(edges[::2], edges[1::2], strict=True)))
                yield pa.RecordBatch.from_arrays([rows["id"], pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())], names=["id", "n_bytes", "spans", "kept"])

    cut = own.join(found, "id", "left").mapInArrow(remove, "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
    return cut.withColumnRenamed("id", id_col)
