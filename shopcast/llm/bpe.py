"""Byte-level BPE over a corpus: every distinct word is encoded once, and its ids are joined back by position."""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcast.llm.words import WordNumbers, numbered_words
from shopcast.session import in_small_batches

#: Words as the byte-level BPE vocabularies expect them: contractions, letters, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same matches in a text of ASCII characters only, by Python's own faster expressions.
ASCII_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"""
#: Characters of text whose words share one dictionary.
BLOCK_CHARS = 6_000_000


def word_splitter(pattern: str = SPLIT_PATTERN) -> Callable[[str], list[str]]:
    """A function that splits a text into the matches of ``pattern``."""
    split = regex.compile(pattern).findall
    if pattern != SPLIT_PATTERN:
        return split
    plain = re.compile(ASCII_PATTERN).findall
    return lambda text: plain(text) if text.isascii() else split(text)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every character: 0 white space, 1 letter, 2 number, 3 any other sign."""
    kinds, every = np.full(0x110000, 3, "u1"), "".join(map(chr, range(0x110000)))
    for kind, pattern in enumerate((r"\s+", r"\p{L}+", r"\p{N}+")):
        for found in regex.finditer(pattern, every):
            kinds[found.start() : found.end()] = kind
    return kinds


def _word_starts(chars: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Places where the matches of ``SPLIT_PATTERN`` begin, for texts laid end to end; ``texts`` are the places where these begin."""
    n, kind = len(chars), _kinds()[chars]
    first = np.zeros(n + 4, bool)
    first[texts] = first[n:] = True
    start = first.copy()
    start[1:n] |= kind[1:] != kind[:-1]
    # the last white space before a word is a match by itself or, if it is a plain space, belongs to the word
    last = np.flatnonzero((kind[:-1] == 0) & (kind[1:] != 0) & ~first[1:n])
    start[last] = True
    start[last[chars[last] == ord(" ")] + 1] = False
    quote = np.flatnonzero(chars == ord("'"))
    quote = quote[start[quote] & ~first[quote + 1]]
    after = chars[quote + 1]
    short = np.isin(after, [ord(c) for c in "stmd"])
    pair = (after.astype("u8") << np.uint64(32)) | chars[np.minimum(quote + 2, n - 1)]
    long = np.isin(pair, np.array([ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")], "u8")) & ~first[quote + 2]
    start[quote[short | long] + 1] = False
    start[quote[short] + 2] = start[quote[long] + 3] = True
    return np.flatnonzero(start[:n])


def split_words(texts: list[str | None]) -> tuple[pa.Array, np.ndarray]:
    """All texts' matches of ``SPLIT_PATTERN`` in one array, and how many there are up to the end of each text."""
    whole = "".join(filter(None, texts))
    ends = np.cumsum([len(t or "") for t in texts], dtype="int64")
    data = whole.encode()
    starts = _word_starts(np.frombuffer(whole.encode("utf-32-le"), "<u4"), np.concatenate([[0], ends[:-1]]).astype("int64")) if whole else np.zeros(0, "int64")
    places = starts if len(data) == len(whole) else np.flatnonzero((np.frombuffer(data, "u1") & 0xC0) != 0x80)[starts]
    offsets = np.append(places, len(data)).astype("int32")
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)), np.searchsorted(starts, ends)


def read_ranks(path: str) -> bytes:
    """A rank file (lines of a base64 token and its id), read on the driver and sent with the tasks."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def _tokens(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=_tokens(ranks), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> pa.Array:
    by_id = {i: token for token, i in _tokens(ranks).items()}
    return pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.large_binary())


def _packed(numbers: np.ndarray) -> bytes:
    """Small whole numbers, compressed byte by byte."""
    return zlib.compress(np.asarray(numbers, "<u4").view("u1").reshape(-1, 4).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), "u1").reshape(4, -1).T.copy().view("<u4").ravel()


def _blocks(batches: Iterator[pa.RecordBatch], pattern: str, block_chars: int, positions: bool) -> Iterator[tuple[int, list[str], list[int], list[np.ndarray]]]:
    """(block, words, ids, codes): runs of whole documents of one task, with their distinct words in order of appearance.

    ``codes`` has the word numbers of each document, or nothing without ``positions``.
    """
    split, part, done = word_splitter(pattern), 0, 0
    chars, numbers, ids, codes = 0, WordNumbers(), [], []
    for b in batches:
        part = b["part"][0].as_py() if len(b) else part
        for doc_id, text in zip(b["id"].to_pylist(), b["text"], strict=True):
            text = text.as_py() or ""
            if positions:
                codes.append(numbered_words([text], split, numbers)[1])
            else:
                numbers.update(dict.fromkeys(split(text)))
            ids.append(doc_id)
            chars += len(text)
            if chars >= block_chars or len(ids) >= 1_000_000:
                yield part << 32 | done, list(numbers), ids, codes
                done, chars, numbers, ids, codes = done + 1, 0, WordNumbers(), [], []
    if ids:
        yield part << 32 | done, list(numbers), ids, codes


def _buckets(words: list[str], buckets: int) -> np.ndarray:
    return np.fromiter((zlib.crc32(w.encode()) % buckets for w in words), "int64", len(words))


def encode_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: its id and ``ids``, the token ids of its whole text.

    Texts are split by ``pattern``, and each match is encoded separately,
    without special tokens.  The distinct words of a block of documents are
    shuffled by word, so that one task meets all blocks' copies of a word and
    encodes it once.  The ids return to the block, whose documents hold the
    positions as word numbers.  A word takes part once per block, however common
    it is.

    ``docs`` is read twice, for the words and for the positions, and must give
    the same rows in the same order each time, as written files do; a block
    whose words differ ends the job.

    Null and empty texts have no ids; repeated rows stay; ids are whole numbers
    or null; an empty table gives no rows; other columns are ignored.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = in_small_batches(docs).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).withColumn("part", F.spark_partition_id().cast("long"))
    small = np.dtype("<u2" if len(_tokens(ranks)) <= 1 << 16 else "<u4").str

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, found, _, _ in _blocks(batches, pattern, block_chars, positions=False):
            bucket = _buckets(found, buckets)
            order = np.argsort(bucket, kind="stable")
            used, start = np.unique(bucket[order], return_index=True)
            packs = [[found[i] for i in own] for own in (np.split(order, start[1:]) if len(used) else [])]
            rows = [pa.array([block] * len(used), pa.int64()), pa.array(used, pa.int32()), pa.array([_packed([len(w) for w in p]) for p in packs], pa.binary()), pa.array([zlib.compress("".join(p).encode(), 1) for p in packs], pa.binary())]
            yield pa.RecordBatch.from_arrays(rows, names=["block", "bucket", "lengths", "words"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, own, known = _encoding(ranks, pattern), None, {}
        for b in batches:
            counts, ids = [], []
            for bucket, lengths, text in zip(b["bucket"].to_pylist(), b["lengths"].to_pylist(), b["words"].to_pylist(), strict=True):
                if bucket != own:  # no later pack has these words
                    own, known = bucket, {}
                ends = np.cumsum(_unpacked(lengths)).tolist()
                text, found = zlib.decompress(text).decode(), []
                for w in (text[a:z] for a, z in zip([0, *ends], ends)):
                    if (x := known.get(w)) is None:
                        x = known[w] = np.array(encoding.encode_ordinary(w), small).tobytes()
                    found.append(x)
                counts.append(_packed(np.fromiter(map(len, found), "int64", len(found)) // np.dtype(small).itemsize))
                ids.append(b"".join(found))
            yield pa.RecordBatch.from_arrays([b["block"], b["bucket"], pa.array(counts, pa.binary()), pa.array(ids, pa.binary())], names=["block", "bucket", "counts", "ids"])

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["block", "row", "ids", "sizes", "codes"]
        types = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
        for block, found, ids, codes in _blocks(batches, pattern, block_chars, positions=True):
            rows = [(block, -1, None, None, _packed(_buckets(found, buckets)))]  # tells which pack has each word
            for at in range(0, len(ids), 64):
                own = codes[at : at + 64]
                rows.append((block, at, ids[at : at + 64], [len(c) for c in own], _packed(np.concatenate(own))))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names=names)

    def place(texts: pa.Table, packs: pa.Table) -> pa.Table:
        packs, texts = packs.sort_by("bucket"), texts.sort_by("row")
        counts = [_unpacked(c) for c in packs["counts"].to_pylist()]
        bucket = _unpacked(texts["codes"][0].as_py())
        if [len(c) for c in counts] != np.unique(bucket, return_counts=True)[1].tolist():
            raise ValueError("the documents changed between two reads; write them to a table first")
        flat = np.frombuffer(b"".join(packs["ids"].to_pylist()), small).astype("int32")
        ends = np.concatenate([[0], *counts]).cumsum().astype("int32")
        word_ids = pa.ListArray.from_arrays(ends, flat)
        at = np.empty(len(bucket), "int64")
        at[np.argsort(bucket, kind="stable")] = np.arange(len(bucket))
        texts, own_ids = texts.slice(1), []
        for codes in texts["codes"].to_pylist():
            own_ids.append(word_ids.take(pa.array(at[_unpacked(codes)])))
        sizes = np.array([n for row in texts["sizes"].to_pylist() for n in row], "int64")
        ids = pa.chunked_array(own_ids).combine_chunks()
        starts = ids.offsets.to_numpy()[np.concatenate([[0], np.cumsum(sizes)])]
        return pa.table({"id": pa.array([i for row in texts["ids"].to_pylist() for i in row], pa.int64()), "ids": pa.ListArray.from_arrays((starts - starts[0]).astype("int32"), ids.flatten())})

    packs = columns.mapInArrow(words, "block long, bucket int, lengths binary, words binary").repartition(buckets, "bucket").sortWithinPartitions("bucket")
    encoded = packs.mapInArrow(encode, "block long, bucket int, counts binary, ids binary")
    texts = columns.mapInArrow(positions, "block long, row int, ids array<long>, sizes array<int>, codes binary")
    joined = texts.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(place, "id long, ids array<int>")
    return joined.withColumnRenamed("id", id_col)


def decoded(ids: Column, ranks: bytes) -> Column:
    """The bytes of a column of token ids, joined from the table of token bytes.

    That table holds one row per token of the vocabulary, whatever the corpus,
    so every task has it whole.
    """

    @F.arrow_udf("binary")
    def join_bytes(ids: pa.Array) -> pa.Array:
        taken = _token_bytes(ranks).take(ids.flatten())
        lengths = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
        ends = np.frombuffer(taken.buffers()[1], "int64")[taken.offset :][lengths] if len(taken) else np.zeros(len(lengths), "int64")
        data = taken.buffers()[2] if len(taken) else pa.py_buffer(b"")
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(np.ascontiguousarray(ends)), data]).cast(pa.binary())

    return join_bytes(ids)
