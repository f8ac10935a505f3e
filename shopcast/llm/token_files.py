"""Token-id files of patched frame-of-reference blocks, in id order and readable from any document."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from shopcast.llm.bpe import split_words
from shopcast.llm.words import WordNumbers
from shopcast.session import in_small_batches

#: Ids in a block.
BLOCK = 1024
#: Shares of a block's ids that its width may hold; the others are exceptions.
PACKED_SHARES = (0.5, 0.6, 0.7, 0.8, 0.85, 0.9, 0.95, 0.98, 1.0)
#: Bytes of an exception: its place in the block and its value.
EXCEPTION_BYTES = 6
#: A segment (one row of a file) ends with the document that brings it to this many ids.
SEGMENT_IDS = 1 << 18
#: Distinct words whose ids a worker process remembers from one batch of texts to the next.
REMEMBERED_WORDS = 300_000
#: How byte-level vocabularies write a space.
SPACE = "\u0120"
#: Words that the tokenizer gets at once, and bytes of text split at once; they bound what a worker process holds.
WORDS_AT_ONCE, TEXT_AT_ONCE = 10_000, 4_000_000


def pack(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ids.

    Layout, little-endian: number of ids, number of blocks and number of
    exceptions (u4 each); every block's minimum (u4), width in bits (u1), start in
    the payload (u4) and number of exceptions (u2); the exceptions' places in
    their block (u2) and values (u4); the payload.  A block holds ``BLOCK`` ids,
    the last one fewer.  Of each id the block's minimum is subtracted, and the
    rest is stored in as many bits as one of ``PACKED_SHARES`` of the block need,
    the share that makes the block smallest.  Wider ones are exceptions.
    """
    ids = np.asarray(ids, "<u4")
    blocks = -(-len(ids) // BLOCK)
    padded = np.concatenate([ids, np.repeat(ids[-1:], blocks * BLOCK - len(ids))]).reshape(blocks, BLOCK)
    least = padded.min(axis=1) if blocks else np.zeros(0, "<u4")
    rest = padded - least[:, None]
    bits = np.frexp(rest.astype("float64"))[1]  # of each number
    held = np.cumsum(np.bincount((bits + np.arange(blocks)[:, None] * 33).ravel(), minlength=blocks * 33).reshape(blocks, 33), axis=1)
    widths = np.stack([(held < share * BLOCK).sum(axis=1) for share in PACKED_SHARES])
    sizes = widths * (BLOCK // 8) + EXCEPTION_BYTES * (BLOCK - held[np.arange(blocks), widths])
    width = widths[sizes.argmin(axis=0), np.arange(blocks)].astype("u1")
    odd = np.flatnonzero((bits > width[:, None]).ravel()[: len(ids)])
    start = np.concatenate([[0], np.cumsum(width.astype("<u4") * (BLOCK // 8))[:-1]]).astype("<u4")[:blocks]
    payload = np.zeros(int(width.astype("int64").sum()) * (BLOCK // 8), "u1")
    for w in np.unique(width[width > 0]).tolist():
        at = np.flatnonzero(width == w)
        bits = np.unpackbits(rest[at].astype(">u4").view("u1").reshape(len(at), BLOCK, 4), axis=2)[:, :, 32 - w :]
        payload[start[at][:, None] + np.arange(w * (BLOCK // 8), dtype="<u4")] = np.packbits(bits.reshape(len(at), -1), axis=1)
    return struct.pack("<3I", len(ids), blocks, len(odd)) + b"".join(x.tobytes() for x in (least, width, start, np.bincount(odd // BLOCK, minlength=blocks).astype("<u2"), (odd % BLOCK).astype("<u2"), ids[odd], payload))


def unpack(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids ``first`` to ``last`` (excluded) of ``pack``'s bytes; only their blocks are decoded."""
    n, blocks, odd = struct.unpack_from("<3I", data)
    last = n if last is None else min(last, n)
    if first >= last:
        return np.zeros(0, "<u4")
    at, parts = 12, []
    for kind, count in (("<u4", blocks), ("u1", blocks), ("<u4", blocks), ("<u2", blocks), ("<u2", odd), ("<u4", odd)):
        parts.append(np.frombuffer(data, kind, count, at))
        at += parts[-1].nbytes
    least, width, start, exceptions, places, values = parts
    places = np.repeat(np.arange(blocks) * BLOCK, exceptions) + places
    payload = np.frombuffer(data, "u1", offset=at)
    low, high = first // BLOCK, -(-last // BLOCK)
    out = np.repeat(least[low:high], BLOCK).reshape(-1, BLOCK)
    for w in np.unique(width[low:high]).tolist():
        if w:
            own = np.flatnonzero(width[low:high] == w)
            packed = payload[start[low:high][own][:, None] + np.arange(w * (BLOCK // 8), dtype="<u4")]
            bits = np.zeros((len(own), BLOCK, 32), "u1")
            bits[:, :, 32 - w :] = np.unpackbits(packed, axis=1).reshape(len(own), BLOCK, w)
            out[own] += np.packbits(bits, axis=2).view(">u4")[:, :, 0].astype("<u4")
    out = out.ravel()
    here = slice(*np.searchsorted(places, [first, last]))
    out[places[here] - low * BLOCK] = values[here]
    return out[first - low * BLOCK : last - low * BLOCK]


class WordEncoder:
    """Token ids of texts; a distinct word is encoded once while it is remembered, and common words stay remembered."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values(), default=0) + 1, bool)  # tokens that begin with a space
        self.spaced[[i for token, i in vocabulary.items() if token[0] == SPACE]] = True
        self.keep(0)

    def keep(self, most: int) -> None:
        """Forget all words but the ``most`` that the most batches had."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[:most]) if most else np.zeros(0, "int64")
        words = list(self.numbers) if most else []
        self.numbers = WordNumbers((words[at], i) for i, at in enumerate(kept.tolist()))
        self.ids = self.ids.take(pa.array(kept)) if most else pa.array([], pa.list_(pa.uint32()))  # of each word, by its number
        self.uses = self.uses[kept] if most else np.zeros(0, "int64")

    def encode_words(self, words: list[str]) -> pa.Array:
        """The ids of each word.

        Words that begin with a space and go on are encoded as one text, which is
        faster: the tokenizer splits it before every space, and so do its tokens.
        """
        joined = np.fromiter((w[0] == " " and not w[1:2].isspace() and len(w) > 1 for w in words), bool, len(words))
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(compress(words, joined))], add_special_tokens=False)[0].ids, "<u4")
        single = self.tokenizer.encode(list(compress(words, ~joined)), is_pretokenized=True, add_special_tokens=False)
        starts = np.concatenate([np.flatnonzero(self.spaced[ids]), len(ids) + np.flatnonzero(np.diff(np.array(single.word_ids, "int64"), prepend=-1))])
        ids = np.append(ids, np.array(single.ids, "<u4"))
        found = pa.ListArray.from_arrays(np.append(starts, len(ids)).astype("int32"), ids).cast(self.ids.type)
        return found.take(pa.array(np.argsort(np.argsort(~joined, kind="stable"))))

    def encode(self, texts: list[str | None], end_id: int) -> list[np.ndarray]:
        """The ids of each text, followed by ``end_id``."""
        if not len(self.numbers) == len(self.ids) == len(self.uses):  # an earlier batch failed
            self.keep(0)
        elif len(self.numbers) > REMEMBERED_WORDS:
            self.keep(REMEMBERED_WORDS // 2)
        words, ends = split_words(texts)
        found = words.dictionary_encode()
        codes = np.fromiter(map(self.numbers.__getitem__, found.dictionary.to_pylist()), "int64", len(found.dictionary))
        new, parts = islice(self.numbers, len(self.ids), None), [self.ids]
        while some := list(islice(new, WORDS_AT_ONCE)):
            parts.append(self.encode_words(some))
        self.ids = pa.concat_arrays(parts)
        self.uses = np.append(self.uses, np.zeros(len(self.ids) - len(self.uses), "int64"))
        self.uses[codes] += 1
        ids = self.ids.take(pa.array(codes[found.indices.to_numpy()]))
        ends = ids.offsets.to_numpy()[ends]
        return np.split(np.insert(ids.flatten().to_numpy(), ends, end_id), ends[:-1] + np.arange(1, len(ends)))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """The worker process's encoder, kept for its later tasks."""
    return WordEncoder(definition)


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every document, append ``end_id`` and write all ids in ascending id order to the new folder ``path``.

    ``definition`` is the JSON text of a byte-level BPE tokenizer.  The texts are
    sorted by ranges of their ids; each range becomes one file.  A row of a file
    is a segment: the number of ids before it in the file, whole documents, the
    offsets of their ids, and ``pack``'s bytes.  Parquet is the container, so that Spark commits the files of
    finished tasks only and any store will do.

    A null text is empty and has only the end id.  Null ids come first; rows
    repeated under one id all stay; an empty table gives an empty folder.
    """
    schema = "part int, first long, n_ids long, ids array<long>, offsets array<long>, packed binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = 0
        for b in batches:
            part, ids, texts = b["part"][0].as_py() if len(b) else 0, b["id"], b["text"]
            step = max(1, len(b) * TEXT_AT_ONCE // max(1, texts.nbytes))
            for at in range(0, len(b), step):
                own, held = ids[at : at + step].to_pylist(), _encoder(definition).encode(texts[at : at + step].to_pylist(), end_id)
                ends = np.cumsum([len(x) for x in held])
                cuts = np.unique(np.searchsorted(ends, np.arange(SEGMENT_IDS, ends[-1] + SEGMENT_IDS, SEGMENT_IDS)) + 1).clip(max=len(held))
                for low, high in zip([0, *cuts[:-1]], cuts, strict=True):
                    if low < high:
                        lengths = [0, *np.cumsum([len(x) for x in held[low:high]]).tolist()]
                        row = [part, first, lengths[-1], own[low:high], lengths, pack(np.concatenate(held[low:high]))]
                        types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
                        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names=["part", "first", "n_ids", "ids", "offsets", "packed"])
                        first += lengths[-1]

    columns = in_small_batches(docs).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = columns.repartitionByRange("id").sortWithinPartitions("id").withColumn("part", F.spark_partition_id())
    ordered.mapInArrow(run, schema).write.mode("errorifexists").parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Each document's id, ``start`` (number of ids before it in all files) and ``token_ids``, from the files."""
    files = in_small_batches(spark.read.parquet(path))
    sizes = files.groupBy("part").agg(F.sum("n_ids").alias("n"))  # a row per file, whatever it holds
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in b.to_pylist():
                ids = pa.ListArray.from_arrays(pa.array(r["offsets"], pa.int32()), pa.array(unpack(r["packed"]).astype("int32")))
                start = pa.array(r["start"] + np.array(r["offsets"][:-1], "int64"))
                yield pa.RecordBatch.from_arrays([pa.array(r["ids"], pa.int64()), start, ids], names=["id", "start", "token_ids"])

    located = files.join(F.broadcast(bases), "part").select("ids", "offsets", "packed", (F.col("base") + F.col("first")).alias("start"))
    return located.mapInArrow(run, "id long, start long, token_ids array<int>").withColumnRenamed("id", id_col)
