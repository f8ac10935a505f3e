"""Find secrets in texts: assigned passwords and keys, long hexadecimal runs, and random strings, which need many tokens."""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcast.llm.bpe import SPLIT_PATTERN, _encoding

#: Kinds of spans; of spans that start together, the earlier kind comes first.
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind: string, start: int, end: int>>"

ASSIGNMENT = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
LEAST_VALUE = 6
#: ``AKIA`` and 16 signs or more.
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")

#: Runs that may be random strings.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
#: Random strings of letters and digits have 1.2 to 1.8 characters a token, run-on words 2 or more.
MOST_CHARS_PER_TOKEN = 1.9
#: Known harmless runs: digests in hexadecimal digits, UUIDs, and numbers with their separators.
HARMLESS = re.compile(r"(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|[0-9+/_=-]+)\Z")
#: A run is encoded in pieces of so many characters, since the encoder slows down on long words.
PIECE = 1000


def text_spans(text: str, count_tokens: Callable[[str], int]) -> list[tuple[int, int, int]]:
    """(start, place of the kind in ``KINDS``, end) of every secret in one text, in that order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if m.end(1) - m.start(1) >= LEAST_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    covered = bytearray(len(text) if found else 0)
    for start, _, end in found:
        covered[start:end] = b"\1" * (end - start)
    for m in CANDIDATE.finditer(text):
        run = m[0]
        if HARMLESS.match(run) or 1 in covered[m.start() : m.end()]:
            continue
        if len(run) <= MOST_CHARS_PER_TOKEN * sum(count_tokens(run[i : i + PIECE]) for i in range(0, len(run), PIECE)):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def find_secrets(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the ``spans`` of its secrets, and ``masked``, its text without them.

    A span has a kind, a start and an end (code points, end exclusive).  Patterns
    find assignments (``token = "..."``), access keys and long hexadecimal runs.
    Any other run of 20 signs or more is a secret if it is poor in characters per
    token under the vocabulary ``ranks``, as random strings are; digests, UUIDs
    and numbers are not, nor are runs that touch a span found by a pattern.

    A null or empty text has no spans; ``masked`` stays null for null.  Repeated
    rows and null ids all stay, an empty table gives no rows, and other columns
    are ignored.
    """

    @F.arrow_udf(SPANS)
    def located(texts: pa.Array) -> pa.Array:
        encode = _encoding(ranks, SPLIT_PATTERN).encode_ordinary
        found = (text_spans(text.as_py() or "", lambda s: len(encode(s))) for text in texts)
        rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in each] for each in found]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    found = docs.select(F.col(id_col), F.col(text_col).alias("_text"), located(text_col).alias("spans"))
    return found.select(id_col, "spans", masked(F.col("_text"), F.col("spans")).alias("masked"))


def masked(text: Column, spans: Column, mark: str = "<SECRET>") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("done"), F.lit("").alias("out"))

    def step(acc: Column, span: Column) -> Column:
        fresh = (span["start"] >= acc["done"]) & (span["end"] > span["start"])
        before = F.substring(text, acc["done"] + 1, span["start"] - acc["done"])
        return F.struct(F.greatest(acc["done"], span["end"]).alias("done"), F.when(fresh, F.concat(acc["out"], before, F.lit(mark))).otherwise(acc["out"]).alias("out"))

    cut = F.aggregate(spans, start, step, lambda acc: F.concat(acc["out"], F.substring(text, acc["done"] + 1, F.length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(cut)


def span_list(spans: Column) -> Column:
    """The spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
