"""Language identification with interpolated Kneser-Ney character models, one per language."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.llm.words import WordNumbers, letter_words, numbered_words
from shopcast.session import in_small_batches, materialize

#: Longest character sequence counted.
ORDER = 4
#: Distinct words that a task holds before it hands on their counts or forgets their costs.
WORDS_HELD = 100_000
#: Distinct words whose characters are counted at once or scored at once, and bytes of text whose words are summed at once.
WORDS_AT_ONCE, SCORED_AT_ONCE, TEXT_AT_ONCE = 25_000, 5_000, 4_000_000
#: Absolute discount of the smoothing.
DISCOUNT = 0.75
#: A text is rejected if its cross-entropy is above SLACK times what this share of known texts stay below.
KNOWN_SHARE, SLACK = 0.999, 2.5
UNDETERMINED = "und"


@dataclass
class LanguageModels:
    """For each sequence length: sorted hashes with their discounted probability, and sorted contexts with their weight, a column for each language."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    limits: np.ndarray


def _sequences(words: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of the sequences that end at each character of " word ", by length 0 to ORDER; places in the word; word numbers.

    The first space is context only, and no sequence begins before it.
    """
    text = np.frombuffer(("".join(f" {w} " for w in words)).encode("utf-32-le"), "<u4").astype("u8")
    sizes = np.fromiter(map(len, words), "int64", len(words)) + 2
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    hashes, power = [np.zeros(len(text), "u8")], 1
    for n in range(1, ORDER + 1):
        earlier = np.concatenate([np.zeros(min(n - 1, len(text)), "u8"), text[: max(0, len(text) - n + 1)]])
        hashes.append(hashes[-1] + (earlier + np.uint64(1)) * np.uint64(power))  # the last character has power 0, whatever the length
        power = power * 0x9E3779B97F4A7C15 % 2**64
    return hashes, place, word


def _slot(raw: np.ndarray) -> np.ndarray:
    """62-bit hashes."""
    mixed = (raw ^ (raw >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(2)).astype("int64")


def _context(hashes: list[np.ndarray], n: int) -> np.ndarray:
    """Slots of the n - 1 characters before each character."""
    return _slot(np.concatenate([np.zeros(1, "u8"), hashes[n - 1][:-1]]) + np.uint64(n))


def count_sequences(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """(lang, n, gram, context, tail, opens, rows): occurrences of each hashed sequence of n characters.

    ``tail`` is the sequence without its first character; ``opens`` tells that it begins a word.
    """

    def sequences(lang: str, counts: Counter) -> Iterator[pa.RecordBatch]:
        words = iter(counts)
        while some := list(islice(words, WORDS_AT_ONCE)):
            hashes, place, word = _sequences(some)
            weight = np.fromiter(map(counts.__getitem__, some), "int64", len(some))[word]
            for n in range(1, ORDER + 1):
                own = place >= max(1, n - 1)
                gram, context, tail = _slot(hashes[n])[own], _context(hashes, n)[own], _slot(hashes[n - 1])[own]
                key = gram * 2 + (place[own] == n - 1)
                _, first, which = np.unique(key, return_index=True, return_inverse=True)
                rows = np.bincount(which, weights=weight[own]).astype("int64")
                k = len(first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * k, pa.string()), pa.array([n] * k, pa.int32()), *(pa.array(x[first]) for x in (gram, context, tail)), pa.array((key[first] & 1).astype(bool)), pa.array(rows)],
                    names=["lang", "n", "gram", "context", "tail", "opens", "rows"],
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(Counter)
        for b in batches:
            for lang, text in zip(b["lang"].to_pylist(), b["text"]):
                held[lang].update(letter_words(text.as_py()))
                if len(held[lang]) >= WORDS_HELD // len(held):
                    yield from sequences(lang, held.pop(lang))
        for lang, counts in held.items():
            yield from sequences(lang, counts)

    found = in_small_batches(docs).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    parts = found.mapInArrow(run, "lang string, n int, gram long, context long, tail long, opens boolean, rows long")
    return parts.groupBy("lang", "n", "gram").agg(F.min("context").alias("context"), F.min("tail").alias("tail"), F.max("opens").alias("opens"), F.sum("rows").alias("rows"))


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModels:
    """Models of every language in ``lang_col``, from all rows that have a text and a language.

    The longest sequences, and those that begin a word, are counted by
    occurrence; shorter ones by the different characters before them.  A tenth
    of the texts (by hash) is left out of the counts and sets each language's
    limit for rejection.

    The models hold one entry for each different sequence of up to ``ORDER``
    letters, so they grow with the languages' scripts, not with the number of
    texts.  Rows without a text or a language are ignored, repeated rows count
    again, and a table without any known row gives models of no language.
    """
    part = F.pmod(F.xxhash64(text_col), F.lit(10))
    counted = materialize(count_sequences(docs.where(part != 0), text_col, lang_col), "language-counts")
    before = counted.where("n > 1").groupBy("lang", (F.col("n") - 1).alias("n"), F.col("tail").alias("gram")).agg(F.count("*").alias("befores"))
    uses = F.when((F.col("n") == ORDER) | F.col("opens"), F.col("rows")).otherwise(F.coalesce("befores", F.lit(1)))
    sized = counted.join(before, ["lang", "n", "gram"], "left").select("lang", "n", "gram", "context", uses.alias("uses"))
    contexts = sized.groupBy("lang", "n", "context").agg(F.sum("uses").alias("all"), F.count("*").alias("kinds"))
    grams = sized.join(contexts, ["lang", "n", "context"]).select("lang", "n", "gram", ((F.col("uses") - DISCOUNT) / F.col("all")).cast("float").alias("p"))
    weights = contexts.select("lang", "n", "context", (DISCOUNT * F.col("kinds") / F.col("all")).cast("float").alias("weight"))
    grams, weights = grams.toArrow().to_pandas(), weights.toArrow().to_pandas()  # a row for each different sequence and language
    languages = sorted(set(grams["lang"]))

    def arrays(table, key: str, value: str, missing: float) -> list[tuple[np.ndarray, np.ndarray]]:
        out = []
        for n in range(1, ORDER + 1):
            own = table[table["n"] == n]
            keys, row = np.unique(own[key].to_numpy("int64"), return_inverse=True)
            keys = np.append(keys, -1)  # the last row is for unknown hashes
            values = np.full((len(keys), len(languages)), missing, "float32")
            values[row, np.searchsorted(languages, own["lang"].to_numpy(str))] = own[value].to_numpy("float32")
            out.append((keys, values))
        return out

    models = LanguageModels(languages, arrays(grams, "gram", "p", 0), arrays(weights, "context", "weight", 1), np.full(len(languages), np.inf))
    if languages:
        known = identify(docs.where(part == 0), models, text_col).where((F.col("lang_pred") == F.col(lang_col)))
        found = known.groupBy("lang_pred").agg(F.percentile_approx("cross_entropy", KNOWN_SHARE, 10_000).alias("limit")).collect()
        limit = {r["lang_pred"]: r["limit"] for r in found}
        models.limits = np.array([SLACK * limit.get(lang, np.inf) for lang in languages])
    return models


def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
    known, values = table
    at = np.searchsorted(known[:-1], keys)
    return values[np.where(known[at] == keys, at, -1)]


def _word_costs(words: list[str], models: LanguageModels) -> np.ndarray:
    """Bits that each model needs for each word and the space after it."""
    hashes, place, word = _sequences(words)
    p = np.full((len(word), len(models.languages)), 1e-4, "float32")
    for n in range(1, ORDER + 1):
        own = np.flatnonzero(place >= max(1, n - 1))
        p[own] = _find(models.grams[n - 1], _slot(hashes[n][own])) + _find(models.contexts[n - 1], _context(hashes, n)[own]) * p[own]
    bits = np.where((place >= 1)[:, None], -np.log2(p), 0)
    return np.add.reduceat(bits, np.flatnonzero(place == 0), axis=0)


class WordCosts:
    """Costs of texts under every model; each distinct word is scored once while it is remembered."""

    def __init__(self, models: LanguageModels):
        self.models = models
        self.forget()

    def forget(self) -> None:
        self.numbers = WordNumbers()
        self.costs = np.zeros((len(self.models.languages) + 1, 0))  # bits by model, then letters, of each word by its number

    def sums(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Which texts have letters, and for those the bits that each model needs and, last, the letters."""
        if len(self.numbers) > WORDS_HELD:
            self.forget()
        _, codes, offsets = numbered_words(texts, letter_words, self.numbers)
        new, parts = islice(self.numbers, self.costs.shape[1], None), [self.costs]
        while words := list(islice(new, SCORED_AT_ONCE)):
            letters = np.fromiter(map(len, words), "int64", len(words)) + 1
            parts.append(np.vstack([_word_costs(words, self.models).T, letters]))
        self.costs = np.column_stack(parts)
        some = np.diff(offsets) > 0
        starts = offsets[:-1][some]
        return some, np.column_stack([np.add.reduceat(cost[codes], starts) for cost in self.costs]) if len(starts) else np.zeros((0, len(self.costs)))


def identify(docs: DataFrame, models: LanguageModels, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score, cross_entropy (bits a letter) and known.

    The language with the lowest cross-entropy per letter is chosen; ``score``
    is its probability next to the others, for at most 50 letters of evidence.
    ``known`` is false if the text is unlike every language: its cross-entropy is
    above the calibrated limit.  A text without letters, or null, is ``und`` with
    score 0 and not known, and so is every text if the models know no language.
    Repeated rows all stay, and an empty table gives no rows.  Columns of the
    four names are replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(models)

    def guess(texts: list[str | None], costs: WordCosts) -> pa.Array:
        own, n = costs.models, len(texts)
        best, score, bits, known = np.full(n, len(own.languages)), np.zeros(n), np.full(n, np.nan), np.zeros(n, bool)
        if own.languages:
            some, sums = costs.sums(texts)
            each = sums[:, :-1] / sums[:, -1:]
            best[some] = each.argmin(axis=1)
            bits[some] = each.min(axis=1)
            score[some] = 1 / np.exp2((bits[some][:, None] - each) * np.minimum(sums[:, -1:], 50)).sum(axis=1)
            known[some] = bits[some] <= own.limits[best[some]]
        names = np.array([*own.languages, UNDETERMINED], object)
        columns = [pa.array(names[best], pa.string()), pa.array(score), pa.array(bits, from_pandas=True), pa.array(known)]
        return pa.StructArray.from_arrays(columns, names=["lang_pred", "score", "cross_entropy", "known"])

    @F.arrow_udf("struct<lang_pred: string, score: double, cross_entropy: double, known: boolean>")
    def guesses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        costs = WordCosts(held.value)
        for texts in batches:
            step = max(1, len(texts) * TEXT_AT_ONCE // max(1, texts.nbytes))
            parts = [guess(texts[at : at + step].to_pylist(), costs) for at in range(0, max(1, len(texts)), step)]
            yield pa.concat_arrays(parts)

    return in_small_batches(docs).drop("lang_pred", "score", "cross_entropy", "known").withColumn("_guess", guesses(text_col)).select("*", "_guess.*").drop("_guess")


def keep_known(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents in one of the languages that the table itself labels, with their own columns.

    Null texts and those without letters go.  A table that labels no text has
    nothing to tell languages by, and stays whole.
    """
    models = train(docs, text_col, lang_col)
    if not models.languages:
        return docs
    found = identify(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(text_col).alias("text")), models)
    return found.where("known").select("doc.*")
