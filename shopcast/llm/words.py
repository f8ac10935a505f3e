"""Split texts inside a task and number their distinct words, so that costly work runs once per word."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np

#: Runs of letters and of the signs below.
LETTERS = re.compile(r"[^\W\d_]+")
#: Signs that stand for numbers but are neither letters nor decimal digits, such as fractions, each with a space; all lie in the first two planes.
NUMBER_SIGNS = {c: " " for c in map(chr, range(0x20000)) if c.isnumeric() and not (c.isalpha() or c.isdecimal())}
_SPACED, _SIGNS = str.maketrans(NUMBER_SIGNS), frozenset(NUMBER_SIGNS)


def letter_words(text: str) -> list[str]:
    """The text's runs of letters in lower case."""
    if not text.isascii() and not _SIGNS.isdisjoint(text):
        text = text.translate(_SPACED)
    return LETTERS.findall(text.lower())


class WordNumbers(dict):
    """Numbers words from 0 in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


def numbered_words(texts: Iterable[str | None], split: Callable[[str], list[str]], numbers: WordNumbers | None = None) -> tuple[WordNumbers, np.ndarray, np.ndarray]:
    """(numbers, codes, offsets): text i is the words with the numbers codes[offsets[i]:offsets[i + 1]].

    ``numbers`` maps each distinct word to its number; a given one is continued.
    Null has no words.
    """
    numbers = WordNumbers() if numbers is None else numbers
    parts, offsets = [], [0]
    for text in texts:
        found = split(text) if text else ()
        parts.append(np.fromiter(map(numbers.__getitem__, found), "int32", len(found)))
        offsets.append(offsets[-1] + len(found))
    return numbers, np.concatenate(parts) if parts else np.zeros(0, "int32"), np.array(offsets, "int64")
