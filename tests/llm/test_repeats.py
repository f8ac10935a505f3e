import random

import numpy as np
import pytest

from shopcast.llm import repeats
from shopcast.llm.repeats import LENGTH, remove_repeats, suffix_array


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"abcdefgh \xff", bytes(range(1, 256))])
def test_suffix_array(alphabet):
    rng = random.Random(6)
    for n in (1, 2, 30, 2000):
        text = bytes(rng.choices(alphabet, k=n))
        found = suffix_array(np.frombuffer(text, "u1")).tolist()
        assert sorted(found) == list(range(n))
        starts = [text[i : i + LENGTH] for i in found]
        assert starts == sorted(starts)


def _kept(texts):
    """By definition: look every string up among all earlier ones."""
    seen, out = set(), {}
    for doc in sorted(texts):
        raw = (texts[doc] or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - LENGTH + 1):
            if raw[i : i + LENGTH] in seen:
                gone[i : i + LENGTH] = [True] * LENGTH
            seen.add(raw[i : i + LENGTH])
        out[doc] = bytes(b for b, g in zip(raw, gone) if not g)
    return out


def test_repeated_passages_go_and_first_ones_stay(documents):
    rng = random.Random(7)
    some = lambda n: "".join(rng.choices("abcdé ", k=n))
    shared, line = some(260), some(101)
    texts = {i: some(rng.randrange(0, 300)) + rng.choice([shared, shared[40:200], line, "", "x" * 250]) + some(rng.randrange(0, 200)) for i in range(120)}
    texts |= {200: texts[5], 201: texts[5] + "!", 202: None, 203: "", 204: "ab" * 400, 205: "y" * 99, 206: "y" * 100, 207: "y" * 101}
    rows = remove_repeats(documents([(i, t, None) for i, t in texts.items()])).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == _kept(texts)
    for r in rows:
        assert r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.spans)


def test_repeated_rows_and_empty_tables(documents):
    text = "".join(random.Random(8).choices("abc ", k=300))
    rows = remove_repeats(documents([(1, text, None), (1, text, None), (None, text, None)])).collect()
    assert [(r.doc_id, bytes(r.kept).decode()) for r in rows] == [(1, text)] * 2
    assert remove_repeats(documents([])).count() == 0


def test_only_strings_that_may_repeat_are_sorted(monkeypatch):
    rng = random.Random(9)
    some = lambda n: bytes(rng.choices(b"abcdefgh ", k=n))
    shared, sorted_places = some(120), []
    parts = [some(60) + shared + some(60), shared + some(400), some(2000)]
    monkeypatch.setattr(repeats, "suffix_array", lambda text, places=None: sorted_places.extend(suffix_array(text, places)) or np.array(sorted_places))
    found = repeats.repeated_starts(parts, np.arange(3))
    assert [f.tolist() for f in found] == [[], list(range(21)), []]
    assert len(sorted_places) == 42
