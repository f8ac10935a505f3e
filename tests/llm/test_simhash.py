import random

import numpy as np
import xxhash

from shopcast.llm import simhash as sh
from shopcast.llm.components import connected_components


def _groups(nodes, links):
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_fingerprint_by_definition():
    text = "A b\tC d e  a B c d É"
    words = "a b c d e a b c d É".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(7)]
    assert sh.simhash(text) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 7)
    assert sh.simhash("one Two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert sh.simhash(None) == sh.simhash(" \n") == 0


def test_all_links_within_the_distance_are_found(spark, monkeypatch):
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in [*prints]:
        for _ in range(6):
            for bit in rng.sample(range(64), rng.randrange(1, 7)):
                p ^= 1 << bit
            prints.add(p)
    prints |= {0, 15, 2**64 - 1}
    monkeypatch.setattr(sh, "FINGERPRINTS_PER_KEY", 10)
    df = spark.createDataFrame([(int(np.uint64(p).astype("i8")),) for p in prints], "fingerprint long")
    found = [(r.a % 2**64, r.b % 2**64) for r in sh.near_pairs(df).collect()]
    links = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4]
    assert all((a ^ b).bit_count() <= 4 for a, b in found)
    assert _groups(prints, found) == _groups(prints, links)


def test_components_of_a_chain_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 400)] + [(500, 501), (501, 502), (502, 500), (600, 600)]
    random.Random(1).shuffle(links)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for link in links[:] for n in link} - {600}
    assert got == _groups(nodes, [x for x in links if x != (600, 600)])


def test_odd_documents(documents):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(9, text, None), (4, text + " more", None), (7, None, None), (8, "", None), (8, "", None), (5, "alone here", None)]
    got = [(r.doc_id, r.component_id) for r in sh.near_duplicates(documents(rows)).collect()]
    assert sorted(got) == [(4, 4), (5, 5), (7, 7), (8, 7), (8, 7), (9, 4)]
    assert sorted(r.doc_id for r in sh.drop_near_duplicates(documents(rows)).collect()) == [4, 5, 7]
    assert sh.near_duplicates(documents([])).count() == 0


def test_documents_without_an_id_or_under_one_id_stay(documents):
    one, two, three = (" ".join(f"{c}{i}" for i in range(300)) for c in "abc")
    rows = [(None, one, None), (None, two, None), (None, two, None), (6, three, None), (None, three, None), (3, "first text", None), (3, "second one", None), (3, "second one", None)]
    kept = [(r.doc_id, r.text, r.key) for r in sh.drop_near_duplicates(documents(rows)).collect()]
    assert sorted(kept, key=str) == sorted([(i, t, "extra") for i, t in [(None, one), (None, two), (6, three), (3, "first text"), (3, "second one")]], key=str)
