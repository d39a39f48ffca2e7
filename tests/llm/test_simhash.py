"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from saleshouse.llm import simhash
from saleshouse.llm.components import connected_components
from saleshouse.llm.storage import Scratch


def plain_fingerprint(text: str | None, k: int) -> int:
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    shingles = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], bits: int) -> dict[int, int]:
    """Smallest reachable id by comparing all pairs."""
    found = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if found[a] < found[b] and (prints[a] ^ prints[b]).bit_count() <= bits:
                    found[b], changed = found[a], True
    return found


@settings(max_examples=50, deadline=None)
@given(st.text(alphabet="aBÄß \t\n ", max_size=60))
def test_fingerprint(text):
    assert simhash.fingerprint(text.encode(), 4) & (2**64 - 1) == plain_fingerprint(text, 4)


def test_embedding_bands_meet():
    """Any two fingerprints within the distance share the counts of one choice of bands."""
    rng = random.Random(3)
    count = lambda x: (x & simhash.LOW_BITS) + (x >> 1 & simhash.LOW_BITS)
    for turn in range(500):
        masks = simhash.band_masks(4, 3 + turn % 3)
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 4):
            b ^= 1 << bit
        assert any(count(a) & m % 2**64 == count(b) & m % 2**64 and (a ^ b) & m % 2**64 == 0 for m in masks)


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GATHERED", 50)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(0, None, "x"), (1, "", "x"), (2, " \n", None), (3, "One", "y"), (4, "one", "y"), (3, "One", "y")]
    for i in range(40):  # long texts with a few words changed, so that fingerprints lie near each other
        base = rng.choices(vocabulary, k=400)
        for _ in range(rng.randint(1, 5)):
            base = list(base)
            base[rng.randrange(400)] = rng.choice(vocabulary)
            rows.append((len(rows) * 3, " ".join(base), None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    prints = {i: plain_fingerprint(t, 4) for i, t, _ in rows}
    want = groups(prints, 4)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert len(set(want.values())) < len(set(prints.values())) + 1
    for row in found:
        assert row["fp"] & (2**64 - 1) == prints[row["doc_id"]]
        assert row["component_id"] == want[row["doc_id"]]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_more_bands_agree_in_larger_tables():
    assert [simhash.agreeing_bands(4, n) for n in (0, 10**6, 10**9, 10**11)] == [3, 3, 4, 6]
    assert simhash.agreeing_bands(31, 10**9) == 1


def test_crowded_cell_falls_into_groups(spark, monkeypatch):
    """Fingerprints with equal counts share all cells, yet no group to be compared is large."""

    def large_group(members, bits):
        raise AssertionError(f"{len(members)} fingerprints in one group")

    rng = random.Random(11)
    prints = {sum(rng.choice((1, 2)) << (2 * s) for s in range(31)) for _ in range(3000)}  # one bit in each segment
    prints |= {p ^ 3 for p in list(prints)[:200]}  # two bits away, with equal counts
    monkeypatch.setattr(simhash, "spanning_links", large_group)
    rows = spark.createDataFrame([(p,) for p in prints], "fp long")
    found = {frozenset((r["a"], r["b"])) for r in simhash.near_links(rows, 4).collect()}
    ordered = np.array(sorted(prints))
    assert all((a ^ b).bit_count() <= 4 for a, b in found)
    reach = {(int(a), int(b)) for i, a in enumerate(ordered) for b in ordered[i + 1 :][simhash.differing(ordered[i + 1 :], a) <= 4]}
    assert found == {frozenset(pair) for pair in reach}


def test_large_cell_is_connected():
    rng = random.Random(7)
    centre = rng.getrandbits(62)
    members = np.array(sorted({centre ^ (1 << rng.randrange(60)) ^ (1 << rng.randrange(60)) for _ in range(300)} | {5, 7}))
    links = [(int(x), int(y)) for a, b in simhash.spanning_links(members, 4) for x, y in zip(a, b)]
    assert len(links) == len(members) - 2  # two groups, one link less than members in each
    assert all((a ^ b).bit_count() <= 4 for a, b in links)


def test_components_of_a_chain(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    edges = spark.createDataFrame(chain, "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(edges, Scratch(spark, "test")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}
