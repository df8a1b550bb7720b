"""Fingerprints, links and groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from tablesmith.operators.components import components
from tablesmith.llm.simhash import (
    document_fingerprint_groups,
    fingerprint,
    fingerprint_groups,
    keep_one_of_each,
    link_sorted,
    near_links,
)


def groups_of(nodes, pairs):
    """Smallest member of every node's group, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= (label[a], label[b]) != (low, low)
            label[a] = label[b] = low
    return label


def test_fingerprint_is_the_majority_of_shingle_bits():
    for text in ("Ab  c\td\xa0e É\n" * 3, "one two", "x", " \n", "", "a b c"):
        words = [w for w in text.encode().lower().split()]
        runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text.encode()) == expected


def random_prints(n, seed):
    """Made-up fingerprints in tight clusters, so that many lie a few bits apart."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(4)]
    prints = {0}
    while len(prints) < n:
        value = rng.choice(centres)
        for _ in range(rng.randint(0, 6)):
            value ^= 1 << rng.randrange(64)
        prints.add(value)
    return sorted(p - 2**64 if p >= 2**63 else p for p in prints)


def test_links_connect_exactly_the_near_fingerprints(spark):
    prints = random_prints(600, 1)
    near = [(a, b) for i, a in enumerate(prints) for b in prints[:i] if ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    links = near_links(spark.createDataFrame([(p,) for p in prints], "print long"))
    assert {tuple(sorted((r.a, r.b))) for r in links.collect()} <= {tuple(sorted(p)) for p in near}
    found = {r.node: r.component for r in components(links).collect()}
    expected = groups_of(prints, near)
    assert {p: found.get(p, p) for p in prints} == expected


def test_long_list_gives_a_link_for_each_member():
    base = np.int64(123456789)
    prints = np.array(sorted({int(base ^ (1 << a) ^ (1 << b)) for a in range(40) for b in range(40)}))
    links = list(link_sorted(np.zeros(len(prints), np.int64), prints, 3))
    assert sum(len(a) for a, _ in links) < len(prints)


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 200 + i) for i in range(30)] + [(7, 7), (500, 500), (229, 99), (3, 2)]
    rows = components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = groups_of({n for e in edges for n in e} - {500}, [e for e in edges if e != (500, 500)])
    assert {r.node: r.component for r in rows} == expected and len(rows) == len(expected)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


# Made-up texts with copies, near copies, missing values and repeated rows.
ROWS = [(1, "w " * 5 + "alpha beta gamma", 9), (2, None, 9), (3, "", 9), (4, "lone text here now", 9), (4, "lone text here now", 9),
        (4, "another text under the same id", 9), (None, "no id at all", 9), (6, "Lone TEXT here\nnow", 9), (7, " \t ", 9)]


def test_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, print int")
    rows = fingerprint_groups(docs).collect()
    assert len(rows) == len(ROWS)
    assert {(r.doc_id, r.component_id) for r in rows} == {(1, 1), (2, 2), (3, 2), (7, 2), (4, 4), (6, 4), (None, None)}
    kept = keep_one_of_each(docs).collect()
    assert sorted((r.doc_id or 0, r.text or "", r.print) for r in kept) == [
        (0, "no id at all", 9), (1, ROWS[0][1], 9), (2, "", 9), (4, "another text under the same id", 9), (4, "lone text here now", 9)
    ]
    assert fingerprint_groups(docs.limit(0)).count() == 0 and keep_one_of_each(docs.limit(0)).count() == 0


def test_documents(spark, sf0001):
    rows = document_fingerprint_groups(spark, sf0001).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    ids = sorted(prints)
    pairs = [(a, b) for i, a in enumerate(ids) for b in ids[:i] if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert pairs and {r.doc_id: r.component_id for r in rows} == groups_of(ids, pairs)
