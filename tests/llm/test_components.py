"""Connected components against a plain union of sets."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from comunalytics.llm import components, ngram_join
from comunalytics.llm.components import connected_components, deal_buckets, extend_components, link_buckets


def plain(links):
    root = {n: n for link in links for n in link}
    for a, b in links:
        old, new = max(root[a], root[b]), min(root[a], root[b])
        root = {n: new if r == old else r for n, r in root.items()}
    return root


def test_components_grow_with_more_links(spark):
    rng = random.Random(4)
    first, more = ([(rng.randrange(150), rng.randrange(150, 300)) for _ in range(n)] for n in (60, 50))
    frame = lambda links: spark.createDataFrame(links, "a long, b long")
    roots = connected_components(frame(first))
    assert {r.id: r.root for r in roots.collect()} == plain(first)
    for links in (more, []):
        grown = extend_components(roots, frame(links)).collect()
        assert {r.id: r.root for r in grown} == plain(first + links) and len(grown) == len(plain(first + links))


def test_every_link_within_a_group_counts(spark, monkeypatch):
    monkeypatch.setattr(components, "PART_VALUES", 2000)  # so that the large group is cut into parts
    rng = random.Random(5)
    sets = {k: (0, set(range(40)) - {rng.randrange(40)} | {rng.randrange(40, 60) for _ in range(3)}) for k in range(60)}
    sets |= {k: (1, {k // 2, k % 2 + 100 * k, 7}) for k in range(60, 70)} | {70: (2, {1, 2}), 71: (3, {1, 2})}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a][0] == sets[b][0]
             and len(sets[a][1] & sets[b][1]) >= 0.8 * len(sets[a][1] | sets[b][1])]
    frame = spark.createDataFrame([(root, k, sorted(values)) for k, (root, values) in sets.items()], "root long, id long, values array<long>")
    found = components.links_within(frame, 0.8).collect()
    counted = Counter()
    for r in found:
        counted[r.id] += r.n_links
    assert len(links) > 300 and counted == Counter(k for link in links for k in link)
    joined = lambda edges: {frozenset(n for n in root if root[n] == r) for root in [plain(edges)] for r in root.values()}
    assert joined([(r.id, r.root) for r in found]) == joined(links)


def test_a_large_bucket_of_several_groups_is_not_listed_pair_by_pair(spark):
    rng, needed, size = np.random.default_rng(3), ngram_join.least_matches(), ngram_join.HASHES
    base, signatures = rng.integers(0, 2**32, size, dtype=np.uint32), {}
    for k in range(150):  # made-up near copies, some of them too far from all others
        signatures[k] = np.where(rng.random(size) < rng.choice([0.03, 0.12, 0.3, 0.5]), rng.integers(0, 2**32, size, dtype=np.uint32), base)
    links = [(a, b) for a in signatures for b in signatures
             if a < b and len(ngram_join._likely(signatures[a][None], signatures[b][None], needed))]
    signed = spark.createDataFrame([(k, bytearray(s.tobytes())) for k, s in signatures.items()], "id long, signature binary")
    listed = []

    def verify(pairs):
        listed.append(pairs.count())
        for side in "ab":
            pairs = pairs.join(signed.toDF(side, f"signature_{side}"), side)
        return pairs.mapInPandas(ngram_join._prune, "a long, b long")

    def verify_rest(mixed):
        dealt = deal_buckets(mixed.join(signed, "id"), 60)
        return dealt.groupBy("key", "lo", "hi").applyInPandas(ngram_join._link_roots(needed), "a long, b long")

    found = link_buckets(signed.selectExpr("7L as key", "id"), verify, verify_rest).collect()
    assert {r.id: r.root for r in found} == plain(links) and 50 < len(found) < 150
    assert sum(listed) < 150
