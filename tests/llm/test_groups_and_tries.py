"""Similarity groups, conversation tries and hard negatives against brute-force versions, on made-up rows."""

from __future__ import annotations

import hashlib
import re
import tracemalloc
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelane.llm import chosen_paths, hyperplanes, queries, tries


def _words(rng, n):
    return ["".join(rng.choice("ka lo mi tu re sa".split(), rng.integers(1, 5))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies, equal ones, a passage that many share, and very short, blank, missing and long ones."""
    rng = np.random.default_rng(15)
    found, passage = [], " ".join(_words(rng, 40))
    for _ in range(20):
        words = _words(rng, int(rng.integers(4, 200)))
        for share in (0, 0.01, 0.03, 0.2):
            changed = list(words)
            for at in rng.choice(len(words), int(len(words) * share), replace=False):
                changed[at] = "changed" + str(rng.integers(1000))
            found.append(" ".join(changed))
    found += [passage + " " + " ".join(_words(rng, 30)) for _ in range(20)]
    return [*found, found[0], found[0].upper(), "one", "ONE\n", "one two", "", " \t", None, " ".join(_words(rng, 20000))]


def _groups(texts, width, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_groups_equal_all_pairs(spark, texts, width, percent):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"id": F.lit("own"), "node": F.lit("own")})
    found = chosen_paths.similar_groups(docs, width=width, percent=percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == _groups(texts, width, percent)
    assert chosen_paths.similar_groups(docs.limit(0)).count() == 0


def test_crowded_nodes_branch_and_are_compared_in_blocks(spark, texts, monkeypatch):
    monkeypatch.setattr(chosen_paths, "NODE_TEXTS", 3)
    monkeypatch.setattr(chosen_paths, "BLOCK_TEXTS", 5)
    monkeypatch.setattr(chosen_paths, "BLOCK_SHINGLES", 400)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = chosen_paths.similar_groups(docs, width=3, percent=85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == _groups(texts, 3, 85)


def test_more_trees_for_less_similar_texts():
    assert chosen_paths.trees_needed(95) < chosen_paths.trees_needed(80) < chosen_paths.trees_needed(60)


def _openings(conversations):
    members = defaultdict(list)
    for conv, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or ())
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv, len(turns)))
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, own in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += children[path] == 0
            saved[path[:depth]] += (len(own) - 1) * words
    out = []
    for path, own in members.items():
        ends = ",".join(map(str, sorted(c for c, n in own if n == len(path))))
        parent = min(members[path[:-1]])[0] if path else None
        out.append((min(own)[0], len(path), parent, len(own), children[path], leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_turns", [7, 500_000])
def test_trie_equals_sets_of_openings(spark, monkeypatch, shard_turns):
    """Made-up chat turns; some conversations are equal, empty, missing, very long, or share a long opening."""
    rng = np.random.default_rng(21)
    long = [("user", f"turn {i % 3}") for i in range(40)]
    rows = [(i, [("user" if k % 2 else None, f"say {rng.integers(3)}  now") for k in range(rng.integers(0, 5))]) for i in range(120)]
    rows += [(200 + i, long[: 18 + i % 4] + [("user", f"end {i}")] * (i % 3)) for i in range(30)]
    rows += [(300, long * 20), (301, None), (302, [("user", None)]), (303, [("user", "")]), (-5, [("a", "b")]), (-6, [("ab", "")])]
    given = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>").withColumn("end", F.lit("own"))
    original = tries.prefix_trie
    monkeypatch.setattr(tries, "prefix_trie", lambda conversations: original(conversations, shard_turns=shard_turns))
    assert sorted(map(tuple, queries.conversation_openings(given).collect()), key=str) == _openings(rows)
    assert queries.conversation_openings(given.limit(0)).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "a", "later"), (1, None, None, "first"), (1, 1, "b", None), (1, 1, "a", "tie"), (2, 1, "a", "x"), (2, 1, "a", "x")]
    found = tries.gathered_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found.collect()} == {
        1: [("", "first"), ("a", "tie"), ("b", ""), ("a", "later")],
        2: [("a", "x"), ("a", "x")],
    }


def test_double_array_leads_to_every_child():
    rng = np.random.default_rng(2)
    trie, known = tries.DoubleArray(4), {}
    parents = np.zeros(1, np.int64)
    for _ in range(4):
        pairs = np.unique(np.stack([np.repeat(parents, 3), rng.integers(0, 1000, 3 * len(parents))], 1), axis=0)
        trie.add(pairs[:, 0], pairs[:, 1])
        places = trie.step(pairs[:, 0], pairs[:, 1])
        known |= {(int(p), int(s)): int(at) for (p, s), at in zip(pairs, places, strict=True)}
        parents = places
    assert len(set(known.values())) == len(known) and min(known.values()) > 0
    parents, symbols = np.array(list(known)).T
    assert trie.step(parents, symbols).tolist() == list(known.values())
    assert trie.step(parents, symbols + 1000).max() == -1


def _negatives(rows, positives, negatives, low, high):
    ids = np.array([i for i, _, _ in rows])
    vectors, labels = np.array([v for _, v, _ in rows]), np.array([label for _, _, label in rows])
    found = []
    for at in np.flatnonzero(ids % 10 == 0):
        score = vectors @ vectors[at]
        order = np.lexsort((ids, -score))
        order = order[ids[order] != ids[at]]
        for p in order[labels[order] == labels[at]][:positives]:
            fits = (labels[order] != labels[at]) & (100 * score[order] >= low * score[p]) & (100 * score[order] <= high * score[p])
            found += [(ids[at], ids[p], n, ids[x], score[p], score[x]) for n, x in enumerate(order[fits][:negatives], 1)]
    return sorted(tuple(map(int, row)) for row in found)


def test_hard_negatives_equal_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(hyperplanes, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(7)
    rows = [(i, rng.integers(-9, 10, 6).tolist(), int(rng.integers(0, 3))) for i in range(300)]
    rows += [(i, rows[0][1], i % 3) for i in range(300, 320)] + [(900, [-50, 0, 0, 0, 0, 0], 7), (901, [50, 1, 0, 0, 0, 0], 7)]
    odd = [(500, None, 1), (510, [1, None], 1), (520, [1] * 6, None), (None, [1] * 6, 1)]
    given = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>, label int").withColumn("id", F.lit("own"))
    for low, high in ((80, 100), (50, 95)):
        found = hyperplanes.hard_negatives(given, F.col("vec_id") % 10 == 0, 4, 3, (low, high))
        assert sorted(map(tuple, found.collect())) == _negatives(rows, 4, 3, low, high)
    assert hyperplanes.hard_negatives(given.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_the_tree_rules_out_far_clusters():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16)) * 100
    vectors = np.floor(centres[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, 16)) * 5).astype(np.int64)
    tree = hyperplanes.HyperplaneTree(vectors[:500], float((vectors.astype(float) ** 2).sum(1).max()))
    goes = np.zeros(3000, np.int64)
    for node, rows, apart, child in tree.descend(vectors):
        for k in np.unique(child):
            tree.nearest[node, :, k], tree.farthest[node, :, k] = apart[child == k].min(0), apart[child == k].max(0)
        if node:
            goes[rows] = (node - 1) * hyperplanes.SPLITS + child
    scores = vectors[:50] @ vectors.T
    best = np.sort(scores, 1)[:, -5]
    open_ = tree.leaves(vectors[:50], best.astype(float), np.full(50, 2.0**62))
    assert all(open_[row, goes[scores[row] >= best[row]]].all() for row in range(50))
    assert open_[:, np.unique(goes)].mean() < 0.5
