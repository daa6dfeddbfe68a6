"""The prefix trie of many conversations: which openings they share, and what sharing them saves.

Conversations are reduced to hashes of their turns, equal ones are counted together, and the rest is sorted, so
that those with a common opening stand together. Runs of the sorted rows are prefix shards.

* *Pack.* A shard numbers its different turns densely and packs its trie into two arrays: the child of node ``s``
  by turn ``t`` has the place ``BASE[s] + t``, where ``CHECK`` names ``s``.
* *Traverse.* The shard's conversations walk through the arrays; what they meet gives each node's members and, from
  the leaves up, its subtree's totals.
* *Merge.* Only nodes that the shard's first or last conversation passes can continue in another shard. These upper
  nodes are merged across all shards, and their subtrees are summed by jumps of doubling length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.llm.hashing import mix
from carelane.llm.mixing import word_count
from carelane.settings import checkpointed

#: Turns that a shard holds, about; a longer conversation is a shard of its own.
SHARD_TURNS = 500_000
#: Turns by which conversations are dealt to tasks, so that sampled range bounds stay small.
DEALT_TURNS = 16
#: Free places that are tried at once for a node's children.
TRIED = 512


class Trie(NamedTuple):
    """``nodes`` has one row per different opening, ``ends`` the ``end`` node of every conversation."""

    nodes: DataFrame
    ends: DataFrame


def gathered_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``id_col`` and its ``turns``, an array of ``role`` and ``text``, in order.

    A null turn number comes first; turns with one number are ordered by role and text. A null role or text is an
    empty one. Rows without an id form one conversation.
    """
    number = F.col(turn_col)
    turn = F.struct(number.isNotNull().alias("numbered"), number.alias("number"), *[F.coalesce(F.col(c), F.lit("")).alias(k) for c, k in ((role_col, "role"), (text_col, "text"))])
    ordered = F.array_sort(F.collect_list(turn))
    return turns.groupBy(id_col).agg(F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


class DoubleArray:
    """A trie over dense symbols: the child of node ``s`` by symbol ``c`` is ``base[s] + c`` if ``check`` names ``s`` there."""

    def __init__(self, size: int) -> None:
        self.base = np.zeros(size, np.int64)
        self.check = np.full(size, -1, np.int64)
        self.check[0] = 0  # the root
        self.top = 1  # no place from here on is taken
        self.holes = np.zeros(0, np.int64)  # places below, some of them taken since

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))

    def _fit(self, symbols: np.ndarray) -> int:
        """A base that puts several children in free places: among the holes, else at the top."""
        for at in range(0, len(self.holes), TRIED):
            bases = self.holes[at : at + TRIED] - symbols[0]
            self._reserve(int(bases.max() + symbols[-1]) + 1)
            free = (self.check[bases[:, None] + symbols] < 0).all(1)
            if free.any():
                return int(bases[np.argmax(free)])
        return self.top - int(symbols[0])

    def add(self, parents: np.ndarray, symbols: np.ndarray) -> None:
        """Give nodes without children theirs; pairs are ordered by parent, then symbol."""
        first = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        many = np.diff(np.append(first, len(parents)))
        for at, n in zip(first[many > 1].tolist(), many[many > 1].tolist(), strict=True):
            own = symbols[at : at + n]
            base = self._fit(own)
            end = base + int(own[-1]) + 1
            self._reserve(end)
            self.base[parents[at]] = base
            self.check[base + own] = parents[at]
            if end > self.top:
                new = np.arange(self.top, end)
                self.holes = np.append(self.holes, new[self.check[new] < 0])
                self.top = end
        self.holes = self.holes[self.check[self.holes] < 0]
        single = first[many == 1]
        use = min(len(self.holes), len(single))
        places = np.append(self.holes[:use], np.arange(self.top, self.top + len(single) - use))
        self.holes, self.top = self.holes[use:], self.top + len(single) - use
        self._reserve(self.top)
        self.base[parents[single]] = places - symbols[single]
        self.check[places] = parents[single]

    def step(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The children that these symbols lead to, or -1."""
        places = self.base[nodes] + symbols
        known = (places > 0) & (places < len(self.check))
        return np.where(known & (self.check[np.where(known, places, 0)] == nodes), places, -1)


def _dense(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Numbers from 0 for the different pairs, in the order in which they first occur, so siblings lie close."""
    order = np.lexsort((b, a))
    new = np.append(True, (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1]))[: len(a)]
    group = np.cumsum(new) - 1
    first = np.minimum.reduceat(order, np.flatnonzero(new)) if len(a) else order
    number = np.empty(len(first), np.int64)
    number[np.argsort(first)] = np.arange(len(first))
    out = np.empty(len(a), np.int64)
    out[order] = number[group]
    return out


_NODE = "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved long, words long, end string, upper boolean, key binary, parent_key binary, parent_conv_id long"


def _keys(a: np.ndarray, b: np.ndarray, given: np.ndarray) -> pa.Array:
    """128-bit names of nodes as bytes, null where not ``given``."""
    raw = pa.Array.from_buffers(pa.binary(16), len(a), [None, pa.py_buffer(np.stack([a, b], 1).tobytes())]).cast(pa.binary())
    return pc.if_else(pa.array(given), raw, pa.scalar(None, pa.binary()))


def _shard(paths: pa.Table) -> pa.RecordBatch:
    """All nodes of the trie of these sorted, distinct conversations, with what this shard knows about them."""
    lists = paths["path"].combine_chunks()
    turns = lists.flatten()
    a, b, words = (turns.field(k).to_numpy(zero_copy_only=False) for k in range(3))
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    starts, symbols = np.cumsum(sizes) - sizes, _dense(a, b)
    many, least = (paths[c].to_numpy() for c in ("n", "least"))
    ends = paths["end"].combine_chunks()
    trie = DoubleArray(2 * len(a) + 2)
    node = np.zeros(len(sizes), np.int64)
    names = np.zeros((2, len(sizes)), np.uint64)
    edge = np.ones(len(sizes), bool)
    alive = np.arange(len(sizes))
    done = np.flatnonzero(sizes == 0)
    levels = [
        {
            "place": np.zeros(1, np.int64), "parent": np.full(1, -1), "n": np.array([many.sum()]), "least": np.array([least.min()]),
            "words": np.zeros(1, np.int64), "edge": np.ones(1, bool), "end": done[:1] if len(done) else np.full(1, -1), "names": np.zeros((2, 1), np.uint64), "above": np.zeros((2, 1), np.uint64),
        }
    ]
    for depth in range(int(sizes.max(initial=0))):
        alive = alive[sizes[alive] > depth]
        at = starts[alive] + depth
        first = np.flatnonzero(np.append(True, (node[alive][1:] != node[alive][:-1]) | (symbols[at][1:] != symbols[at][:-1])))
        parents, taken = node[alive[first]], symbols[at[first]]
        order = np.lexsort((taken, parents))
        trie.add(parents[order], taken[order])
        above = names[:, alive[first]]
        node[alive] = trie.step(node[alive], symbols[at])
        for k, hashes in enumerate((a, b)):
            names[k, alive] = mix(names[k, alive] * np.uint64(0x9E3779B97F4A7C15) + hashes[at].view(np.uint64) + np.uint64(1))
        if depth < DEALT_TURNS:
            shared = np.zeros(len(sizes), bool)
            for end in (0, len(sizes) - 1):
                if sizes[end] > depth:
                    shared[alive] |= node[alive] == node[end]
            edge &= shared
        head = alive[first]
        levels.append(
            {
                "place": node[head], "parent": parents, "n": np.add.reduceat(many[alive], first), "least": np.minimum.reduceat(least[alive], first),
                "words": words[at[first]].astype(np.int64), "edge": edge[head], "end": np.where(sizes[head] == depth + 1, head, -1), "names": names[:, head], "above": above,
            }
        )
    children, leaves, saved, named, kept = (np.zeros(len(trie.check), np.int64) for _ in range(5))
    for level in levels:
        named[level["place"]], kept[level["place"]] = level["least"], level["edge"]
    for level in reversed(levels):
        place, parent, inner = level["place"], level["parent"], ~level["edge"]
        leaves[place[inner]] += children[place[inner]] == 0
        saved[place[inner]] += (level["n"] * level["words"] - level["words"])[inner]
        np.add.at(children, parent[inner], 1)
        np.add.at(leaves, parent[inner], leaves[place[inner]])
        np.add.at(saved, parent[inner], saved[place[inner]])
    nodes = {key: np.concatenate([level[key] for level in levels], -1) for key in levels[0]}
    depth = np.repeat(np.arange(len(levels)), [len(level["place"]) for level in levels])
    place, parent, upper = nodes["place"], nodes["parent"], nodes["edge"]
    open_parent = (kept[parent] > 0) & (depth > 0)
    ends = ends.take(pa.array(nodes["end"], mask=nodes["end"] < 0))
    columns = [
        *map(pa.array, (nodes["least"], depth, nodes["n"], children[place], leaves[place], saved[place], nodes["words"])),
        ends, pa.array(upper), _keys(*nodes["names"], upper), _keys(*nodes["above"], open_parent), pa.array(named[parent], mask=open_parent | (depth == 0)),
    ]
    return pa.RecordBatch.from_arrays(columns, [column.split()[0] for column in _NODE.split(", ")])


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Cut the sorted rows into shards of about ``most`` turns."""
    held, turns = [], 0
    for batch in batches:
        ends = np.cumsum(batch.column("path").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + most - turns, "right")))
            held.append(batch.slice(at, stop - at))
            turns, at = turns + int(ends[stop - 1] - before), stop
            if turns >= most or at < batch.num_rows:
                yield _shard(pa.Table.from_batches(held))
                held, turns = [], 0
    if held:
        yield _shard(pa.Table.from_batches(held))


def _merged(parts: DataFrame) -> DataFrame:
    """The upper nodes of all shards, whole: members, children and the totals of their subtrees."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    same = [F.max(c).alias(c) for c in ("depth", "words", "end", "parent_key")]
    nodes = checkpointed(parts.groupBy("key").agg(F.min("conv_id").alias("conv_id"), *sums, *same))
    below = nodes.groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more")).where("key is not null")
    children = F.col("n_children") + F.coalesce("more", F.lit(0))
    nodes = checkpointed(nodes.join(below, "key", "left").withColumn("n_children", children).drop("more"))
    own_leaf, own_saved = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("words")
    totals = nodes.select("key", F.col("parent_key").alias("above"), (F.col("n_leaves") + own_leaf).alias("n_leaves"), (F.col("saved") + own_saved).alias("saved"))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    for _ in range(int(deepest).bit_length()):
        given = totals.where("above is not null").groupBy(F.col("above").alias("key")).agg(F.sum("n_leaves").alias("l"), F.sum("saved").alias("s"))
        higher = totals.select(F.col("key").alias("above"), F.col("above").alias("next"))
        more = [(F.col(c) + F.coalesce(d, F.lit(0))).alias(c) for c, d in (("n_leaves", "l"), ("saved", "s"))]
        totals = checkpointed(totals.join(given, "key", "left").join(higher, "above", "left").select("key", F.col("next").alias("above"), *more))
    return nodes.drop("n_leaves", "saved").join(totals.drop("above"), "key")


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns", shard_turns: int = SHARD_TURNS) -> Trie:
    """Every different opening of the conversations, from the empty one (depth 0) to whole conversations.

    ``conversations`` has an id (long) and an array of ``role`` and ``text``; a null array or one without elements is a
    conversation without turns. Rows that share an id are separate conversations; other columns are ignored. An empty
    table has no nodes.

    ``nodes``: ``conv_id`` (smallest id of the members, which begin with this opening) and ``depth`` name a node;
    ``parent_conv_id``; ``n_convs`` (members); ``n_children``; ``n_leaves`` (nodes without children in its subtree,
    itself included); ``saved_words``, the words that storing each turn of the subtree once saves against storing it
    for every member; ``end``, the name under which ``ends`` lists the conversations that are this opening, else null.
    """
    text = lambda t, c: F.coalesce(t[c], F.lit(""))
    turn = lambda t: F.struct(
        F.xxhash64(text(t, "role"), text(t, "text")).alias("a"),
        F.xxhash64(F.lit(1), text(t, "text"), text(t, "role")).alias("b"),
        word_count(text(t, "text")).alias("words"),
    )
    empty = F.array().cast("array<struct<a:bigint,b:bigint,words:bigint>>")
    paths = conversations.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.transform(turns_col, turn), empty).alias("path"))
    named = checkpointed(paths.withColumn("end", F.concat_ws(":", F.xxhash64("path"), F.xxhash64(F.lit(1), "path"))))
    different = named.groupBy("end", "path").agg(F.count("*").alias("n"), F.min("id").alias("least"))
    dealt = different.repartitionByRange(F.slice("path", 1, DEALT_TURNS), "end").sortWithinPartitions("path")
    parts = checkpointed(dealt.select("path", "n", "least", "end").mapInArrow(lambda batches: _shards(batches, shard_turns), _NODE))

    upper = checkpointed(_merged(parts.where("upper")))
    columns = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved", "end"]
    waiting = upper.select(*columns, "parent_key").unionByName(parts.where("not upper and parent_key is not null").select(*columns, "parent_key"))
    parents = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    found = waiting.join(parents, "parent_key", "left").unionByName(parts.where("not upper and parent_key is null").select(*columns, "parent_key", "parent_conv_id"))
    nodes = found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_words"), "end")
    return Trie(nodes, named.select(F.col("id").alias("conv_id"), "end"))


def id_digests(ends: DataFrame, group_col: str = "end", id_col: str = "conv_id") -> DataFrame:
    """``digest`` of each group: SHA-256 (lowercase hex) of its distinct ids in ascending order, joined by commas.

    Ids are joined in runs of at most 4,096 first, and the runs stream through the hash, so no group is held at once.
    """
    run = F.shiftright(F.col(id_col).cast("long"), 12)
    joined = F.array_join(F.array_sort(F.collect_set(F.col(id_col).cast("long"))), ",")
    runs = ends.groupBy(F.col(group_col).alias("end"), run.alias("run")).agg(joined.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, state = None, hashlib.sha256()
        for batch in batches:
            names, found = [], []
            for end, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if end == own:
                    state.update(b"," + ids.encode())
                    continue
                if own is not None:
                    names.append(own)
                    found.append(state.hexdigest())
                own, state = end, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(found, pa.string())], ["end", "digest"])
        if own is not None:
            yield pa.RecordBatch.from_arrays([pa.array([own]), pa.array([state.hexdigest()])], ["end", "digest"])

    ordered = runs.repartition("end").sortWithinPartitions("end", "run").select("end", "ids")
    return ordered.mapInArrow(digest, "end string, digest string").withColumnRenamed("end", group_col)
