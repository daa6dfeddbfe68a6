"""Near-duplicate groups of texts: a similarity join along chosen paths.

Every text's set of word shingles selects tokens: under each of some hash functions, the one with the smallest
hash. Two texts select the same token with a chance equal to their Jaccard similarity.

* *Branch.* In each of several independent trees the texts branch by a selected token. A node with too many
  texts branches again, each text by two further tokens that the node picks, so unlike texts part company and
  similar ones stay together somewhere.
* *Compare.* Small nodes are compared exhaustively: first on the selected tokens, then what these can't rule out on the
  whole sets. The same few texts are compared once, however many nodes they share.
* *Repeat.* There are as many trees as it takes to bring linked texts together with the wanted probability.

Near copies of one text can't be told apart by branching. Such a node is compared as it stands, in blocks if it
exceeds a task's share.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.llm.components import connected_components
from carelane.llm.hashing import mix, shingle_sets, text_slices
from carelane.settings import checkpointed

#: Chance that two texts just at the threshold meet in some tree.
RECALL = 0.999999
#: Tokens that each text selects besides those for the first level: for branching further, and for comparing.
SPARE_TOKENS = 56
#: Texts up to which a node is small.
NODE_TEXTS = 2000
#: Texts, by their tokens, and shingles that one task compares at once.
BLOCK_TEXTS = 20_000
BLOCK_SHINGLES = 1_000_000
#: A node stays whole if one child would keep this share of it: its texts are near copies.
ALIKE = 0.75
MOST_LEVELS = 12


def trees_needed(percent: int, recall: float = RECALL) -> int:
    """Trees after which texts of that similarity have met with probability ``recall``, however deep the trees are."""
    same, lost = percent / 100, 0.0
    for _ in range(100):  # the chance that both branches of a node lose the pair, at any depth
        lost = (1 - same + same * lost) ** 2
    return math.ceil(math.log(1 - recall) / math.log(1 - same * (1 - lost)))


def tokens_shared(percent: int, recall: float = RECALL) -> int:
    """How many of the spare tokens two linked texts share at least, but for one in ten of the links that may be lost."""
    same, tail = percent / 100, 0.0
    for many in range(SPARE_TOKENS + 1):
        tail += math.comb(SPARE_TOKENS, many) * same**many * (1 - same) ** (SPARE_TOKENS - many)
        if tail > (1 - recall) / 10:
            return many
    return SPARE_TOKENS


def _selected(values: np.ndarray, sizes: np.ndarray, many: int) -> np.ndarray:
    """A row per text that has shingles: its token with the smallest hash under each of ``many`` functions."""
    factors = mix(np.arange(1, many + 1, dtype=np.uint64)) | np.uint64(1)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    values = mix(values)
    return np.stack([np.minimum.reduceat(values * factor, starts) for factor in factors], 1).view(np.int64)


def _prefixes(sizes: np.ndarray, values: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``(token, text)`` pairs, by token: linked texts share one of these, the rarest of each text's set."""
    text = np.repeat(np.arange(len(sizes)), sizes)
    _, token, often = np.unique(values, return_inverse=True, return_counts=True)
    order = np.lexsort((token, often[token], text))
    rank = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first = order[(rank <= (sizes - -(-percent * sizes // 100))[text]) & (often[token[order]] > 1)]
    first = first[np.argsort(token[first], kind="stable")]
    return token[first], text[first]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` of each range in turn."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def linked_texts(sizes: np.ndarray, values: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between the texts of one node that connect whatever is linked in it.

    ``values`` holds the texts' ascending sets one after another. Texts are reached from each other along links, and
    a text that was reached is not compared with another such text, so a group of copies takes one comparison each.
    """
    starts, found = np.cumsum(sizes) - sizes, []
    rest = np.ones(len(sizes), bool)
    indexed = 0
    reached: list[int] = []
    while True:
        left = int(rest.sum())
        if not left:
            return found
        if not reached:
            first = int(np.argmax(rest))
            rest[first] = False
            reached.append(first)
        if not indexed or 2 * left < indexed:  # texts that were reached since then would be looked up in vain
            known = np.flatnonzero(rest)
            known = np.append(known, reached)
            token, text = _prefixes(sizes[known], values[_ranges(starts[known], sizes[known])], percent)
            text, indexed = known[text], max(left, 1)
            edges = np.flatnonzero(np.append(True, token[1:] != token[:-1])) if len(token) else np.zeros(0, np.int64)
            many = np.diff(np.append(edges, len(token)))
            by_text = np.argsort(text, kind="stable")
            entry = np.repeat(np.arange(len(edges)), many)[by_text]
            bounds = np.searchsorted(text[by_text], np.arange(len(sizes) + 1))
        x = reached.pop()
        own_entries = entry[bounds[x] : bounds[x + 1]]
        near = np.unique(text[_ranges(edges[own_entries], many[own_entries])])
        near = near[rest[near] & (100 * np.minimum(sizes[near], sizes[x]) >= percent * np.maximum(sizes[near], sizes[x]))]
        if not len(near):
            continue
        own, other = values[starts[x] : starts[x] + sizes[x]], values[_ranges(starts[near], sizes[near])]
        same = own[np.minimum(np.searchsorted(own, other), len(own) - 1)] == other
        shared = np.add.reduceat(same.astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
        near = near[100 * shared >= percent * (sizes[near] + sizes[x] - shared)]
        rest[near] = False
        reached += near.tolist()
        found += [(int(y), x) for y in near]


def _different(members: DataFrame) -> DataFrame:
    """``(node, texts, size)`` of the nodes with more than one text; of nodes with the same texts, one."""
    marks = [F.bit_xor(F.xxhash64("id", F.lit(k))).alias(f"mark{k}") for k in (0, 1)]
    nodes = members.groupBy("node").agg(F.count("*").alias("texts"), F.sum("n").alias("size"), *marks).where("texts > 1")
    return checkpointed(nodes.groupBy("texts", "size", "mark0", "mark1").agg(F.min("node").alias("node")).select("node", "texts", "size"))


def _blocks(members: DataFrame) -> DataFrame:
    """``(id, node)`` with nodes divided so that every two of a node's ``blocks`` meet in one of the new nodes."""
    mine = F.pmod(F.xxhash64("id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    cell = F.xxhash64("node", F.least("mine", "other"), F.greatest("mine", "other"))
    return members.select("id", "node", mine.alias("mine"), other).select("id", cell.alias("node"))


def _nodes(sets: DataFrame, trees: int) -> DataFrame:
    """``(id, node, blocks)``: the texts of every node that is to be compared, in that many blocks."""
    tree = F.posexplode("tokens").alias("tree", "token")
    members = sets.select("id", "n", tree).select("id", "n", F.xxhash64("tree", "token").alias("node"))
    ready, level = None, 0
    while True:
        nodes = _different(members)
        crowded = members.join(nodes.where(F.col("texts") > NODE_TEXTS).select("node", "texts"), "node")
        level += 1
        picks = [F.pmod(F.xxhash64("node", F.lit(level)) + k * (SPARE_TOKENS // 2), F.lit(SPARE_TOKENS)).cast("int") for k in (0, 1)]
        branches = crowded.join(sets.select("id", "spare"), "id").select("node", "texts", "id", "n", "spare", F.explode(F.array(*picks)).alias("pick"))
        branches = branches.select("node", "texts", "id", "n", "pick", F.element_at("spare", F.col("pick") + 1).alias("token"))
        counts = branches.groupBy("node", "texts", "pick", "token").agg(F.count("*").alias("kept"))
        parted = counts.groupBy("node", "texts").agg(F.max("kept").alias("kept")).where(F.col("kept") < ALIKE * F.col("texts")).select("node")
        parted = checkpointed(parted.limit(0) if level > MOST_LEVELS else parted)
        blocks = F.ceil(F.col("texts") / BLOCK_TEXTS).cast("long").alias("blocks")
        here = members.join(nodes.join(parted, "node", "left_anti").select("node", blocks), "node").select("id", "node", "blocks")
        ready = here if ready is None else ready.unionByName(here)
        if parted.isEmpty():
            return ready
        members = checkpointed(branches.join(parted, "node", "left_semi").select("id", "n", F.xxhash64("node", "pick", "token").alias("node")))


def _likely(nodes: DataFrame, sets: DataFrame, shared: int) -> DataFrame:
    """``(id, node, blocks)``: the nodes' texts again, parted where no two texts share that many of their spare tokens."""

    def part(table: pa.Table) -> pa.Table:
        table = table.sort_by([("node", "ascending"), ("id", "ascending")])
        node, ids = table["node"].to_numpy(), table["id"].to_numpy()
        spare = table["spare"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        first = np.full(len(ids), -1)
        edges = np.append(np.flatnonzero(np.append(True, node[1:] != node[:-1])), len(node))
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            rest = np.arange(low, high)
            while len(rest) > 1:
                start, reached, rest = rest[0], [rest[0]], rest[1:]
                while reached and len(rest):
                    near = (spare[rest] == spare[reached.pop()]).sum(1) >= shared
                    first[rest[near]], first[start] = start, start if near.any() else first[start]
                    reached += rest[near].tolist()
                    rest = rest[~near]
        some = first >= 0
        return pa.table({"id": ids[some], "node": node[some], "first": ids[first[some]]})

    dealt = _blocks(nodes)
    bins = max(64, nodes.count() // BLOCK_TEXTS)
    signed = dealt.join(sets.select("id", "spare"), "id").withColumn("group", F.pmod(F.xxhash64("node"), F.lit(bins)))
    parts = signed.groupBy("group").applyInArrow(part, "id long, node long, first long").select("id", F.xxhash64("node", "first").alias("node"))
    parts = checkpointed(parts.join(sets.select("id", "n"), "id"))
    blocks = F.ceil(F.col("size") / BLOCK_SHINGLES).cast("long")
    whole = _different(parts).select("node", F.when(F.col("texts") > 2, blocks).otherwise(1).alias("blocks"))
    return parts.join(whole, "node").select("id", "node", "blocks")


def _links(docs: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` inside the nodes; the sets are made from the whole texts again."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                values, sizes = shingle_sets(data, offsets, width)
                part, ends = batch.slice(first, len(sizes)), np.cumsum(sizes)
                packed = pa.array([values[end - size : end].tobytes() for size, end in zip(sizes, ends, strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), packed], ["id", "nodes", "shingles"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("node", "ascending"), ("id", "ascending")])
        node, ids, packed = table["node"].to_numpy(), table["id"].to_numpy(), table["shingles"].combine_chunks()
        edges = np.append(np.flatnonzero(np.append(True, node[1:] != node[:-1])), len(node))
        found = []
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            held = [np.frombuffer(x.as_py(), np.uint64) for x in packed[low:high]]
            found += [(ids[low + a], ids[low + b]) for a, b in linked_texts(np.array([len(x) for x in held]), np.concatenate(held), percent)]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    dealt = _blocks(nodes)
    texts = docs.join(dealt.groupBy("id").agg(F.collect_set("node").alias("nodes")), "id")
    bins = F.lit(max(64, dealt.count() // NODE_TEXTS))
    held = texts.mapInArrow(sets, "id long, nodes array<long>, shingles binary").select("id", F.explode("nodes").alias("node"), "shingles")
    return held.withColumn("group", F.pmod(F.xxhash64("node"), bins)).groupBy("group").applyInArrow(compare, "a long, b long")


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80, recall: float = RECALL
) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of ``percent`` or more, directly or through others.

    Returns one row per input row: ``id_col``, ``n_shingles`` (size of its set) and ``component_id``, the smallest id
    reachable through links. Each link is confirmed on the whole sets; ``recall`` is the chance to find one just at the
    threshold, and links of more similar texts are found more surely.

    Words are runs without ASCII white space, with A-Z lower-cased; a text of fewer than ``width`` words has its
    whole sequence as its one shingle. A null, empty or blank text has none and is a group of its own. Ids are long;
    rows that share an id count as one text for links. A row without an id can take a group's id but gives none. Other
    columns are ignored. An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    trees = trees_needed(percent, recall)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                values, sizes = shingle_sets(data, offsets, width)
                ends = np.cumsum(sizes)
                sums = [np.append(np.uint64(0), np.cumsum(mix(values + np.uint64(k)))) for k in (1, 2**61)]
                marks = [pa.array((x[ends] - x[ends - sizes]).view(np.int64)) for x in sums]
                tokens = np.zeros((len(sizes), trees + SPARE_TOKENS), np.int64)
                if len(values):
                    tokens[sizes > 0] = _selected(values, sizes, tokens.shape[1])
                # Within a node half of a spare token tells texts apart.
                parts = (tokens[:, :trees], (tokens[:, trees:] >> 32).astype(np.int32))
                lists = [pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * x.shape[1], x.ravel()) for x in parts]
                columns = [batch.column(0).slice(first, len(sizes)), pa.array(sizes), *marks, *lists]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "h1", "h2", "tokens", "spare"])

    texts = checkpointed(docs.mapInArrow(measure, "id long, n long, h1 long, h2 long, tokens array<long>, spare array<int>"))
    selected = [F.max(c).alias(c) for c in ("tokens", "spare")]
    sets = checkpointed(texts.where("n > 0 and id is not null").groupBy("n", "h1", "h2").agg(F.min("id").alias("id"), *selected))
    likely = checkpointed(_likely(checkpointed(_nodes(sets, trees)), sets, tokens_shared(percent, recall)))
    groups = connected_components(_links(docs, likely, width, percent)).toDF("id", "component")
    named = sets.select("n", "h1", "h2", "id").join(groups, "id", "left").select("n", "h1", "h2", F.coalesce("component", "id").alias("component"))
    return texts.select("id", "n", "h1", "h2").join(named, ["n", "h1", "h2"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
