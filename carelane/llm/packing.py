"""Pack tokenised documents into fixed-length training sequences, best fit first.

*Tokens.* Every document becomes token ids plus an end id; only documents above the capacity are cut.

*Best fit in bulk rounds.* Pieces of one length are interchangeable, and so are sequences with one gap. A
round takes all pieces of the next smaller length at once and sweeps the gaps upward from the smallest one
that fits; ranks settle which piece takes which gap; the gaps shrink; what is left opens new sequences. A
round works on runs of equal gaps, so the plan depends on the distinct lengths (4,096 at most for that
capacity), not on how many documents there are. The cluster counts the lengths, ranks the pieces within a
length and joins them with the plan.
"""

from __future__ import annotations

import bisect
import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelane.settings import checkpointed

#: Parts of words whose ids a worker remembers; beyond that it starts anew.
REMEMBERED_PARTS = 300_000
#: Bytes of text that a worker tokenises at once; a longer text is handled alone.
SLICE_BYTES = 2_000_000
#: Latin letters, then ASCII marks without the apostrophe: these are tokenised apart from each other.
_PLAIN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]*)(?P<marks>[!-&(-/:-@\[-`{-~]*)$"
_WORD_END = "</w>"


def _spans(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``first[i], first[i] + 1, ...`` for ``size[i]`` places, one span after another."""
    return np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)


class WordTokenizer:
    """Ids of texts from a tokenizer that lower-cases, splits at white space and marks word ends.

    Such a tokenizer treats each word alone. Arrow splits a batch of texts into words, and its different words into
    letters and the marks behind them; parts that are new are tokenised, and the ids of all words are gathered.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(_WORD_END)]] = True
        self._forget()

    def _forget(self) -> None:
        self.parts = {"": 0}
        self.ids, self.first = np.zeros(0, np.uint32), np.zeros(2, np.int64)  # all parts' ids, and where each part's begin

    def _tokenise(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, parts: list[str], apart: set[str]) -> None:
        """Tokenise new parts, many at a time but for those in ``apart``, which may be no word or several."""
        plain, found, sizes = [part for part in parts if part not in apart], [self.ids], []
        parts = plain + [part for part in parts if part in apart]
        for at in range(0, len(plain), 1000):
            ids = self._tokenise(" ".join(plain[at : at + 1000]))
            found.append(ids)
            sizes.append(np.diff(np.flatnonzero(self.ends[ids]) + 1, prepend=0))
        each = [self._tokenise(part) for part in parts[len(plain) :]]
        sizes = np.concatenate([*sizes, np.array([len(x) for x in each], np.int64)])
        self.parts |= zip(parts, range(len(self.parts), len(self.parts) + len(parts)), strict=True)
        self.ids, self.first = np.concatenate(found + each), np.append(self.first, self.first[-1] + np.cumsum(sizes))

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these words one after another, and how many each has."""
        split = pc.extract_regex(words, _PLAIN)
        letters, marks = (pc.fill_null(pc.struct_field(split, k), "") for k in (0, 1))
        letters = pc.if_else(split.is_valid(), pc.utf8_lower(letters), words)  # a word of another kind is one part
        numbered = pa.concat_arrays([letters, marks]).dictionary_encode()
        different = numbered.dictionary.to_pylist()
        if len(self.parts) + len(different) > REMEMBERED_PARTS:
            self._forget()
        unknown = [part for part in different if part not in self.parts]
        if unknown:
            self._learn(unknown, set(words.filter(split.is_null()).to_pylist()))
        number = np.fromiter(map(self.parts.__getitem__, different), np.int64, len(different))[numbered.indices.to_numpy()]
        number = number.reshape(2, -1).T.ravel()
        size = self.first[number + 1] - self.first[number]
        return self.ids[_spans(self.first[number], size)], size.reshape(-1, 2).sum(1)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, each text's followed by ``end_id``, and how many each has."""
        words = pc.split_pattern(pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), "\n", " "), " ")
        numbered = words.flatten().dictionary_encode()
        known, size = self._word_ids(numbered.dictionary)
        number = numbered.indices.to_numpy()
        ids = known[_spans((np.cumsum(size) - size)[number], size[number])]
        before = np.append(0, np.cumsum(size[number]))
        ends = before[np.cumsum(words.value_lengths().to_numpy())]
        return np.insert(ids, ends, np.uint32(end_id)), np.diff(ends, prepend=0) + 1


@functools.lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One for each worker, so that what is learned in one task is known in the next."""
    return WordTokenizer(definition)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows (id, text) with a bounded amount of text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        stop = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE_BYTES, "right"))
        yield batch.slice(at, max(stop, at + 1) - at)
        at = max(stop, at + 1)


def token_pieces(
    docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 4096, end_id: int = 1, with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenise whole texts and cut those above ``capacity``.

    Returns one row per piece: ``id_col``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers) and, if asked for, ``ids``
    as such bytes. A null text is an empty one, whose only id is ``end_id``. Other columns are ignored.
    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names; it is read here and
    sent to the workers.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for part in (part for batch in batches for part in _slices(batch)):
            ids, sizes = tokenizer.encode(part.column(1), end_id)
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(sizes[row] - piece * capacity, capacity)
            edges = np.append(0, np.cumsum(length))
            held = memoryview(ids.astype("<u4")).cast("B")
            crc = [zlib.crc32(held[4 * a : 4 * b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
            columns = [part.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (piece * capacity, length, crc))]
            if with_ids:
                columns.append(pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(4 * edges), pa.py_buffer(held)]).cast(pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids)
        pa.default_memory_pool().release_unused()  # the worker outlives this task

    schema = f"id {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(id_col, text_col).mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit for ``counts`` pieces of each length: runs ``(length, first rank, pieces, first sequence, offset)``.

    A run puts pieces with consecutive ranks at one offset of consecutive sequences.
    """
    runs, opened = [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: runs of sequences (first, how many)
    sizes: list[int] = []  # the gaps in use, ascending

    def leave(gap: int, first: int, many: int) -> None:
        if gap and gap not in gaps:
            bisect.insort(sizes, gap)
        if gap:
            gaps.setdefault(gap, []).append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left and (at := bisect.bisect_left(sizes, length)) < len(sizes):
            gap = sizes[at]
            first, many = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            use = min(many, left)
            runs.append((length, rank, use, first, capacity - gap))
            leave(gap - length, first, use)
            if many > use:
                leave(gap, first + use, many - use)
            rank, left = rank + use, left - use
        full, rest = divmod(left, capacity // length)
        for each, many in ((capacity // length, full), (rest, 1)):
            if each and many:
                runs += [(length, rank + k * many, many, opened, k * length) for k in range(each)]
                leave(capacity - each * length, opened, many)
                rank, opened = rank + each * many, opened + many
    return runs


def pack(pieces: DataFrame, capacity: int = 4096, length_col: str = "length", stored: bool = True) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` so that pieces fill as few sequences of ``capacity`` as best fit finds.

    Lengths are between 1 and ``capacity``. Offsets in a sequence start at 0 and leave no gap. An empty table
    gives an empty result. The pieces are needed twice: they are ``stored`` for that, or else computed again, which
    saves disk where they carry their ids and must give the same rows each time. Other columns stay as they are, but
    ``sequence_id`` and ``offset`` are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    pieces = checkpointed(pieces) if stored else pieces
    salted = pieces.select(F.struct("*").alias("row"), F.col(length_col).alias("length"), F.pmod(F.xxhash64(*pieces.columns), F.lit(1024)).alias("salt"))
    counts = salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    lengths = {row[0]: row[1] for row in counts.groupBy("length").agg(F.sum("n")).collect()}
    runs = np.array(sorted(plan_sequences(lengths, capacity)), np.int64).reshape(-1, 5)
    starts = (runs[:, 0] << 48) + runs[:, 1]

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = (x.to_numpy(zero_copy_only=False) for x in (length, rank))
        at = np.searchsorted(starts, (length << 48) + rank, "right") - 1
        return pa.StructArray.from_arrays([pa.array(runs[at, 3] + rank - runs[at, 1]), pa.array(runs[at, 4])], ["sequence_id", "offset"])

    within = F.row_number().over(Window.partitionBy("length", "salt").orderBy("row")) - 1
    ranked = salted.withColumn("within", within).join(firsts, ["length", "salt"])
    placed = ranked.withColumn("place", place(F.col("length"), F.col("first") + F.col("within")))
    return placed.select("row.*", "place.sequence_id", "place.offset")
