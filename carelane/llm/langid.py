"""Identify languages with interpolated Kneser-Ney models over characters.

Every language gets a model of its four-character sequences, with discounted counts, and continuation
counts for shorter ones. The sequences of all languages stand in sorted arrays of 64-bit keys beside their
probabilities, so scoring a text is a binary search for each character. The language with the lowest
cross-entropy per character wins. A text is rejected if it fits worse than the training texts do while they are
held back from learning, each of them once; each stretch of it may fit another language, so a text in two known languages stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
DISCOUNT = 0.75
#: Texts of each language that a model learns from, about.
TRAINING_TEXTS = 3000
#: Parts of the training texts; each is held back in turn to calibrate the rejection.
PARTS = 5
#: Characters that are fitted by one language, whichever is best.
STRETCH = 64
#: A text may always be so many (robust) standard deviations above the typical text, however alike those held back are.
LEAST_DEVIATIONS = 8.0
UNDETERMINED = "und"

_SPACE = 32
_LETTERS = np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else _SPACE for c in range(2**16)], np.uint64)
_BEYOND = 2**16 - 1


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The last four characters up to each place, packed into 64 bits, and their number per text.

    Letters are lower-cased; anything between them is one space, and so is a text's start. A text without
    letters has none.
    """
    parts = [f" {t or ''}".encode("utf-32-le", "surrogatepass") for t in texts]
    sizes = np.array([len(p) // 4 for p in parts], np.int64)
    codes = np.frombuffer(b"".join(parts), np.uint32)
    chars = _LETTERS[np.minimum(codes, _BEYOND)]
    for code in np.unique(codes[codes >= _BEYOND]):
        chars[codes == code] = _BEYOND if chr(code).isalpha() else _SPACE
    text = np.repeat(np.arange(len(sizes)), sizes)
    first = np.append(True, text[1:] != text[:-1])[: len(text)]
    keep = (chars != _SPACE) | first
    keep[1:] |= chars[:-1] != _SPACE
    chars, text, first = chars[keep], text[keep], first[keep]
    starts = np.flatnonzero(first)
    place = np.arange(len(chars)) - np.repeat(starts, np.diff(np.append(starts, len(chars))))
    grams = chars.copy()
    for back in range(1, ORDER):
        earlier = np.full(len(chars), _SPACE, np.uint64)
        earlier[back:] = chars[:-back] if back < len(chars) else earlier[back:]
        grams |= np.where(place >= back, earlier, np.uint64(_SPACE)) << np.uint64(16 * back)
    grams, text = grams[place > 0], text[place > 0]
    return grams, np.bincount(text, minlength=len(sizes))


def _suffix(grams: np.ndarray, order: int) -> np.ndarray:
    return grams & np.uint64(2 ** (16 * order) - 1)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return at, table[at] == keys if len(table) else np.zeros(len(keys), bool)


@dataclass
class LanguageModels:
    """Sorted keys and probabilities of all languages, by length of the sequence."""

    languages: list[str]
    grams: list[np.ndarray]  # by order from 1: sequences that some language has, ascending
    chances: list[np.ndarray]  # a row for each of them, a column for each language
    contexts: list[np.ndarray]
    weights: list[np.ndarray]  # of the shorter sequence's probability, after each context
    typical: np.ndarray | None = None  # bits per character of each language's texts
    slack: np.ndarray | None = None  # how many more a very long text may have

    def chance(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Probability of each sequence's last character after the others, in every language."""
        if order == 0:
            return np.full((len(grams), len(self.languages)), 1 / 2**16, np.float32)
        own = _suffix(grams, order)
        at, known = _find(self.grams[order - 1], own)
        out = self.chances[order - 1][at] if len(self.grams[order - 1]) else np.zeros((len(grams), len(self.languages)), np.float32)
        if not known.all():
            out[~known] = self._weight(own[~known], order) * self.chance(own[~known], order - 1)
        return out

    def _weight(self, grams: np.ndarray, order: int) -> np.ndarray:
        at, known = _find(self.contexts[order - 1], grams >> np.uint64(16))
        return np.where(known[:, None], self.weights[order - 1][at], np.float32(1)) if len(known) and len(self.contexts[order - 1]) else np.ones((len(grams), 1), np.float32)

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bits per character in every language, those with each stretch in its best one, and the number of characters."""
        grams, sizes = _grams(texts)
        bits = -np.log2(self.chance(grams))
        place = np.arange(len(grams)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        text = np.repeat(np.arange(len(sizes)), -(-sizes // STRETCH))
        total, best = np.zeros((len(sizes), len(self.languages))), np.zeros(len(sizes))
        if len(grams):
            stretches = np.add.reduceat(bits, np.flatnonzero(place % STRETCH == 0), axis=0, dtype=np.float64)
            np.add.at(total, text, stretches)
            best = np.bincount(text, stretches.min(1), len(sizes))
        count = np.maximum(sizes, 1)
        return total / count[:, None], best / count, sizes

    def calibrate(self, column: np.ndarray, bits: np.ndarray, sizes: np.ndarray) -> None:
        """Set the limits from held-back texts: their language's column, bits with stretches, and sizes.

        The farthest text of a language above its median, for its length, sets the slack. A language without such
        texts gets the widest limits of the others.
        """
        self.typical, self.slack = np.full((2, len(self.languages)), np.nan)
        for language in np.unique(column):
            own = column == language
            self.typical[language] = np.median(bits[own])
            above = (bits[own] - self.typical[language]) / _widening(sizes[own])
            self.slack[language] = max(above.max(), LEAST_DEVIATIONS * 1.4826 * np.median(np.abs(above)))
        for limits, unknown in ((self.typical, 16.0), (self.slack, 0.0)):
            limits[np.isnan(limits)] = np.nanmax(limits) if len(column) else unknown

    def limit(self, sizes: np.ndarray) -> np.ndarray:
        """The bits per character above which a text of each size is rejected, by language."""
        return self.typical + self.slack * _widening(sizes)[:, None]


def _widening(sizes: np.ndarray) -> np.ndarray:
    """How much farther than a very long text one of each size may be: a name or number weighs more in a short text."""
    return 1 + STRETCH / np.maximum(sizes, 1)


def _together(grams: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sequences, ascending, and how often each occurs."""
    grams, place = np.unique(grams, return_inverse=True)
    return grams, np.bincount(place, times, len(grams))


def _fit(languages: list[str], counts: list[tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
    model = LanguageModels(languages, [], [], [], [])
    # Below the full length, a sequence counts once for each different character before it.
    by_order = [counts]
    for order in range(ORDER - 1, 0, -1):
        by_order.insert(0, [np.unique(_suffix(grams, order), return_counts=True) for grams, _ in by_order[0]])
    for order, tables in enumerate(by_order, 1):
        grams = np.unique(np.concatenate([g for g, _ in tables]))
        contexts = np.unique(grams >> np.uint64(16))
        seen = np.zeros((len(grams), len(languages)), np.float32)
        weights = np.ones((len(contexts), len(languages)), np.float32)
        for column, (own, count) in enumerate(tables):
            context = np.searchsorted(contexts, own >> np.uint64(16))
            total = np.bincount(context, count, len(contexts))
            kinds = np.bincount(context, minlength=len(contexts))
            seen[np.searchsorted(grams, own), column] = (count - DISCOUNT) / total[context]
            weights[:, column] = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
        model.contexts.append(contexts)
        model.weights.append(weights)
        lower = model.chance(grams, order - 1)
        model.grams.append(grams)
        model.chances.append(seen + model._weight(grams, order) * lower)
    return model


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModels:
    """Learn every language that ``lang_col`` names, from about ``TRAINING_TEXTS`` whole texts of each.

    Rows without a language or text are left out. The texts are chosen by a hash of their ids, the
    sequences are counted on the cluster, and the model grows with the languages, not with the table. To
    calibrate the rejection, each of ``PARTS`` parts of the texts is measured by a model of the other parts.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {row[0]: row[1] for row in known.groupBy(lang_col).count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModels([], [np.zeros(0, np.uint64)] * ORDER, [np.zeros((0, 0), np.float32)] * ORDER, [], [])
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, TRAINING_TEXTS / counts[lang])])
    unit = F.pmod(F.xxhash64(id_col, F.lit("language")), F.lit(2**31)) / 2**31
    part = F.pmod(F.xxhash64(text_col), F.lit(PARTS))  # copies are held back together
    sample = known.where(unit < share[F.col(lang_col)]).select(F.col(lang_col).alias("lang"), part.alias("part"), F.col(text_col).alias("text"))

    def by_kind(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list[str]]]:
        """The texts of each language (its column) and part."""
        kinds = np.array([languages.index(x) for x in batch.column(0).to_pylist()], np.int64) * PARTS + batch.column(1).to_numpy()
        for kind in np.unique(kinds):
            yield int(kind) // PARTS, int(kind) % PARTS, batch.column(2).take(pa.array(np.flatnonzero(kinds == kind))).to_pylist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, part, texts in (own for batch in batches for own in by_kind(batch)):
            grams, times = np.unique(_grams(texts)[0], return_counts=True)
            same = [pa.array(np.full(len(grams), x)) for x in (lang, part)]
            yield pa.RecordBatch.from_arrays([*same, pa.array(grams.view(np.int64)), pa.array(times)], ["lang", "part", "gram", "n"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, part, texts in (own for batch in batches for own in by_kind(batch)):
            if not learned[part, lang]:
                continue
            for first in range(0, len(texts), step := _texts_at_once(languages)):
                _, bits, sizes = others[part].entropies(texts[first : first + step])
                yield pa.RecordBatch.from_arrays([*map(pa.array, (np.full(len(bits), lang), bits, sizes))], ["lang", "bits", "size"])

    table = sample.mapInArrow(count, "lang long, part long, gram long, n long").groupBy("lang", "part", "gram").agg(F.sum("n").alias("n")).toArrow()
    langs, parts, grams, times = (table[name].to_numpy() for name in table.column_names)
    grams = grams.view(np.uint64)

    def fit(use: np.ndarray) -> LanguageModels:
        return _fit(languages, [_together(grams[own], times[own]) for own in (use & (langs == i) for i in range(len(languages)))])

    others = [fit(parts != part) for part in range(PARTS)]
    learned = np.array([[((parts != part) & (langs == i)).any() for i in range(len(languages))] for part in range(PARTS)])
    held = sample.mapInArrow(measure, "lang long, bits double, size long").where("size > 0").toArrow()
    model = fit(np.ones(len(parts), bool))
    model.calibrate(*(held[name].to_numpy() for name in held.column_names))
    return model


def _texts_at_once(languages: list[str]) -> int:
    return max(1, 256 // max(len(languages), 4))


def language(model: LanguageModels, text: Column | str) -> Column:
    """The language of each whole text, as a struct of four fields.

    ``language`` is ``und`` for a null text, one without letters, or if no language was learned; ``score`` (0
    to 1) says how clearly the language wins; ``bits`` is the cross-entropy per character; ``accepted`` says
    whether the text reads like the learned languages, by the limits from held-back texts, and is false for ``und``.
    """
    step = _texts_at_once(model.languages)

    @F.arrow_udf("language string, score double, bits double, accepted boolean")
    def judge(texts: pa.Array) -> pa.Array:
        found = []
        for first in range(0, len(texts), step):
            part = texts.slice(first, step).to_pylist()
            if not model.languages:
                found.append(([UNDETERMINED] * len(part), *np.zeros((2, len(part))), np.zeros(len(part), bool)))
                continue
            bits, fit, sizes = model.entropies(part)
            best, rows = bits.argmin(1), np.arange(len(part))
            ahead = (bits - bits[rows, best][:, None]) * np.minimum(sizes, 64)[:, None]
            names = [model.languages[b] if n else UNDETERMINED for b, n in zip(best, sizes, strict=True)]
            fits = (sizes > 0) & (fit <= model.limit(sizes)[rows, best])
            found.append((names, np.where(sizes > 0, 1 / np.exp2(-ahead).sum(1), 0.0), bits[rows, best], fits))
        kinds = {"language": pa.string(), "score": pa.float64(), "bits": pa.float64(), "accepted": pa.bool_()}
        columns = [pa.array([x for part in found for x in part[i]], kind) for i, kind in enumerate(kinds.values())]
        return pa.StructArray.from_arrays(columns, list(kinds))

    return judge(text)
