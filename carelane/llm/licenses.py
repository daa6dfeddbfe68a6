"""Find licence wording in texts with templates that mark optional and replaceable regions.

A template is a line of words with two kinds of markup: ``[...]`` may be missing, and ``{n}`` stands for up
to ``n`` words of any kind. It is compiled into an automaton over words that accepts only texts whose
mandatory wording matches exactly, word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

#: Words are runs of digits, letters and everything beyond ASCII; in UTF-8 those are these bytes.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_MARKUP = re.compile(r"\[|\]|\{\d+\}|[^\s\[\]{}]+")


@dataclass(frozen=True)
class Template:
    """Wording that earns a text ``label``."""

    label: str
    wording: str


#: Statements by which a text places itself under a licence.
STATEMENTS = (
    Template("apache-2.0", "licensed under the apache license [ version ] 2 0"),
    Template("cc-by", "licensed under [ a ] [ the ] [ creative commons ] cc by {1} 0"),
    Template("cc-by-nc", "licensed under [ a ] [ the ] [ creative commons ] cc by nc {1} 0"),
    Template("gpl-3.0", "licensed under the [ terms of the ] [ gnu ] general public license [ version ] 3"),
    Template("mit-statement", "released under the [ terms of the ] mit license"),
    Template(
        "mit-grant",
        "permission is hereby granted free of charge to any person obtaining a copy of this software "
        "and [ associated ] documentation [ files ] {4} to deal in the software without restriction",
    ),
    Template(
        "bsd-grant",
        "redistribution and use in source and binary forms with or without modification are permitted "
        "provided that the following conditions are met",
    ),
)


_BSD_SOURCE = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
    "conditions are met [ 1 ] redistributions of source code must retain the above copyright notice this list of conditions and "
    "the following disclaimer [ 2 ] redistributions in binary form must reproduce the above copyright notice this list of "
    "conditions and the following disclaimer in the documentation and or other materials provided with the distribution"
)
_BSD_NAMES = (
    "[ 3 ] neither the {12} may be used to endorse or promote products derived from this software without specific prior "
    "written permission"
)
_BSD_WARRANTY = (
    "this software is provided by {12} as is and any express or implied warranties including but not limited to the implied "
    "warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {12} be liable for any "
    "direct indirect incidental special exemplary or consequential damages including but not limited to procurement of "
    "substitute goods or services loss of use data or profits or business interruption however caused and on any theory of "
    "liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of the use "
    "of this software even if advised of the possibility of such damage"
)

#: Whole licence texts and notices, as they stand at the head of files and in licence files. Who holds the
#: copyright is replaceable, and so are the numbers of clauses; everything else must stand as written.
TEXTS = (
    Template(
        "mit-text",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
        "files the software to deal in the software without restriction including without limitation the rights to use copy "
        "modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software "
        "is furnished to do so subject to the following conditions the above copyright notice and this permission notice "
        "[ including the next paragraph ] shall be included in all copies or substantial portions of the software the software is "
        "provided as is without warranty of any kind express or implied including but not limited to the warranties of "
        "merchantability fitness for a particular purpose and noninfringement in no event shall {12} be liable for any claim "
        "damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with "
        "the software or the use or other dealings in the software",
    ),
    Template("bsd-2-clause", f"{_BSD_SOURCE} {_BSD_WARRANTY}"),
    Template("bsd-3-clause", f"{_BSD_SOURCE} {_BSD_NAMES} {_BSD_WARRANTY}"),
    Template(
        "isc-text",
        "permission to use copy modify and [ or ] distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies the software is provided as is "
        "and {12} disclaims all warranties with regard to this software including all implied warranties of merchantability and "
        "fitness in no event shall {12} be liable for any special direct indirect or consequential damages or any damages "
        "whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other tortious "
        "action arising out of or in connection with the use or performance of this software",
    ),
    Template(
        "apache-2.0-notice",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license "
        "you may obtain a copy of the license at [ http ] [ https ] www apache org licenses license 2 0 unless required by "
        "applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without "
        "warranties or conditions of any kind either express or implied see the license for the specific language governing "
        "permissions and limitations under the license",
    ),
)


@dataclass
class Automaton:
    """Compiled templates. State 0 is the start; ``steps`` are by word, ``any_steps`` take any word."""

    steps: list[dict[bytes, set[int]]] = field(default_factory=lambda: [{}])
    any_steps: list[set[int]] = field(default_factory=lambda: [set()])
    skips: list[set[int]] = field(default_factory=lambda: [set()])
    accepts: dict[int, int] = field(default_factory=dict)
    anchors: set[bytes] = field(default_factory=set)

    def _state(self) -> int:
        for table, empty in ((self.steps, {}), (self.any_steps, set()), (self.skips, set())):
            table.append(empty)
        return len(self.steps) - 1

    def add(self, number: int, wording: str) -> None:
        """Compile one template; it needs a mandatory word, and its markup must be balanced."""
        at, opened, mandatory = self._state(), [], []
        self.skips[0].add(at)
        for part in _MARKUP.findall(wording):
            if part == "[":
                opened.append(at)
            elif part == "]":
                self.skips[opened.pop()].add(at)
            elif part[0] == "{":
                for _ in range(int(part[1:-1])):
                    then = self._state()
                    self.any_steps[at].add(then)
                    self.skips[at].add(then)
                    at = then
            else:
                then = self._state()
                self.steps[at].setdefault(part.encode(), set()).add(then)
                at = then
                if not opened:
                    mandatory.append(part.encode())
        if opened or not mandatory:
            raise ValueError(f"a template needs balanced markup and a mandatory word: {wording!r}")
        self.accepts[at] = number
        self.anchors.add(max(mandatory, key=len))

    def reach(self, states: set[int]) -> set[int]:
        """The states and all that follow from them without a word."""
        found, new = set(states), list(states)
        while new:
            more = self.skips[new.pop()] - found
            found |= more
            new += more
        return found

    def matches(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """``(template, first word, words)`` for every place where a template matches, at its longest."""
        start = self.reach({0})
        first = {w for s in start for w in self.steps[s]}
        free = any(self.any_steps[s] for s in start)
        found = []
        for begin, word in enumerate(words):
            if not free and word not in first:
                continue
            states, at, longest = start, begin, {}
            while at < len(words):
                states = self.reach({t for s in states for t in (*self.steps[s].get(words[at], ()), *self.any_steps[s])})
                if not states:
                    break
                at += 1
                longest |= {self.accepts[s]: at - begin for s in states if s in self.accepts}
            found += [(number, begin, length) for number, length in sorted(longest.items())]
        return found


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = STATEMENTS + TEXTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All places in whole texts where a template's wording stands.

    Returns one row per input row: ``id_col``, ``n_words`` and ``matches``, an array of ``template`` (its
    place in ``templates``), ``label``, ``first_word`` (from 0) and ``words`` (length of the place), in text
    order. A-Z are lower-cased; words are runs of digits, letters and characters beyond ASCII. A null or
    empty text has no words and no matches. Ids are passed on as they are, also null or repeated ones.
    """
    automaton = Automaton()
    for number, template in enumerate(templates):
        automaton.add(number, template.wording)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("template", pa.int32()), ("label", pa.string()), ("first_word", pa.int64()), ("words", pa.int64())]))
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1).cast(pa.large_binary()):
                text = (text.as_py() or b"").lower()
                words = _WORD.findall(text)
                sizes.append(len(words))
                places = automaton.matches(words) if any(a in text for a in automaton.anchors) else []
                found.append([{"template": n, "label": templates[n].label, "first_word": at, "words": size} for n, at, size in places])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, kind)], ["id", "n_words", "matches"])

    schema = (
        f"id {docs.schema[id_col].dataType.simpleString()}, n_words long, "
        "matches array<struct<template: int, label: string, first_word: long, words: long>>"
    )
    return docs.select(id_col, text_col).mapInArrow(scan, schema).withColumnRenamed("id", id_col)
