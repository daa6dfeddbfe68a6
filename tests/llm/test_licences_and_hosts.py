"""Whole licence texts, and what seeds of different number weigh."""

from __future__ import annotations

from carelane.llm import hosts, licenses

# Made up for the test: a file head with the usual layout of the ISC licence.
ISC = """/*
 * Copyright (c) 2020 A. Writer
 *
 * Permission to use, copy, modify, and/or distribute this software for any purpose
 * with or without fee is hereby granted, provided that the above copyright notice
 * and this permission notice appear in all copies.
 *
 * THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
 * REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
 * FITNESS. IN NO EVENT SHALL A. WRITER BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT,
 * OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
 * DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS
 * ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
 */
"""


def _filled(template, optional):
    """A template's wording with its optional parts or without them, and a name in every replaceable place."""
    words, depth = [], 0
    for part in template.wording.split():
        depth += (part == "[") - (part == "]")
        if part.startswith("{"):
            words += ["Some", "Holder"]
        elif part not in "[]" and (optional or not depth):
            words.append(part.upper())
    return words


def test_whole_licence_texts_match_and_changed_wording_does_not(spark):
    texts, want = [ISC, ISC.replace("WITHOUT FEE", "A FEE").replace("without fee", "a fee")], [{"isc-text"}, set()]
    for template in licenses.TEXTS:
        for optional in (True, False):
            words = _filled(template, optional)
            texts.append("Copyright 2020. " + ", ".join(words) + ". More.")
            want.append({template.label})
            for changed in (words[: len(words) // 2] + words[len(words) // 2 + 1 :], [*words[:-1], "else"]):
                texts.append(" ".join(changed))
                want.append(set())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: {m.label for m in r.matches} for r in licenses.find_licenses(docs, licenses.TEXTS).collect()}
    assert [found[i] for i in range(len(texts))] == want


def test_one_blocked_seed_does_not_outweigh_many_trusted_ones(spark):
    # made up for the test: two of ten trusted hosts link to one host, which links to a blocked and to another host
    links = [(f"t{i}.org", "mixed.net") for i in range(2)] + [("mixed.net", "bad.com"), ("mixed.net", "else.net"), ("only.net", "bad.com")]
    urls = [f"http://t{i}.org/" for i in range(10)] + ["http://bad.com/", "http://mixed.net/", "http://only.net/", "http://alone.net/"]
    rules = spark.createDataFrame([("org", "/", "allow"), ("com", "/", "block")], "host string, path string, verdict string")
    judged = hosts.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), spark.createDataFrame(links, "source string, target string"), rules
    )
    found = {r.host: r.verdict for r in judged.collect()}
    assert [found[h] for h in ("mixed.net", "only.net", "alone.net")] == ["allow", "block", "allow"]
