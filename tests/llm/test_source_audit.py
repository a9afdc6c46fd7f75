"""The divergence audit of sources against a plain count in exact Python integers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelstats.llm import source_audit
from reelstats.llm.source_audit import audit_sources

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(docs, top):
    """All rows of the audit of (text, lang, source) tuples."""
    groups, found_in = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((t or "", g or "", s or "") for t, g, s in docs):
        words = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORD.findall(text)]
        groups[lang, source].update(words)
        found_in[lang].update(set(words))
    rows = set()
    for lang in found_in:
        kept = [t for t, n in found_in[lang].items() if n >= 3]
        own = {s: c for (g, s), c in groups.items() if g == lang}
        whole = sum(own.values(), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        q = shares(whole)
        by_source = {s: shares(c) for s, c in own.items()}
        for s, p in by_source.items():
            pairs = {o: sum((p[t] - r[t]) ** 2 // r[t] for t in kept) for o, r in by_source.items() if o != s}
            terms = {t: (p[t] - q[t]) ** 2 // q[t] for t in kept if own[s][t] and p[t] > q[t]}
            for part, values, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:limit]
                rows |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)}
    return rows


def made_up_documents():
    rng = np.random.default_rng(8)
    pool = ["The", "the", "CAT", "cat's", "dog-house", "été", "ÉTÉ", "汉字", "x1y", " gap ", "tab\tend", "İ", "\x00nul", *(f"{'abcdefgh'[i % 8]}{'klmnop'[i % 6]}" for i in range(40))]
    docs = [(" ".join(rng.choice(pool, rng.integers(0, 60))), str(rng.choice(["en", "de"])), f"s{rng.zipf(1.6) % 9}") for _ in range(300)]
    return docs + docs[:20] + [(None, None, None), ("", "fr", "empty"), ("alone", "fr", None), (" \n", "en", "blank"), ("word " * 5000, "en", "s1"), (None, "en", "s2")]


@pytest.mark.parametrize("block", [512, 3])
def test_audit_equals_a_plain_count(spark, monkeypatch, block):
    monkeypatch.setattr(source_audit, "SOURCE_BLOCK", block)
    monkeypatch.setattr(source_audit, "SHARD_ROWS", 40 * block)
    docs = made_up_documents()
    table = spark.createDataFrame([(i, *d, "clash", 1) for i, d in enumerate(docs)], "doc_id long, text string, lang string, source string, term string, n int")
    rows = [tuple(r) for r in audit_sources(table, top_terms=12).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_audit(docs, 12)


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(source_audit, "SLICE_BYTES", 7)
    pieces = list(source_audit.text_words("One twothreefour, five 66 Été".encode()))
    assert len(pieces) > 1 and [w.decode() for p in pieces for w in p] == ["one", "twothreefour", "five", "Été"]


def test_an_empty_table_has_no_rows(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
