"""Byte-pair encoding with word ends: pre-tokens, and rank-synchronous merging in numpy.

``PreTokenizer`` and ``RankMerger`` read a tokenizer file of the kind whose
normaliser composes (NFC) and lower-cases, whose pre-tokens are contractions,
letter runs, single digits and symbol runs, and whose last symbol of a
pre-token carries ``</w>``.
"""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np
import regex

from reelstats.llm.words import ragged_take

WORD_BPE = "word_bpe_49k.json"
NEVER = np.iinfo(np.int32).max
# Contractions, letter runs, single digits and symbol runs, as the tokenizer file's split pattern has them.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Words hold no ASCII white space, so these characters are free to mark word ends and special tokens.
WORD_END, SPECIAL_MARKS = "\n", "\t\r\v\f"


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the word tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE)


def read_definition(path: str | None = None) -> str:
    """The tokenizer file's text: of fixed size, so that tasks can carry it and executors need no such file."""
    with open(tokenizer_path(path), encoding="utf-8") as f:
        return f.read()


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class PreTokenizer:
    """Splits words into the pre-tokens that the tokenizers library would merge within."""

    def __init__(self, definition: dict):
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        if len(self.special) > len(SPECIAL_MARKS):
            raise ValueError(f"at most {len(SPECIAL_MARKS)} added tokens are supported")
        self.marks = dict(zip(SPECIAL_MARKS, self.special.values()))
        self.pattern = regex.compile(f"[{WORD_END}{SPECIAL_MARKS}]|{PRE_TOKEN}")

    def split(self, words: list[str]) -> list[str]:
        """Pre-tokens of all words in order: a mark for each special token, ``WORD_END`` after each word."""
        joined = WORD_END.join(words) + WORD_END
        for mark, content in zip(SPECIAL_MARKS, self.special):
            joined = joined.replace(content, mark)
        # Lower-casing goes letter by letter, without the final form of sigma.
        joined = unicodedata.normalize("NFC", joined).replace("Σ", "σ").lower()
        return self.pattern.findall(joined)


class RankMerger:
    """Merges many pre-tokens at once: in each step every sequence applies its lowest-ranked pair."""

    def __init__(self, definition: dict):
        vocab, merges = definition["model"]["vocab"], definition["model"]["merges"]
        end = definition["model"]["end_of_word_suffix"]
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int32)
        self.last = np.array([vocab[s + end] for s in symbols], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def merge(self, tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(surviving symbols of each non-empty pre-token, their ids one after another)."""
        if not tokens:
            return np.zeros(0, np.int64), np.zeros(0, np.int32)
        raw = [t.encode() for t in tokens]
        data = np.frombuffer(b"".join(raw), np.uint8)
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        ids, ends = self.inner[data], np.cumsum(lengths) - 1
        ids[ends] = self.last[data[ends]]
        rank = np.full(len(ids), NEVER, np.int32)
        # Few pairs of single bytes exist, so that each is looked up once.
        pair = ids[:-1].astype(np.int64) * self.size + ids[1:]
        known, back = np.unique(pair, return_inverse=True)
        rank[:-1] = self._rank(known // self.size, known % self.size)[back]
        rank[ends] = NEVER
        own, done = np.arange(len(tokens)), []
        while len(own):
            starts = np.cumsum(lengths) - lengths
            low = np.minimum.reduceat(rank, starts)
            active = low < NEVER
            if not active.all():
                on = np.repeat(active, lengths)
                done.append((own[~active], lengths[~active], ids[~on]))
                own, lengths, low, ids, rank = own[active], lengths[active], low[active], ids[on], rank[on]
                if not len(own):
                    break
            hit = rank == np.repeat(low, lengths)
            if (hit[1:] & hit[:-1]).any():  # a run of one symbol: pairs are taken from its left
                at = np.flatnonzero(hit)
                fresh = np.concatenate([[True], np.diff(at) > 1])
                run = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
                hit[at[(np.arange(len(at)) - run) % 2 == 1]] = False
            at = np.flatnonzero(hit)
            ids[at] = self.merged[rank[at]]
            ends = np.zeros(len(ids), bool)
            ends[np.cumsum(lengths) - 1] = True
            last = ends[at + 1]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            lengths = lengths - np.add.reduceat(hit, np.cumsum(lengths) - lengths)
            new = at - np.arange(len(at))  # positions of merged symbols once the right halves are gone
            ids, rank = ids[keep], rank[keep]
            rank[new[last]] = NEVER
            inside = new[~last]
            rank[inside] = self._rank(ids[inside], ids[inside + 1])
            before = new[new > 0] - 1
            ends = np.zeros(len(ids), bool)
            ends[np.cumsum(lengths) - 1] = True
            before = before[~ends[before]]
            rank[before] = self._rank(ids[before], ids[before + 1])
        own, counts, flat = (np.concatenate(x) for x in zip(*done))
        back = np.argsort(own)
        return counts[back], ragged_take(np.concatenate([[0], np.cumsum(counts)]), flat, back)[1]


class WordEncoder:
    """Token ids of words; ``merge`` maps distinct pre-tokens to (counts, ids)."""

    def __init__(self, definition: str, merge=None):
        parsed = json.loads(definition)
        self.pre = PreTokenizer(parsed)
        self.merge = merge or RankMerger(parsed).merge

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids in each word, the ids one after another)."""
        codes: dict[str, int] = {}
        at = np.array([codes.setdefault(t, len(codes)) for t in self.pre.split(words)], np.int64)
        marks = self.pre.marks
        plain = [t for t in codes if t != WORD_END and t not in marks]
        special = [t for t in codes if t in marks]
        counts, ids = self.merge(plain)
        # One run of ids for each distinct pre-token: merged ones, special tokens, and none for a word's end.
        offsets = np.concatenate([[0], np.cumsum([*counts, *[1] * len(special), 0])]).astype(np.int64)
        ids = np.concatenate([ids, [marks[t] for t in special]]).astype(np.int32)
        row = np.zeros(len(codes), np.int64)
        row[[codes[t] for t in (*plain, *special, WORD_END)]] = np.arange(len(codes))
        offsets, flat = ragged_take(offsets, ids, row[at])
        ends = offsets[np.flatnonzero(at == codes[WORD_END])]
        return np.diff(ends, prepend=0), flat


class LibraryMerger:
    """The tokenizers library's own model on each pre-token, for ids that must be the library's."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(definition).model
        self.symbols = dict(enumerate(byte_symbols()))

    def merge(self, tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        tokenize, symbols = self.model.tokenize, self.symbols
        found = [
            [s.id for s in tokenize(t if t.isascii() and t.isalnum() else t.encode().decode("latin-1").translate(symbols))]
            for t in tokens
        ]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return counts, np.fromiter((i for ids in found for i in ids), np.int32, int(counts.sum()))
