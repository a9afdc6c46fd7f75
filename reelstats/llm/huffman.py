"""Canonical length-limited Huffman coding of token ids, in numpy."""

from __future__ import annotations

import numpy as np

MAX_BITS = 18
CHECKPOINT_IDS = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each symbol's code by package-merge: the shortest total within ``max_bits``; 0 where unused."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols need more than {max_bits} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        by = np.argsort(weights, kind="stable")
        levels.append(by < len(leaves))
        weights = weights[by][: len(by) // 2 * 2]
        packages = weights[::2] + weights[1::2]
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:take].sum())
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


class IdCoder:
    """Encodes runs of ids to byte-aligned bit strings, and decodes them from checkpoints in parallel."""

    def __init__(self, lengths: np.ndarray, max_bits: int = MAX_BITS):
        self.bits, self.lengths = max_bits, lengths.astype(np.int64)
        used = np.flatnonzero(lengths)
        ids = used[np.lexsort((used, lengths[used]))]
        span = 1 << (max_bits - self.lengths[ids])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[ids] = (np.cumsum(span) - span) >> (max_bits - self.lengths[ids])
        self.symbol = np.zeros(1 << max_bits, np.uint32)
        self.symbol[: span.sum()] = np.repeat(ids, span)

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(byte offsets, bytes, checkpoint offsets, checkpoints) of the runs of ``ids`` between ``offsets``.

        A checkpoint is the bit at which every ``CHECKPOINT_IDS``-th id of its run begins.
        """
        sizes = np.diff(offsets)
        width = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(width)])
        run_bits = ends[offsets[1:]] - ends[offsets[:-1]]
        run_bytes = np.concatenate([[0], np.cumsum((run_bits + 7) // 8)])
        inner = ends[:-1] - np.repeat(ends[offsets[:-1]], sizes)
        at = inner + np.repeat(run_bytes[:-1] * 8, sizes)
        value = self.codes[ids] << (64 - (at & 31) - width).astype(np.uint64)
        # Codes never share a bit, so that adding their parts of each 32-bit word joins them exactly.
        words = int(run_bytes[-1]) // 4 + 2
        data = np.bincount(at >> 5, (value >> np.uint64(32)).astype(np.float64), words)
        data += np.bincount((at >> 5) + 1, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), words)
        marks = np.concatenate([[0], np.cumsum(-(-sizes // CHECKPOINT_IDS))])
        nth = np.arange(marks[-1]) - np.repeat(marks[:-1], np.diff(marks))
        first = np.repeat(offsets[:-1], np.diff(marks)) + nth * CHECKPOINT_IDS
        return run_bytes, data.astype(">u4").view(np.uint8)[: run_bytes[-1]], marks, inner[first].astype("<u4")

    def decode(self, data: np.ndarray, byte_offsets: np.ndarray, sizes: np.ndarray, checkpoints: np.ndarray) -> np.ndarray:
        """The ids of all runs one after another; each stretch between checkpoints is read independently."""
        padded = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
        window = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        stretches = -(-sizes // CHECKPOINT_IDS)
        nth = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        count = np.minimum(np.repeat(sizes, stretches) - nth * CHECKPOINT_IDS, CHECKPOINT_IDS)
        at = checkpoints.astype(np.int64) + np.repeat(byte_offsets[:-1] * 8, stretches)
        to = np.cumsum(count) - count
        order = np.argsort(-count, kind="stable")
        at, to, count = at[order], to[order], count[order]
        out = np.zeros(int(sizes.sum()), np.uint32)
        active = np.searchsorted(-count, -np.arange(1, CHECKPOINT_IDS + 1), side="right")
        for step, n in enumerate(active):
            if not n:
                break
            code = (window[at[:n] >> 3] << (at[:n] & 7).astype(np.uint32)) >> np.uint32(32 - self.bits)
            found = self.symbol[code]
            out[to[:n] + step] = found
            at[:n] += self.lengths[found]
        return out
