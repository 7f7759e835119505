"""Simple-8b: integers packed into 64-bit words, several to a word.

The top four bits of a word select how many values it holds and how wide each is. A value over
60 bits is escaped: a word with the escape selector, then the value itself. Values are packed in
blocks that start on a word of their own, so blocks decode independently of each other, and all
blocks of a call are packed side by side.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
ESCAPE = 15
#: Values per word and bits per value, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], dtype=np.int64)
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], dtype=np.int8)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    """How many bits each value needs, read from the exponent of its floating-point form."""
    low = (values & np.uint64(0xFFFFFFFF)).astype(np.float64)
    bits = ((low.view(np.int64) >> 52) - 1022).clip(0).astype(np.int8)
    high = values >> np.uint64(32)
    if high.any():
        over = ((high.astype(np.float64).view(np.int64) >> 52) - 1022).clip(0).astype(np.int8)
        bits = np.where(over > 0, over + np.int8(32), bits)
    return bits


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack unsigned integers; returns the words and the word at which each block begins."""
    values = np.ascontiguousarray(values, dtype=np.uint64)
    n = len(values)
    blocks = -(-n // BLOCK)
    # the gap after each block is zeros, which fit any selector and are cut off when decoding
    row = BLOCK + int(COUNTS.max())
    grid = np.zeros((blocks, row), dtype=np.uint64)
    padded = np.zeros(blocks * BLOCK, dtype=np.uint64)
    padded[:n] = values
    grid[:, :BLOCK] = padded.reshape(blocks, BLOCK)
    flat = grid.reshape(-1)
    bits = _bit_lengths(flat)
    # A selector that fits implies that all wider ones do, so counting them finds the densest.
    fitting = np.zeros(len(flat), dtype=np.int8)
    widest, have = bits, 1  # the widest of the next ``have`` values
    for selector in range(len(COUNTS) - 1, -1, -1):
        count = int(COUNTS[selector])
        while have < count:
            more = min(have, count - have)
            widest = np.maximum(widest[:-more], widest[more:])
            have += more
        fitting[: len(widest)] += (widest <= WIDTHS[selector]).view(np.int8)
    choice = len(COUNTS) - fitting
    choice[fitting == 0] = ESCAPE
    step = np.append(COUNTS, [0, 1])  # an escape takes one value

    length = np.full(blocks, BLOCK, dtype=np.int64)
    if blocks:
        length[-1] = n - (blocks - 1) * BLOCK
    at = np.zeros(blocks, dtype=np.int64)
    open_blocks = np.arange(blocks)
    opens_word = np.zeros(len(flat), dtype=bool)
    while len(open_blocks):
        first = open_blocks * row + at[open_blocks]
        opens_word[first] = True
        at[open_blocks] += step[choice[first]]
        open_blocks = open_blocks[at[open_blocks] < length[open_blocks]]
    first = np.flatnonzero(opens_word)
    owner = first // row
    selectors = choice[first]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors[selectors != ESCAPE]):
        mine = np.flatnonzero(selectors == selector)
        for k in range(int(COUNTS[selector])):
            words[mine] |= flat[first[mine] + k] << np.uint64(k * int(WIDTHS[selector]))
    escapes = np.flatnonzero(selectors == ESCAPE)
    if len(escapes):
        words = np.insert(words, escapes + 1, flat[first[escapes]])
        owner = np.insert(owner, escapes + 1, owner[escapes])
    return words, np.searchsorted(owner, np.arange(blocks))


def decode(words: np.ndarray, begins: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values packed by :func:`encode`."""
    words = np.asarray(words, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    if not n:
        return out
    selectors = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), dtype=bool)
    for i in np.flatnonzero(selectors == ESCAPE):
        if not raw[i]:  # else it is itself an escaped value
            raw[i + 1] = True
    counts = np.append(COUNTS, [0, 1])[selectors]
    counts[raw] = 0
    before = np.cumsum(counts) - counts
    block = np.searchsorted(begins, np.arange(len(words)), side="right") - 1
    within = before - before[begins[block]]
    start = within + block * BLOCK
    room = np.minimum(BLOCK, n - block * BLOCK) - within
    for selector in np.unique(selectors[~raw]):
        mine = np.flatnonzero((selectors == selector) & ~raw)
        if selector == ESCAPE:
            out[start[mine]] = words[mine + 1]
            continue
        width = int(WIDTHS[selector])
        mask = np.uint64((1 << width) - 1)
        for k in range(int(COUNTS[selector])):
            if k:
                mine = mine[room[mine] > k]
            out[start[mine] + k] = (words[mine] >> np.uint64(k * width)) & mask
    return out
