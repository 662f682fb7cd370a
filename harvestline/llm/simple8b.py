"""Word-aligned coding of whole numbers: as many to a 64-bit word as fit.

The top four bits of a word are its selector, which says how many numbers the
other 60 bits hold and how wide each is. Selector 15 is an escape: the next
word holds one number of more than 60 bits as it is. Numbers are coded in
blocks of ``BLOCK``, each starting a new word, so blocks are coded side by
side with array operations and can be decoded alone.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512
# (numbers in a word, bits of each) by selector; the first two are runs of zeros.
PACKINGS = (
    (240, 0), (120, 0), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6),
    (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60),
)
ESCAPE = 15


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    """The bits each number needs; exact, as both halves fit a float's mantissa."""
    low = np.frexp((values & np.uint64(0xFFFFFFFF)).astype(np.float64))[1]
    high = values >> np.uint64(32)
    if high.any():
        low = np.where(high, 32 + np.frexp(high.astype(np.float64))[1], low)
    return low.astype(np.uint8)


def _longest_fit(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a word starting at each place: how many numbers it can take, and the selector for them.

    The widest of the next n numbers is the wider of two shorter overlapping
    runs, so every packing takes one pass over small arrays.
    """
    blocks = -(-len(values) // BLOCK)
    widths = np.full(blocks * BLOCK, 255, np.uint8)
    widths[:len(values)] = _bit_lengths(values)
    widest, run = widths.reshape(blocks, BLOCK), 1
    taken = np.ones((blocks, BLOCK), np.uint8)
    selector = np.full((blocks, BLOCK), ESCAPE, np.uint8)
    for code, (count, bits) in reversed(list(enumerate(PACKINGS))):
        while run < count:
            step = min(run, count - run)
            widest = np.maximum(widest[:, :-step], widest[:, step:])
            run += step
        fits = widest <= bits
        np.copyto(taken[:, :fits.shape[1]], count, where=fits)
        np.copyto(selector[:, :fits.shape[1]], code, where=fits)
    return taken.ravel(), selector.ravel()


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words for ``values``, and the offset of each block's first word."""
    values = values.astype(np.uint64)
    taken, selector = _longest_fit(values)
    first = np.zeros(len(values) + BLOCK + 1, bool)
    at = np.arange(0, len(values), BLOCK)
    ends = np.minimum(at + BLOCK, len(values))
    while len(at):
        first[at] = True
        at = at + taken[at]
        at, ends = at[at < ends], ends[at < ends]
    starts = np.flatnonzero(first)
    codes = selector[starts].astype(np.uint64)
    escaped = codes == ESCAPE
    offset = np.arange(len(starts)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(starts) + int(escaped.sum()), np.uint64)
    words[offset] = codes << np.uint64(60)
    words[offset[escaped] + 1] = values[starts[escaped]]
    for code, (count, bits) in enumerate(PACKINGS):
        chosen = codes == code
        if bits and chosen.any():
            to, source = offset[chosen], starts[chosen]
            for k in range(count):
                words[to] |= values[source + k] << np.uint64(k * bits)
    return words, offset[np.searchsorted(starts, np.arange(0, len(values), BLOCK))]


def decode(words: np.ndarray) -> np.ndarray:
    """The numbers coded in ``words``, which hold one or more whole blocks."""
    codes = words >> np.uint64(60)
    marked = codes == ESCAPE
    # Among neighbouring words that look like escapes, every second one is a number.
    place = np.arange(len(words))
    run = np.maximum.accumulate(np.where(marked, -1, place)) + 1 if len(words) else place
    escape = marked & ((place - run) % 2 == 0)
    header = np.append(True, ~escape[:-1])[:len(words)]
    at, codes = np.flatnonzero(header), codes[header]
    counts = np.array([c for c, _ in PACKINGS] + [1])[codes.astype(np.int64)]
    to = np.cumsum(counts) - counts
    values = np.zeros(int(counts.sum()), np.uint64)
    for code, (count, bits) in enumerate(PACKINGS):
        chosen = codes == code
        if bits and chosen.any():
            source, target = words[at[chosen]], to[chosen]
            for k in range(count):
                values[target + k] = (source >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    chosen = codes == ESCAPE
    values[to[chosen]] = words[at[chosen] + 1]
    return values
