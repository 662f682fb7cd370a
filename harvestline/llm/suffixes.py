"""Suffix arrays by two-stage sorting, in numpy, exact up to a given depth.

A suffix is rising if it is smaller than the suffix that starts one byte
later. Only rising suffixes are sorted directly. The others follow by scanning
the order from its front, one first byte at a time: when a suffix is reached,
the one that starts a byte earlier takes the next place among those with its
own first byte.
"""

from __future__ import annotations

import numpy as np

WORD = 8


def _word_view(text: np.ndarray, depth: int) -> np.ndarray:
    """For every position the eight bytes from there on, as a number that sorts like them; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(depth + WORD, np.uint8)])
    return np.ndarray(len(padded) - WORD + 1, ">u8", padded, strides=(1,))


def _sorted_to_depth(view: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """``at`` ordered by the ``depth`` bytes that start there; suffixes equal so far are taken apart word by word."""
    at = at.copy()
    words = view[at].astype(np.uint64)
    order = np.argsort(words)
    at, words = at[order], words[order]
    new = np.concatenate([[True], words[1:] != words[:-1]])
    tied = np.flatnonzero(~new | ~np.append(new[1:], True))
    group = np.cumsum(new)[tied]
    for begin in range(WORD, depth, WORD):
        if not len(tied):
            break
        words = view[at[tied] + begin].astype(np.uint64)
        order = np.argsort(words)
        order = order[np.argsort(group[order], kind="stable")]
        at[tied] = at[tied[order]]
        words = words[order]
        new = np.concatenate([[True], (words[1:] != words[:-1]) | (group[1:] != group[:-1])])
        still = ~new | ~np.append(new[1:], True)
        tied, group = tied[still], np.cumsum(new)[still]
    return at


def rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one a byte later; the last one is not."""
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    up = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    return np.repeat(up, np.diff(ends, prepend=-1))


def suffix_array(text: np.ndarray, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Start positions of the suffixes of ``text`` (bytes), ordered by their first ``depth`` bytes at least.

    ``wanted`` marks the positions to be sorted (default: all).
    """
    if not len(text):
        return np.zeros(0, np.int64)
    up = rising(text)
    direct = np.flatnonzero(up)
    if wanted is not None:
        # A rising suffix places those back to the rising one before it; it is sorted if any of them is wanted.
        direct = direct[np.diff(np.cumsum(wanted)[direct], prepend=0) > 0]
    direct = _sorted_to_depth(_word_view(text, depth), direct, depth)
    cuts = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([len(text) - 1]))  # its successor is empty and comes first
    out = []
    for byte in np.flatnonzero(np.bincount(text, minlength=256)):
        last = np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, np.int64)
        scanned = [last]
        while len(last):  # runs of one byte lead back to the same bucket
            last = last[last > 0] - 1
            last = last[text[last] == byte]
            scanned.append(last)
        scanned.append(direct[cuts[byte]:cuts[byte + 1]])
        bucket = np.concatenate(scanned)
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[~up[before] & (text[before] != byte)]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        starts = np.flatnonzero(np.diff(first, prepend=-1)) if len(first) else []
        for part in np.split(before, starts[1:]) if len(first) else []:
            induced[text[part[0]]].append(part)
    order = np.concatenate(out)
    return order if wanted is None else order[wanted[order]]


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """How many bytes each suffix of ``order`` shares with the one before it, counted up to ``depth``; 0 for the first."""
    view = _word_view(text, depth)
    shared = np.zeros(len(order), np.int64)
    alive = np.arange(1, len(order))
    for begin in range(0, depth, WORD):
        if not len(alive):
            break
        differ = (view[order[alive] + begin] ^ view[order[alive - 1] + begin]).astype(np.uint64)
        equal = sum((differ < np.uint64(1 << bits)).astype(np.int64) for bits in range(0, 64, 8))
        shared[alive] += equal
        alive = alive[equal == WORD]
    return np.minimum(shared, depth)
