"""Weighted acyclic automata over phrases.

An automaton holds phrases of up to a few words and a weight for each of them.
Its arcs carry a word (a 64-bit number) and the weight of the phrase that ends
with that arc, and phrases with equal beginnings share arcs.  States from which
the same words lead on with the same weights are one state, so equal endings
are shared as well.

Phrases come as a matrix with one row per phrase, filled up with zeros.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tabassure.llm import texts

_STEP = np.uint64(0xD6E8FEB86659FD93)


class Automaton(NamedTuple):
    """State s has the arcs ``first[s]`` to ``first[s + 1]``.  State 0 has none; the last state is the start."""

    first: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    targets: np.ndarray


def follow(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The number of a phrase that is one word longer.  The empty phrase is 0."""
    return texts.mix(phrase * _STEP + word)


def in_order(phrases: np.ndarray) -> np.ndarray:
    """Where the rows of ``phrases`` stand when sorted word by word."""
    return np.lexsort(phrases.T[::-1])


def build(phrases: np.ndarray, weights: np.ndarray, combine: np.ufunc = np.add) -> Automaton:
    """The automaton of sorted phrases.

    A beginning of several phrases gets their weights combined: the sum where rows are single occurrences, the
    maximum where every beginning has a row with its own count.
    """
    n, longest = phrases.shape
    changed = np.ones(n, bool)
    changed[1:] = False
    at = []
    for d in range(longest):
        changed[1:] |= phrases[1:, d] != phrases[:-1, d]
        at.append(np.flatnonzero(changed & (phrases[:, d] != 0)))
    state = np.zeros(len(at[-1]), np.int64)
    states, parts = 1, []
    for d in range(longest - 1, -1, -1):
        above = at[d - 1] if d else np.zeros(1, np.int64)
        own = np.zeros(len(above), np.int64)
        if len(at[d]):
            words = phrases[at[d], d]
            weight = combine.reduceat(np.where(phrases[:, d] != 0, weights, 0), at[d])
            parent = np.searchsorted(above, at[d], "right") - 1
            begin = np.flatnonzero(np.concatenate(([True], parent[1:] != parent[:-1])))
            size = np.diff(np.append(begin, len(parent)))
            marks = texts.mix(texts.mix(words + weight.astype(np.uint64) * _STEP) + state.astype(np.uint64))
            _, one, same = np.unique(np.add.reduceat(marks, begin), return_index=True, return_inverse=True)
            own[parent[begin]] = states + same
            arcs = np.repeat(begin[one] - np.cumsum(size[one]) + size[one], size[one]) + np.arange(size[one].sum())
            parts.append((size[one], words[arcs], weight[arcs], state[arcs]))
            states += len(one)
        state = own
    sizes, words, weight, targets = (np.concatenate(x) for x in zip(*parts)) if parts else [np.zeros(0, np.int64)] * 4
    return Automaton(np.concatenate(([0, 0], np.cumsum(sizes))), words.astype(np.uint64), weight, targets)


def union(automata: list[Automaton], least: int, complete: int) -> tuple[np.ndarray, np.ndarray]:
    """The phrases that reach a summed weight of ``least`` in all automata together, and these weights.

    Beginnings shorter than ``complete`` words are neither judged nor returned: others hold a part of their weight.
    """
    sizes = np.array([len(a.first) - 1 for a in automata])
    base = np.cumsum(sizes) - sizes
    arc_base = np.cumsum([0] + [len(a.words) for a in automata])
    first = np.concatenate([a.first[:-1] + b for a, b in zip(automata, arc_base)] + [arc_base[-1:]])
    words, weights = (np.concatenate([a[i] for a in automata]) for i in (1, 2))
    targets = np.concatenate([np.where(a.targets > 0, a.targets + b, -1) for a, b in zip(automata, base)])
    state, phrase = base + sizes - 1, np.zeros(len(automata), np.int64)
    known, numbers = np.zeros((1, 0), np.uint64), np.zeros(1, np.uint64)
    found, counts = [], []
    while len(state):
        n = first[state + 1] - first[state]
        arcs = np.repeat(first[state] - np.cumsum(n) + n, n) + np.arange(n.sum())
        before = np.repeat(phrase, n)
        number, one, same = np.unique(follow(numbers[before], words[arcs]), return_index=True, return_inverse=True)
        total = np.zeros(len(number), np.int64)
        np.add.at(total, same, weights[arcs])
        known, numbers = np.column_stack((known[before[one]], words[arcs][one])), number
        kept = np.ones(len(number), bool)
        if known.shape[1] >= complete:
            kept = total >= least
            found.append(known[kept])
            counts.append(total[kept])
        on = kept[same] & (targets[arcs] >= 0)
        state, phrase = targets[arcs][on], same[on]
    longest = max([x.shape[1] for x in found], default=complete)
    rows = [np.pad(x, ((0, 0), (0, longest - x.shape[1]))) for x in found]
    return (np.concatenate(rows), np.concatenate(counts)) if rows else (np.zeros((0, longest), np.uint64), np.zeros(0, np.int64))


def along(automaton: Automaton, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compose phrases with an automaton that holds them.

    Returns the weight of every beginning of every phrase, and the largest weight among the phrases that are one word
    longer (0 if there are none).
    """
    first, words, weights, targets = automaton
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first)).astype(np.uint64)
    keys = follow(owner, words)
    order = np.argsort(keys)
    keys = keys[order]
    most = np.zeros(len(first) - 1, np.int64)
    np.maximum.at(most, owner.astype(np.int64), weights)
    state = np.full(len(phrases), len(first) - 2)
    out = np.zeros(phrases.shape, np.int64)
    for d in range(phrases.shape[1]):
        some = np.flatnonzero(phrases[:, d])
        arc = order[np.searchsorted(keys, follow(state[some].astype(np.uint64), phrases[some, d]))]
        out[some, d] = weights[arc]
        state[some] = targets[arc]
    return out, most[state]
