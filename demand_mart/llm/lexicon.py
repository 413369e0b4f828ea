"""A minimal acyclic transducer from words to token ids, kept in one file that is memory-mapped.

The automaton shares prefixes and suffixes of its words. Every edge knows how many words end
before the ones it leads to, so the sum along a word's path is the word's number in sorted
order, and that number finds its ids.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

ROOT = 0


class _State:
    __slots__ = ("edges", "final", "number", "words")

    def __init__(self) -> None:
        self.edges: dict[int, _State] = {}
        self.final, self.number, self.words = False, -1, 0

    def signature(self) -> tuple:
        return self.final, *((byte, id(state)) for byte, state in self.edges.items())


def compile_lexicon(entries: dict[str, Sequence[int]], path: str) -> None:
    """Write the transducer that gives each word its ids to `path`."""
    words = sorted((w.encode(), ids) for w, ids in entries.items())
    root, register, before = _State(), {}, b""
    open_states: list[tuple[_State, int, _State]] = []  # parent, byte, child along the last word

    def share_suffixes(depth: int) -> None:
        while len(open_states) > depth:
            parent, byte, child = open_states.pop()
            parent.edges[byte] = register.setdefault(child.signature(), child)

    for word, _ in words:
        common = 0
        while common < min(len(word), len(before)) and word[common] == before[common]:
            common += 1
        share_suffixes(common)
        state = open_states[-1][2] if open_states else root
        for byte in word[common:]:
            child = _State()
            state.edges[byte] = child
            open_states.append((state, byte, child))
            state = child
        state.final, before = True, word
    share_suffixes(0)

    order, stack = [], [(root, False)]
    while stack:  # children first, each state once
        state, done = stack.pop()
        if done:
            state.words = state.final + sum(s.words for s in state.edges.values())
            order.append(state)
        elif state.number < 0:
            state.number = 0
            stack.append((state, True))
            stack += [(s, False) for s in state.edges.values() if s.number < 0]
    for number, state in enumerate(reversed(order)):
        state.number = number
    keys, targets, skips = [], [], []
    for state in reversed(order):
        skip = int(state.final)
        for byte, child in sorted(state.edges.items()):
            keys.append(state.number << 8 | byte)
            targets.append(child.number)
            skips.append(skip)
            skip += child.words
    final = [int(s.final) for s in reversed(order)]
    starts = np.cumsum([0, *(len(ids) for _, ids in words)])
    ids = [i for _, own in words for i in own]
    parts = [np.asarray(p, np.int64) for p in (keys, targets, skips, final, starts, ids)]
    np.concatenate([np.asarray([len(p) for p in parts], np.int64), *parts]).tofile(path)


class Lexicon:
    """Looks words up in a file that compile_lexicon wrote; all readers share its pages."""

    def __init__(self, path: str) -> None:
        data = np.memmap(path, np.int64, "r")
        cuts = np.cumsum(data[:6]) + 6
        self.keys, self.targets, self.skips, self.final, self.starts, self.ids = np.split(data[: cuts[-1]], [6, *cuts[:-1]])[1:]

    def find(self, words: Sequence[str]) -> list[np.ndarray | None]:
        """The ids of each word, or None if the lexicon doesn't have it. All words advance by a byte at a time."""
        encoded = [w.encode() for w in words]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        offsets = np.cumsum(lengths) - lengths
        letters = np.frombuffer(b"".join(encoded), np.uint8)
        number = np.zeros(len(words), np.int64)
        state = np.full(len(words), ROOT, np.int64)
        alive = np.flatnonzero(lengths > 0) if len(self.keys) else np.empty(0, np.int64)
        known = np.zeros(len(words), bool)
        depth = 0
        while len(alive):
            wanted = state[alive] << 8 | letters[offsets[alive] + depth]
            edge = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            hit = self.keys[edge] == wanted
            alive, edge, depth = alive[hit], edge[hit], depth + 1
            state[alive] = self.targets[edge]
            number[alive] += self.skips[edge]
            ended = lengths[alive] == depth
            known[alive[ended]] = self.final[state[alive[ended]]] == 1
            alive = alive[~ended]
        return [self.ids[self.starts[n] : self.starts[n + 1]] if k else None for k, n in zip(known, number.tolist(), strict=True)]
