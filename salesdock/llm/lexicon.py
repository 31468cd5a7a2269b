"""A lexicon of words with token ids as a minimal acyclic transducer.

Words share their beginnings and their ends: states with equal futures are one
state.  Each arc counts the words that come before it, so a path through the
automaton adds up to the word's number, which finds its ids in one table.  The
whole lexicon is one flat array of 32-bit integers that tasks map into memory.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

Entry = tuple[bytes, list[int]]


def build(entries: Iterable[Entry]) -> np.ndarray:
    """Compile distinct, non-empty words with their ids; the words may come in
    any order."""
    entries = sorted(entries)
    register: dict[tuple, int] = {}
    arcs: list[tuple[tuple[int, int], ...]] = []
    accepts: list[bool] = []

    def settle(node: list) -> int:
        """Number of the state equal to an open node, made if there is none."""
        key = (node[0], tuple(node[1]))
        state = register.get(key)
        if state is None:
            state = register[key] = len(arcs)
            arcs.append(key[1])
            accepts.append(key[0])
        return state

    path, last = [[False, []]], b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            state = settle(path.pop())
            path[-1][1].append((last[len(path) - 1], state))

    for word, _ in entries:
        shared = next((i for i, (a, b) in enumerate(zip(word, last, strict=False)) if a != b), min(len(word), len(last)))
        close(shared)
        path.extend([False, []] for _ in range(len(word) - shared))
        path[-1][0], last = True, word
    close(0)
    root = settle(path.pop())

    words_from = [0] * len(arcs)  # targets come before the states that lead to them
    keys, targets, before = [], [], []
    for state, out in enumerate(arcs):
        seen = int(accepts[state])
        for byte, target in out:
            keys.append(state << 8 | byte)
            targets.append(target)
            before.append(seen)
            seen += words_from[target]
        words_from[state] = seen
    ends = np.cumsum([0, *(len(ids) for _, ids in entries)])
    ids = [i for _, found in entries for i in found]
    head = [root, len(keys), len(arcs), len(entries)]
    return np.concatenate([np.array(part, np.int32) for part in (head, keys, targets, before, accepts, ends, ids)])


class Lexicon:
    """Finds many words at once in a compiled lexicon."""

    def __init__(self, flat: np.ndarray):
        self._root, arcs, states, words = map(int, flat[:4])
        cuts = np.cumsum([4, arcs, arcs, arcs, states, words + 1])
        self._keys, self._targets, self._before, self._accepts, self._ends = (flat[a:b] for a, b in zip(cuts, cuts[1:], strict=False))
        self._ids = flat[cuts[-1] :]

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Number of each word, -1 for those not in the lexicon.  All words take
        a step at a time, longest first, so that those under way stay together."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-lengths, kind="stable")
        text = np.frombuffer(b"".join(words), np.uint8)
        starts = (np.cumsum(lengths) - lengths)[order]
        lengths = lengths[order]
        state, number = np.full(len(words), self._root, np.int32), np.zeros(len(words), np.int32)
        for step in range(int(lengths[0]) if len(words) and len(self._keys) else 0):
            live = np.flatnonzero(state[: np.searchsorted(-lengths, -step)] >= 0)
            if not len(live):
                break
            wanted = state[live] << 8 | text[starts[live] + step]
            arc = np.minimum(np.searchsorted(self._keys, wanted), len(self._keys) - 1)
            found = self._keys[arc] == wanted
            state[live] = np.where(found, self._targets[arc], -1)
            number[live] += self._before[arc]
        known = (state >= 0) & (self._accepts[state] == 1) if len(self._keys) else np.zeros(len(words), bool)
        out = np.full(len(words), -1, np.int32)
        out[order[known]] = number[known]
        return out

    def ids(self, words: list[bytes]) -> list[bytes | None]:
        """Ids of each word as little-endian 32-bit integers, None if not known."""
        raw, ends = self._ids.astype("<u4").tobytes(), (self._ends * 4).tolist()
        return [None if n < 0 else raw[ends[n] : ends[n + 1]] for n in self.numbers(words).tolist()]
