"""A word list with integer sequences as a minimal acyclic transducer in one flat file.

Words share prefixes and suffixes: equal sets of endings are one state. An edge carries
the number of words before it, so the sum along a word's path is its rank in the sorted
list, and the rank selects its output. The edges of all states interleave in one array
(an edge sits at its state's base plus its byte), so numpy walks many words at once. The
file is meant to be memory-mapped by every process of a machine.
"""

from __future__ import annotations

from array import array
from collections.abc import Sequence
from itertools import chain

import numpy as np

_PARTS = ("base", "last", "owner", "target", "before", "begin", "outputs")


def compile_lexicon(words: Sequence[bytes], outputs: Sequence[Sequence[int]]) -> bytes:
    """The file for distinct, non-empty ``words`` with their ``outputs``. Words may not be
    longer than some hundred bytes."""
    order = sorted(range(len(words)), key=words.__getitem__)
    words, outputs = [words[i] for i in order], [outputs[i] for i in order]
    states: dict[bytes, int] = {}  # a state is 1 if a word ends there, then byte and target of each edge

    def state(low: int, high: int, depth: int) -> int:
        """The state after ``depth`` bytes of ``words[low:high]``, which agree in them."""
        last = low < high and len(words[low]) == depth
        cells, low = array("i", [last]), low + last
        while low < high:
            byte, end = words[low][depth], low + 1
            while end < high and words[end][depth] == byte:
                end += 1
            cells.extend((byte, state(low, end, depth + 1)))
            low = end
        return states.setdefault(cells.tobytes(), len(states))

    root = state(0, len(words), 0)
    known = list(states)
    del states
    size, base, ends_word = array("i"), np.zeros(len(known), np.int32), np.zeros(len(known), np.int32)
    for number, cells in enumerate(known):
        last, *edges = array("i", cells)
        ends_word[number] = last
        size.append(last + sum(size[to] for to in edges[1::2]))
    # States with many edges are placed first, each size from where its last one went; what
    # they leave free is filled by smaller ones.
    used, placed, sizes_at = bytearray(1 << 12), array("i"), {}
    for number in sorted(range(len(known)), key=lambda s: -len(known[s])):
        last, *edges = array("i", known[number])
        if not edges:
            break
        edges = [*zip(edges[::2], edges[1::2])]
        first = edges[0][0]
        at = used.find(0, max(first, sizes_at.get(len(edges), 0)))
        while any(used[at - first + byte] for byte, _ in edges):
            at = used.find(0, at + 1)
        sizes_at[len(edges)] = at
        base[number], before = at - first, int(last)
        for byte, to in edges:
            used[at - first + byte] = 1
            placed.extend((at - first + byte, number, to, before))
            before += size[to]
        if at > len(used) - 1024:
            used.extend(bytes(len(used)))
    slots = np.frombuffer(placed, np.int32).reshape(-1, 4)
    edge = np.zeros((3, int(base.max(initial=0)) + 256), np.int32)
    edge[0] = -1
    edge[:, slots[:, 0]] = slots[:, 1:].T
    parts = {"base": np.r_[base, np.int32(root)], "last": ends_word,
             "owner": edge[0], "target": edge[1], "before": edge[2],
             "begin": np.cumsum([0, *map(len, outputs)], dtype=np.int32),
             "outputs": np.fromiter(chain.from_iterable(outputs), np.int32)}
    sizes = np.array([len(parts[p]) for p in _PARTS], np.int32)
    return b"".join([sizes.tobytes(), *(parts[p].astype(np.int32).tobytes() for p in _PARTS)])


class Lexicon:
    """A compiled word list, memory-mapped from ``path``."""

    def __init__(self, path: str):
        cells = np.memmap(path, np.int32, "r")
        ends = np.cumsum(cells[:len(_PARTS)]) + len(_PARTS)
        for name, end, size in zip(_PARTS, ends, cells[:len(_PARTS)]):
            setattr(self, name, np.asarray(cells[end - size:end]))
        self.root = int(self.base[-1])

    def ranks(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Rank of each word ``data[starts[i]:ends[i]]`` in the sorted list, -1 if absent."""
        rank = np.full(len(starts), -1, np.int32)
        word, state, sums = np.arange(len(starts)), np.full(len(starts), self.root, np.int32), np.zeros(len(starts), np.int32)
        at, ends = starts, ends
        while len(word):
            done = at == ends
            if done.any():
                found = done & (self.last[state] == 1)
                rank[word[found]] = sums[found]
                going = ~done
                word, state, sums, at, ends = word[going], state[going], sums[going], at[going], ends[going]
            slot = self.base[state] + data[at]
            fits = self.owner[slot] == state
            if not fits.all():
                word, sums, at, ends, slot = word[fits], sums[fits], at[fits], ends[fits], slot[fits]
            state, sums, at = self.target[slot], sums + self.before[slot], at + 1
        return rank
