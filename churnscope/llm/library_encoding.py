"""Encoding texts with the ``tokenizers`` library, each word once per Python worker.

For vocabularies that never join text across white space, a text's ids are those of its
words in turn. The library encodes words that a worker hasn't met; a table of fixed size
keeps their ids by hash, so later texts are encoded by numpy lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from churnscope.llm.words import Words, text_slices

#: Places for known words, and the ids that each can hold; longer words are encoded anew.
PLACES, IDS_PER_WORD = 1 << 22, 6


class LibraryEncoder:
    """One vocabulary's encoder and the words it has met in this process."""

    def __init__(self, vocabulary: str):
        self.library = Tokenizer.from_str(vocabulary)
        if len(self.library.encode("a b", add_special_tokens=False).ids) != sum(
                len(self.library.encode(w, add_special_tokens=False).ids) for w in "ab"):
            raise ValueError("the vocabulary joins text across white space")
        self.library.no_truncation()
        self.library.no_padding()
        self.known = np.zeros(PLACES, np.uint64)
        self.sizes = np.zeros(PLACES, np.uint8)
        self.ids = np.zeros((PLACES, IDS_PER_WORD), np.int32)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words without white space, one after another, and how many each has."""
        found = self.library.encode("\n".join(words), add_special_tokens=False)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.fromiter((start for start, _ in found.offsets), np.int64, len(found.ids))
        return np.array(found.ids, np.int32), np.diff(np.searchsorted(starts, ends), prepend=0)

    def slices(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """``begin, end, ids, counts`` of runs of rows: all their ids, and how many each has."""
        for begin, end, data, offsets in text_slices(column):
            words = Words(data, offsets)
            hashes = words.hashes() | np.uint64(1)  # 0 marks free places
            place = (hashes >> np.uint64(20)).astype(np.int64) & (PLACES - 1)
            hit = self.known[place] == hashes
            sizes = np.where(hit, self.sizes[place], 0).astype(np.int64)
            missing = np.flatnonzero(~hit)
            _, first, again = np.unique(hashes[missing], return_index=True, return_inverse=True)
            new = missing[first]
            text = data.tobytes()
            ids, counts = self.encode_words([text[a:b].decode() for a, b in zip(
                words.starts[new].tolist(), words.ends[new].tolist())])
            at = np.cumsum(counts) - counts
            sizes[missing] = counts[again]

            done = np.r_[0, np.cumsum(sizes)]
            out = np.empty(done[-1], np.int32)
            seen = np.flatnonzero(hit)
            for nth in range(IDS_PER_WORD):
                seen = seen[sizes[seen] > nth]
                out[done[seen] + nth] = self.ids[place[seen], nth]
            each = counts[again]
            nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            out[np.repeat(done[missing], each) + nth] = ids[np.repeat(at[again], each) + nth]

            # The first word to come keeps its place: frequent words come early.
            free = np.flatnonzero((self.known[place[new]] == 0) & (counts <= IDS_PER_WORD))
            free = free[np.unique(place[new[free]], return_index=True)[1]]
            to = place[new[free]]
            for nth in range(IDS_PER_WORD):
                more = counts[free] > nth
                self.ids[to[more], nth] = ids[at[free[more]] + nth]
            self.sizes[to], self.known[to] = counts[free], hashes[new[free]]
            yield begin, end, out, np.diff(done[words.first])


@lru_cache(1)
def library_encoder(vocabulary: str) -> LibraryEncoder:
    """This process's encoder for the contents of a ``tokenizers`` JSON file."""
    return LibraryEncoder(vocabulary)
