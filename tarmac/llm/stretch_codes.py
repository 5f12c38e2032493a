"""Token ids of whole batches of texts, each different stretch of text encoded once.

A tokenizer that never joins a space to the word before it gives a text the same ids
whether it gets the text whole or cut before such spaces. Most stretches between cuts are
words that a task has met before, so their ids are looked up.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Stretches of so many characters together are remembered; then a task starts afresh.
KNOWN_CHARS = 3 << 20
#: A cut needs a character before it that is surely no white space. These bytes may end one in UTF-8, or are controls.
_UNSURE = np.zeros(256, bool)
_UNSURE[[*range(0x21), 0x7F, *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True


def stretches(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut before each space that follows other characters, and each text's first stretch (one more at the end).

    A space that ends a text stays with the word before it. Null texts have no stretch.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (data[1:] == 0x20) & ~_UNSURE[data[:-1]]
    last = ends[1:][np.diff(ends) > 0] - 1
    cut[last] = False
    cut[ends] = True
    cuts = np.flatnonzero(cut)
    return pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)), np.searchsorted(cuts, ends)


class StretchEncoder:
    """Gives each text of a batch the ids that `encode` gives it, which takes a list of texts and returns their ids."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids, self.chars = pa.array([], pa.large_list(pa.uint32())), 0

    def __call__(self, texts: pa.Array) -> pa.LargeListArray:
        parts, first = stretches(texts)
        coded = parts.dictionary_encode()
        different = coded.dictionary.to_pylist()
        if self.chars > KNOWN_CHARS:
            self._forget()
        new = [s for s in different if s not in self.place]
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
        self.chars += sum(map(len, new))
        self.ids = pa.concat_arrays([self.ids, pa.array(self.encode(new), self.ids.type)])
        places = np.fromiter((self.place[s] for s in different), np.int64, len(different))
        found = self.ids.take(pa.array(places[np.asarray(coded.indices)]) if len(parts) else pa.array([], pa.int64()))
        ends = np.concatenate([[0], np.cumsum(np.asarray(pc.list_value_length(found)))])[first]
        return pa.LargeListArray.from_arrays(pa.array(ends.astype(np.int64)), found.flatten())
