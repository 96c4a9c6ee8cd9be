"""Token ids of whole texts, each distinct word encoded once.

The tokenizers this is for split a text at white space, and between a word and
the punctuation behind it, before they merge. So the ids of a text are those
of its parts, one after another. Parts are told apart by a 64-bit hash taken
from the text's bytes and looked up in a table that fills as texts arrive;
only unknown parts reach the tokenizer. A text with runs of white space, or
white space other than spaces and line feeds, is encoded as a whole.
"""

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from talkreach.llm.text import U64, WHITE_SPACE, _Powers, byte_values, mix, ragged

TABLE_PARTS = 2_000_000
SLOT_BITS = 22
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[list(b".,!?;:|*$%&#")] = True
PLAIN = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
SPACE = np.zeros(256, bool)
SPACE[[*WHITE_SPACE, 0x1C, 0x1D, 0x1E, 0x1F]] = True
#: First bytes of white space beyond ASCII, with what may follow them.
WIDE_SPACE = {0xC2: ("\x85", "\xa0"), 0xE1: (" ",), 0xE3: ("　",),
              0xE2: (*map(chr, range(0x2000, 0x200B)), " ", " ", " ", " ")}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.values = byte_values(WHITE_SPACE)
        if self._ids(["Ab"]) != self._ids(["ab"]):
            self.values[65:91] = mix(self.values[65:91]) | U64(1)
        self._clear()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _clear(self):
        self.slots = np.full(1 << SLOT_BITS, -1, np.int32)
        self.keys = np.empty(0, U64)
        self.starts, self.lengths = np.empty(0, np.int64), np.empty(0, np.int32)
        self.flat = np.empty(0, self.dtype)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Table entries of the hashes, -1 for unknown ones."""
        slot = (hashes >> U64(64 - SLOT_BITS)).astype(np.int64)
        entry = self.slots[slot]
        open_ = np.flatnonzero((entry >= 0) & (self.keys[entry] != hashes)) if len(self.keys) else np.empty(0, np.int64)
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self.slots)
            entry[open_] = self.slots[slot[open_]]
            open_ = open_[(entry[open_] >= 0) & (self.keys[entry[open_]] != hashes[open_])]
        return entry

    def _learn(self, hashes: np.ndarray, parts: list[str]):
        ids = self._ids(parts)
        lengths = np.fromiter(map(len, ids), np.int32, len(ids))
        entry = np.arange(len(self.keys), len(self.keys) + len(ids), dtype=np.int32)
        self.keys = np.concatenate([self.keys, hashes])
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.flat = np.concatenate([self.flat, np.fromiter((i for x in ids for i in x), self.dtype, int(lengths.sum()))])
        slot = (hashes >> U64(64 - SLOT_BITS)).astype(np.int64)
        while len(slot):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = entry[free]
            left = self.slots[slot] != entry
            slot, entry = (slot[left] + 1) % len(self.slots), entry[left]

    def _odd_rows(self, data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Rows with white space that isn't a single space or line feed between words."""
        space = SPACE[data]
        odd = space & (data != 32) & (data != 10)
        odd[1:] |= space[1:] & space[:-1]
        some = np.diff(cuts) > 0
        for ends in (cuts[:-1][some], cuts[1:][some] - 1):
            odd[ends] |= space[ends]
        for first, wide in WIDE_SPACE.items():
            at = np.flatnonzero(data == first)
            for sign in {s.encode() for s in wide} if len(at) else ():
                match = at[at + len(sign) <= len(data)]
                for k, byte in enumerate(sign[1:], 1):
                    match = match[data[match + k] == byte]
                odd[match] = True
        return np.unique(np.searchsorted(cuts, np.flatnonzero(odd), "right") - 1)

    def encode(self, data: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some rows of text, ``end`` after each row, and the number of ids of each."""
        if len(self.keys) > TABLE_PARTS:
            self._clear()
        data, cuts = data[int(offsets[0]):int(offsets[-1])], offsets - offsets[0]
        rows = self._odd_rows(data, cuts) if len(data) else np.empty(0, np.int64)
        texts = [data[cuts[r]:cuts[r + 1]].tobytes().decode() for r in rows]
        whole = dict(zip(rows.tolist(), ([e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)])))
        ids, sizes = np.empty(0, self.dtype), np.zeros(len(cuts) - 1, np.int64)
        if len(data):
            value = self.values[data]
            for r in rows:
                value[cuts[r]:cuts[r + 1]] = 0
            inside = value != 0
            opens = inside.copy()
            opens[1:] &= ~inside[:-1]
            heads = cuts[:-1][np.diff(cuts) > 0]
            opens[heads] = inside[heads]
            # Punctuation at the end of a word is a part of its own.
            tail = inside & PUNCTUATION[data]
            last = np.append(~inside[1:] | opens[1:], True) & tail
            solid = np.maximum.accumulate(np.where(tail, 0, np.arange(len(data))))[last]
            opens[solid[PLAIN[data[solid]]] + 1] = True
            starts = np.flatnonzero(opens)
            closes = inside & np.append(~inside[1:] | opens[1:], True)
            stops = np.flatnonzero(closes)
            up, down = _Powers.of(len(data) + 1)
            total = np.concatenate([[U64(0)], np.cumsum(value * up[:-1], dtype=U64)])
            before = np.where(starts > 0, data[starts - 1], 0)
            before[np.isin(starts, heads) | ~SPACE[before]] = 0
            hashes = mix((total[stops + 1] - total[starts]) * down[starts] + before.astype(U64))
            entry = self._find(hashes)
            missing = np.flatnonzero(entry < 0)
            if len(missing):
                new, first = np.unique(hashes[missing], return_index=True)
                at, text = missing[first], data.tobytes()
                self._learn(new, [(chr(b) if b else "") + text[s:e + 1].decode() for b, s, e in zip(before[at].tolist(), starts[at].tolist(), stops[at].tolist())])
                entry[missing] = self._find(hashes[missing])
            lengths = self.lengths[entry].astype(np.int64)
            ids = self.flat[ragged(self.starts[entry], lengths)]
            sizes = np.diff(np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, cuts)])
        filled = sizes + 1
        for r, own in whole.items():
            filled[r] = len(own) + 1
        ends = np.cumsum(filled)
        out = np.full(int(ends[-1]) if len(ends) else 0, end, self.dtype)
        out[ragged(ends - filled, sizes)] = ids
        for r, own in whole.items():
            out[ends[r] - filled[r]:ends[r] - 1] = own
        return out, filled


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encoder(path: str) -> WordEncoder:
    """An encoder for one task. Its table goes with it, as later tasks of a worker need the memory."""
    return WordEncoder(_tokenizer(path))
