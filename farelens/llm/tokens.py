"""Token ids of whole texts, encoding each distinct word of a batch once."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID = np.dtype("<u4")
CACHED_WORDS = 300_000  # words that a process remembers between batches

# White space before a space: there a tokenizer may join white space across the space.
WHITE_SPACE = r"\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_JOINED_SPACE = f"[{WHITE_SPACE}] "

# Byte-level models write each byte as a letter: visible Latin-1 characters as they are, the other
# bytes, in order, as the characters from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def split_words(texts: pa.LargeStringArray, space: str = " ",
                joined: str = _JOINED_SPACE) -> pa.LargeListArray:
    """Every text cut before each space, which becomes ``space``.

    Texts with a match of ``joined`` stay whole: by default, those in which a space follows other
    white space.
    """
    cut = next(c for c in map(chr, range(0xE000, 0xF8FF))
               if not pc.any(pc.match_substring(texts, c)).as_py())
    whole = pc.match_substring_regex(texts, joined)
    marked = pc.if_else(whole, texts, pc.replace_substring(texts, " ", f"{cut}{space}"))
    return pc.split_pattern(marked, cut)


class TextEncoder:
    """Ids of texts by a tokenizer file whose tokens never hold a space after another character.

    Such a tokenizer gives a text the ids of its words, each with the space before it, one after
    the other. Texts in which a space follows other white space are encoded as a whole. Strings of
    special tokens inside a text are ordinary text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        self.marks = {mark: self._encode(mark) for mark in (",", ".", "\n")}
        self.keeps_case = self._encode(" WORD") != self._encode(" word")
        # how the model itself writes the space before a word
        self.space = next((space for space in ("\u0120", "")
                           if self._by_model(space, "word") == self._encode(" word")), None)

    def _encode(self, text: str) -> bytes:
        return _as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _by_model(self, space: str, letters: str) -> bytes:
        """The ids of a word of letters only, which is never cut before its byte pairs merge."""
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
        return _as_bytes([token.id for token in self.tokenizer.model.tokenize(space + letters)])

    def _word(self, word: str) -> bytes:
        """The ids of a word, often with the space before it; remembers them."""
        letters = word.removeprefix(" ")
        space = "" if len(letters) == len(word) else self.space
        last = letters[-2:-1]
        # a mark stands alone after a letter, unless lower case or normal form end in an accent
        if letters[-1:] in self.marks and last.lower().isalpha() and is_normalized("NFC", last):
            found = self._known_word(word[:-1]) + self.marks[word[-1]]
        elif (space is not None and letters.isalpha()
              and (self.keeps_case or letters.islower() and is_normalized("NFC", letters))):
            found = self._by_model(space, letters)
        elif "\n" in letters and letters.split() == (lines := letters.split("\n")):
            found = self._known_word(word[:len(word) - len(letters)] + lines[0]) + b"".join(
                self.marks["\n"] + self._known_word(line) for line in lines[1:])
        else:
            found = self._encode(word)
        if len(self.known) < CACHED_WORDS and len(word) < 100:
            self.known[word] = found
        return found

    def _known_word(self, word: str) -> bytes:
        return self.known.get(word) or self._word(word)

    def encode_batch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the position where each text ends.

        Null texts have no ids.
        """
        known = self.known
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        split = split_words(texts)
        words = split.flatten().dictionary_encode()
        parts = [known.get(word) or self._word(word)
                 for word in words.dictionary.to_numpy(zero_copy_only=False)]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // ID.itemsize
        ids = pa.LargeListArray.from_arrays(
            np.concatenate([[0], np.cumsum(sizes)]),
            pa.array(np.frombuffer(b"".join(parts), ID))).take(words.indices).flatten()
        ends = np.cumsum(sizes[words.indices.to_numpy()])
        last = split.offsets.to_numpy()[1:] - split.offsets.to_numpy()[0]
        return ids.to_numpy(), np.concatenate([[0], ends])[last]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 2500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, since encoding takes several times a batch's memory."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
        pa.default_memory_pool().release_unused()


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this process for a tokenizer file."""
    return TextEncoder(path)
