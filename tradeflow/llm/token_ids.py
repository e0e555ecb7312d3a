"""Token ids of whole texts, with ids of recurring words remembered."""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from functools import lru_cache

import numpy as np

# A space between two characters that aren't white space always starts a new
# pre-token of the byte-level vocabulary, so texts may be cut there.
_WORD_START = re.compile(r"(?<=\S) (?=\S)")
_OTHER_SPACING = re.compile(r" (?:\s|(?<=[^\S ] ))")
# A word with marks behind it, perhaps a line's last and the next one's first:
# all of these parts are pre-tokens of their own.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ɏ]+"
_PARTS = re.compile(rf"( ?{_LETTERS})([^\w\s]*)(?:(\n)({_LETTERS})([^\w\s]*))?")

# The character by which the vocabulary spells each byte: its own where it can be
# seen, else one from 256 on.
_SEEN = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_SPELLED = "".join(chr(b if b in _SEEN else 256 + sum(c not in _SEEN for c in range(b))) for b in range(256))


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _WordIds(dict):
    """Words and their ids as bytes. A word is encoded when it is first asked for."""

    def __init__(self, tokenizer):
        super().__init__({"": b""})
        self._tokenizer, self._merge = tokenizer, tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        parts = _PARTS.fullmatch(word)
        if not parts:
            ids = array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        elif parts.end(1) == len(word):  # a pre-token as it stands
            spelled, _ = charmap_decode(word.encode(), "strict", _SPELLED)
            ids = array("I", [t.id for t in self._merge(spelled)]).tobytes()
        else:
            ids = b"".join(map(self.__getitem__, parts.groups("")))
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts with a byte-level BPE vocabulary file.

    Strings that spell a special token become that token, as the library has it.
    A word's ids never depend on its neighbours, so each distinct word is encoded
    once and kept until ``cached_words`` are known; then the memory starts afresh.
    """

    def __init__(self, path: str, cached_words: int = 1_500_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._ids = _WordIds(self._tokenizer)
        self._limit = cached_words

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """One array of unsigned 32-bit ids per text; an empty text has none."""
        return [self._encode(t) for t in texts]

    def _encode(self, text: str) -> np.ndarray:
        if len(self._ids) > self._limit:
            self._ids = _WordIds(self._tokenizer)
        return np.frombuffer(b"".join(map(self._ids.__getitem__, self._words(text))), dtype="<u4")

    @staticmethod
    def _words(text: str) -> list[str]:
        if "\0" in text or _OTHER_SPACING.search(text):
            first, *rest = _WORD_START.split(text)
            return [first, *[" " + w for w in rest]]
        return text.replace(" ", "\0 ").split("\0")


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> TextEncoder:
    """The encoder of this worker process, which keeps its words from task to
    task."""
    return TextEncoder(path)
