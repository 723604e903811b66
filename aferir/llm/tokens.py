"""Tokenizing whole corpora with ready-made vocabularies.

Most words of a corpus recur, and no token of the vocabularies used here crosses a single
space between two words. Each executor process therefore encodes a word once and joins the
remembered ids.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable
from unicodedata import is_normalized

import numpy as np

REMEMBERED = 500_000  # words kept by one process before it starts afresh
_WHITE_PAIR = re.compile(r"\s\s")
_WHITE = re.compile(r"[^\S\x1c-\x1f]+")
MARKS = string.punctuation  # may follow a word, as one token run of its own
# Byte-level vocabularies write each byte as one visible character; those that have none get one
# from U+0100 on, in order.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_CHARACTERS = {byte: 0x100 + n for n, byte in enumerate(_HIDDEN)}
_WORD_GAP = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder`` (default: the environment's TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _is_plain(word: str) -> bool:
    """Whether a lower-case word has letters only, and none that depend on their neighbours or
    have another spelling."""
    return word.isalpha() and "ς" not in word and "σ" not in word and is_normalized("NFC", word)


class Encoder:
    """A vocabulary of the ``tokenizers`` library, without special tokens."""

    def __init__(self, definition: str, plain_specials: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = plain_specials
        self.ids: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, dtype="<u4").tobytes() for one in found]


class SpacedEncoder(Encoder):
    """Encodes texts word by word for vocabularies that keep the space before a word as part
    of its first token, as byte-level ones do."""

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self.ids) > REMEMBERED:
            self.ids.clear()
        words = [(_WORD_GAP.split(t) if _WHITE_PAIR.search(t) else t.split(" ")) for t in texts]
        new = list(set().union(*words).difference(self.ids))
        self.ids.update(zip(new, self._encode([" " + word for word in new])))
        known = self.ids.__getitem__
        firsts = self._encode([w[0] for w in words])
        return [first + b"".join(map(known, w[1:])) for first, w in zip(firsts, words)]


class Remembered(dict):
    """Finds the value of a key when it is first asked for."""

    def __init__(self, find: Callable[[str], bytes]) -> None:
        self.find = find

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.find(key)
        return value


class SpacelessEncoder(Encoder):
    """Encodes texts word by word for byte-level vocabularies that drop white space, ignore case
    and mark the token that ends a word.

    Most of the work is in words not met before. Many of them differ only in capitals or in the
    punctuation after them, which is encoded apart, so their letters are encoded once; and
    letters need no normalizing and no pattern, so they go straight to the vocabulary's merges.
    """

    def __init__(self, definition: str, plain_specials: bool) -> None:
        super().__init__(definition, plain_specials)
        self.merge = self.tokenizer.model.tokenize
        self.numbers = [np.array(i, "<u4").tobytes() for i in range(max(self.tokenizer.get_vocab().values()) + 1)]
        self.ids = Remembered(self._encode_word)
        self.stems = Remembered(self._encode_letters)
        self.others = Remembered(lambda text: self._encode([text])[0])

    def _encode_letters(self, letters: str) -> bytes:
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        number = self.numbers
        return b"".join([number[token.id] for token in self.merge(letters)])

    def _encode_word(self, word: str) -> bytes:
        stem = word.rstrip(MARKS)
        letters = stem.lower()
        if not (letters.isalpha() if letters.isascii() else _is_plain(letters)):
            return self.others[word]
        if len(stem) == len(word):
            return self.stems[letters]
        return self.stems[letters] + self.others[word[len(stem) :]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        for known, most in ((self.ids, REMEMBERED), (self.stems, REMEMBERED), (self.others, REMEMBERED // 2)):
            if len(known) > most:
                known.clear()
        ids = self.ids.__getitem__
        # ``str.split`` also splits at four control characters that are no white space here.
        return [
            b"".join(map(ids, t.split() if not any(c in t for c in "\x1c\x1d\x1e\x1f") else _WHITE.split(t))) for t in texts
        ]


def once_per_process(make: Callable[[], Encoder], key: str, _made: dict = {}) -> Encoder:
    """The encoder for ``key``, kept between the tasks of one executor process."""
    if key not in _made:
        _made[key] = make()
    return _made[key]
