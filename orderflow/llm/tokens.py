"""Token ids of whole texts with a public tokenizer file.

Both kinds of tokenizer used here split a text at white space before they
merge bytes, so the ids of a word do not depend on its neighbours. Each Python
worker therefore encodes a word once and looks it up afterwards, also in the
later tasks that it runs.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from operator import attrgetter

from tokenizers import Tokenizer

# A word of Latin letters, perhaps with a closing mark, is one or two units
# of the merge model; every other word goes through the whole tokenizer.
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_ID = attrgetter("id")
# White space that does not stand alone between two words.
_OTHER_BLANKS = (b"  ", b" \n", b"\n ", b"\n\n", b"\t", b"\r", b"\x0b", b"\x0c", b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", b"\xe2\x80", b"\xe2\x81\x9f", b"\xe3\x80\x80")


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies use for each byte:
    the byte's own character if it is visible, else the next one from 256."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + n) for n, b in enumerate(hidden)}


class TextEncoder:
    """Encodes UTF-8 texts to little-endian unsigned 32-bit ids.

    ``keeps_spaces``: the vocabulary has tokens for white space; otherwise it
    drops white space and lower-cases the text. Strings of special tokens
    inside a text are ordinary text. The cache holds ``cached_words`` words
    that occurred more than once; all others are encoded each time."""

    def __init__(self, path: str, keeps_spaces: bool, cached_words: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.keeps_spaces = keeps_spaces
        self.known = _Words(self, cached_words)

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: bytes) -> bytes:
        if not self.keeps_spaces:
            return b"".join(map(self.known.__getitem__, text.lower().split()))
        if any(b in text for b in _OTHER_BLANKS) or text[-1:] in (b" ", b"\n"):
            return self.whole(text.decode())
        first, *rest = text.replace(b"\n", b" \n").split(b" ")
        # The first word has no blank before it, like one after a line break.
        return self.known[b"\n" + first][4:] + b"".join(map(self.known.__getitem__, rest))


@lru_cache(maxsize=1)
def worker_encoder(path: str, keeps_spaces: bool) -> TextEncoder:
    """The encoder of this process, which keeps its words between tasks. Only
    the last one asked for is held, so memory stays bounded."""
    return TextEncoder(path, keeps_spaces)


class _Words(dict):
    """Ids by word. With kept spaces a word includes the blank before it,
    unless it starts with a line break.

    Most different words of a corpus occur once, so a word is kept from its
    second time on. Hashes, one byte each, tell that it was met before."""

    def __init__(self, encoder: TextEncoder, limit: int):
        super().__init__()
        self.encoder, self.limit = encoder, limit
        self.met = bytearray(1 << 22)
        self.merge = encoder.tokenizer.model.tokenize
        self.letters = _byte_letters()
        self.marks = {mark: encoder.whole(mark) for mark in ".,"}
        self.line_break = encoder.whole("\n")

    def __missing__(self, word: bytes) -> bytes:
        text, spaced, after_break = word.decode(), self.encoder.keeps_spaces, word[:1] == b"\n"
        mark = self.marks.get(text[-1:])
        stem = text[after_break : len(text) - bool(mark)]
        if not _PLAIN_WORD.fullmatch(stem):
            found = self.encoder.whole(" " + text if spaced and not after_break else text)
        elif mark:
            found = self[word[:-1]] + mark
        else:
            stem = stem.lower() if not spaced else stem if after_break else " " + stem
            ids = map(_ID, self.merge(stem.encode().decode("latin-1").translate(self.letters)))
            found = self.line_break * after_break + array("I", ids).tobytes()
        place = hash(word) % len(self.met)
        if not self.met[place]:
            self.met[place] = 1
        elif len(self) < self.limit:
            self[word] = found
        return found
