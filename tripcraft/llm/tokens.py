"""Token ids of whole texts, with the vocabulary's own library.

Vocabularies whose pre-tokenizer drops white space never join two words, so a
text's ids are the ids of its words end to end. Most words come again and again:
each task encodes a word once and keeps its ids in a cache of bounded size.
"""

from __future__ import annotations

import os
from array import array
from pathlib import Path
from unicodedata import normalize

#: Words a task keeps ids for; beyond that it starts afresh.
CACHED_WORDS = 1_000_000

#: str.split() cuts at these four characters, but they are no white space to a tokenizer.
SEPARATORS = "\x1c\x1d\x1e\x1f"

#: Last letter of the Latin blocks, where every letter is one composed character.
LAST_LATIN = "ɏ"


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer file's content; tasks get it with their code and need no file.

    ``path`` defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8")


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write each byte as a letter: itself if printable, else the next letter from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(256 + n) for n, b in enumerate(others)}


class WordIds(dict):
    """Ids of a word as little-endian 32-bit integers; words are encoded when first asked for."""

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()

    def __missing__(self, word: str) -> bytes:
        # The tokenizer writes some letters as two characters, of which one is no letter, and would cut there.
        if word[-1] in ".," and normalize("NFC", word[:-1]).lower().isalpha():
            return self[word[:-1]] + self[word[-1]]
        lower = word.lower()
        if lower.isascii() and lower.isalpha():
            ids = array("I", [token.id for token in self.model.tokenize(lower)]).tobytes()
        elif lower.isalpha() and max(word) <= LAST_LATIN:
            written = lower.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [token.id for token in self.model.tokenize(written)]).tobytes()
        else:
            ids = self.whole(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def text(self, text: str) -> bytes:
        """Ids of a whole text."""
        if any(c in text for c in SEPARATORS):
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.split()))


_encoders: dict[int, WordIds] = {}


def word_ids(definition: str) -> WordIds:
    """This process's encoder for a vocabulary; tasks that follow each other share its cache."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordIds(definition)
    return _encoders[key]
