"""Fast token ids for a tokenizer whose tokens never contain a space."""

from __future__ import annotations

import os
import struct
import unicodedata

WORD_TOKENIZER = "word_bpe_49k.json"
CACHED_WORDS = 400_000
_STOPS = tuple(".,!?:;")


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer definition (JSON text) at ``path``, by default in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as f:
        return f.read()


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {b: chr(b) for b in plain}
    table.update({b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in table)})
    return table


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokens:
    """Token ids of texts, with the ids of frequent words remembered.

    White space always separates tokens of these tokenizers, so a text's ids are
    the ids of its parts between spaces, one after the other. The first
    ``CACHED_WORDS`` different parts are kept; in natural text those hold nearly
    all frequent words, and the memory stays bounded.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._bytes = byte_characters()
        self._known: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        if part[-1:] in _STOPS and part[-2:-1].isalpha():  # a token of its own after a letter
            return self._looked_up([part[:-1], part[-1]])
        if part.isalpha() and "Σ" not in part and unicodedata.is_normalized("NFC", part):
            # one run of letters: lower-casing and the byte alphabet are all the preparation there is
            word = part.lower()
            if word.isalpha():
                if not word.isascii():
                    word = word.encode().decode("latin-1").translate(self._bytes)
                return _packed([t.id for t in self._model.tokenize(word)])
        return _packed(self._tokenizer.encode(part, add_special_tokens=False).ids)

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        if "<|" not in text and "Σ" not in text and unicodedata.is_normalized("NFC", text):
            text = text.lower()  # the tokenizer does so too; fewer different words to remember
        return self._looked_up(text.replace("\n", " ").split(" "))

    def _looked_up(self, parts: list[str]) -> bytes:
        known = self._known
        found = [*map(known.get, parts)]
        at = -1
        for _ in range(found.count(None)):
            at = found.index(None, at + 1)
            part = parts[at]
            found[at] = ids = known.get(part) or self._part(part)
            if len(known) < CACHED_WORDS and len(part) < 64:
                known[part] = ids
        return b"".join(found)


_loaded: dict[int, WordTokens] = {}


def word_tokens(definition: str) -> WordTokens:
    """The tokenizer of this definition, kept between the tasks of a Python worker."""
    key = hash(definition)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = WordTokens(definition)
    return _loaded[key]
