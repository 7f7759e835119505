"""Encode texts with a public byte-level tokenizer file, fast enough for whole corpora.

Such a tokenizer never joins a non-space character with the white space after it, so a text can
be cut before white space and each distinct piece encoded once. Python workers keep the pieces
they have seen between tasks; memory stays bounded because a full store is dropped and filled
anew.
"""

from __future__ import annotations

import gc
import re

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

_PIECE = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
#: Texts with white space outside ASCII are encoded whole: a run may mix both kinds.
_OTHER_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Layout that single spaces and line ends do not explain.
_LAYOUT = ("  ", " \n", "\n ", "\n\n", "\t", "\r", "\v", "\f")
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
#: A word of letters with punctuation after it; the mark before it says what it follows.
_SIMPLE = re.compile(rf"([\n\r]?)([{_LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)")
_START = "\r"  # marks the piece that opens a text, which no space precedes
_MAX_PIECES = 1_000_000
_MAX_PIECE_CHARS = 200
_encoders: dict[int, TextEncoder] = {}


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send the tokenizer file (a few megabytes of JSON, whatever the corpus) to the executors."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class _Store(dict):
    """Ids by text, encoded at the first request; emptied when full, without very long keys."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, text: str) -> bytes:
        ids = self._encode(text)
        if len(self) >= _MAX_PIECES:
            self.clear()
        if len(text) <= _MAX_PIECE_CHARS:
            self[text] = ids
        return ids


class TextEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._alphabet = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in (32, *range(0xC0, 0x250))}
        self._pieces = _Store(self._encode_whole)  # of texts with white space of any kind
        self._words = _Store(self._encode_word)  # of texts with single spaces and line ends only

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a NULL text is an empty one."""
        collecting = gc.isenabled()
        gc.disable()  # the stores hold millions of strings, no cycles
        try:
            return [self._encode_text(text) if text else b"" for text in texts]
        finally:
            if collecting:
                gc.enable()

    def _encode_text(self, text: str) -> bytes:
        if any(t in text for t in self._added) or not text.isascii() and _OTHER_SPACE.search(text):
            return self._encode_whole(text)
        if any(t in text for t in _LAYOUT):
            return b"".join(map(self._pieces.__getitem__, _PIECE.findall(text)))
        words = (_START + text.replace("\n", " \n")).split(" ")
        return b"".join(map(self._words.__getitem__, words))

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _encode_word(self, word: str) -> bytes:
        """A word as cut above: after a space, a line end or the start of the text."""
        parts = _SIMPLE.fullmatch(word)
        if not parts:
            return self._encode_whole(word[1:] if word[:1] == _START else word if word[:1] == "\n" else " " + word)
        before, letters, marks = parts.groups()
        ids = self._encode_letters(letters if before else " " + letters)
        if before == "\n":
            ids = self._pieces[before] + ids
        return ids + self._pieces[marks] if marks else ids

    def _encode_letters(self, text: str) -> bytes:
        """One run of letters, with the space before it: the model's unit, so it is asked directly."""
        if not text.isascii():
            text = text.translate(self._alphabet)
        elif text[0] == " ":
            text = self._alphabet[32] + text[1:]
        return b"".join([t.id.to_bytes(4, "little") for t in self._model.tokenize(text)])


def encoder(shared: Broadcast) -> TextEncoder:
    """This worker's encoder for a shared tokenizer, built on first use."""
    key = hash(shared.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(shared.value)
    return _encoders[key]
