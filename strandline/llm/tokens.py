"""Token ids of whole texts from a tokenizer file of the ``tokenizers`` library.

For lower-casing word tokenizers, whose tokens never cross white space, ids are looked up
by word: most words of a corpus come again, and the tokenizer sees only new ones. The
result equals ``encode`` on the whole text. Other tokenizers encode whole texts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import lru_cache

from pyarrow.fs import FileSystem
from tokenizers import Tokenizer, pre_tokenizers

MAX_WORDS = 700_000  # words a process remembers, about 200 MB; it then starts afresh

# The rules under which texts can be encoded word by word.
WORD_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Words of ASCII and Latin-1 letters, for which the pattern above is the one below.
SIMPLE_WORD = re.compile(r"[!-;=-~ß-öø-ÿ]+").fullmatch
SIMPLE_PARTS = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+").findall


def id_bytes(ids: Iterable[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return b"".join([i.to_bytes(4, "little") for i in ids])


class WordIds(dict):
    """Lower-case word -> its ids as bytes, filled on first use."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.tokenize = tokenizer.model.tokenize
        self.to_bytes = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False).pre_tokenize_str

    def part(self, part: str) -> bytes:
        word = part if part.isascii() else self.to_bytes(part)[0][0]
        ids = self[part] = id_bytes([t.id for t in self.tokenize(word)])
        return ids

    def __missing__(self, word: str) -> bytes:
        if SIMPLE_WORD(word):
            parts = SIMPLE_PARTS(word)
            if len(parts) == 1:
                return self.part(word)
            ids = b"".join([self[p] if p in self else self.part(p) for p in parts])
        else:
            ids = id_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts to ids, given as bytes of little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        fs, file = FileSystem.from_uri(path)
        with fs.open_input_stream(file) as f:
            raw = f.read()
        self.tokenizer = Tokenizer.from_buffer(raw)
        self.vocabulary = self.tokenizer.get_vocab_size()
        rules = json.loads(raw)
        normalizers = [n["type"] for n in (rules["normalizer"] or {}).get("normalizers", [])]
        first = ((rules["pre_tokenizer"] or {}).get("pretokenizers") or [{}])[0]
        by_word = (normalizers == WORD_NORMALIZERS
                   and first.get("pattern") == {"Regex": WORD_PATTERN})
        self.words = WordIds(self.tokenizer) if by_word else None

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``, without special tokens; none for a null text."""
        if not text:
            return b""
        # Lower-casing a whole text differs from the tokenizer's at a sigma, and special
        # tokens are matched before it.
        if self.words is None or "Σ" in text or "<|" in text:
            return id_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        return b"".join(map(self.words.__getitem__, text.lower().replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, shared by the tasks of one Python process."""
    return TextEncoder(path)
