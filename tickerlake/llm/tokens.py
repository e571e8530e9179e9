"""Token ids of whole texts, encoded word by word."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

from pyspark.sql import SparkSession

#: Id that ends every document.
END_ID = 2
_KEPT_WORDS = 400_000
_KEPT_LENGTH = 64
#: ASCII characters other than letters, digits and white space.
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())


class _Letters(dict):
    """What pre-tokenizing makes of each letter, for ``str.translate``. Characters that don't
    stay within a run of letters on their own become spaces."""

    def __init__(self, tokenizer):
        self._lower, self._split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        char = chr(code)
        parts = self._split(f"a{self._lower(char)}a") if char.isalpha() else []
        self[code] = parts[0][0][1:-1] if len(parts) == 1 else " "
        return self[code]


class _Words(dict):
    """Ids of the words met so far; those of a new word are found when they are first asked for."""

    def __init__(self, find: Callable[[bytes], bytes]):
        self._find = find

    def __missing__(self, word: bytes) -> bytes:
        ids = self._find(word)
        if len(word) <= _KEPT_LENGTH:
            self[word] = ids
        return ids


class WordEncoder:
    """Token ids of texts as little-endian 32-bit integers, remembered per word.

    For tokenizers that drop white space and never join text across it, such as
    BPE with word ends: the ids of a text are those of its words in order. Words
    are kept in two generations, so that frequent ones stay when room is made.
    """

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._merges = self._tokenizer.model
        self._letters = _Letters(self._tokenizer)
        self._numbers = [i.to_bytes(4, "little") for i in range(self._tokenizer.get_vocab_size())]
        self._known, self._older = _Words(self._find), {}

    def _find(self, word: bytes) -> bytes:
        return self._older.get(word) or self._encode(word)

    def _encode(self, word: bytes) -> bytes:
        """Ids of a word. Letters need no splitting, and marks after them are split off."""
        letters = word.rstrip(_MARKS)
        run = self._run(letters)
        if run is None:
            ids = self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
        elif len(letters) < len(word):
            return self._known[letters] + self._known[word[len(letters):]]
        else:
            ids = [t.id for t in self._merges.tokenize(run)]
        return b"".join([self._numbers[i] for i in ids])

    def _run(self, word: bytes) -> str | None:
        """What pre-tokenizing makes of a word that has nothing but letters; None for other words."""
        if word.isalpha():
            return word.lower().decode()
        if word.isascii() or not is_normalized("NFC", text := word.decode()):
            return None
        run = text.translate(self._letters)
        return None if " " in run else run

    def encode(self, texts: Iterable[bytes | None]) -> Iterator[bytes]:
        """Ids of each text in UTF-8, and the end id; null counts as empty."""
        end = END_ID.to_bytes(4, "little")
        for text in texts:
            if len(self._known) > _KEPT_WORDS:
                self._known, self._older = _Words(self._find), self._known
            yield b"".join([*map(self._known.__getitem__, (text or b"").split()), end])


@lru_cache(maxsize=2)
def word_encoder(tokenizer: str) -> WordEncoder:
    """One encoder for each tokenizer definition and Python process."""
    return WordEncoder(tokenizer)


def tokenizer_file(path: str | None = None):
    """Contents of a tokenizer's JSON file, by default word_bpe_49k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def shared_tokenizer(spark: SparkSession, path: str | None = None):
    """The tokenizer's definition as a broadcast, so that executors need no file."""
    return spark.sparkContext.broadcast(tokenizer_file(path))
