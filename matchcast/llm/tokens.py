"""Token ids of whole texts, with the encodings of words kept between texts.

The word-level BPE vocabulary never merges across white space, so a text's ids
are the ids of its blank-separated chunks in order. Each Python worker keeps
the encodings of the chunks and words it has met, which turns most of the work
into lookups. Chunks outside plain Latin text go through the tokenizer itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_OF_TEXT_ID = 1
WORD_VOCABULARY = "word_bpe_49k.json"

# Chunks that need no Unicode normalisation: printable ASCII and Latin letters.
_PLAIN = regex.compile("[!-~¡-¬®-įı-ž]+")
# How the vocabulary splits a chunk into words.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_KEPT_CHUNK_CHARS = 48
_KEPT_ENTRIES = 200_000


def vocabulary_path(path: str | None = None) -> str:
    """The tokenizer file to use: the given one, or the word vocabulary in TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def _byte_letters() -> dict[int, str]:
    """The printable stand-in of every byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in ascending order.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(own)]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes.

    The result equals encoding the whole text with add_special_tokens=False.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._letters = _byte_letters()
        self._words = _Lookup(self._encode_word)
        self._chunks = _Lookup(self._encode_chunk)

    def _encode_word(self, word: str) -> bytes:
        mapped = word.encode().decode("latin-1").translate(self._letters)
        return b"".join([t.id.to_bytes(4, "little") for t in self._model.tokenize(mapped)])

    def _encode_chunk(self, chunk: str) -> bytes:
        plain = chunk.isascii() and chunk.isprintable() or _PLAIN.fullmatch(chunk)
        if len(chunk) > _KEPT_CHUNK_CHARS or "<|" in chunk or not plain:
            ids = self._tokenizer.encode(chunk, add_special_tokens=False).ids
            return np.array(ids, dtype="<u4").tobytes()
        chunk = chunk.lower()
        if chunk.isalpha():
            return self._words[chunk]
        return b"".join(map(self._words.__getitem__, _WORDS.findall(chunk)))

    def encode(self, text: str | None) -> bytes:
        """Ids of the text; null counts as empty."""
        if not text:
            return b""
        return b"".join(map(self._chunks.__getitem__, text.replace("\n", " ").split(" ")))


class _Lookup(dict):
    """Encodings met so far; long texts are not kept, and a full table starts anew."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, text: str) -> bytes:
        ids = self._encode(text)
        if len(text) <= _KEPT_CHUNK_CHARS:
            if len(self) >= _KEPT_ENTRIES:
                self.clear()
            self[text] = ids
        return ids


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This worker process's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def with_token_count(docs: DataFrame, text: str = "text", count: str = "n_tokens",
                     vocabulary: str | None = None) -> DataFrame:
    """Replace the text column by the number of its tokens (0 for null and empty texts).

    An earlier column of the count's name is replaced too.
    """
    path = vocabulary_path(vocabulary)
    kept = [c for c in docs.columns if c not in (text, count)]
    schema = docs.select(*kept).schema.add(count, "long")

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        encode = encoder(path).encode
        for batch in batches:
            sizes = [len(encode(t.as_py())) // 4 for t in batch.column(len(kept))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sizes, pa.int64())], names=[*kept, count])

    return docs.select(*kept, F.col(text)).mapInArrow(run, schema)
