"""Formatting conversations as training tokens with a loss mask.

A turn becomes START role TEXT content END, where the three marks are reserved
ids that no text can produce: role and content are encoded by themselves and
the marks spliced in between. The loss mask comes from prefix sums over +1 at
the start and -1 at the end of each trained content.

The same sequence also has a readable form, in which the marks are control
strings. So that content can never be taken for a mark, by this template or a
common other one, a backslash is put after the first character of every control
string occurring in it. Occurrences that have backslashes there already get one
more, which makes the step reversible for every text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# The template's own marks, then marks of templates in common use.
CONTROL_STRINGS = (START, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
                   "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|startoftext|>")
TRAINED_ROLES = ("assistant",)
BYTE_VOCABULARY = "byte_bpe_50k.json"

_TAILS = [(c[0], re.escape(c[1:])) for c in CONTROL_STRINGS]
_BARE = re.compile("|".join(rf"(?<={re.escape(h)})(?=\\*{t})" for h, t in _TAILS))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(h)})\\(?=\\*{t})" for h, t in _TAILS))


def escape(text: str) -> str:
    """Break up every control string in a text."""
    return _BARE.sub(r"\\", text)


def unescape(text: str) -> str:
    """Undo escape()."""
    return _ESCAPED.sub("", text)


class ChatCoder:
    """Turns to ids and back. Reserved ids follow the vocabulary's own."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        first = self._tokenizer.get_vocab_size()
        self.marks = {START: first, TEXT: first + 1, END: first + 2}

    def encode_turns(self, roles: list[str], texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and loss mask of each turn."""
        segments = [escape(s) for pair in zip(roles, texts) for s in pair]
        coded = [np.array(e.ids, dtype=np.int32)
                 for e in self._tokenizer.encode_batch(segments, add_special_tokens=False)]
        start, text, end = (np.array([i], dtype=np.int32) for i in self.marks.values())
        out = []
        for role, who, said in zip(roles, coded[::2], coded[1::2]):
            ids = np.concatenate([start, who, text, said, end])
            change = np.zeros(len(ids) + 1, dtype=np.int32)
            if role in TRAINED_ROLES:
                change[len(who) + 2] += 1
                change[len(who) + 2 + len(said)] -= 1
            out.append((ids, np.cumsum(change)[:-1].astype(bool)))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """Readable form of ids without marks, still escaped."""
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False) if len(ids) else ""

    def decode_turn(self, ids: np.ndarray) -> tuple[str, str]:
        """Role and text of one turn."""
        at = np.flatnonzero(ids == self.marks[TEXT])[0]
        return unescape(self.decode(ids[1:at])), unescape(self.decode(ids[at + 1:-1]))


_coders: dict[str, ChatCoder] = {}


def _coder(path: str) -> ChatCoder:
    if path not in _coders:
        _coders[path] = ChatCoder(path)
    return _coders[path]


def chat_vocabulary(path: str | None = None) -> str:
    """The given tokenizer file, or the byte-level vocabulary in TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)


def format_turns(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Ids and loss mask of every turn: conv_id, turn, token_ids, loss_mask.

    turns: conv_id, turn, role and text; other columns are ignored. Null roles
    and texts count as empty. A conversation's sequence is its turns' arrays in
    turn order. Turns are formatted one by one, however long a conversation is.
    """
    path = chat_vocabulary(vocabulary)

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        coder = _coder(path)
        for batch in batches:
            roles, texts = ([x or "" for x in batch.column(i).to_pylist()] for i in (2, 3))
            coded = coder.encode_turns(roles, texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([i for i, _ in coded], pa.list_(pa.int32())),
                 pa.array([m for _, m in coded], pa.list_(pa.bool_()))],
                names=["conv_id", "turn", "token_ids", "loss_mask"])

    return (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                         F.col("role").cast("string"), F.col("text").cast("string"))
            .mapInArrow(run, "conv_id long, turn long, token_ids array<int>, loss_mask array<boolean>"))


def read_back(formatted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Decode formatted turns and sum up each conversation.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline per
    turn), loss_chars and loss_sha256 (the text under the loss mask) and
    formatted_chars (length of the readable form). Turns are read in order of
    turn (null first) and, where that repeats, of their ids. Conversations
    stream through a task turn by turn, so that their length takes no memory.
    """
    path = chat_vocabulary(vocabulary)
    marks_length = len(START) + len(TEXT) + len(END)

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        coder, current, done = _coder(path), None, []

        def finished() -> pa.RecordBatch:
            columns = list(zip(*[(c[0], c[1], c[2].hexdigest(), c[3], c[4].hexdigest(), c[5]) for c in done]))
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for batch in batches:
            for conv, ids, mask in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if current is None or current[0] != conv:
                    if current is not None:
                        done.append(current)
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids = ids.values.to_numpy()
                role, text = coder.decode_turn(ids)
                trained = unescape(coder.decode(ids[mask.values.to_numpy(zero_copy_only=False)]))
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(trained)
                current[4].update(trained.encode())
                current[5] += len(escape(role)) + len(escape(text)) + marks_length
            if done:
                yield finished()
                done = []
        if current is not None:
            done.append(current)
            yield finished()

    ordered = (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "token_ids")
               .select("conv_id", "token_ids", "loss_mask"))
    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                   "loss_sha256 string, formatted_chars long")
