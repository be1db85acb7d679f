"""Language of every word of a text, also where it switches, by a linear-chain conditional random field.

A word's features are its beginnings and endings, all its runs of three bytes and
the word itself, the lexicon part. Each feature weighs for or against every
language, and learnt transitions weigh how likely one language follows another.
Forward-backward turns both into the probability of each language for each word. A
text has the language that most of its letters are expected to be in.

The model is fitted on a sample: the same number of labelled documents per language,
chosen by a hash of their ids. Their sentences-long spans are shuffled into one chain,
so that the languages switch within it as in mixed text. The sample is dealt into
shards, each task fits one of them, and the weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchcast.llm.chain_fields import marginals
from matchcast.llm.hashing import RunHashes
from matchcast.llm.streams import slices, text_buffers

# Labelled documents per language that the model is fitted on, and the tasks that share them.
SAMPLE_DOCUMENTS, SHARDS = 1000, 8
FEATURE_BITS = 16
SPAN_WORDS, PASSES, RATE = 20, 2, 0.5
FOLDS, HELD_OUT_FOLD = 4, 2
UNKNOWN = "und"

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def fold(doc_id: Column) -> Column:
    """The fold of a document: crc32 of its id as text, modulo FOLDS."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(FOLDS))


class Words:
    """The words of some lower-case texts, their lengths and texts, and the features of each distinct word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        import pyarrow as pa
        solid = _LETTER[data]
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        first = solid.copy()
        first[1:] &= ~solid[:-1] | (text[1:] != text[:-1])
        starts = np.flatnonzero(first)
        self.text = text[starts]
        ends = np.append(np.cumsum(solid)[starts] - 1, np.count_nonzero(solid))
        self.lengths = np.diff(ends)
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data[solid])])
        found = words.dictionary_encode()
        self.word = found.indices.to_numpy()
        self.features, self.owner = self._features(*text_buffers(found.dictionary))

    @staticmethod
    def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashed features of all words and the word that each belongs to, in order of words."""
        n = len(offsets) - 1
        # A blank before and after every word marks its ends.
        framed = np.full(len(data) + 2 * n, 0x20, dtype=np.uint8)
        opens = offsets[:-1] + 2 * np.arange(n)
        closes = opens + np.diff(offsets) + 2
        framed[np.arange(len(data)) + np.repeat(2 * np.arange(n) + 1, np.diff(offsets))] = data
        hashes = RunHashes(framed)
        middle = np.repeat(np.arange(n), closes - opens - 2)
        inner = np.arange(len(middle)) + 2 * middle
        found, owner = [hashes.runs(opens, closes), hashes.runs(inner, inner + 3)], [np.arange(n), middle]
        for size in (2, 4, 5):
            found += [hashes.runs(opens, np.minimum(opens + size, closes)), hashes.runs(np.maximum(closes - size, opens), closes)]
            owner += [np.arange(n)] * 2
        owner = np.concatenate(owner)
        order = np.argsort(owner, kind="stable")
        return (np.concatenate(found)[order] >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), owner[order]


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the weights of every hashed feature for each, and those of each following another."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, words: Words) -> np.ndarray:
        """Log weight of every language for every word."""
        if not len(words.word):
            return np.zeros((0, len(self.languages)))
        firsts = np.searchsorted(words.owner, np.arange(words.owner[-1] + 1))
        return np.add.reduceat(self.weights[words.features], firsts, axis=0)[words.word]

    def by_word(self, words: Words) -> np.ndarray:
        """Probability of every language for every word."""
        opens = np.ones(len(words.word), dtype=bool)
        opens[1:] = words.text[1:] != words.text[:-1]
        return marginals(self.emissions(words), self.transitions, opens, changes=False)[0]


def _fit(languages: list[str], texts: list) -> LanguageModel:
    """Fit a model on (text, language number) pairs by adaptive gradient steps over shuffled spans."""
    import pyarrow as pa
    k, rng = len(languages), np.random.default_rng(11)
    model = LanguageModel(languages, np.zeros((1 << FEATURE_BITS, k)), np.zeros((k, k)))
    seen, seen_changes = np.full_like(model.weights, 1e-6), np.full((k, k), 1e-6)
    for _ in range(PASSES):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), 32):
            part = [texts[i] for i in order[at:at + 32]]
            words = Words(*text_buffers(pa.array([t for t, _ in part], pa.large_string())))
            n = len(words.word)
            if not n:
                continue
            spans = np.cumsum((np.arange(n) % SPAN_WORDS == 0) | np.append(True, words.text[1:] != words.text[:-1])) - 1
            line = np.argsort(rng.permutation(spans[-1] + 1)[spans], kind="stable")
            label = np.array([y for _, y in part])[words.text][line]
            found, changes = marginals(model.emissions(words)[line], model.transitions, np.arange(n) == 0)
            missing = -found
            missing[np.arange(n), label] += 1
            by_word = np.stack([np.bincount(words.word[line], m, words.owner[-1] + 1) for m in missing.T], axis=1)
            step = np.stack([np.bincount(words.features, m, 1 << FEATURE_BITS) for m in by_word[words.owner].T], axis=1) / n
            seen += step * step
            model.weights[:] += RATE * step / np.sqrt(seen)
            step = (np.bincount(label[:-1] * k + label[1:], minlength=k * k).reshape(k, k) - changes) / n
            seen_changes += step * step
            model.transitions[:] += RATE * step / np.sqrt(seen_changes)
    return model


def train(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Fit a model on whole texts of at most `sample` documents per language outside the held-out fold.

    docs: doc_id, text and lang. Rows without any of them are left out. Which
    documents count depends on their ids alone.
    """
    known = docs.where("doc_id is not null and text is not null and lang is not null").where(
        fold(F.col("doc_id")) != HELD_OUT_FOLD)
    place = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (known.select("doc_id", "lang").withColumn("_place", F.row_number().over(place))
              .where(F.col("_place") <= sample).select("doc_id", "lang").distinct().checkpoint())
    languages = sorted(r["lang"] for r in chosen.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((1 << FEATURE_BITS, 0)), np.zeros((0, 0)))

    def fit(table):
        import pyarrow as pa
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        number = {name: i for i, name in enumerate(languages)}
        model = _fit(languages, [(t, number[y]) for t, y in zip(table["text"].to_pylist(), table["lang"].to_pylist())])
        rows = np.concatenate([model.weights, model.transitions])
        return pa.table({"row": np.arange(len(rows)), "weights": pa.array(list(rows), pa.list_(pa.float64()))})

    # At most `sample` ids per language, so they may go to every task.
    fitted = (known.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")
              .select("doc_id", "lang", F.lower("text").alias("text"), F.pmod(F.xxhash64("doc_id"), F.lit(SHARDS)).alias("shard"))
              .groupBy("shard").applyInArrow(fit, "row long, weights array<double>"))
    mean = fitted.groupBy("row").agg(F.array(*[F.avg(F.col("weights")[i]) for i in range(len(languages))]).alias("weights"))
    rows = mean.toArrow().sort_by("row")["weights"].combine_chunks().flatten().to_numpy().reshape(-1, len(languages))
    return LanguageModel(languages, rows[:1 << FEATURE_BITS].astype(np.float32), rows[1 << FEATURE_BITS:])


def _tagged(docs: DataFrame, model: LanguageModel, columns: str, tag) -> DataFrame:
    """doc_id and the columns that tag(languages, words, probabilities, texts) gives for the texts."""
    rows = docs.select("doc_id", F.lower(docs["text"].cast("string")).alias("text"))
    shared, added = docs.sparkSession.sparkContext.broadcast(model), StructType.fromDDL(columns)
    names = ["doc_id", *added.names]

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            for part in slices(batch, 1, 1 << 19):
                words = Words(*text_buffers(part.column(1)))
                found = tag(shared.value.languages, words, shared.value.by_word(words), len(part))
                yield pa.RecordBatch.from_arrays([part.column(0), *found], names=names)

    return rows.mapInArrow(run, StructType([rows.schema["doc_id"], *added]))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: doc_id, lang_pred and score, the share of its letters expected in that language.

    docs: doc_id and text; other columns are ignored and repeated rows each get a
    row. Texts that are null or have no letter, and all texts if nothing was learnt,
    are UNKNOWN with a score of 0. Equal shares go to the first language by name.
    """
    def tag(languages: list[str], words: Words, found: np.ndarray, texts: int) -> list:
        import pyarrow as pa
        if not languages:
            return [pa.nulls(texts, pa.string()), pa.array(np.zeros(texts))]
        letters = np.stack([np.bincount(words.text, f * words.lengths, texts) for f in found.T], axis=1)
        total, best = letters.sum(axis=1), letters.argmax(axis=1)
        names = pa.array(languages, pa.string()).take(pa.array(best, mask=total == 0))
        return [names, pa.array(letters[np.arange(texts), best] / np.maximum(total, 1e-9))]

    # Bytes over 127 count as letters above, so texts of signs alone are told apart here.
    lettered = docs.select("doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    known = F.col("lang_pred").isNotNull()
    return _tagged(lettered, model, "lang_pred string, score double", tag).select(
        "doc_id", F.coalesce("lang_pred", F.lit(UNKNOWN)).alias("lang_pred"),
        F.when(known, F.least("score", F.lit(1.0))).otherwise(0.0).alias("score"))


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: doc_id and spans, the stretches of words most likely in one language, in order.

    A span has its first word (from 0), number of words and language. Words are runs
    of letters. docs as for predict; texts without words have no spans.
    """
    def tag(languages: list[str], words: Words, found: np.ndarray, texts: int) -> list:
        import pyarrow as pa
        best = found.argmax(axis=1) if languages else np.zeros(len(words.word), np.int64)
        fresh = np.ones(len(best), dtype=bool)
        fresh[1:] = (best[1:] != best[:-1]) | (words.text[1:] != words.text[:-1])
        starts = np.flatnonzero(fresh)
        first = np.searchsorted(words.text, words.text[starts])
        names = pa.array(languages or [UNKNOWN], pa.string()).take(pa.array(best[starts]))
        spans = pa.StructArray.from_arrays(
            [pa.array(starts - first), pa.array(np.diff(np.append(starts, len(best)))), names], names=["start", "words", "lang"])
        return [pa.ListArray.from_arrays(np.searchsorted(words.text[starts], np.arange(texts + 1)).astype(np.int32), spans)]

    return _tagged(docs, model, "spans array<struct<start:long,words:long,lang:string>>", tag)
