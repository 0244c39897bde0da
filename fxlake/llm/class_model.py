"""Language-model scores from word classes: which class follows which, and how likely a class writes a word.

The exchange algorithm sorts words into classes by what stands beside them: it
takes one word after the other and moves it to the class where it explains
the neighbouring classes best.  A word's probability is that of its class after
the class before it, times that of the word within its class.

Counts cover every word of the whole corpus.  Texts are first written as chunks:
some million tokens as numbers, with the list of words they stand for.  Corpus
totals are added up in buckets of words and go back to the chunks that hold
them, so no table of all words exists anywhere.  Only words above a fixed share
of all tokens have a class of their own choosing; the others share one.  Their number
is limited by that share, whatever the size of the corpus.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.textarrays import SPACED, pieces, words
from fxlake.sources.lake import new_scratch_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Tokens of a chunk, unless one text has more.
CHUNK = 2_000_000
#: Words that one task adds up.
BUCKET = 2_000_000
#: Words with at least this share of all tokens are sorted into classes: 100,000 at most.
SHARE = 1e-5
CLASSES = 32
#: Sweeps over all words that have a class.
SWEEPS = 3
#: The class of the end of a text, which also stands before its first word, and that of all rare and unseen words.
END, RARE = CLASSES, CLASSES + 1
STATES = CLASSES + 2
#: Words whose neighbours are added up together.
SLICE = 512
#: How much the overall frequency of classes counts beside the one after a given class, in tokens.
SMOOTHING = 10.0
_END_WORD = np.uint64(0)

CHUNKS = ("chunk long, ids array<long>, learned array<boolean>, ends array<int>, tokens binary, words binary, seen binary, "
          "n_words long, n_seen long")


def _chunk(parts: list[tuple], number: int) -> pa.RecordBatch:
    ids, learned, counts, hashes = zip(*parts)
    learned, counts, hashes = map(np.concatenate, (learned, counts, hashes))
    known, tokens = np.unique(hashes, return_inverse=True)
    seen = np.bincount(tokens[np.repeat(learned, counts)], minlength=len(known)).astype(np.int32)
    values = {"chunk": number, "ids": pa.concat_arrays(ids).to_pylist(), "learned": learned.tolist(),
              "ends": np.cumsum(counts).tolist(), "tokens": tokens.astype(np.int32).tobytes(), "words": known.tobytes(),
              "seen": seen.tobytes(), "n_words": len(known), "n_seen": int(seen.sum())}
    kinds = {"ids": pa.list_(pa.int64()), "learned": pa.list_(pa.bool_()), "ends": pa.list_(pa.int32())}
    return pa.RecordBatch.from_arrays([pa.array([v], kinds.get(k)) for k, v in values.items()], names=list(values))


def _encoded(documents: DataFrame) -> DataFrame:
    """``(id, text, learned)`` as chunks, written once."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, held = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for first, texts in pieces(batch.column(1)):
                found = words(texts, SPACED)
                counts = found.counts() + 1
                hashes = np.full(counts.sum(), _END_WORD)
                hashes[np.arange(len(found.hash)) + found.row] = found.hash
                learned = batch.column(2).slice(first, len(texts)).to_numpy(zero_copy_only=False)
                parts.append((batch.column(0).slice(first, len(texts)), learned.astype(bool), counts, hashes))
                held += len(hashes)
                if held >= CHUNK:
                    yield _chunk(parts, number)
                    number, parts, held = number + 1, [], 0
        if parts:
            yield _chunk(parts, number)

    path = new_scratch_path(documents.sparkSession, "encoded-texts")
    documents.mapInArrow(encode, CHUNKS).write.option("compression", "zstd").parquet(path)
    return documents.sparkSession.read.schema(CHUNKS).parquet(path)


def _numbers(packed: pa.Array, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in packed]


TOTALS = "bucket int, chunk long, totals binary, distinct_words long, common binary"


def _totals(chunks: DataFrame, n_words: int, n_seen: int) -> tuple[DataFrame, int]:
    """The corpus totals of each chunk's words, bucket by bucket, and the number of buckets.

    One row per bucket also tells how many different words were seen and packs the common ones with their totals.
    """
    buckets = -(-n_words // BUCKET)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, known, seen in zip(batch.column(0), _numbers(batch.column(1), np.uint64), _numbers(batch.column(2), np.int32)):
                bucket = known % np.uint64(buckets)
                held = [(int(b), bucket == b) for b in np.unique(bucket)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b for b, _ in held], pa.int32()), pa.array([chunk.as_py()] * len(held), pa.int64()),
                     pa.array([known[at].tobytes() for _, at in held]), pa.array([seen[at].tobytes() for _, at in held])],
                    names=["bucket", "chunk", "words", "seen"])

    def add_up(part: pa.Table) -> pa.Table:
        part = part.combine_chunks()
        lists = _numbers(part["words"], np.uint64)
        known, place = np.unique(np.concatenate(lists), return_inverse=True)
        totals = np.zeros(len(known), np.int64)
        np.add.at(totals, place, np.concatenate(_numbers(part["seen"], np.int32)))
        common = (totals >= SHARE * n_seen) & (totals > 0) & (known != _END_WORD)
        packed = np.stack([known[common].view(np.int64), totals[common]]).tobytes()
        back = [x.tobytes() for x in np.split(totals[place], np.cumsum([len(x) for x in lists])[:-1])]
        return pa.table({"bucket": part["bucket"], "chunk": part["chunk"], "totals": pa.array(back, pa.binary()),
                         "distinct_words": pa.array([int((totals > 0).sum())] + [0] * (len(back) - 1), pa.int64()),
                         "common": pa.array([packed] + [None] * (len(back) - 1), pa.binary())})

    path = new_scratch_path(chunks.sparkSession, "word-totals")
    (chunks.select("chunk", "words", "seen").mapInArrow(split, "bucket int, chunk long, words binary, seen binary")
     .groupBy("bucket").applyInArrow(add_up, TOTALS).write.option("compression", "zstd").parquet(path))
    return chunks.sparkSession.read.schema(TOTALS).parquet(path), buckets


@dataclass
class ClassModel:
    """The classes of common words (sorted by hash) and what the counts say about classes."""

    words: np.ndarray
    totals: np.ndarray
    classes: np.ndarray
    tokens: int
    distinct: int
    follows: np.ndarray | None = None

    def places(self, known: np.ndarray) -> np.ndarray:
        """Where each word stands among the common ones, or -1."""
        if not len(self.words):
            return np.full(len(known), -1)
        at = np.minimum(np.searchsorted(self.words, known), len(self.words) - 1)
        return np.where(self.words[at] == known, at, -1)

    def states(self, known: np.ndarray) -> np.ndarray:
        """The class of each word."""
        at = self.places(known)
        states = np.where(at >= 0, np.append(self.classes, RARE)[at], RARE)
        states[known == _END_WORD] = END
        return states

    def log_probabilities(self, known: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """How likely its class writes each word.  All unseen words together count as one more rare word."""
        state = self.states(known)
        of_class = np.bincount(self.classes, self.totals, STATES)
        rare = self.tokens - self.totals.sum() - totals[known == _END_WORD].sum()
        rare_kinds = self.distinct - len(self.words)
        written = np.where(state == RARE, (totals + 1) / (rare + rare_kinds + 1), totals / np.maximum(of_class[state], 1))
        written[state == END] = 1
        return np.log10(written)

    def log_transitions(self) -> np.ndarray:
        """How likely each class follows each."""
        overall = (self.follows.sum(axis=0) + 1) / (self.follows.sum() + STATES)
        return np.log10((self.follows + SMOOTHING * overall) / (self.follows.sum(axis=1, keepdims=True) + SMOOTHING))


def _neighbours(chunks: DataFrame, model: ClassModel) -> tuple[np.ndarray, np.ndarray]:
    """Per common word how often each class stands before and after it, and how often each class follows each."""
    shared = chunks.sparkSession.sparkContext.broadcast(vars(model))
    slices = -(-len(model.words) // SLICE)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ClassModel(**shared.value)
        beside = np.zeros((slices * SLICE, 2, STATES), np.int64)
        follows = np.zeros((STATES, STATES), np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                ends, learned = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in (0, 1))
                tokens, known = (np.frombuffer(batch.column(c)[i].as_buffer(), k) for c, k in ((2, np.int32), (3, np.uint64)))
                tokens = tokens[np.repeat(learned, np.diff(ends, prepend=0))]
                place, state = model.places(known)[tokens], model.states(known)[tokens]
                before = np.append(END, state)[:-1]
                follows += np.bincount(before * STATES + state, minlength=STATES ** 2).reshape(STATES, STATES)
                at = np.flatnonzero(place >= 0)  # never the last token, which is an end
                for side, other in enumerate((before[at], state[np.minimum(at + 1, len(state) - 1)])):
                    beside[:, side] += np.bincount(place[at] * STATES + other, minlength=len(beside) * STATES).reshape(-1, STATES)
        parts = [follows, *np.split(beside, slices)] if slices else [follows]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts])],
                                         names=["part", "counts"])

    def add_up(part: pa.Table) -> pa.Table:
        total = sum(_numbers(part["counts"].combine_chunks(), np.int64))
        return pa.table({"part": part["part"][:1], "counts": pa.array([total.tobytes()])})

    # as many rows as slices of common words
    rows = (chunks.select("ends", "learned", "tokens", "words").mapInArrow(count, "part int, counts binary")
            .groupBy("part").applyInArrow(add_up, "part int, counts binary").collect())
    parts = [np.frombuffer(r.counts, np.int64) for r in sorted(rows, key=lambda r: r.part)]
    beside = np.concatenate(parts[1:]) if slices else np.zeros(0, np.int64)
    return beside.reshape(-1, 2, STATES)[:len(model.words)], parts[0].reshape(STATES, STATES)


def _fit(counts: np.ndarray) -> np.ndarray:
    """How well classes with these neighbours explain them, up to a constant."""
    sums = counts.sum(axis=-1)
    return (counts * np.log(np.maximum(counts, 1))).sum(axis=(-1, -2)) - (sums * np.log(np.maximum(sums, 1))).sum(axis=-1)


def exchange(classes: np.ndarray, beside: np.ndarray) -> np.ndarray:
    """Move one word after the other, frequent ones first, to the class that explains its neighbours best."""
    classes, beside = classes.copy(), beside.astype(float)
    sums = np.zeros((CLASSES, 2, STATES))
    np.add.at(sums, classes, beside)
    fits = _fit(sums)
    for word in np.argsort(-beside[:, 0].sum(axis=1), kind="stable").tolist():
        home = classes[word]
        sums[home] -= beside[word]
        fits[home] = _fit(sums[home])
        joined = _fit(sums + beside[word])
        best = int((joined - fits).argmax())
        sums[best] += beside[word]
        fits[best] = joined[best]
        classes[word] = best
    return classes


def _learn(chunks: DataFrame, totals: DataFrame, n_seen: int) -> ClassModel:
    distinct = totals.agg(F.sum("distinct_words")).first()[0]
    # at most 1 / SHARE words
    packed = [np.frombuffer(r.common, np.int64).reshape(2, -1) for r in totals.where("common IS NOT NULL").select("common").collect()]
    known, counts = np.concatenate(packed, axis=1)
    known = known.view(np.uint64)
    order = np.argsort(known)
    known, counts = known[order], counts[order]
    classes = np.empty(len(known), np.int64)
    classes[np.lexsort((known, -counts))] = np.arange(len(known)) % CLASSES
    model = ClassModel(known, counts, classes, n_seen, distinct)
    for _ in range(SWEEPS):
        model.classes = exchange(model.classes, _neighbours(chunks, model)[0])
    model.follows = _neighbours(chunks, model)[1]
    return model


SCORES = "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_texts(documents: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the documents that are not held out and give every one the log10 probability of its whole text.

    Words are runs without whitespace, A-Z lower-cased, and every text has an end as one more token.  ``n_known``
    tokens were learned, ``base_score`` is the log10 probability by word counts alone with one added to each, and
    ``score`` that of the class model.  A null text counts as empty.  With nothing to learn from, all scores are 0.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                            F.coalesce(~held_out, F.lit(True)).alias("learned"))
    chunks = _encoded(rows)
    n_words, n_seen = chunks.agg(F.coalesce(F.sum("n_words"), F.lit(1)), F.coalesce(F.sum("n_seen"), F.lit(0))).first()
    totals, buckets = _totals(chunks, n_words, n_seen)
    shared = chunks.sparkSession.sparkContext.broadcast(vars(_learn(chunks, totals, n_seen)) if n_seen else None)

    def score(chunk: pa.Table, back: pa.Table) -> pa.Table:
        model = shared.value and ClassModel(**shared.value)
        chunk = chunk.combine_chunks()
        ids, ends, learned = (chunk[c].chunk(0).flatten() for c in ("ids", "ends", "learned"))
        tokens = np.frombuffer(chunk["tokens"][0].as_buffer(), np.int32)
        known = np.frombuffer(chunk["words"][0].as_buffer(), np.uint64)
        count = np.zeros(len(known), np.int64)
        of_bucket = known % np.uint64(buckets)
        for bucket, values in zip(back["bucket"].to_pylist(), _numbers(back["totals"].combine_chunks(), np.int64)):
            count[of_bucket == bucket] = values
        starts = np.append(0, ends.to_numpy()[:-1])

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, starts)

        base = score = np.zeros(len(ids))
        if model:
            base = per_text(np.log10((count + 1) / (model.tokens + model.distinct + 1))[tokens])
            state = model.states(known)[tokens]
            score = per_text(model.log_transitions()[np.append(END, state)[:-1], state]
                             + model.log_probabilities(known, count)[tokens])
        columns = [ids, pa.array(~learned.to_numpy(zero_copy_only=False)), pa.array(np.diff(ends.to_numpy(), prepend=0).astype(np.int64)),
                   pa.array(per_text((count > 0)[tokens].astype(np.int64))), pa.array(np.full(len(ids), n_seen, np.int64)),
                   pa.array(base), pa.array(score)]
        return pa.table(dict(zip([c.split()[0] for c in SCORES.split(", ")], columns)))

    return (chunks.drop("seen", "n_words", "n_seen").groupBy("chunk")
            .cogroup(totals.select("chunk", "bucket", "totals").groupBy("chunk")).applyInArrow(score, SCORES))
