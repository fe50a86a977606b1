"""Toxic documents, found by a small convolutional text classifier.

A word's vector is the sum of hashed embeddings of the word and of its first
letters, so inflected forms that training never saw still resemble the ones it
did.  Filters spanning one, two and three words slide over the text, the
strongest response of each filter anywhere in the text is kept, and a logistic
layer turns these into a score.  A single insult in a long document therefore
counts as much as in a short one.

The classifier is trained on all labelled documents.  In each round, tasks learn from their
documents, all starting from the same parameters, and their changes are averaged.
Since filters are linear, their responses to every hashed embedding are worked
out once after training, and scoring a text only adds up table rows.
"""

from __future__ import annotations

import copy
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import Broadcast, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
PREFIXES = (3, 4, 5, 6, 7)
BUCKETS = 1 << 16
DIMENSIONS = 16
FILTERS = 8
WIDTHS = (1, 2, 3)
# Words whose responses a task keeps at hand, and words scored at once.
KNOWN_WORDS = 150_000
WORDS_AT_ONCE = 50_000
# Documents that a task learns from in a round, as long as there are no more tasks than the most.
TASK_ROWS, MOST_TASKS = 4000, 8


def _buckets(word: str) -> tuple[int, ...]:
    """Rows of the embedding table that make up a word's vector; row 0 is the empty word."""
    parts = (word, *(f"{n}:{word[:n]}" for n in PREFIXES))
    return tuple(1 + crc32(p.encode()) % (BUCKETS - 1) for p in parts)


def _convolved(rows: np.ndarray) -> list[np.ndarray]:
    """Filter responses at each position, one array for each width.

    ``rows`` holds each word's part in every filter, ending in two empty words.
    """
    found, at, n = [], 0, len(rows) - max(WIDTHS) + 1
    for width in WIDTHS:
        found.append(sum(rows[k : k + n, at + k * FILTERS : at + (k + 1) * FILTERS] for k in range(width)))
        at += width * FILTERS
    return found


@dataclass
class ToxicityModel:
    """A trained classifier: filter responses by embedding row, the logistic layer and language thresholds."""

    responses: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.5


class _WordRows(dict):
    """Numbers words as they come and holds the filter responses of each."""

    def __init__(self, model: ToxicityModel):
        super().__init__({"": 0})
        self.model = model
        self.parts = np.zeros((KNOWN_WORDS + WORDS_AT_ONCE, 1 + len(PREFIXES)), np.int32)
        self.rows = np.zeros((len(self.parts), model.responses.shape[1]), np.float32)
        self.ready = 1

    def __missing__(self, word: str) -> int:
        at = self[word] = len(self)
        self.parts[at] = _buckets(word)
        return at

    def look_up(self, words: list[str]) -> np.ndarray:
        if len(self) > KNOWN_WORDS:
            self.clear()
            self[""] = 0
            self.ready = 1
        found = np.fromiter(map(self.__getitem__, words), np.int32, len(words))
        if self.ready < len(self):
            self.rows[self.ready : len(self)] = self.model.responses[self.parts[self.ready : len(self)]].sum(axis=1)
            self.ready = len(self)
        return self.rows[found]


def _score(text: str | None, known: _WordRows) -> float:
    model, best = known.model, None
    words = WORD.findall((text or "").lower())
    tail = [""] * (max(WIDTHS) - 1)
    for at in range(0, max(1, len(words)), WORDS_AT_ONCE - len(tail)):
        part = words[at : at + WORDS_AT_ONCE]
        top = np.concatenate([r.max(axis=0) for r in _convolved(known.look_up(part + tail if part else [""] + tail))])
        best = top if best is None else np.maximum(best, top)
    logit = float(np.maximum(best + model.shift, 0) @ model.weights) + model.bias
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def toxicity_score(text: Column, model: Broadcast) -> Column:
    """Score between 0 and 1 of a text column; null and wordless texts get that of an empty text.

    The whole text is read, however long.  ``model`` is a broadcast
    ``ToxicityModel``, whose size does not depend on the data.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _WordRows(model.value)
        for texts in batches:
            yield pd.Series([_score(t, known) for t in texts], dtype="float64")

    return score(text)


def is_toxic(score: Column, lang: Column, model: ToxicityModel) -> Column:
    """Whether a score reaches the threshold of the document's language, or the common one for other languages."""
    limit = F.lit(model.threshold)
    for name, value in model.thresholds.items():
        limit = F.when(lang == name, F.lit(value)).otherwise(limit)
    return score >= limit


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """``id, label, weight, text, lang`` of every labelled document, each with weight 1.  A repeated id gives one text."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where(F.col("label").isin(0, 1)).distinct()
    one = F.min_by(F.struct("text", "lang"), F.xxhash64("text", "lang"))
    found = docs.select(F.col(id_col).alias("id"), "text", "lang").join(known, "id").groupBy("id", "label").agg(one.alias("doc"))
    return found.select("id", "label", F.lit(1.0).alias("weight"), "doc.*")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_col: str, label_col: str, rows_per_class: int, chars_per_class: int
) -> DataFrame:
    """Texts of up to ``rows_per_class`` labelled documents of each class, chosen by a hash of their ids.

    Each has a ``weight``: how many labelled documents of its class it stands for.
    Only the chosen ids, whose number is bounded, are sent to the documents, so
    only chosen texts are shuffled.  They are taken in the order of their hashes, however
    long they are, until those of a class hold ``chars_per_class`` characters.  A repeated
    id gives one text.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).distinct()
    counts = dict(map(tuple, known.where(F.col("id").isNotNull() & F.col("label").isin(0, 1)).groupBy("label").count().collect()))
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(rows_per_class).withColumn("class_rows", F.lit(counts.get(label, 0)))
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select(F.col(id_col).alias("id"), "text", "lang")
    one = F.min_by(F.struct("text", "lang"), F.xxhash64("text", "lang"))
    found = texts.join(F.broadcast(chosen), "id").groupBy("id", "label", "class_rows").agg(one.alias("doc")).select("id", "label", "class_rows", "doc.*")
    earlier = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id").rowsBetween(Window.unboundedPreceding, -1)
    held = found.withColumn("before", F.coalesce(F.sum(F.length("text")).over(earlier), F.lit(0))).where(F.col("before") < chars_per_class)
    weight = F.col("class_rows") / F.count(F.lit(1)).over(Window.partitionBy("label"))
    return held.select("id", "label", weight.alias("weight"), "text", "lang")


@dataclass
class _Batch:
    parts: np.ndarray
    place: np.ndarray
    starts: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


PACKED = "half int, lang array<string>, parts binary, place binary, starts binary, labels binary, weights binary"


def _packed(frames: Iterator[pd.DataFrame], batch_rows: int) -> Iterator[pd.DataFrame]:
    """Batches of documents from the same half, their words as rows of the embedding table."""
    tail, known = [""] * (max(WIDTHS) - 1), {"": np.zeros(1 + len(PREFIXES), np.uint16).tobytes()}
    for frame in frames:
        for half, rows in frame.groupby("half"):
            for at in range(0, len(rows), batch_rows):
                some = rows.iloc[at : at + batch_rows]
                numbers, place, starts = {"": 0}, [], [0]
                for text in some["text"]:
                    place += [numbers.setdefault(w, len(numbers)) for w in (WORD.findall((text or "").lower()) or [""]) + tail]
                    starts.append(len(place))
                if len(known) > KNOWN_WORDS:
                    known = {"": known[""]}
                for word in numbers.keys() - known.keys():
                    known[word] = np.array(_buckets(word), np.uint16).tobytes()
                arrays = {
                    "parts": b"".join(map(known.__getitem__, numbers)),
                    "place": np.array(place, np.int32).tobytes(),
                    "starts": np.array(starts, np.int64).tobytes(),
                    "labels": some["label"].to_numpy(np.float32).tobytes(),
                    "weights": some["weight"].to_numpy(np.float32).tobytes(),
                }
                yield pd.DataFrame([{"half": half, "lang": some["lang"].tolist(), **arrays}])


def _unpacked(row) -> _Batch:
    parts = np.frombuffer(row.parts, np.uint16).reshape(-1, 1 + len(PREFIXES)).astype(np.int32)
    types = {"place": np.int32, "starts": np.int64, "labels": np.float32, "weights": np.float32}
    return _Batch(parts, *(np.frombuffer(getattr(row, name), kind) for name, kind in types.items()))


def _judged(batches: DataFrame, model: Broadcast) -> DataFrame:
    """``lang, label, weight, score`` of the documents in packed batches."""

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = model.value
        for frame in frames:
            for row in frame.itertuples():
                batch = _unpacked(row)
                responses = _convolved(found.responses[batch.parts].sum(axis=1)[batch.place])
                spans = list(zip(batch.starts, batch.starts[1:] - max(WIDTHS) + 1))
                top = np.concatenate([np.stack([r[s:e].max(axis=0) for s, e in spans]) for r in responses], axis=1)
                logits = np.maximum(top + found.shift, 0) @ found.weights + found.bias
                scores = 1 / (1 + np.exp(-np.clip(logits.astype(np.float64), -30, 30)))
                yield pd.DataFrame({"lang": row.lang, "label": batch.labels, "weight": batch.weights, "score": scores})

    return batches.mapInPandas(judge, "lang string, label double, weight double, score double")


class _Trainer:
    """The network while it learns, with one adaptive step size for each parameter, or each row of embeddings."""

    NAMES = ("embeddings", "filters", "shift", "weights", "bias")

    def __init__(self, seed: int, rate: float = 0.1):
        random = np.random.default_rng(seed)
        columns = FILTERS * sum(WIDTHS)
        self.rate = rate
        self.embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
        self.embeddings[0] = 0
        self.filters = random.normal(0, 0.3, (DIMENSIONS, columns)).astype(np.float32)
        self.shift = np.zeros(FILTERS * len(WIDTHS), np.float32)
        self.weights = random.normal(0, 0.3, len(self.shift)).astype(np.float32)
        self.bias = np.zeros(1, np.float32)
        self.seen = {k: np.full_like(getattr(self, k), 1e-2) for k in self.NAMES}
        self.seen["embeddings"] = self.seen["embeddings"][:, :1].copy()

    def parameters(self) -> np.ndarray:
        """All that the network has learnt, as one array."""
        return np.concatenate([a.ravel() for k in self.NAMES for a in (getattr(self, k), self.seen[k])])

    def change(self, by: np.ndarray) -> None:
        at = 0
        for array in (a for k in self.NAMES for a in (getattr(self, k), self.seen[k])):
            array += by[at : at + array.size].reshape(array.shape)
            at += array.size

    def _step(self, name: str, gradient: np.ndarray, rows=slice(None)) -> None:
        square = gradient**2
        self.seen[name][rows] += square.mean(axis=1, keepdims=True) if name == "embeddings" else square
        getattr(self, name)[rows] -= self.rate * gradient / np.sqrt(self.seen[name][rows])

    def learn(self, batch: _Batch, place: np.ndarray) -> None:
        """One step on a batch; ``place`` numbers its words, of which some may have been blanked."""
        vectors = self.embeddings[batch.parts].sum(axis=1)
        responses = _convolved((vectors @ self.filters)[place])
        n, spans = len(batch.labels), list(zip(batch.starts, batch.starts[1:] - max(WIDTHS) + 1))
        peaks = [np.stack([s + r[s:e].argmax(axis=0) for s, e in spans]) for r in responses]
        top = np.concatenate([np.take_along_axis(r, p, axis=0) for r, p in zip(responses, peaks)], axis=1)
        active = np.maximum(top + self.shift, 0)
        error = (1 / (1 + np.exp(-np.clip(active @ self.weights + self.bias, -30, 30))) - batch.labels) * batch.weights / n
        back = error[:, None] * self.weights * (active > 0)
        # Only the words under each filter's strongest response take part in the gradient.
        rows, columns, values, at = [], [], [], 0
        for i, (width, peak) in enumerate(zip(WIDTHS, peaks)):
            for k in range(width):
                rows.append(place[peak + k].ravel())
                columns.append(np.tile(np.arange(at, at + FILTERS), n))
                values.append(back[:, i * FILTERS : (i + 1) * FILTERS].ravel())
                at += FILTERS
        words, where = np.unique(np.concatenate(rows), return_inverse=True)
        change = np.zeros((len(words), self.filters.shape[1]), np.float32)
        np.add.at(change, (where, np.concatenate(columns)), np.concatenate(values))
        to_words = change @ self.filters.T
        buckets, where = np.unique(batch.parts[words], return_inverse=True)
        to_buckets = np.zeros((len(buckets), DIMENSIONS), np.float32)
        np.add.at(to_buckets, where.reshape(-1), np.repeat(to_words, 1 + len(PREFIXES), axis=0))
        to_buckets[buckets == 0] = 0
        self._step("filters", vectors[words].T @ change)
        self._step("embeddings", to_buckets, buckets)
        self._step("shift", back.sum(axis=0))
        self._step("weights", active.T @ error)
        self._step("bias", error.sum(keepdims=True))


def _best_threshold(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The cut that misjudges the least weight of documents, midway between the scores around it."""
    order = np.argsort(-scores, kind="stable")
    weights = weights.astype(np.float64)
    wrong = labels @ weights + np.concatenate([[0], np.cumsum((1 - 2 * labels[order]) * weights[order])])
    edges = np.concatenate([[1.0], scores[order], [0.0]])
    usable = np.flatnonzero(np.diff(edges) < 0)
    middle = (edges[usable] + edges[usable + 1]) / 2
    best = np.isclose(wrong[usable], wrong[usable].min(), rtol=0, atol=1e-6)
    return float(middle[best][np.argmin(np.abs(middle[best] - 0.5))])


def _trained(batches: DataFrame, rounds: int, turns: int, blanked: float, seed: int) -> ToxicityModel:
    """A classifier that has learnt from all packed ``batches``.

    A round takes one batch in ``turns``, and the next rounds take the others.
    """
    trainer, context = _Trainer(seed), batches.sparkSession.sparkContext
    for number in range(rounds):
        sent = context.broadcast(trainer)

        def learn(frames: Iterator[pd.DataFrame], sent=sent, number=number) -> Iterator[pd.DataFrame]:
            before, own = sent.value.parameters(), copy.deepcopy(sent.value)
            random, at = np.random.default_rng([seed, number, TaskContext.get().partitionId()]), number
            for frame in frames:
                for row in frame.itertuples():
                    at += 1
                    if at % turns == 0:
                        batch = _unpacked(row)
                        own.learn(batch, np.where(random.random(len(batch.place)) < blanked, 0, batch.place))
            yield pd.DataFrame({"change": [(own.parameters() - before).astype(np.float16).tobytes()]})

        total = np.zeros_like(trainer.parameters())
        tasks = np.zeros_like(total)
        for row in batches.mapInPandas(learn, "change binary").collect():
            change = np.frombuffer(row.change, np.float16)
            total += change
            tasks += change != 0
        # A word that only some tasks have met changes as much as these say.
        trainer.change(total / np.maximum(tasks, 1))
        sent.destroy()
    return ToxicityModel(trainer.embeddings @ trainer.filters, trainer.shift, trainer.weights, float(trainer.bias[0]))


def train_toxicity(
    sample: DataFrame, rounds: int = 10, batch_rows: int = 16, least: int = 30, blanked: float = 0.5, seed: int = 7
) -> ToxicityModel:
    """Trains on ``id, text, label, lang, weight`` rows and calibrates a threshold for each language.

    Rows count by their weight in both, so a sample that holds more of one class
    than the corpus does gives the scores and thresholds that suit the corpus.
    Each round blanks a random share ``blanked`` of the words, so that a word
    is learnt even if stronger ones usually stand beside it.  Thresholds come from all
    rows: each half is scored by a classifier that was trained on the other half, in half
    as many rounds.  A
    language with fewer than ``least`` toxic or clean documents keeps the common
    threshold of 0.5.
    """
    held = sample.persist(StorageLevel.MEMORY_AND_DISK)
    n, mean = held.agg(F.count(F.lit(1)), F.avg("weight")).first()
    order = F.xxhash64(F.lit(seed), "id")
    rows = held.withColumns({"weight": F.col("weight") / F.lit(mean or 1.0), "half": F.pmod(order, F.lit(2)).cast("int")})
    rows = rows.sortWithinPartitions(order, "id", "label").select("half", "lang", "text", "label", "weight")
    packed = rows.mapInPandas(lambda frames: _packed(frames, batch_rows), PACKED).persist(StorageLevel.MEMORY_AND_DISK)
    packed.count()
    held.unpersist()

    def trained(batches: DataFrame, n: int, rounds: int) -> ToxicityModel:
        # The more documents there are, the fewer times each is learnt from, but no document is left out.
        turns = min(rounds, max(1, -(-n // TASK_ROWS)))
        return _trained(batches.coalesce(min(MOST_TASKS, max(1, -(-n // TASK_ROWS)))), rounds, turns, blanked, seed)

    model, judged = trained(packed, n, rounds), []
    for half in (0, 1):
        other = packed.sparkSession.sparkContext.broadcast(trained(packed.where(F.col("half") != half), n // 2, (rounds + 1) // 2))
        scored = _judged(packed.where(F.col("half") == half), other).where("lang IS NOT NULL").withColumn("score", F.round("score", 4))
        judged.append(scored.groupBy("lang", "label", "score").agg(F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("n")).toPandas())
    for name, of in pd.concat(judged).groupby("lang"):
        labels = of["label"].to_numpy(np.float64)
        if min(of["n"] @ labels, of["n"] @ (1 - labels)) >= least:
            model.thresholds[name] = _best_threshold(of["score"].to_numpy(), labels, of["weight"].to_numpy())
    packed.unpersist()
    return model


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    label_col: str = "toxic",
    rows_per_class: int | None = None,
    chars_per_class: int = 100_000_000,
) -> ToxicityModel:
    """Trains a classifier on all labelled documents.

    With ``rows_per_class``, it takes only so many of each class, up to ``chars_per_class`` characters.
    ``docs`` holds ``text`` and ``lang`` beside the id; other columns are
    ignored.  Null labels and ids are left out.  Without any labelled document
    the model scores every text 0.5 or close to it.
    """
    if rows_per_class is None:
        return train_toxicity(labelled_texts(docs, labels, id_col, label_col))
    return train_toxicity(labelled_sample(docs, labels, id_col, label_col, rows_per_class, chars_per_class))
