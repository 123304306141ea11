"""Score texts with a hashed maximum-entropy language model.

The probability of a word is that of its class given the words before it, times that of the word
within its class. Both come from a softmax over the same hashed features: the previous word, the
word before that one (a skip), and both together. Within a class, each word has two marks, parts of
its hash, and the features have a weight for every mark. The sum over all words of a class then needs
only their counts by both marks, not a list of them. Unseen words share what words seen once suggest.

The weights are trained in rounds. In each round every task starts from the same weights,
follows the gradient over a share of its documents, and the results are averaged, each feature by
how often a task met it. All rounds together read every training document once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenstat.llm.corpus_blocks import encode_corpus, read_tokens, total_counts, with_totals, word_groups, word_totals

#: Features whose weights travel together, so that no task holds the weights of all others.
SLICE = 512
#: Log weights up to this size need no scaling: products of their exponentials and of counts fit 32-bit floats.
LARGE = 25
SCORES = ("key {}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
          "base_score double, score double")


@dataclass(frozen=True)
class Shape:
    """``classes`` of words, values of their ``marks``, ``buckets`` for each of the three kinds of features."""

    classes: int = 32
    marks: int = 32
    buckets: int = 4096

    @classmethod
    def fitting(cls, tokens: int) -> Shape:
        """Buckets double with every fourfold of the training tokens, classes and marks with every 64-fold."""
        doublings = (tokens >> 24).bit_length() // 2
        return cls(cls.classes << doublings // 3, cls.marks << doublings // 3, cls.buckets << doublings)


def features(tokens: np.ndarray, lengths: np.ndarray, word_hash: np.ndarray, buckets: int) -> np.ndarray:
    """Three feature numbers for each token; before the start of a text stands bucket 0."""
    bucket = (1 + word_hash.view(np.uint64) % (buckets - 1)).astype(np.int32)[tokens]
    position = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    before = [np.where(position >= back, np.roll(bucket, back), 0) for back in (1, 2)]
    both = (before[0] * 31 + before[1] * 1009) % buckets
    return np.stack([before[0], buckets + before[1], 2 * buckets + both])


def predict(weights: np.ndarray, prior: np.ndarray, mass: np.ndarray, feature: np.ndarray,
            kind: np.ndarray, chances: bool = True) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
    """Log weights, probabilities and the sum over words, given the features of each token.

    The first two have a column for every class, then for every first and second mark of the words in
    the token's class ``kind``, which ascends. Log weights of classes are log probabilities; those of a word's marks
    and of its count add up to its log probability in the class, plus the log of the sum. ``mass`` has
    the counts of words by class and both marks. Without ``chances`` no probabilities are returned.
    """
    logits = weights.take(feature[0], axis=0)
    logits += weights.take(feature[1], axis=0)
    logits += weights.take(feature[2], axis=0)
    ends = [len(prior), len(prior) + mass.shape[1]]
    logits[:, :ends[0]] += prior
    if max(logits.max(initial=0), -logits.min(initial=0)) > LARGE:
        for part in np.split(logits, ends, axis=1):
            part -= part.max(axis=1, keepdims=True)
    chance = np.exp(logits)
    classes, one, other = np.split(chance, ends, axis=1)
    total = classes.sum(axis=1, keepdims=True)
    logits[:, :ends[0]] -= np.log(total)
    if chances:
        classes /= total
    ends = np.searchsorted(kind, np.arange(len(prior) + 1)).tolist()
    with_one, with_other = np.empty_like(one, order="C"), np.empty_like(other, order="C")
    for counts, start, end in zip(mass, ends, ends[1:]):
        if start < end:
            np.matmul(other[start:end], counts.T, out=with_one[start:end])
            if chances:
                np.matmul(one[start:end], counts, out=with_other[start:end])
    if not chances:
        return logits, None, np.einsum("ij,ij->i", one, with_one)
    one *= with_one
    other *= with_other
    total = one.sum(axis=1, keepdims=True)
    one /= total
    other /= total
    return logits, chance, total[:, 0]


def follow_gradient(weights: np.ndarray, power: np.ndarray, prior: np.ndarray, mass: np.ndarray, feature: np.ndarray,
                    words: tuple[np.ndarray, np.ndarray, np.ndarray], rate: float, batch: int = 1024) -> None:
    """Adjust ``weights`` in place to the ``words`` seen, given by class and marks; ``power`` damps
    features often adjusted."""
    starts, widths = [0, len(prior), len(prior) + mass.shape[1]], [len(prior), *mass.shape[1:]]
    parts = np.repeat(np.eye(3, dtype=np.float32), widths, axis=0)
    for at in range(0, len(words[0]), batch):
        by_class = at + np.argsort(words[0][at:at + batch], kind="stable")
        f, seen = feature[:, by_class], [w[by_class] for w in words]
        error = predict(weights, prior, mass, f, seen[0])[1]
        np.negative(error, out=error)
        for start, value in zip(starts, seen):
            error[np.arange(len(value)), start + value] += 1
        kinds = f.ravel().astype(np.min_scalar_type(len(weights)))  # no feature is of two kinds; short numbers sort faster
        order = np.argsort(kinds, kind="stable")
        rows, first, times = np.unique(kinds[order], return_index=True, return_counts=True)
        source = order % f.shape[1]
        # Most features occur once. For the others, pairs of columns, taken for complex numbers, need half as many additions.
        step, more = error.take(source[first], axis=0), times > 1
        if more.any():
            pairs = error if error.shape[1] % 2 else error.view(np.complex64)
            repeated = pairs.take(source[np.repeat(more, times)], axis=0)
            step[more] = np.add.reduceat(repeated, np.cumsum(times[more]) - times[more]).view(np.float32)
        squares = power.take(rows, axis=0) + (step * step) @ parts
        power[rows] = squares
        step *= rate / np.sqrt(squares) @ parts.T
        step += weights.take(rows, axis=0)
        weights[rows] = step


def train(blocks: DataFrame, prior: np.ndarray, mass: np.ndarray, shape: Shape, rounds: int, rate: float) -> np.ndarray:
    """Weights of every feature for classes and marks, from the training documents of all blocks."""
    rows, columns = 3 * shape.buckets, shape.classes + 2 * shape.marks
    weights = np.zeros((rows, columns), np.float32)

    def learn(part: int, start: np.ndarray):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, power, met = start.copy(), np.full((rows, 3), 25.0, np.float32), np.zeros(rows)
            for b in (r for batch in batches for r in batch.itertuples()):
                lengths = np.asarray(b.lengths)
                chosen = (np.arange(len(lengths)) % rounds == part) & ~np.asarray(b.held, bool)
                if not chosen.any():
                    continue
                tokens, lengths = read_tokens(b.tokens)[np.repeat(chosen, lengths)], lengths[chosen]
                feature = features(tokens, lengths, np.asarray(b.word_hash), shape.buckets)
                words = np.unravel_index(word_groups(b, shape.classes, shape.marks ** 2)[tokens], mass.shape)
                follow_gradient(own, power, prior, mass, feature, words, rate)
                met += np.bincount(feature.ravel(), minlength=rows)
            for at in range(0, rows if met.any() else 0, SLICE):
                times = met[at:at + SLICE, None]
                yield pd.DataFrame({"at": [at], "task": [TaskContext.get().partitionId()],
                                    "sums": [np.hstack([own[at:at + SLICE] * times, times]).astype(np.float32).tobytes()]})
        return run

    def add(slices: pd.DataFrame) -> pd.DataFrame:
        sums = [np.frombuffer(s, np.float32) for s in slices.sort_values("task")["sums"]]
        return pd.DataFrame({"at": slices["at"][:1], "sums": [np.sum(sums, axis=0).tobytes()]})

    read = blocks.select("lengths", "held", "tokens", "word_hash", "word_ending")
    # Every task sends all weights in each round, so there is one task for a core.
    read = read.coalesce(blocks.sparkSession.sparkContext.defaultParallelism)
    for part in range(rounds):
        sums = read.mapInPandas(learn(part, weights), "at int, task int, sums binary").groupBy("at").applyInPandas(add, "at int, sums binary")
        weights = weights.copy()
        for r in sums.collect():
            total = np.frombuffer(r["sums"], np.float32).reshape(-1, columns + 1)
            met, own = total[:, -1:], weights[r["at"]:r["at"] + SLICE]
            own[:] = np.where(met > 0, total[:, :-1] / np.maximum(met, 1), own)
    return weights


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", folds: int = 7, held_fold: int = 2,
                    shape: Shape | None = None, rounds: int = 4, rate: float = 1.0) -> DataFrame:
    """One row per document: ``key, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of a word-frequency
    model with one added to every count. Both learn from documents outside the held-out fold, which
    is chosen by CRC-32 of the key. ``n_known`` counts tokens seen in training; ``train_tokens`` is
    the number of tokens trained on, which also sets the model's ``shape`` if none is given. Every text ends with an end token, so null and empty texts have
    one token. A null key is not held out; repeated rows count and return each; an empty table gives
    no rows; other columns are not read.
    """
    held = F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == held_fold, F.lit(False))
    kind = docs.schema[key].dataType.simpleString()
    blocks = encode_corpus(docs.select(F.col(key).alias("key"), held.alias("held"), F.col(text).alias("text")))
    if shape is None:
        learnt = F.aggregate(F.zip_with("lengths", "held", lambda n, out: F.when(out, 0).otherwise(n)), F.lit(0).cast("bigint"), lambda total, n: total + n)
        shape = Shape.fitting(blocks.agg(F.sum(learnt)).first()[0] or 0)
    pairs = shape.marks ** 2
    totals, sums = word_totals(blocks, shape.classes, pairs)
    trained, known_words = int(sums[:, 0].sum()), int(sums[:, 1].sum())
    seen, _, once = np.moveaxis(sums.reshape(shape.classes, pairs, 3), 2, 0)
    prior = np.log((seen.sum(axis=1) + 1) / (seen.sum() + shape.classes)).astype(np.float32)
    unseen = np.maximum(once.sum(axis=1), 1) / pairs
    unseen[0] = 1e-6  # the end of a text is alone in its class
    mass = (seen + unseen[:, None]).astype(np.float32).reshape(shape.classes, shape.marks, shape.marks)
    weights = train(blocks, prior, mass, shape, rounds, rate)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in (r for batch in batches for r in batch.itertuples()):
            lengths, tokens = np.asarray(b.lengths), read_tokens(b.tokens)
            count, classes = total_counts(np.asarray(b.word_hash), b.totals), word_groups(b, shape.classes, pairs)
            weight = np.log(np.where(count > 0, count, unseen[classes // pairs]))
            base = np.log10((count + 1) / (trained + known_words + 1))
            feature, own = features(tokens, lengths, np.asarray(b.word_hash), shape.buckets), np.empty(len(tokens))
            for at in range(0, len(tokens), 1 << 11):
                by_class = at + np.argsort(classes[tokens[at:at + (1 << 11)]], kind="stable")
                t = tokens[by_class]
                (y, one, other), i = np.unravel_index(classes[t], mass.shape), np.arange(len(t))
                found, _, total = predict(weights, prior, mass, feature[:, by_class], y, chances=False)
                own[by_class] = (found[i, y] + found[i, shape.classes + one] + found[i, shape.classes + shape.marks + other]
                                       + weight[t] - np.log(total))
            by_document = lambda values: np.add.reduceat(values, np.cumsum(lengths) - lengths)
            yield pd.DataFrame({
                "key": pd.Series(list(b.keys), dtype=object), "held_out": b.held, "n_tokens": lengths,
                "n_known": by_document((count > 0)[tokens].astype(np.int64)), "train_tokens": trained,
                "base_score": by_document(base[tokens]), "score": by_document(own) / np.log(10)})

    read = with_totals(blocks.select("block", "keys", "lengths", "held", "tokens", "word_hash", "word_ending"), totals)
    return read.mapInPandas(score, SCORES.format(kind)).withColumnRenamed("key", key)
