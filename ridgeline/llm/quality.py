"""Quality classifier: supervised subword embeddings.

A word is represented by the mean of learned vectors for the word itself and
its character n-grams, all hashed into one table, and a document by the mean
over its words. A softmax layer turns that mean into the probability of good
quality. Table and layer are trained together by stochastic gradient descent on
a bounded sample of labelled documents.

With two classes the softmax needs only the difference of the two outputs,
which is linear in the vectors. The trained model is therefore stored as one
number for each table entry, and scoring a document means averaging numbers.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import pairwise
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.shared import read_table, release_memory

_ENTRIES = 1 << 17
#: Every document ends with the first mark, so an empty one has a learned score
#: too. The second stands beside each word that repeats the one before it.
_END, _AGAIN = "\n", "\r"
#: Words remembered by a worker before it starts anew.
_REMEMBERED = 300_000


def subwords(word: str) -> list[int]:
    """Table entries of a word and its character n-grams of 3 and 4."""
    marked = f"<{word}>".encode("utf-16-le", "surrogatepass")
    found = [crc32(marked) % _ENTRIES]
    for n in (6, 8):
        found += [crc32(marked[i : i + n]) % _ENTRIES for i in range(0, len(marked) - n + 1, 2)]
    return found


class _Remembered(dict):
    """Word to value, computed on first use; a full memory is emptied."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, word):
        value = self.compute(word)
        if len(self) >= _REMEMBERED:
            self.clear()
        if len(word) <= 64:
            self[word] = value
        return value


def _examples(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The table entries of each text and their weights in its mean.

    All of them stand in a few large arrays. An object for each word and text
    takes more memory, and the process would keep much of it afterwards.
    """
    numbers, entries, ends = {}, array("i"), array("q", [0])
    numbered, stops = array("i"), [0]
    for text in texts:
        words = text.split()
        words += [_END, *[_AGAIN] * sum(map(eq, words, words[1:]))]
        for word in words:
            if word not in numbers:
                numbers[word] = len(numbers)
                entries.extend(subwords(word))
                ends.append(len(entries))
        numbered.extend(map(numbers.__getitem__, words))
        stops.append(len(numbered))
    del numbers
    entries, ends, numbered = np.frombuffer(entries, np.int32), np.frombuffer(ends, np.int64), np.frombuffer(numbered, np.int32)
    found, weights, bounds = array("i"), array("f"), [0]
    for start, stop in pairwise(stops):
        words = numbered[start:stop]
        sizes = ends[words + 1] - ends[words]
        places = np.arange(sizes.sum()) + np.repeat(ends[words + 1] - np.cumsum(sizes), sizes)
        ids, at = np.unique(entries[places], return_inverse=True)
        found.frombytes(ids.tobytes())
        weights.frombytes(np.bincount(at, np.repeat(1 / sizes / len(words), sizes)).astype(np.float32).tobytes())
        bounds.append(len(found))
    found, weights = np.frombuffer(found, np.int32), np.frombuffer(weights, np.float32)
    return [(found[start:stop], weights[start:stop]) for start, stop in pairwise(bounds)]


def train(
    texts: list[str], good: list[int], dims: int = 16, epochs: int = 5, rate: float = 0.5, boost: float = 10.0, seed: int = 5
) -> np.ndarray:
    """Fit the model; returns one number for each table entry.

    ``rate`` falls to 0 over the epochs. The table learns ``boost`` times faster
    than the layer, as each entry gets a small share of a document's error.
    """
    rng = np.random.default_rng(seed)
    examples = _examples(texts)
    table = np.empty((_ENTRIES, dims), np.float32)
    for part in np.split(table, 128):
        part[:] = rng.uniform(-1 / dims, 1 / dims, part.shape)
    layer = np.zeros((dims, 2), dtype=np.float32)
    steps, done = max(1, epochs * len(examples)), 0
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            ids, weights = examples[i]
            mean = weights @ table[ids]
            out = np.exp((z := mean @ layer) - z.max())
            error = out / out.sum()
            error[good[i]] -= 1
            pace = rate * (1 - done / steps)
            back = layer @ error
            layer -= pace * np.outer(mean, error)
            table[ids] -= pace * boost * np.outer(weights, back)
            done += 1
    return table @ (layer[:, 1] - layer[:, 0])


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 3000) -> np.ndarray:
    """Train on ``sample`` labelled documents at most, chosen by a hash of doc_id.

    ``labels`` has doc_id and quality (0 or 1; rows with other values or without
    doc_id don't count, and of several labels for a document the lower one
    does). Without any labelled document every score is 0.5.
    """
    chosen = (
        labels.filter("quality in (0, 1) and doc_id is not null")
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    rows = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "text", "quality").collect()
    )
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return train([r.text for r in rows], [int(r.quality) for r in rows])


def quality_score(model: np.ndarray, text: Column) -> Column:
    """Probability, 0 to 1, that a text is of good quality; null counts as empty."""
    table = model.astype(float)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        numbers = table.tolist()

        def value(word: str) -> float:
            found = subwords(word)
            return sum(numbers[i] for i in found) / len(found)

        values = _Remembered(value)
        end, again = value(_END), value(_AGAIN)
        for batch in batches:
            means = []
            for whole in batch:
                words = whole.split()
                repeats = sum(map(eq, words, words[1:]))
                total = sum(map(values.__getitem__, words)) + end + repeats * again
                means.append(total / (len(words) + 1 + repeats))
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(means, dtype=float), -500, 500))))
            release_memory()

    return score(F.coalesce(text, F.lit("")))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Rows of ``docs`` whose text scores at least ``threshold``, columns unchanged."""
    model = fit_quality(docs, labels)
    return docs.filter(quality_score(model, F.col("text")) >= threshold)


def corpus_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a model that has not seen a fifth of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_quality(docs, read_table(spark, root, "labels").filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )
