"""Language-model scores from a probabilistic suffix tree over words.

The root of the tree is the smoothed distribution of single words. Below it, a
context of one or more preceding words is kept when the words that follow it
differ from what its shorter suffix predicts by more than it costs to store
them. A kept context has discounted probabilities for the words seen after it
at least twice, and passes the remaining probability on to its suffix. A
document's score is the sum over its words of the log probability in the
longest context that was kept.

The tree is a table and grows with the corpus. It holds what each sequence of
words adds to the score of a document in which it occurs, so scoring is a join
and a sum: a context adds the log of the share that it passes on, a follower the
difference between its own log probability and the one passed on to it. Common
sequences go to every task, and the others are joined to the documents that
hold them.

Codes of 63 bits stand for words and sequences. Two of a billion sequences
share a code with a probability of about one in twenty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b
from math import log2, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.shared import read_table, stored

#: Codes of the marks before a document's first word and after its last one.
START, END = 2, 4
#: Pseudo-count of every word, and of all unknown words together.
_EXTRA = 0.1
_DISCOUNT = 0.5
#: Sequences seen less often have no probability of their own.
_LEAST = 2
#: A context seen less often costs more to store than its followers can gain.
_LEAST_CONTEXT = 3
_MARK_BITS = 27
_SLICE_BYTES = 8_000_000


@dataclass
class SuffixTree:
    """``weights`` has what a sequence adds: ``known`` and ``base`` (over an unknown
    word) for a word, ``gain`` for a follower, ``passed`` for a context. A code
    has one row for each of these parts."""

    total: int
    distinct: int
    depth: int
    weights: DataFrame

    def root(self, count):
        return (count + _EXTRA) / (self.total + _EXTRA * (self.distinct + 1))


def word_code(word: bytes) -> int:
    return int.from_bytes(blake2b(word, digest_size=8).digest(), "little", signed=True) & ~1


def sequence_codes(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Codes of sequences, from those of all but the last word and all but the first.
    Codes are even; odd numbers are free for other keys."""
    x = context.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + suffix.view(np.uint64)
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xBF58476D1CE4E5B9)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(32))) & ~np.uint64(1)).view(np.int64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        step = max(1, int(len(batch) * _SLICE_BYTES / max(batch.nbytes, 1)))
        for at in range(0, len(batch), step):
            yield batch.slice(at, step)


def _stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words (A-Z in lower case) with the marks around each document,
    and the document's place for each; a null text has no words."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    place, flat = pc.list_parent_indices(words).to_numpy(), pc.list_flatten(words)
    real = pc.greater(pc.binary_length(flat), 0)
    place, flat = place[real.to_numpy(zero_copy_only=False)].astype(np.int64), flat.filter(real).dictionary_encode()
    own = np.fromiter(map(word_code, flat.dictionary.cast(pa.binary()).to_pylist()), np.int64, len(flat.dictionary))
    ends = np.cumsum(np.bincount(place, minlength=len(texts)) + 2)
    codes = np.full(int(ends[-1]) if len(ends) else 0, START, np.int64)
    codes[ends - 1] = END
    codes[np.arange(len(place)) + 2 * place + 1] = own[flat.indices.to_numpy()]
    return codes, np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))


def _longer(codes: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context, suffix and document of each sequence one word longer than those of
    ``codes``, which stand in order for every document."""
    same = place[:-1] == place[1:]
    return codes[:-1][same], codes[1:][same], place[1:][same]


def _marks(codes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has a bit set for every ``code``, to leave out most others."""
    bit = F.shiftright("code", 8).bitwiseAND(F.lit(2**_MARK_BITS - 1))
    rows = (
        codes.select(F.shiftright(bit, 15).alias("bucket"), bit.bitwiseAND(F.lit(2**15 - 1)).alias("bit"))
        .repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow()
    )
    marks = np.zeros((2 ** (_MARK_BITS - 15), 2**12), np.uint8)
    for bucket, bits in zip(rows.column("bucket").to_pylist(), rows.column("bits"), strict=True):
        marks[bucket] = np.frombuffer(bits.as_buffer(), np.uint8)
    return marks.reshape(-1)


def _marked(marks: np.ndarray, codes: np.ndarray) -> np.ndarray:
    bit = (codes >> 8) & (2**_MARK_BITS - 1)
    return (marks[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        found, times = np.unique(_stream(batch.column(0))[0], return_counts=True)
        yield _batch(code=found, count=times)


def _add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        context, suffix, count, below = (c.to_numpy() for c in batch.columns)
        yield _batch(context=context, count=count, code=sequence_codes(context, suffix), below=below)


def _sequences(docs: DataFrame, length: int, contexts: np.ndarray, suffixes: np.ndarray) -> DataFrame:
    """Sequences of ``length`` words seen often enough: context, suffix, count.
    Their parts have marks in ``contexts`` and ``suffixes``. What these leave out is
    no part of a longer sequence that matters either."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            codes, place = _stream(batch.column(0))
            for _ in range(2, length):
                context, suffix, place = _longer(codes, place)
                codes = sequence_codes(context, suffix)
            context, suffix, _ = _longer(codes, place)
            often = _marked(contexts, context) & _marked(suffixes, suffix)
            context, suffix = context[often], suffix[often]
            _, first, times = np.unique(sequence_codes(context, suffix), return_index=True, return_counts=True)
            yield _batch(context=context[first], suffix=suffix[first], count=times)

    return (
        docs.mapInArrow(count, "context long, suffix long, count long").groupBy("context", "suffix")
        .agg(F.sum("count").alias("count")).filter(F.col("count") >= _LEAST)
    )


def _weights(rows: DataFrame, **parts: Column) -> DataFrame:
    zero = {"known": F.lit(0).cast("long"), "base": F.lit(0.0), "gain": F.lit(0.0), "passed": F.lit(0.0)}
    return rows.select("code", "count", *[value.alias(name) for name, value in (zero | parts).items()])


def fit(docs: DataFrame, depth: int = 2) -> SuffixTree:
    """Learn the tree from ``docs`` (text). Contexts have up to ``depth`` words."""
    docs = docs.select("text")
    words = stored(docs.mapInArrow(_count_words, "code long, count long").groupBy("code").agg(F.sum("count").alias("count")))
    real = words.filter(F.col("code") != START)
    total, distinct = real.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    tree = SuffixTree(total, distinct, depth, real)
    n, size, below = F.col("count"), F.col("size"), F.col("below")
    parts = [_weights(real, known=F.lit(1).cast("long"), base=F.log10((n + _EXTRA) / _EXTRA))]
    shorter = words.select("code", "count", (F.log10(n + _EXTRA) + log10(tree.root(0) / _EXTRA)).alias("log_p"))

    for length in range(2, depth + 2):
        found = _sequences(docs, length, *[_marks(shorter.filter(n >= least)) for least in (_LEAST_CONTEXT, _LEAST)])
        found = found.join(shorter.filter(n >= _LEAST).select(F.col("code").alias("suffix"), F.col("log_p").alias("below")), "suffix")
        found = stored(found.select("context", "suffix", "count", "below").mapInArrow(_add_codes, "context long, count long, code long, below double"))
        sums = found.groupBy("context").agg(
            F.count(F.lit(1)).alias("followers"), F.sum("count").alias("seen"), F.sum(F.pow(F.lit(10.0), below)).alias("expected"),
            F.sum(n * (F.log2(n - _DISCOUNT) - below * log2(10))).alias("bits"),
        )
        share = (size - F.col("seen") + F.col("followers") * _DISCOUNT) / size / F.greatest(1 - F.col("expected"), F.lit(1e-12))
        divergence = F.col("bits") - F.col("seen") * F.log2(size) + (size - F.col("seen")) * F.log2(share)
        kept = stored(
            sums.join(shorter.filter(n >= _LEAST_CONTEXT).select(F.col("code").alias("context"), n.alias("size")), "context")
            .filter(divergence > (F.col("followers") + 1) * log2(max(total, 2)))
            .select("context", "size", F.log10(share).alias("passed"))
        )
        # The longest sequences are the suffix of no other, so only those in kept contexts matter.
        own = F.log10((n - _DISCOUNT) / size)
        shorter = stored(found.join(kept, "context", "left" if length <= depth else "inner").select(
            "code", "count", F.coalesce(own, below).alias("log_p"), (own - F.col("passed") - below).alias("gain")
        ))
        parts.append(_weights(shorter.filter(F.col("gain").isNotNull()), gain=F.col("gain")))
        parts.append(_weights(kept.withColumnsRenamed({"context": "code", "size": "count"}), passed=F.col("passed")))
    tree.weights = reduce(DataFrame.unionByName, parts)
    return tree


def score(docs: DataFrame, tree: SuffixTree, common_share: float = 1e-6) -> DataFrame:
    """Score ``docs`` (doc_id, text).

    Output: doc_id, n_tokens, n_known, base_score (log10 probability by single
    words), score (by the tree). Rows that repeat both doc_id and text give one
    row; a null text counts as empty. Sequences above ``common_share`` of all
    words go to every task.
    """
    weights = tree.weights.select("code", "count", "known", "base", (F.col("gain") + F.col("passed")).alias("gain"))
    is_common = F.col("count") >= max(1.0, tree.total * common_share)
    common = weights.filter(is_common).toArrow()
    codes, at = np.unique(common.column("code").to_numpy(), return_inverse=True)
    # One more, of weight 0, for all that are not common.
    values = [np.bincount(at, common.column(c).to_numpy(), len(codes) + 1) for c in ("known", "base", "gain")]
    rare = weights.filter(~is_common)
    marks, unknown, depth = _marks(rare), log10(tree.root(0)), tree.depth
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("fingerprint"), "text")

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the sums over each document's common sequences, and one for
        each of its others, whose weights are still to be joined."""
        for batch in _slices(batches):
            ids, prints = (pc.fill_null(batch.column(i), 0).to_numpy() for i in (0, 1))
            missing = batch.column(0).is_null().to_numpy(zero_copy_only=False)
            found, place = _stream(batch.column(2))
            tokens = np.bincount(place, minlength=len(batch)) - 1
            sums, others = np.zeros((3, len(batch))), []
            for length in range(1, depth + 2):
                if length > 1:
                    context, suffix, place = _longer(found, place)
                    found = sequence_codes(context, suffix)
                where = np.searchsorted(codes, found)
                hit = codes[np.minimum(where, len(codes) - 1)] == found if len(codes) else np.zeros(len(found), bool)
                where = np.where(hit, where, len(codes))
                sums += [np.bincount(place, v[where], len(batch)) for v in values]
                left = ~hit & _marked(marks, found)
                others.append(np.stack([place[left], found[left]]))
            of, code = np.concatenate(others, axis=1)
            order = np.lexsort((code, of))
            of, code = of[order], code[order]
            first = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (code[1:] != code[:-1])][: len(of)])
            of, code, times = of[first], code[first], np.diff(np.r_[first, len(order)])
            every, none = np.r_[np.arange(len(batch)), of], np.zeros(len(of))
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids[every], mask=missing[every]),
                "fingerprint": pa.array(prints[every]),
                # An odd number is no code, so a document's own row finds no weight.
                "code": pa.array(np.r_[prints | 1, code]),
                "times": pa.array(np.r_[tokens, times].astype(np.int64)),
                "rows": pa.array(np.r_[np.ones(len(batch)), none].astype(np.int64)),
                "known": pa.array(np.r_[sums[0], none].astype(np.int64)),
                "base": pa.array(np.r_[sums[1] + tokens * unknown, none]),
                "gain": pa.array(np.r_[sums[2], none]),
            })

    rows = docs.mapInArrow(
        parts, "doc_id long, fingerprint long, code long, times long, rows long, known long, base double, gain double"
    )
    joined = rows.join(rare.select("code", *[F.col(c).alias(f"rare_{c}") for c in ("known", "base", "gain")]), "code", "left").select(
        "doc_id", "fingerprint", "rows", (F.col("times") * F.sign("rows").cast("long")).alias("tokens"),
        *[(F.col(c) + F.coalesce(F.col("times") * F.col(f"rare_{c}"), F.lit(0))).alias(c) for c in ("known", "base", "gain")],
    )
    sums = joined.groupBy("doc_id", "fingerprint").agg(*[F.sum(c).alias(c) for c in ("tokens", "rows", "known", "base", "gain")])
    return sums.select(
        "doc_id", (F.col("tokens") / F.col("rows")).cast("long").alias("n_tokens"),
        (F.col("known") / F.col("rows")).cast("long").alias("n_known"), (F.col("base") / F.col("rows")).alias("base_score"),
        ((F.col("base") + F.col("gain")) / F.col("rows")).alias("score"),
    )


def is_held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0


def corpus_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document by a tree that has not seen a tenth of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    tree = fit(docs.filter(~is_held_out(F.col("doc_id"))))
    return score(docs, tree).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(tree.total).cast("long").alias("train_tokens"), "base_score", "score",
    )
