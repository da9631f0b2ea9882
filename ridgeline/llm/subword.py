"""Encode texts to the ids of a SentencePiece BPE model, and decode them.

The result equals that of the SentencePiece library. Its encoding of a text is
the only way to cut it into pieces so that every two neighbours, merged on
their own, come out as the same two pieces. So encoding is a search for a path
on which all neighbours fit: 0 where they do and minus infinity where not.

A long document is cut into chunks that are searched in parallel. For each
piece that may lie across a chunk's start, a chunk tells which piece across its
end can be reached from there. These transfer matrices are combined in pairs of
neighbours, then pairs of pairs, until one is left for the document. Going back
the same way fixes the piece at every cut, and each chunk then traces its own
path.

No piece goes from one word into the next. So in shorter documents, the library
encodes each distinct word of a batch once, and the words' ids are put together.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.shared import read_table, slices, stored

_GAP = "▁"
_WORDS = re.compile(f"{_GAP}*[^{_GAP}]+|{_GAP}+")
#: A piece across a cut: how far it begins before the cut and ends after it.
State = tuple[int, int]


class Pieces:
    """The pieces of a model file with their ranks, and the encoding of short texts."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        plain = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.rank = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.ids))
        self.texts = [b""] * len(model)
        for piece, i in self.ids.items():
            self.texts[i] = piece.replace(_GAP, " ").encode()
        for b, i in enumerate(self.bytes):
            self.texts[i] = bytes([b])
        if any(_GAP in piece.lstrip(_GAP) for piece in self.ids):
            raise ValueError("the model has pieces that go beyond a word")
        self.model = model
        self.pairs: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Merge neighbours into the best-ranked piece, until none is left."""
        parts, rank = list(text), self.rank
        while len(parts) > 1:
            best, at = min((rank.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if best == np.inf:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fit(self, a: str, b: str) -> bool:
        if (a, b) not in self.pairs:
            if len(self.pairs) > 500_000:
                self.pairs.clear()
            self.pairs[a, b] = self.merge(a + b) == [a, b]
        return self.pairs[a, b]

    def numbers(self, parts: list[str]) -> bytes:
        """Ids of pieces as 32-bit numbers; characters without a piece go by byte."""
        found: list[int] = []
        for part in parts:
            found += [self.ids[part]] if part in self.ids else [self.bytes[b] for b in part.encode("utf-8", "surrogatepass")]
        return np.array(found, np.int32).tobytes()

    def paths(self, text: str, begin: int, end: int, entries: dict[State, str]) -> tuple[dict[State, dict[State, None]], dict]:
        """Search ``text`` from ``begin`` to ``end``. ``entries`` has the pieces
        that may lie across ``begin``. Returns, for each piece across ``end``,
        the entries that lead there, and every step's predecessor."""
        reached: dict[int, dict[tuple[int, State], None]] = {}
        came: dict[tuple[int, int, State], int | None] = {}
        for state in entries:
            at = begin + state[1]
            reached.setdefault(at, {})[begin - state[0], state] = None
            came[begin - state[0], at, state] = None
        exits: dict[State, dict[State, None]] = {}
        for at in range(begin, len(text) + 1):
            for start, state in reached.pop(at, {}):
                if at >= end and start < end or at == end == begin:
                    exits.setdefault((end - start, at - end), {})[state] = None
                    continue
                last = text[start:at]
                if at and text[at] == _GAP != text[at - 1] and (word := _WORDS.match(text, at)) and word.end() < end:
                    for piece in self.merge(word[0]):  # no piece reaches over a word's start, so any neighbours fit here
                        came[at, at + len(piece), state] = start
                        start, at = at, at + len(piece)
                    reached.setdefault(at, {})[start, state] = None
                    at = word.start()
                    continue
                for stop in range(at + 1, min(len(text), at + self.longest) + 1):
                    piece = text[at:stop]
                    if (stop == at + 1 or piece in self.ids) and (not last or self.fit(last, piece)) and self.merge(piece) == [piece]:
                        reached.setdefault(stop, {})[at, state] = None
                        came[at, stop, state] = start
        return exits, came

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of whole texts. A word here begins with the blanks before it, and every
        text with a blank of its own."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), _GAP, " ")
        border = next(c for c in map(chr, range(0xE000, 0xF900)) if not pc.any(pc.match_substring(texts, c)).as_py())
        begun = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
        words = pc.split_pattern(pc.replace_substring_regex(begun, "( +)", border + r"\1"), border)
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        found = words.flatten().dictionary_encode()
        real = np.ones(len(found), bool)
        real[bounds[:-1]] = False  # nothing stands before a text's first border
        # The library adds a blank to what it encodes, and gives nothing no ids.
        blank = [self.model.piece_to_id(_GAP)]
        distinct = self.model.encode([word[1:] for word in found.dictionary.to_pylist()], num_threads=1)
        ids = pa.array([some or blank for some in distinct], pa.list_(pa.int32())).take(found.indices.filter(pa.array(real)))
        ends = ids.offsets.to_numpy()[bounds - np.arange(len(bounds))]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.values)

    def possible(self, text: str, cut: int) -> dict[State, str]:
        """Pieces that may lie across or end at ``cut``."""
        if cut == 0:
            return {(0, 0): ""}
        spans = [(s, e) for s in range(max(0, cut - self.longest), cut) for e in range(cut, min(len(text), s + self.longest) + 1)]
        return {(cut - s, e - cut): text[s:e] for s, e in spans if e - s == 1 or text[s:e] in self.ids}

    def trace(self, text: str, begin: int, end: int, entry: State, leave: State) -> list[str]:
        """Pieces after ``entry`` up to ``leave``, which is included."""
        _, came = self.paths(text, begin, end, {entry: ""})
        start, at, parts = end - leave[0], end + leave[1], []
        while (before := came[start, at, entry]) is not None:
            parts.append(text[start:at])
            start, at = before, start
        return parts[::-1]


def encode(docs: DataFrame, model_file: str, long_chars: int = 100_000) -> DataFrame:
    """Encode ``docs`` (doc_id, text): doc_id, text, ids (array of int).

    Documents above ``long_chars`` characters are cut into chunks of that size
    for separate tasks. A null text has no ids, as an empty one. Repeated rows
    stay repeated.
    """
    pieces = Pieces(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            doc_id, text = batch.columns
            yield pa.RecordBatch.from_arrays([doc_id, text, pieces.encode(text)], ["doc_id", "text", "ids"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    is_long = F.coalesce(F.char_length("text") > long_chars, F.lit(False))
    short = docs.filter(~is_long).mapInArrow(run, "doc_id long, text string, ids array<int>")
    long = docs.filter(is_long).withColumn("print", F.xxhash64("text"))
    ids = _encode_long(long.select("print", "text").dropDuplicates(["print"]), pieces, long_chars)
    return short.union(long.join(ids, "print").select("doc_id", "text", "ids"))


def _encode_long(texts: DataFrame, pieces: Pieces, size: int) -> DataFrame:
    """Encode each of ``texts`` (print, text) in chunks of ``size`` characters."""
    margin, gap = pieces.longest, F.lit(_GAP)
    marked = F.concat(gap, F.replace("text", F.lit(" "), gap))
    begin = F.col("chunk") * size
    low = F.greatest(begin - margin, F.lit(0))
    chunks = stored(
        texts.select("print", marked.alias("text")).withColumn("chars", F.char_length("text"))
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("chars") - 1) / size).cast("int"))))
        .select(
            "print", "chunk", (begin - low).alias("begin"), (F.least(begin + size, F.col("chars")) - low).alias("end"),
            F.col("text").substr((low + 1).cast("int"), F.lit(size + 2 * margin)).alias("part"),
        )
        .repartition("print", "chunk")
    )
    across = "print long, chunk int, enter struct<before: int, after: int>, leave struct<before: int, after: int>"

    def transfer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def state(at: State) -> dict:
            return {"before": at[0], "after": at[1]}

        for frame in frames:
            for row in frame.itertuples():
                exits, _ = pieces.paths(row.part, row.begin, row.end, pieces.possible(row.part, row.begin))
                found = [(row.print, row.chunk, state(e), state(x)) for x, entries in exits.items() for e in entries]
                yield pd.DataFrame(found, columns=["print", "chunk", "enter", "leave"])

    def trace(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [
                np.frombuffer(pieces.numbers(pieces.trace(
                    r.part, r.begin, r.end, (r.enter["before"], r.enter["after"]), (r.leave["before"], r.leave["after"])
                )), np.int32) for r in frame.itertuples()
            ]
            yield pd.DataFrame({"print": frame["print"], "chunk": frame["chunk"], "ids": found})

    cuts = chosen(stored(chunks.mapInPandas(transfer, across)))
    traced = chunks.join(cuts, ["print", "chunk"]).mapInPandas(trace, "print long, chunk int, ids array<int>")
    in_order = F.array_sort(F.collect_list(F.struct("chunk", "ids")))
    return traced.groupBy("print").agg(F.flatten(in_order["ids"]).alias("ids"))


def chosen(steps: DataFrame) -> DataFrame:
    """Where each chunk is entered and left on the way through its whole text.

    ``steps`` (print, chunk, enter, leave) holds the transfer matrices: the ways through
    each chunk. Two neighbours are multiplied by a join on the state between them, and a
    last chunk without a neighbour goes on alone. The one way through the whole text is
    then split again into its halves, down to the chunks.
    """
    half = F.floor(F.col("chunk") / 2).cast("int").alias("chunk")
    levels, chunks = [steps], (steps.agg(F.max("chunk")).first()[0] or 0) + 1
    while chunks > 1:
        level = levels[-1]
        left, right = level.filter("chunk % 2 = 0"), level.filter("chunk % 2 = 1")
        right = right.select("print", half, F.col("enter").alias("middle"), F.col("leave").alias("out"))
        alone = left.select("print", half, "enter", "leave").join(right, ["print", "chunk"], "left_anti")
        both = left.select("print", half, "enter", F.col("leave").alias("middle")).join(right, ["print", "chunk", "middle"])
        levels.append(stored(both.select("print", "chunk", "enter", F.col("out").alias("leave")).distinct().unionByName(alone)))
        chunks = (chunks + 1) // 2
    # A text begins at its first piece and ends with its last one.
    whole = levels.pop().filter("enter.before = 0 AND enter.after = 0 AND leave.after = 0")
    ways = whole.groupBy("print", "chunk").agg(F.min(F.struct("enter", "leave")).alias("way")).select("print", "chunk", "way.*")
    for level in reversed(levels):
        parent = ways.select("print", F.col("chunk").alias("pair"), F.col("enter").alias("begin"), F.col("leave").alias("end"))
        inside = level.withColumn("pair", F.floor(F.col("chunk") / 2).cast("int")).join(parent, ["print", "pair"])
        left, right = inside.filter("chunk % 2 = 0 AND enter = begin"), inside.filter("chunk % 2 = 1 AND leave = end")
        right = right.select("print", "pair", F.col("enter").alias("middle"))
        # A half without a neighbour has its pair's way.
        met = left.join(right, ["print", "pair"], "left").filter(F.col("leave") == F.coalesce("middle", "end"))
        split = stored(met.groupBy("print", "pair", "begin", "end").agg(F.min("leave").alias("middle"), F.max(F.col("middle").isNotNull()).alias("two")))
        first = split.select("print", (F.col("pair") * 2).alias("chunk"), F.col("begin").alias("enter"), F.col("middle").alias("leave"))
        second = split.filter("two").select("print", (F.col("pair") * 2 + 1).alias("chunk"), F.col("middle").alias("enter"), F.col("end").alias("leave"))
        ways = first.unionByName(second)
    return ways


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text that the ``ids`` of each row stand for."""
    texts = pa.array(Pieces(model_file).texts, pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = batch.column("ids")
            joined = texts.take(ids.flatten())
            # One buffer has the bytes of all texts in a row, and these are their ends.
            ends = np.frombuffer(joined.buffers()[1], np.int32)[ids.offsets.to_numpy() - ids.offsets[0].as_py()]
            data = memoryview(joined.buffers()[2] or b"")
            found = [str(data[a + 1 : b], "utf-8", "replace") for a, b in zip(ends, ends[1:])]
            yield batch.append_column("decoded", pa.array(found, pa.string()))

    return encoded.mapInArrow(run, encoded.schema.simpleString()[7:-1].replace(":", " ") + ", decoded string")


def corpus_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, and whether decoding gives its text again."""
    return token_table(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def token_table(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_tokens, ids and ``restored``: decoding gives the text again. The
    mark that stands for a blank decodes to one, so texts that hold it differ."""
    return decode(encode(docs, model_file), model_file).select(
        "doc_id", F.size("ids").alias("n_tokens"), "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored")
    )
