"""Pack documents into as few token sequences of a fixed length as possible.

``token_pieces`` turns documents into token ids and cuts only those that are longer
than a sequence. ``pack`` gives every piece a place in a sequence, by repacking
whose results are certified by bounds:

1. Pieces are dealt evenly to partitions of bounded size, and each partition packs
   its own by best-fit decreasing: longest first, into the fullest sequence with room.
2. Dual-feasible functions give each partition a number of sequences that no packing
   of its pieces can go below. Where this equals the number used, the packing is
   proven best and its sequences are final.
3. A partition with a gap gives back the pieces of all sequences with room left, and
   every other one those of its emptiest sequence. These are dealt anew to fewer
   partitions, so pieces change partners, and packed again. Full sequences stay, so
   few pieces are packed twice. After ``EXCHANGES`` rounds, a partition with a gap too
   keeps all but its emptiest sequence. This ends with a single partition.

Only lengths and row numbers move in these rounds, never texts or ids.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridgeline.llm.shared import read_table, stored

CAPACITY = 2048
#: The id behind the last one of each document.
END = 0
#: Pieces in a partition. A sequence holds at most one a token, so far fewer come back.
PART_ROWS = 100_000
EXCHANGES = 3
#: Dual-feasible functions are tried for these many steps.
STEPS = 12

#: Texts are encoded in slices of about this many bytes.
SLICE_BYTES = 8_000_000


# ------------------------------------------------------------------------- tokens


@cache
def _tokenizer(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    return Tokenizer.from_file(path)


def encode(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and where each text's ids begin and end.

    The tokenizer drops white space and joins nothing across it, so each distinct
    word is encoded once. Words are compared in lower case, and punctuation behind a
    letter or digit is set apart, as the tokenizer itself does; that leaves fewer of
    them. Its special tokens are case-sensitive, so texts with ``<|`` stay as they are.
    """
    special = pc.match_substring(texts, "<|")
    apart = pc.replace_substring_regex(pc.ascii_lower(texts), "([0-9a-z])([.,!?:;])", r"\1 \2")
    words = pc.ascii_split_whitespace(pc.if_else(special, texts, apart))
    distinct = words.flatten().dictionary_encode()
    encoded = _tokenizer(path).encode_batch_fast(distinct.dictionary.to_pylist(), add_special_tokens=False)
    ids = pa.array([word.ids for word in encoded], pa.large_list(pa.uint32())).take(distinct.indices)
    return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets.to_numpy() - words.offsets[0].as_py()]


PIECES = "doc_id long, piece int, start long, length long, ids binary"
_PIECES = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of ``docs`` (doc_id, text) in pieces of at most ``capacity``.

    A document's ids are those of its text, then ``END``; a null text counts as
    empty. Each row gives its own pieces, repeated rows too: doc_id, piece (from 0),
    start (ids of the document before it), length, and ids as unsigned 32-bit
    little-endian numbers. Other columns are left out. ``tokenizer`` is the path of a
    tokenizer file that splits at white space; executors read it too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), pc.fill_null(batch.column(1), "")
            sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
            begin = 0
            while begin < len(texts):
                before = sizes[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(sizes, before + SLICE_BYTES)))
                ids, bounds = encode(texts.slice(begin, end - begin), tokenizer)
                rows = []
                for doc_id, first, last in zip(doc_ids[begin:end], bounds, bounds[1:]):
                    own = np.append(ids[first:last], END).astype("<u4")
                    for start in range(0, len(own), capacity):
                        part = own[start : start + capacity]
                        rows.append((doc_id, start // capacity, start, len(part), part.tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)
                begin = end

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


# ------------------------------------------------------------------------ packing


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence and offset of each length. The fullest sequence with room gets it."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r tells that some sequence has room for exactly r more
    count = 0
    sequences, offsets = [], []
    for length in lengths:
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence, count = capacity, count, count + 1
        by_room[room - length].append(sequence)
        rooms |= 1 << (room - length)
        sequences.append(sequence)
        offsets.append(capacity - room)
    return sequences, offsets


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``lengths`` can go below.

    A dual-feasible function maps lengths so that whatever fits in one sequence still
    fits; the mapped total is then a bound. Here lengths are rounded to steps of
    1/k, after those within t of the capacity counted as full and those below t as
    nothing, for every t up to half the capacity and several k.
    """
    held = np.bincount(lengths, minlength=capacity + 1)
    length = np.arange(capacity + 1)
    t = np.arange(capacity // 2 + 1)
    full = np.append(np.cumsum(held[::-1])[::-1], 0)[capacity - t + 1]
    best = 0
    for k in range(STEPS + 1):
        if k:  # in units of 1 / (k * capacity), so all numbers stay whole
            exact = (k + 1) * length % capacity == 0
            unit, value = k * capacity, np.where(exact, k * length, (k + 1) * length // capacity * capacity)
        else:
            unit, value = capacity, length
        inner = np.append(0, np.cumsum(held * value))
        total = int((inner[capacity - t + 1] - inner[t] + full * unit).max())
        best = max(best, -(-total // unit))
    return best


def pack(pieces: DataFrame, capacity: int = CAPACITY, size: str = "length", part_rows: int = PART_ROWS) -> DataFrame:
    """``pieces`` with the sequence that holds each, and its offset there.

    The column ``size`` holds their lengths; null counts as 0. Pieces of the full
    capacity or more get a sequence of their own. sequence_id numbers have gaps, offsets
    have none. Repeated rows are packed like different ones. Columns named
    sequence_id or offset are replaced, all others stay.
    """
    items = stored(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    pool = items.filter(F.col("size") < capacity).select("row", "size")
    placed, turn = [], 0
    while True:
        parts = max(1, math.ceil(pool.count() / part_rows))
        dealt = pool.withColumn("part", F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(parts)))
        packed = stored(dealt.groupBy("part").applyInPandas(_pack_part(capacity, turn, parts == 1), PLACED))
        placed.append(packed.filter("final"))
        if parts == 1:
            break
        pool, turn = packed.filter("NOT final").select("row", "size"), turn + 1
    places = reduce(DataFrame.unionByName, placed).select("row", "sequence_id", "offset")
    return items.join(places, "row", "left").select(
        "piece.*",
        F.coalesce("sequence_id", -1 - F.col("row")).alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).cast("long").alias("offset"),
    )


PLACED = "row long, size long, sequence_id long, offset long, final boolean"


def _pack_part(capacity: int, turn: int, last: bool):
    """Packs one partition and tells which of its sequences are final."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iloc[0])
        rows = rows.sort_values(["size", "row"], ascending=[False, True], ignore_index=True)
        sequences, offsets = best_fit(rows["size"].tolist(), capacity)
        filled = np.bincount(sequences, weights=rows["size"])
        gap = len(filled) > fewest_sequences(rows["size"].to_numpy(), capacity)
        final = (filled == capacity)[sequences] | (last or not gap or turn >= EXCHANGES)
        if not last:
            final &= np.array(sequences) != filled.argmin()
        # Numbers of a turn (6 bits), a partition (30) and a sequence in it (27).
        number = ((turn << 30 | part) << 27) + np.array(sequences, dtype=np.int64)
        return pd.DataFrame({"row": rows["row"], "size": rows["size"], "sequence_id": number, "offset": offsets, "final": final})

    return run


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence (sequence_id, ids), from packed ``token_pieces``."""
    inside = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    # Pieces hold whole ids, so their bytes can be joined as they are.
    joined = F.aggregate(F.col("pieces"), F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return packed.groupBy("sequence_id").agg(inside.alias("pieces")).select("sequence_id", joined.alias("ids"))


def corpus_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(read_table(spark, root, "documents"), tokenizer)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
