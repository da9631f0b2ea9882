"""Rearrange documents so that a model learns to fill in a missing middle.

A document is cut at two places into prefix, middle and suffix, and the parts are
put in another order, each behind a mark that names it. No text is copied until
the end: a document is a piece table, a list of descriptors (buffer, start,
length) over two buffers that never change, its text and the marks. Cuts split
its descriptor, an arrangement permutes them, and the inverse permutation restores
the document.

Lengths and places count characters (code points). Where the cuts fall and which
form a document gets depends on its id alone, so reruns agree. A null text counts
as empty and a null id as empty text. Rows are independent: repeated rows give
repeated results, and an empty table gives an empty one. Columns other than the
id and the text are left out of the result, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.shared import read_table

#: The marks in front of prefix, middle and suffix.
MARKS = ("<P>", "<M>", "<S>")
#: Where each form puts the parts, by their numbers in the document.
FORMS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
PLAIN = "plain"

#: Rows are handed back in batches of about this many characters.
BATCH_CHARS = 16_000_000
HASHED_AT_ONCE = 1_000_000


class Piece(NamedTuple):
    buffer: str
    start: int
    length: int


def slices(pieces: list[Piece]) -> Iterator[str]:
    for buffer, start, length in pieces:
        for at in range(start, start + length, HASHED_AT_ONCE):
            yield buffer[at : min(at + HASHED_AT_ONCE, start + length)]


def digest(text: str) -> str:
    """SHA-256 of the text in UTF-8."""
    total = hashlib.sha256()
    for part in slices([Piece(text, 0, len(text))]):
        total.update(part.encode())
    return total.hexdigest()


def arrange(text: str, cuts: tuple[int, int], form: str) -> list[Piece]:
    """The document cut at both places, in the order of ``form``, with marks."""
    if form == PLAIN:
        return [Piece(text, 0, len(text))]
    first, second = cuts
    parts = (Piece(text, 0, first), Piece(text, first, second - first), Piece(text, second, len(text) - second))
    return [piece for part in FORMS[form] for piece in (Piece(MARKS[part], 0, len(MARKS[part])), parts[part])]


def restore(output: str, form: str) -> list[Piece]:
    """The original document as pieces of ``output``, which ``arrange`` made.

    A document with a mark in its text is never rearranged, so each mark stands
    in the output once.
    """
    if form == PLAIN:
        return [Piece(output, 0, len(output))]
    found, end = {}, len(output)
    for part in reversed(FORMS[form]):
        mark = output.rindex(MARKS[part], 0, end)
        begin = mark + len(MARKS[part])
        found[part], end = Piece(output, begin, end - begin), mark
    return [found[part] for part in range(len(MARKS))]


def plan(doc_id: int | None, text: str, rate: int, suffix_first: int) -> tuple[str, tuple[int, int]]:
    """Form and cuts of a document, drawn from a hash of its id."""
    key = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).digest()
    one, two, three, four = (int.from_bytes(key[i : i + 4], "big") for i in range(0, 16, 4))
    cuts = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    if not text or any(mark in text for mark in MARKS) or three % 100 >= rate:
        return PLAIN, (0, 0)
    return "spm" if four % 100 < suffix_first else "psm", (cuts[0], cuts[1])


OUTPUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"


def fill_in_middle(docs: DataFrame, rate: int = 90, suffix_first: int = 20) -> DataFrame:
    """Rearrange ``docs`` (doc_id, text) for training.

    ``rate`` percent of the documents are rearranged, and ``suffix_first`` percent
    of these begin with the suffix. The others stay as they are (form ``plain``),
    as do empty ones and those that hold a mark. Returns for each row: doc_id, n
    (characters), form, prefix_chars and middle_chars (null when plain), output
    (the text to train on) and output_sha256.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_id, text = doc_id.as_py(), text.as_py() or ""
                form, (first, second) = plan(doc_id, text, rate, suffix_first)
                pieces = arrange(text, (first, second), form)
                output, plain = "".join(slices(pieces)), form == PLAIN
                yield {
                    "doc_id": doc_id, "n": len(text), "form": form,
                    "prefix_chars": None if plain else first, "middle_chars": None if plain else second - first,
                    "output": output, "output_sha256": digest(output),
                }

    return _map(docs.select(F.col("doc_id").cast("long"), "text"), rows, OUTPUT, "output")


def restore_documents(arranged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The documents behind rows with doc_id, form and output: doc_id, form, text,
    text_sha256, and the columns named in ``keep`` as they are."""
    kept = arranged.select("doc_id", "form", *keep)
    names = kept.columns

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for output, *others in zip(*batch.columns):
                row = {name: value.as_py() for name, value in zip(names, others)}
                text = "".join(slices(restore(output.as_py(), row["form"])))
                yield row | {"text": text, "text_sha256": digest(text)}

    schema = ", ".join(f"{name} {kind}" for name, kind in kept.dtypes)
    return _map(arranged.select("output", *names), rows, f"{schema}, text string, text_sha256 string", "text")


def _map(df: DataFrame, rows, schema: str, text: str) -> DataFrame:
    """Run ``rows`` on the batches of each partition; its dicts become rows."""
    types = {"long": pa.int64(), "bigint": pa.int64(), "string": pa.string()}
    arrow = pa.schema([(name, types[kind]) for name, kind in (field.split() for field in schema.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, chars = [], 0
        for row in rows(batches):
            held.append(row)
            chars += len(row[text])
            if chars >= BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(held, arrow)
                held, chars = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, arrow)

    return df.mapInArrow(run, schema)


def corpus_fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged and restored: the form it got, and hashes of both texts."""
    arranged = fill_in_middle(read_table(spark, root, "documents"))
    digests = ["n", "prefix_chars", "middle_chars", "output_sha256"]
    return restore_documents(arranged, digests).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.col("text_sha256").alias("restored_sha256")
    )
