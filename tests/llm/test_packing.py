"""Packing and fill-in-the-middle, against the tokenizer and plain string work. All texts are made up."""

import hashlib
import itertools
import os
import random

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from ridgeline.llm import fill_middle, packing

SCHEMA = "doc_id long, text string, sequence_id string, output string"
ODD = [
    "", None, " \n\t", "Don't stop, it's 3.5%!", "a.b,c;d (end).) x", "Ünï çode «Mot».", "é Á.", "ends <|endoftext|> here",
    "<|ENDOFTEXT|>", "word " * 5000, "σΣ. ΑΣ", "tab\tvt\x0bff\x0c.", "日本語。テスト", "one<P>two",
]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(5)
    texts = ODD + [" ".join(draw.choice(["sun", "Moon,", "sky."]) for _ in range(draw.randrange(1, 900))) for _ in range(150)]
    rows = [(i, text, "taken", "taken") for i, text in enumerate(texts)] + [(None, "no id", None, None), (1, None, "again", None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_pieces_hold_the_tokenizers_ids(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    got = {}
    for row in packing.token_pieces(docs.filter("sequence_id = 'taken'"), path, 64).orderBy("doc_id", "piece").collect():
        own = got.setdefault(row.doc_id, [])
        assert (row.piece, row.start, row.length) == (len(own) // 64, len(own), len(row.ids) // 4) and row.length <= 64
        own += np.frombuffer(row.ids, "<u4").tolist()
    for row in docs.filter("sequence_id = 'taken'").collect():
        assert got[row.doc_id] == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [packing.END], row.text


@pytest.mark.parametrize("part_rows,spare", [(40, 2), (100_000, 0)], ids=["with exchanges", "in one partition"])
def test_sequences_are_full_and_few(docs, part_rows, spare):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, path, 1000)
    packed = packing.pack(pieces, 1000, part_rows=part_rows)
    rows = packed.collect()
    assert len(rows) == pieces.count()
    groups = {}
    for row in rows:
        groups.setdefault(row.sequence_id, []).append(row)
    for members in groups.values():
        members.sort(key=lambda r: (r.offset, r.offset + r.length))
        ends = list(itertools.accumulate(r.length for r in members))
        assert [r.offset for r in members] == [0, *ends[:-1]] and ends[-1] <= 1000
    bound = packing.fewest_sequences(np.array([r.length for r in rows]), 1000)
    assert bound <= len(groups) <= bound + spare
    joined = {r.sequence_id: bytes(r.ids) for r in packing.sequences(packed).collect()}
    assert joined == {i: b"".join(r.ids for r in members) for i, members in groups.items()}


def test_full_sequences_are_not_packed_again(monkeypatch):
    monkeypatch.setattr(packing, "fewest_sequences", lambda *_: 0)  # as if all partitions had a gap
    rows = pd.DataFrame({"row": range(6), "size": [6, 4, 10, 7, 2, 5], "part": 0})
    packed = packing._pack_part(10, 0, False)(rows)
    assert dict(zip(packed["row"], packed["final"])) == {0: True, 1: True, 2: True, 3: False, 4: False, 5: False}


def test_bounds_never_exceed_the_best_packing():
    draw = random.Random(6)

    def best(lengths, rooms=()):
        if not lengths:
            return len(rooms)
        first, *rest = lengths
        found = [best(rest, (*rooms, 12 - first))]
        found += [best(rest, (*rooms[:i], room - first, *rooms[i + 1 :])) for i, room in enumerate(rooms) if room >= first]
        return min(found)

    tight = 0
    for _ in range(150):
        lengths = [draw.randrange(0, 13) for _ in range(draw.randrange(1, 7))]
        bound, fewest = packing.fewest_sequences(np.array(lengths), 12), best(lengths)
        assert bound <= fewest
        tight += bound == fewest
    assert tight > 120


def test_odd_lengths_get_their_place(spark):
    rows = [(1, 5, "a"), (2, None, "b"), (3, 10, "c"), (4, 25, "d"), (5, 5, "e")]
    packed = packing.pack(spark.createDataFrame(rows, "row long, length long, piece string"), 10).collect()
    where = {r.row: r.sequence_id for r in packed}
    assert where[1] == where[5] and len({where[3], where[4], where[1]}) == 3 and {r.piece for r in packed} == set("abcde")
    assert packing.pack(spark.createDataFrame([], "length long"), 10).count() == 0


def test_documents_come_back_from_their_parts(docs):
    arranged = fill_middle.fill_in_middle(docs)
    back = {(r.doc_id, r.text_sha256): r.text for r in fill_middle.restore_documents(arranged).collect()}
    texts = {(r.doc_id, r.text or "") for r in docs.collect()}
    assert back == {(i, hashlib.sha256(t.encode()).hexdigest()): t for i, t in texts}
    forms = set()
    for row in arranged.collect():
        text = next(t for i, t in texts if i == row.doc_id and len(t) == row.n)
        first, second = row.prefix_chars or 0, (row.prefix_chars or 0) + (row.middle_chars or 0)
        prefix, middle, suffix = text[:first], text[first:second], text[second:]
        want = {
            "plain": text,
            "psm": f"<P>{prefix}<S>{suffix}<M>{middle}",
            "spm": f"<S>{suffix}<P>{prefix}<M>{middle}",
        }[row.form]
        assert row.output == want and row.output_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert row.form == "plain" or (text and "<P>" not in text)
        forms.add(row.form)
    assert forms == {"plain", "psm", "spm"}


def test_cuts_split_pieces_anywhere():
    text = "abcdef"
    for first, second in itertools.combinations_with_replacement(range(7), 2):
        for form in fill_middle.FORMS:
            output = "".join(fill_middle.slices(fill_middle.arrange(text, (first, second), form)))
            assert "".join(fill_middle.slices(fill_middle.restore(output, form))) == text


def test_long_texts_are_hashed_in_parts(monkeypatch):
    monkeypatch.setattr(fill_middle, "HASHED_AT_ONCE", 3)
    for text in ("", "ab", "abc", "größer 😀 als drei"):
        assert fill_middle.digest(text) == hashlib.sha256(text.encode()).hexdigest()
