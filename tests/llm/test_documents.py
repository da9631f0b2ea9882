"""Corpus operators on small tables with odd rows, against plain Python. All texts are made up."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from ridgeline.llm import digest_index, jaccard, line_dedup, mixing, quality, sharding, shared, subword, suffix_tree

WORDS = ["sun", "Moon", "star", "sky", "rain", "wind", "snow", "fog"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(1)
    texts = [" ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(draw.randrange(3, 60))) for _ in range(40)]
    texts += [t + " end" for t in texts[:10]] + texts[:5] + ["", None, " \n", "one", "x" * 20_000]
    return [(i, t, "en", draw.choice(["a", "b", None]), 0) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_mix_meets_the_targets(docs, rows):
    plan = mixing.plan_mix(docs).collect()
    assert len(plan) == len(rows)
    total = sum(r.size for r in plan)
    for source in {r.source for r in plan}:
        own = [r for r in plan if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 2 * max(r.size for r in own)
        assert all(0 <= r.copies <= 2 for r in own)
    assert abs(sum({r.source: r.target for r in plan}.values()) - 1.5 * total) < 1e-6
    assert mixing.mix_sources(docs).count() == sum(r.copies for r in plan)


def test_copies_keep_the_longest_then_the_first(spark, docs, rows):
    table = digest_index.open_index(spark, "digest_index_test", 4)
    got = {r.doc_id: r for r in digest_index.add_documents(docs, table).collect()}
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[ \t-\r]", "", text or ""), []).append((-len(text or ""), i))
    for plain, members in groups.items():
        for _, i in members:
            assert (got[i].keep_id, got[i].group_size) == (min(members)[1], len(members))
            assert got[i].text_sha256 == hashlib.sha256(plain.encode()).hexdigest()
    again = spark.createDataFrame([(900, rows[0][1]), (901, "new"), (901, "new")], "doc_id long, text string")
    assert [r.doc_id for r in digest_index.drop_copies(again, table).collect()] == [901]


def test_shards_only_move_into_a_new_region(docs):
    placed = sharding.place(docs, "doc_id", sharding.SIXTEEN)
    more = sharding.place(placed, "doc_id", (*sharding.SIXTEEN, sharding.Shard("new", "new", 16)), "grown").collect()
    assert all(0 <= r.shard < 16 and r.grown in (r.shard, 16) for r in more)


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}


def test_large_batches_are_cut_into_slices():
    batch = pa.RecordBatch.from_pydict({"doc_id": range(1000), "text": ["made up " * 200] * 1000})
    parts = list(shared.slices(iter([batch, batch.slice(0, 0)]), 100_000))
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
    assert max(part.nbytes for part in parts) <= 100_000


def test_near_duplicates_with_a_common_passage(spark):
    """Texts of many sizes around one passage: links depend on how much each adds."""
    passage = [f"w{i}" for i in range(60)]
    texts = {n: passage[: 60 - n % 7] + [f"own{n % 23}x{i}" for i in range(n % 31)] for n in range(90)}
    sets = {n: {tuple(t[i : i + 5]) for i in range(len(t) - 4)} for n, t in texts.items()}
    label = dict.fromkeys(sets)
    for n in sets:
        found = {n}
        while new := {j for i in found for j in sets if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])} - found:
            found |= new
        label[n] = min(found)
    assert len(set(label.values())) > 1
    docs = spark.createDataFrame([(n, " ".join(t)) for n, t in texts.items()], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs).collect()} == label


def test_repeated_lines(spark):
    base = "a line with enough characters to compare"
    docs = spark.createDataFrame([(2, base + "!\n\nshort"), (1, base), (3, "shore\nshort"), (4, None)], "doc_id long, text string")
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == {(2, 0), (3, 1)}
    cleaned = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert cleaned == {1: base, 2: "\nshort", 3: "shore", 4: None}


def test_repeated_lines_equal_all_pairs(spark):
    """Made-up variants of two lines, up to four edits away, which share most segments."""
    draw = random.Random(9)
    lines = []
    for i in range(160):
        text = list("the quick brown fox jumps over it" if i % 2 else "a line of just some length")
        for _ in range(draw.randrange(5)):
            at = draw.randrange(len(text))
            text[at : at + draw.randrange(2)] = draw.choice(["", "x", "é", "zz"])
        lines.append("".join(text))

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    def repeats(i):
        return any(a == lines[i] or min(len(a), len(lines[i])) >= 20 and distance(a, lines[i]) <= 2 for a in lines[:i])

    docs = spark.createDataFrame([(i // 4, "\n".join(lines[i : i + 4])) for i in range(0, 160, 4)], "doc_id long, text string")
    want = {(i // 4, i % 4) for i in range(160) if repeats(i)}
    assert 40 < len(want) < 150
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == want


def test_suffix_tree_probabilities_add_up(spark):
    texts = ["red fish blue fish", "red fish blue sky"] * 40 + ["green sky", "", None]
    tree = suffix_tree.fit(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    gains, passed = {}, {}
    for r in tree.weights.collect():
        gains[r.code] = gains.get(r.code, 0) + r.gain
        passed[r.code] = passed.get(r.code, 0) + r.passed

    def code(sequence):
        if len(sequence) == 1:
            return suffix_tree.word_code(sequence[0]) if sequence[0] else suffix_tree.END
        return int(suffix_tree.sequence_codes(*(np.array([code(s)]) for s in (sequence[:-1], sequence[1:])))[0])

    counts = Counter(w for t in texts for w in [*(t or "").encode().split(), b""])
    assert {code([w]): n for w, n in counts.items()} == {r.code: r["count"] for r in tree.weights.filter("known = 1").collect()}
    for context in ([], [b"red"], [b"red", b"fish"]):
        ends = [context[i:] for i in range(len(context))]
        assert not context or any(passed.get(code(c), 0) for c in ends)
        gain = lambda w, ends=ends: sum(passed.get(code(c), 0) + gains.get(code([*c, w]), 0) for c in ends)
        assert abs(sum(tree.root(counts[w]) * 10 ** gain(w) for w in [*counts, b"unknown"]) - 1) < 1e-9
    one = spark.createDataFrame([(1, "red fish blue fish")], "doc_id long, text string")
    scored = suffix_tree.score(one, tree).first()
    assert scored.score > scored.base_score and scored.n_tokens == 5
    joined = suffix_tree.score(one, tree, common_share=2.0).first()
    assert (joined.n_tokens, joined.n_known) == (scored.n_tokens, scored.n_known)
    assert abs(joined.score - scored.score) < 1e-9 and abs(joined.base_score - scored.base_score) < 1e-9


def test_suffix_tree_keeps_rare_sequences_of_a_large_corpus(spark, tmp_path):
    """A pair seen a few times among a million words still counts. The texts are made up."""
    texts = ["word " * 10_000] * 120 + ["blue moon"] * 8
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    pair = suffix_tree.corpus_scores(spark, str(tmp_path)).filter("doc_id = 127").first()
    assert pair.n_known == 3 and pair.score > pair.base_score + 4


def test_suffix_tree_leaves_out_followers_of_contexts_seen_twice(spark, monkeypatch):
    """Only the start of a text is seen often enough to be a context here. The texts are made up."""
    kept, stored = [], suffix_tree.stored
    monkeypatch.setattr(suffix_tree, "stored", lambda df: kept.append(stored(df)) or kept[-1])
    texts = [f"a{i} b{i} c{i}" for i in range(50)] * 2
    suffix_tree.fit(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [df.count() for df in kept if "below" in df.columns] == [50, 0]


def test_subwords_equal_the_library_and_decode(spark, rows):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    encoded = subword.encode(spark.createDataFrame(rows, SCHEMA), model, long_chars=150)
    for r in subword.decode(encoded, model).collect():
        assert list(r.ids) == library.encode(r.text or "") and r.decoded == (r.text or "")


def test_quality_is_learned_from_the_text():
    good = [" ".join(random.Random(i).choices(WORDS, k=30)) for i in range(60)]
    bad = [" ".join(w + "%%" for w in t.split()) for t in good]
    model = quality.train(good[:40] + bad[:40], [1] * 40 + [0] * 40)
    value = [np.mean([np.mean(model[quality.subwords(w)]) for w in t.split()]) for t in good[40:] + bad[40:]]
    assert min(value[:20]) > 0 > max(value[20:])


def test_quality_training_holds_many_words_in_little_memory():
    texts = [" ".join(f"word{i * 300 + j}" for j in range(300)) for i in range(200)]
    tracemalloc.start()
    try:
        quality.train(texts, [i % 2 for i in range(len(texts))], epochs=0)
        assert tracemalloc.get_traced_memory()[1] < 20e6
    finally:
        tracemalloc.stop()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mixing.mix_sources(none).count() == line_dedup.repeated_lines(none).count() == 0
    assert jaccard.near_duplicates(none).count() == 0
    assert suffix_tree.score(none, suffix_tree.fit(none)).count() == 0
