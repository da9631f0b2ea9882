"""All stages in a row, on made-up documents whose extra columns have awkward names."""

import random

import corpus_pipeline
from ridgeline.llm import digest_index, line_dedup

EXTRA = ["_id", "_copy", "_copies", "_quality_score", "_source", "_digest", "doc", "text_digest", "component_id"]


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    draw = random.Random(8)
    words = ["sun", "moon", "star", "sky", "rain", "wind", "snow", "fog"]
    good = [" ".join(draw.choice(words) + str(draw.randrange(50)) for _ in range(40)) for _ in range(60)]
    bad = [" ".join(["%%" + w for w in t.split()]) for t in good[:30]]
    texts = good + bad + [good[0], good[1] + " end", None, ""]
    rows = [(i, text, "en", "ab"[i % 2], 0, *[f"{name} {i}" for name in EXTRA]) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 60)) for i in range(90) if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
        assert kept.select("doc_id").exceptAll(before.select("doc_id").distinct()).isEmpty() or name == "source mix"
        if name == "quality classifier":
            assert {r.doc_id for r in kept.collect()} >= set(range(60)) and kept.filter("doc_id between 60 and 89").isEmpty()
        if name == "near-duplicate join":
            ids = {r.doc_id for r in kept.collect()}
            assert ids >= set(range(60)) and not ids & {90, 91}
    for row in kept.collect():
        assert [row[name] for name in EXTRA] == [f"{name} {row.doc_id}" for name in EXTRA]

    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.filter("NOT restored").isEmpty() and tokens.count() > 60


def test_other_operators_keep_them_too(spark):
    rows = [(1, "the same line of some length\nrest", "a", "b"), (2, "the same line of some length", "c", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, _repeats string")
    assert {tuple(r) for r in line_dedup.drop_repeated_lines(docs).collect()} == {rows[0], (2, "", "c", "d")}
    table = digest_index.open_index(spark, "digest_index_names", 2)
    assert {tuple(r) for r in digest_index.drop_copies(docs, table).collect()} == set(rows)
