"""The document pipeline as a whole: what becomes of each document."""

import random

import corpus_pipeline
from starmart.llm import secret_scan
from starmart.session import run_dir


def test_every_document_ends_where_it_should(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(3, 8))) for _ in range(3000)]

    def text(size=120):
        return " ".join(rng.choices(words, k=size)) + "."

    item = " ".join(rng.choices(words, k=25))
    # made up for the test, the key too
    first, other, third = text(), text(), text()
    docs = {
        "unique": [(1, first), (1, other), (2, third), (None, text())],  # an id that two texts share, and none
        "copies": [(10, " " + first.upper()), (11, first), (12, other), (12, other)],
        "leaking": [(20, text(60) + " " + item + " " + text(60))],
        "poor": [(30, "too short"), (31, None), (32, ""), (33, "again and " * 200)],
        "secret": [(40, text() + " password = aB3xK9mQ2pL7vR5tY8wZ " + text())],
    }
    rows = [(i, t, "en", "web", len(t or "")) for group in docs.values() for i, t in group]
    folder = run_dir(spark, "pipeline-test")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, words[0])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    packed = corpus_pipeline.run(spark, folder).collect()
    pieces = sorted((r.doc_id or 0) for r in packed if r.piece == 0)
    assert pieces == [0, 1, 1, 2, 40]

    stored = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stored = stage(spark, stored, folder)
        assert stored.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {(r.doc_id, r.text) for r in stored.collect()}
    assert {(1, first), (1, other), (2, third)} <= kept
    assert [t.count(secret_scan.MASK) for i, t in kept if i == 40] == [1] and not any("aB3xK9" in t for _, t in kept)


def test_no_documents(spark):
    folder = run_dir(spark, "pipeline-test")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
