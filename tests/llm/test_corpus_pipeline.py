import os
from pathlib import Path

import pyarrow as pa
from corpus_rows import documents, odd_texts, prose

import corpus_pipeline
from devicetrends.llm import bpe


def test_stages_keep_columns_and_clean_documents(spark):
    docs = documents(spark, odd_texts()).select("doc_id", "text", "lang", "source", "n_chars").withColumn("lang", corpus_pipeline.F.lit("en"))
    before = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.settled(stage(spark, docs, ""))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        after = {r.doc_id for r in docs.collect()}
        assert after <= before
        if "dedup" in name:
            assert {3, 5, *range(19, 40)} <= after | {40}
        before = after
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {r.doc_id for r in encoded} == before and len(encoded) == docs.count()


def test_documents_without_any_language_label_stay(spark):
    texts = odd_texts()
    docs = documents(spark, texts)
    assert docs.where("lang is not null").isEmpty()
    kept = {r.doc_id for r in corpus_pipeline.in_known_language(spark, docs, "").collect()}
    assert kept == {i for i, t in enumerate(texts) if any(c.isalpha() for c in t or "")}


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    words = [prose(s) for s in range(4)]
    near = " ".join(["changed", *prose(9, 400).split()[1:]])
    rows = [(1, words[0]), (1, words[0]), (None, words[1]), (None, words[1]), (None, words[2]), (2, words[2]), (1, words[3])]
    rows += [(None, near), (None, prose(9, 400))]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, kept string")
    exact = corpus_pipeline.settled(corpus_pipeline.without_copies(spark, docs, ""))
    once = [(1, words[0]), (None, words[1]), (2, words[2]), (1, words[3])]
    order = lambda rows: sorted(rows, key=str)
    assert order((r.doc_id, r.text) for r in exact.collect()) == order(once + rows[-2:])
    for given in (docs, exact):
        found = corpus_pipeline.without_near_copies(spark, given, "")
        assert found.columns == docs.columns
        left = order((r.doc_id, r.text) for r in found.collect())
        assert left in (order([*once, rows[-2]]), order([*once, rows[-1]]))


def test_run_reads_the_documents_of_a_folder(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).columns == ["doc_id", "ids"]


def test_copies_are_removed_without_shuffling_texts(spark):
    texts = [prose(seed, 12) for seed in range(1500)]
    docs = documents(spark, texts + texts)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Too little for a list of all rows that stay, as in a corpus of millions.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    try:
        for stage in (corpus_pipeline.without_copies, corpus_pipeline.without_near_copies):
            kept = stage(spark, docs, "")
            assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
            assert {r.text for r in kept.collect()} <= set(texts) and 1400 < kept.count() <= 1500
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_python_processes_keep_no_encoder_after_the_last_stage(spark, tmp_path, monkeypatch):
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8") + "\n" * 7
    (tmp_path / "word_bpe_49k.json").write_text(vocabulary, encoding="utf-8")
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    size = len(vocabulary)

    def kept(batches):
        rows = sum(map(len, batches))
        yield pa.RecordBatch.from_arrays([pa.array([rows * any(len(v) == size for v in bpe._encoders)])], ["kept"])

    assert corpus_pipeline.as_token_ids(spark, documents(spark, odd_texts()).repartition(8), "").count() == len(odd_texts())
    assert not any(r.kept for r in spark.range(0, 64, 1, 16).mapInArrow(kept, "kept long").collect())
