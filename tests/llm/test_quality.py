from corpus_rows import documents, odd_texts, prose

from devicetrends.llm.quality import fit_quality, score_quality
from devicetrends.llm.queries import document_quality


def test_good_text_scores_above_junk(spark):
    good = documents(spark, [prose(s) for s in range(60)])
    junk = [prose(s).upper().replace(" ", "!! ") for s in range(100, 120)]
    model = fit_quality(good, documents(spark, [prose(s) for s in range(200, 240)] + junk), 0.66)
    scores = [r.score for r in score_quality(documents(spark, [prose(500), prose(501).upper().replace(" ", "!! ")] + odd_texts()), model).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 > scores[1]
    assert all(0 <= s <= 1 for s in scores)


def test_without_examples_the_prior_is_the_score(spark):
    none, some = documents(spark, []), documents(spark, ["a", None])
    assert {round(r.score, 6) for r in score_quality(some, fit_quality(none, some, 0.25)).collect()} == {0.25}
    assert score_quality(none, fit_quality(some, none, 0.25)).collect() == []


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null")
    held = document_quality(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    ranks = [(g.score > b.score) + (g.score == b.score) / 2 for g in held if g.quality for b in held if not b.quality]
    assert sum(ranks) / len(ranks) > 0.9
    assert sum(r.predicted == r.quality for r in held) / len(held) > 0.85
