from corpus_rows import documents, prose
from pyspark.sql import functions as F

from devicetrends.llm.language_id import fit_languages, identify_languages
from devicetrends.llm.queries import document_languages

#: Made-up word lists in the spelling of four languages.
STEMS = {
    "en": "the thing with that other water shall night which house".split(),
    "de": "der nicht schon über wasser straße haus zwischen euch ich".split(),
    "fr": "le dans avec être maison nuit où très leur beaucoup".split(),
    "es": "el señor casa noche muy donde años mañana pero hacia".split(),
}


def rows():
    return [(i, " ".join(words[(i * 7 + j * (i % 3 + 1)) % 10] for j in range(12)), lang) for n, (lang, words) in enumerate(STEMS.items()) for i in range(n * 100, n * 100 + 40)]


def test_learned_languages_and_texts_without_letters(spark):
    model = fit_languages(spark.createDataFrame(rows() + [(900, None, "en"), (901, "4 5", "en"), (902, "x", None)], "doc_id long, text string, lang string"))
    assert model.families == [["de", "en"], ["es", "fr"]]
    texts = ["which house shall", "NICHT ZWISCHEN HAUS", "très avec maison", "mañana pero muy señor", None, "", "12 _ !", " ", "house " * 400_000]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert [found[i].lang_pred for i in range(9)] == ["en", "de", "fr", "es", "und", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_one_language_and_none(spark):
    df = spark.createDataFrame(rows(), "doc_id long, text string, lang string")
    assert {r.lang_pred for r in identify_languages(df, fit_languages(df.where("lang = 'de'"))).collect()} == {"de"}
    assert {r.lang_pred for r in identify_languages(df, fit_languages(df.limit(0))).collect()} == {"und"}


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    held = document_languages(spark, sf001).where("held_out").join(docs, "doc_id").collect()
    assert len(held) > 150
    assert sum(r.lang == r.lang_pred for r in held) / len(held) > 0.95


def test_numerals_are_no_letters(spark):
    model = fit_languages(documents(spark, [prose(1), prose(2)]).withColumn("lang", F.lit("en")))
    found = identify_languages(documents(spark, ["½ ²", "①", "Ⅷ 7", "ж", "ª"]), model).collect()
    assert [r.lang_pred for r in sorted(found, key=lambda r: r.doc_id)] == ["und", "und", "und", "en", "en"]
