"""Language identification in two steps: the language family, then the language within it.

Families differ plainly, so one linear separator for each will do. Related
languages share much of their spelling, and each pair gets a linear support
vector machine of its own, fitted on those two alone; the one that wins most
duels is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicetrends.llm.text_features import HASH_BITS, hashed_share, on_texts, trigram_profile
from devicetrends.llm.tables import in_small_batches

#: Language families by ISO 639-1 code; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
}
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Linear separators on trigram profiles; ``weights`` has a column for each family and each pair."""

    families: list[list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    offsets: np.ndarray


def fit_languages(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 500
) -> LanguageModel:
    """Learn to tell the languages of ``labelled`` apart.

    About ``per_language`` documents of every language are used, chosen by a
    hash of their ids, so what the driver gathers is bounded by the number of
    languages. Rows without a language or without a letter aren't used.
    """
    labelled = in_small_batches(labelled).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    labelled = labelled.where("id is not null and lang is not null and text is not null")
    counts = dict(labelled.groupBy("lang").count().collect())
    if not counts:
        return LanguageModel([], [], np.zeros((0, 0), np.float32), np.zeros(0))
    shares = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))))
    sample = hashed_share(labelled, "id", shares[F.col("lang")]).select("lang", on_texts(_profile, "text").alias("profile"))
    langs, profiles = _gathered(sample.where("profile is not null").orderBy("lang", "profile"))

    family_of = {lang: family for family, members in FAMILIES.items() for lang in members}
    groups: dict[str, list[str]] = {}
    for lang in sorted(set(langs)):
        groups.setdefault(family_of.get(lang, lang), []).append(lang)
    families = list(groups.values())
    pairs = [pair for family in families for pair in combinations(family, 2)]
    members = [np.isin(langs, family) for family in families]
    fitted = [support_vector_machine(profiles, m) for m in members] if len(families) > 1 else [(0 * profiles[0, :-1], 1.0)]
    fitted += [support_vector_machine(profiles[own := np.isin(langs, pair)], langs[own] == pair[0]) for pair in pairs]
    return LanguageModel(families, pairs, np.stack([w for w, _ in fitted], axis=1), np.array([b for _, b in fitted]))


def _gathered(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The languages and the profiles of a sample, with a last column of ones, read part by part into one array."""
    langs: list[str] = []

    def profiles() -> Iterator[np.ndarray]:
        for lang, profile in sample.toLocalIterator():
            langs.append(lang)
            yield np.append(np.frombuffer(profile, np.float32), np.float32(1))

    found = np.fromiter(profiles(), np.dtype((np.float32, (1 << HASH_BITS) + 1)))
    return np.array(langs, object), found


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns of these names.

    The score runs from 0 to 1 and is above one half where every separator on
    the way agreed. A text that is null or has no letter is ``und`` with score
    0, and so is every text if the model knows no language.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([_predict(t, model) for t in batch], columns=["lang", "score"])

    found = in_small_batches(docs).withColumn("lang_found", predict(text_col))
    return found.withColumns({"lang_pred": F.col("lang_found.lang"), "score": F.col("lang_found.score")}).drop("lang_found")


def _has_letter(text: str) -> bool:
    """Whether a text has a letter of any script; numerals like ½ or Ⅷ are none."""
    return any(map(str.isalpha, text))


def _predict(text: str | None, model: LanguageModel) -> tuple[str, float]:
    if not text or not model.families or not _has_letter(text):
        return UNKNOWN, 0.0
    margins = trigram_profile(text.lower()) @ model.weights + model.offsets
    best = int(np.argmax(margins[: len(model.families)]))
    family, margin = model.families[best], margins[best]
    duels = dict(zip(model.pairs, margins[len(model.families) :]))
    against = lambda lang: [m if a == lang else -m for (a, b), m in duels.items() if lang in (a, b)]
    lang = max(family, key=lambda x: (sum(m > 0 for m in against(x)), sum(against(x))))
    return lang, float(1 / (1 + np.exp(-4 * min([margin, *against(lang)]))))


def _profile(text: str) -> bytes | None:
    return trigram_profile(text.lower()).tobytes() if _has_letter(text) else None


def support_vector_machine(x: np.ndarray, positive: np.ndarray, ridge: float = 1e-4, steps: int = 200) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear support vector machine with squared hinge loss and both classes weighed alike.

    The last column of ``x`` holds ones, whose weight is the offset.
    """
    sign = np.where(positive, 1, -1).astype(np.float32)
    weight = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):  # accelerated gradient descent; the slope changes by 4 at most, as rows have length sqrt(2)
        short = np.maximum(0, 1 - sign * (x @ ahead))
        after = ahead - (ridge * ahead - 2 * x.T @ (weight * sign * short)) / (4 + ridge)
        ahead, w = after + step / (step + 3) * (after - w), after
    return w[:-1], float(w[-1])
