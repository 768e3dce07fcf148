"""Text profiles for the linear classifiers, and bounded samples to fit them on."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 20
HASH_BITS = 12


def trigram_profile(text: str, bits: int = HASH_BITS) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams in a whole text; a vector of length one, or zero."""
    codes = np.frombuffer(f" {text} ".encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(1 << bits, np.int64)
    for start in range(0, len(codes) - 2, BLOCK):
        c = codes[start : start + BLOCK + 2].astype(np.uint32)
        grams = c[:-2] | c[1:-1] << 8 | c[2:] << 16
        counts += np.bincount(grams * np.uint32(2654435761) >> np.uint32(32 - bits), minlength=1 << bits)
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


def hashed_share(df: DataFrame, id_col: str, share: float | Column) -> DataFrame:
    """The rows whose hashed id falls into a share of all hashes: the same ones each time."""
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1 << 30)) < F.lit(1 << 30) * share)


def on_texts(features: Callable[[str | None], bytes | None], text_col: str) -> Column:
    """What ``features`` gives for each text, as binary."""

    @F.pandas_udf("binary")
    def apply(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    return apply(text_col)
