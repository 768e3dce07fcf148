"""Spelling variants: rare words one edit away from a much more frequent one.

The vocabulary is compared as sorted lists. Beside each word, the list is
scanned with a banded edit matrix whose rows belong to the listed words'
characters: words that start alike share those rows, and once a row holds
nothing below two edits, all words with that start are skipped.

Two words one edit apart agree in the half before or in the half behind the
edit, so there is one list for each half of a word, in reading order for the
first and reversed for the second. A list is as long as the vocabulary has
words with that half, and the lists are spread over all tasks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby, product
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicetrends.session import settled

#: Stands for two or more edits.
FAR = 2
#: Follows every string that starts with what stands before it.
LAST = "\U0010ffff"


def _next_rows() -> list[int]:
    """The row after each row of the band, for each way in which the next character can match.

    A row has three cells: the edits to the compared word's prefix of one
    character less, of equal length, and of one more.
    """
    table = []
    for less, equal, more in product(range(FAR + 1), repeat=3):
        for match in product((1, 0), repeat=3):
            first = min(less + match[0], equal + 1, FAR)
            second = min(equal + match[1], more + 1, first + 1, FAR)
            table.append((first * 3 + second) * 3 + min(more + match[2], second + 1, FAR))
    return table


NEXT_ROW = _next_rows()
#: The rows before any character, after equal characters, and without a cell below two edits.
EMPTY, SAME, DEAD = 2 * 9 + 0 * 3 + 1, 1 * 9 + 0 * 3 + 1, 2 * 9 + 2 * 3 + 2


def one_edit_pairs(words: list[str]) -> Iterator[tuple[str, str]]:
    """All pairs exactly one edit apart in a sorted list of different words."""
    shared = [0, *(len(commonprefix(pair)) for pair in zip(words, words[1:]))]
    for i, word in enumerate(words):
        ahead = [None, *word, *[None] * 4]
        at = i + 1
        rows = [EMPTY] + [SAME] * (shared[at] if at < len(words) else 0)
        while at < len(words):
            other = words[at]
            # Up to what it shares with the word before it in the list, the rows are there already.
            del rows[shared[at] + 1 :]
            for depth in range(len(rows) - 1, len(other)):
                c = other[depth]
                row = NEXT_ROW[rows[-1] * 8 + 4 * (c == ahead[depth]) + 2 * (c == ahead[depth + 1]) + (c == ahead[depth + 2])]
                if row == DEAD:
                    at = bisect_left(words, other[: depth + 1] + LAST, at)
                    break
                rows.append(row)
            else:
                longer = len(word) - len(other)
                if abs(longer) <= 1 and (rows[-1] // 3 ** (1 - longer)) % 3 == 1:
                    yield word, other
                at += 1


def _halves(word: Column) -> Column:
    """The lists a word belongs to, as the shorter word of a pair or as the longer one."""
    places = []
    for size in (F.length(word), F.length(word) - 1):
        half = F.floor(size / 2).cast("int")
        for side, text, kept in (("<", word, half), (">", F.reverse(word), size - half)):
            places.append(F.struct(F.concat(F.lit(side), size.cast("string"), F.lit(":"), F.left(text, kept)).alias("half"), text.alias("text")))
    return F.array(*places)


def near_words(words: DataFrame, word_col: str = "word") -> DataFrame:
    """All pairs ``(word, near)`` of different words exactly one edit apart, each in both orders.

    An edit inserts, deletes or replaces one code point. Repeated words count
    once; null is near nothing.
    """
    listed = words.where(F.col(word_col).isNotNull()).select(F.col(word_col).alias("word")).distinct()
    lists = listed.select(F.inline(_halves(F.col("word")))).repartition("half").sortWithinPartitions("half", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        found: list[tuple[str, str]] = []
        for half, members in groupby(rows, key=lambda row: row[0]):
            texts = [text for _, text in members]
            if len(texts) > 1:
                size, back = int(half[1 : half.index(":")]), half[0] == ">"
                pairs = (p for p in one_edit_pairs(texts) if min(map(len, p)) == size)
                found += ((a[::-1], b[::-1]) for a, b in pairs) if back else pairs
            if len(found) > 10_000:
                yield _as_batch(found)
                found = []
        yield _as_batch(found)

    pairs = lists.mapInArrow(compare, "word string, near string")
    return pairs.union(pairs.select("near", "word")).distinct()


def _as_batch(pairs: list[tuple[str, str]]) -> pa.RecordBatch:
    columns = [pa.array([p[i] for p in pairs], pa.string()) for i in (0, 1)]
    return pa.RecordBatch.from_arrays(columns, ["word", "near"])


def spelling_variants(words: DataFrame, word_col: str = "word", min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Every word of a corpus with the more frequent word that it is a variant of.

    ``words`` has a row for each occurrence; other columns are ignored. Words of
    fewer than ``min_length`` code points or ``min_count`` occurrences, and
    nulls, are left out. A word's ``form`` is the most frequent word one edit
    away, the first in code point order of equal ones, if it is at least
    ``times`` as frequent. ``root`` is where the forms end, the word itself if
    it has none. Returns ``(word, form, root, n, n_near, form_n)``.
    """
    word = F.col(word_col).alias("word")
    counted = words.where(F.length(word_col) >= min_length).groupBy(word).agg(F.count("*").alias("n"))
    counted = settled(counted.where(F.col("n") >= min_count))
    near = near_words(counted).join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near", "near_n")).alias("best")
    near = near.groupBy("word").agg(F.count("*").alias("n_near"), best)
    known = F.col("best.near_n") >= F.col("n") * times
    formed = settled(
        counted.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(known, F.col("best.near")).alias("form"), F.when(known, F.col("best.near_n")).alias("form_n"),
        )
    )
    # A form is ``times`` as frequent, so forms end after a few steps; each pass doubles those taken.
    steps = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = settled(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            break
        steps = steps.drop("moved")
    roots = steps.select("word", "root")
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
