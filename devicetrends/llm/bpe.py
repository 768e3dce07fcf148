"""Exact byte-pair encoding and decoding by dynamic programming over prefixes.

The encoding of a word's prefix ends in exactly one token, and taking that
token off leaves the encoding of a shorter prefix. So one pass over the word
fills in each prefix's last token: an automaton of the vocabulary lists the
tokens that end there, and the right one is the one that merging would leave
beside the last token of the shorter prefix. Going back from the end of the
word gives the ids, with no merge loop and in time linear in the word's length.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterator
from itertools import islice

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from devicetrends.llm.tables import in_small_batches

#: Ends a word inside the automaton; no vocabulary symbol contains it.
END = "\n"
#: Words, stretches between spaces and pairs of tokens that are remembered; beyond that, only the first half stays.
#: The first ones met are mostly the common ones.
WORDS, CHUNKS, PAIRS = 150_000, 350_000, 200_000
#: A word or chunk of more characters isn't remembered.
LONGEST = 64
#: About as many characters are split into words at a time, so that a very long text takes little more memory.
PIECE = 100_000
NEVER = float("inf")


class PrefixEncoder:
    """Encodes and decodes texts with the vocabulary of a ``tokenizers`` BPE file.

    ``definition`` is the file's JSON text. Cleaning and splitting a text into
    words is left to the rules in the file; this class finds the tokens.
    """

    def __init__(self, definition: str):
        settings = json.loads(definition)
        model = settings["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.vocab = model["vocab"]
        rules = Tokenizer.from_str(json.dumps(settings | {"model": {"type": "BPE", "vocab": {}, "merges": []}}))
        self.clean = rules.normalizer.normalize_str if rules.normalizer else str
        self.split = rules.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.rank = {(self.vocab[a], self.vocab[b]): n for n, (a, b) in enumerate(merges)}
        halves = {self.vocab[a + b]: (self.vocab[a], self.vocab[b], n) for n, (a, b) in reversed(list(enumerate(merges)))}
        self.halves = halves
        self.automaton = ahocorasick.Automaton()
        for token, i in self.vocab.items():
            word = token.removesuffix(self.suffix) + END if self.suffix and token.endswith(self.suffix) else token
            self.automaton.add_word(word, (len(word), i))
        self.automaton.make_automaton()
        self.beside: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {"": b""}

    def _edge(self, token: int, side: int) -> list[tuple[int, float, float]]:
        """The parts that stood at one end of a token while merges built it, each with the merges that made and used it."""
        edge, used = [], NEVER
        while token in self.halves:
            made = self.halves[token][2]
            edge.append((token, made, used))
            token, used = self.halves[token][side], made
        return [*edge, (token, -1, used)]

    def fits(self, a: int, b: int) -> bool:
        """Whether merging leaves tokens ``a`` and ``b`` side by side.

        It doesn't if some part at the end of ``a`` and some part at the start
        of ``b`` existed together when their own merge was due. Of equal
        merges, the one further left comes first.
        """
        fits, rank, starts = True, self.rank, self._edge(b, 0)
        for x, x_made, x_used in self._edge(a, 1):
            for y, y_made, y_used in starts:
                if (x, y) in rank and (n := rank[x, y]) < x_used and n <= y_used and x_made < y_used and y_made < x_used:
                    fits = False
        if len(self.beside) >= PAIRS:
            for pair in list(islice(self.beside, PAIRS // 2, None)):
                del self.beside[pair]
        self.beside[a << 32 | b] = fits
        return fits

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word, whose bytes are already written as vocabulary symbols."""
        if self.suffix:
            word += END
        beside, fits = self.beside, self.fits
        tokens, starts = [-1] * len(word), [0] * len(word)  # of the prefix that ends at each symbol
        for end, (size, token) in self.automaton.iter(word):
            if tokens[end] < 0:
                start = end - size
                if start >= 0:
                    before = tokens[start]
                    if before < 0 or not (fits(before, token) if (known := beside.get(before << 32 | token)) is None else known):
                        continue
                tokens[end], starts[end] = token, start
        ids, at = [], len(word) - 1
        while at >= 0:
            ids.append(tokens[at])
            at = starts[at]
        return ids[::-1]

    def _word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            ids = array("I", self.encode_word(word)).tobytes()
            if len(word) <= LONGEST:
                self.words[word] = ids
        return ids

    def _chunk(self, chunk: str) -> bytes:
        """The ids of any stretch of text, as unsigned 32-bit integers."""
        ids = []
        for part in self.special_pattern.split(chunk) if self.special_pattern else [chunk]:
            if part in self.special:
                ids.append(array("I", [self.special[part]]).tobytes())
            elif part:
                ids += [self._word(word) for word, _ in self.split(self.clean(part))]
        return b"".join(ids)

    def _learn(self, chunks: set[str]) -> None:
        """Remember the ids of new chunks; plain ones are cleaned and split in one go, as no rule reaches across a space."""
        plain = [c for c in chunks if len(c) <= LONGEST and c.split() == [c] and "<" not in c]
        cleaned = self.clean(" ".join(plain))
        ends = [m.start() for m in re.finditer(" |$", cleaned)]
        if len(ends) != len(plain):
            plain, ends = [], []
        words, at = self.split(cleaned) if plain else [], 0
        for chunk, end in zip(plain, ends):
            first = at
            while at < len(words) and words[at][1][0] < end:
                at += 1
            self.chunks[chunk] = self._word(words[first][0]) if at == first + 1 else b"".join([self._word(w) for w, _ in words[first:at]])
        for chunk in chunks.difference(plain):
            self.chunks[chunk] = self._chunk(chunk)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of whole texts; null counts as empty. Special tokens written in a text are found, none are added."""
        ids: list[list[bytes]] = [[] for _ in texts]
        waiting, size = [], 0
        for place, text in enumerate(texts):
            for piece in _pieces((text or "").replace("\n", " ")):
                waiting.append((place, piece.split(" ")))
                size += len(piece)
                if size >= PIECE:
                    self._encode_pieces(waiting, ids)
                    waiting, size = [], 0
        self._encode_pieces(waiting, ids)
        return [np.frombuffer(b"".join(parts), np.uint32) for parts in ids]

    def _encode_pieces(self, pieces: list[tuple[int, list[str]]], ids: list[list[bytes]]) -> None:
        if len(self.chunks) >= CHUNKS:
            self.chunks = _first(self.chunks, CHUNKS // 2)
        if len(self.words) >= WORDS:
            self.words = _first(self.words, WORDS // 2)
        new = set().union(*(chunks for _, chunks in pieces)).difference(self.chunks)
        self._learn(new)
        for place, chunks in pieces:
            ids[place].append(b"".join(map(self.chunks.__getitem__, chunks)))
        for chunk in new:
            if len(chunk) > LONGEST:
                del self.chunks[chunk]

    def forget(self) -> None:
        """Give back the memory of what was encoded so far, but for the words met first."""
        self.words, self.chunks = _first(self.words, WORDS // 2), _first(self.chunks, CHUNKS // 2)


def _first(known: dict, size: int) -> dict:
    """The entries that were added first."""
    return dict(islice(known.items(), size))


def token_names(definition: str) -> np.ndarray:
    """The text of every token id of a vocabulary."""
    settings = json.loads(definition)
    names = {i: t for t, i in settings["model"]["vocab"].items()} | {t["id"]: t["content"] for t in settings["added_tokens"]}
    return np.array([names.get(i) for i in range(max(names) + 1)], object)


def _pieces(text: str) -> Iterator[str]:
    """The text cut at single spaces into pieces of ``PIECE`` characters or a little more; those spaces are left out."""
    start = 0
    while len(text) - start > PIECE and (end := text.find(" ", start + PIECE)) >= 0:
        yield text[start:end]
        start = end + 1
    yield text[start:]


_encoders: dict[str, PrefixEncoder] = {}


def encoder(definition: str) -> PrefixEncoder:
    """The encoder of a vocabulary, built once in each Python process."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = PrefixEncoder(definition)
    return _encoders[definition]


def drop_encoder() -> None:
    """Let go of this Python process's encoder; tasks must call this, as they get only a copy of the dictionary itself."""
    _encoders.clear()


def encode_documents(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", remember: bool = True
) -> DataFrame:
    """Every document's token ids.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file that the caller
    can read; its text, a few MB, goes along with the tasks. Returns
    ``(id, ids)`` with ``ids`` an array of integers, empty for a null or blank
    text, one row for each input row. Other columns are ignored.

    Spark's Python processes outlive their tasks, and there may be more of them
    than tasks at a time. With ``remember``, each keeps the encoder and common
    words for its next task, which is then faster. Without it, they give back
    that memory, tens of MB each, for what else the session does.
    """
    docs = in_small_batches(docs)
    definition = docs.sparkSession.sparkContext.broadcast(_read(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(definition.value)
        for rows in filter(len, batches):
            ids = own.encode(rows.column(1).to_pylist())
            ends = np.cumsum([0, *map(len, ids)]).astype("int32")
            tokens = pa.array(np.concatenate(ids).astype("int32"))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.ListArray.from_arrays(ends, tokens)], ["id", "ids"])
        if remember:
            own.forget()
        else:
            drop_encoder()
        pa.default_memory_pool().release_unused()

    kind = docs.schema[id_col].dataType.simpleString()
    encoded = docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(encode, f"id {kind}, ids array<int>")
    return encoded.select(F.col("id").alias(id_col), "ids")


def decode_documents(encoded: DataFrame, vocabulary: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded``: the text of its ids, joined by spaces; null ids give null."""
    definition = encoded.sparkSession.sparkContext.broadcast(_read(vocabulary))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = token_names(definition.value)
        for ids in batches:
            yield ids.map(lambda x: " ".join(names[x]), na_action="ignore")

    return encoded.withColumn("decoded", decode(ids_col))


def ids_digest(ids_col: str) -> Column:
    """SHA-256, in hexadecimal, of ids written as little-endian unsigned 32-bit integers."""

    @F.pandas_udf("string")
    def digest(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: hashlib.sha256(x.astype("<u4").tobytes()).hexdigest(), na_action="ignore")

    return digest(ids_col)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
