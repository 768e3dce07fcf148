import os
import random

import pytest
from corpus_rows import documents, odd_texts
from tokenizers import Tokenizer

from devicetrends.llm.bpe import PrefixEncoder, decode_documents, encode_documents

MORE = ["a<|endoftext|>b <|startoftext|>", "it's we'LL 'tis", "ab" * 900, "a" * 77, "\x1c\x1d a\x1eb\x85c", "日本語 ½ ² ١٢٣", "é ́ ẛ̣", "ΟΔΟΣ İ"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_documents_equal_the_library(spark, path):
    texts = odd_texts() + MORE
    library = Tokenizer.from_file(path)
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    found = decode_documents(encode_documents(documents(spark, texts), path), path).collect()
    assert {r.doc_id: r.ids for r in found} == dict(enumerate(want))
    assert {r.doc_id: r.decoded for r in found} == {i: library.decode(x, skip_special_tokens=False) for i, x in enumerate(want)}


def test_random_strings_equal_the_library(path):
    library, rng = Tokenizer.from_file(path), random.Random(3)
    with open(path, encoding="utf-8") as file:
        own = PrefixEncoder(file.read())
    tokens = list(own.vocab)
    texts = ["".join(rng.choice(tokens).replace("</w>", rng.choice(["", " "])) for _ in range(12)) for _ in range(1500)]
    texts += ["".join(rng.choice("aeinrst") for _ in range(60)) for _ in range(500)]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 9000)])) for _ in range(30)) for _ in range(500)]
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in own.encode(texts)] == want


def test_no_rows(spark, path):
    assert encode_documents(documents(spark, []), path).collect() == []


def test_long_texts_are_cut_without_a_trace(path, monkeypatch):
    library, text = Tokenizer.from_file(path), " ".join(odd_texts()[11:16]) + "  two  blanks " + "y" * 90 + " "
    monkeypatch.setattr("devicetrends.llm.bpe.PIECE", 50)
    with open(path, encoding="utf-8") as file:
        own = PrefixEncoder(file.read())
    assert own.encode([None, text, ""])[1].tolist() == library.encode(text, add_special_tokens=False).ids


def test_words_stay_known_between_tables_within_bounds(path, monkeypatch):
    library, texts = Tokenizer.from_file(path), [t or "" for t in odd_texts()] + MORE
    with open(path, encoding="utf-8") as file:
        own = PrefixEncoder(file.read())
    first = own.encode(["some common words"])
    own.forget()
    monkeypatch.setattr(own, "encode_word", lambda word: pytest.fail(f"{word} was encoded again"))
    assert own.encode(["words common some common words"])[0].tolist()[-3:] == first[0].tolist()
    monkeypatch.undo()

    for limit in ("WORDS", "CHUNKS", "PAIRS"):
        monkeypatch.setattr(f"devicetrends.llm.bpe.{limit}", 20)
    for text in texts:
        assert own.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids
        own.forget()
        assert len(own.words) <= 10 and len(own.chunks) <= 10 and len(own.beside) <= 20
