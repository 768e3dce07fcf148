"""What the corpus jobs return over small tables, worked out in plain Python."""

import hashlib
import os
import re
import struct
import tempfile
from collections import defaultdict

import pytest
import xxhash
from corpus_rows import documents, odd_texts, prose
from tokenizers import Tokenizer

from devicetrends.llm import queries

# Invented contact data.
CONTACTS = "\U0001f600 Mail a.b@c.org or 10.0.0.1, +1 (555) 123-4567; card 4111 1111 1111 1111, not 4111 1111 1111 1112"
TEXTS = [*odd_texts(), CONTACTS]


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def squeezed(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text):
    low = [re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in words(text)]
    return [" ".join(low[i : i + 3]) for i in range(max(len(low) - 2, 1))] if low else []


def groups(items, linked):
    """The smallest place that each item reaches."""
    least = list(range(len(items)))
    for i in range(len(items)):
        for j in range(i):
            if linked(items[i], items[j]):
                a, b = sorted((least[i], least[j]))
                least = [a if x == b else x for x in least]
    return least


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="devicetrends-test-")
    documents(spark, TEXTS).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{path}/documents.parquet")
    return path


def by_id(found, columns):
    assert found.columns[: len(columns)] == columns
    rows = found.collect()
    assert len(rows) == len(TEXTS)
    return sorted(rows)


def test_near_duplicates(spark, folder):
    prints = []
    for text in TEXTS:
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles(text)]
        prints.append(sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)))
    found = by_id(queries.near_duplicates(spark, folder), ["doc_id", "fingerprint", "component_id"])
    assert [r.fingerprint for r in found] == [f"{p:016x}" for p in prints]
    assert [r.component_id for r in found] == groups(prints, lambda a, b: (a ^ b).bit_count() <= 3)


def test_overlapping_documents(spark, folder):
    sets = [set(shingles(t)) for t in TEXTS]
    found = by_id(queries.overlapping_documents(spark, folder), ["doc_id", "n_shingles", "component_id", "kept"])
    least = groups(sets, lambda a, b: bool(a and b) and 100 * len(a & b) >= 85 * len(a | b))
    assert [tuple(r) for r in found] == [(i, len(s), c, i == c) for i, (s, c) in enumerate(zip(sets, least))]


def test_equal_documents(spark, folder):
    same = defaultdict(list)
    for i, text in enumerate(TEXTS):
        same[squeezed(text)].append((-len(text or ""), i))
    found = queries.equal_documents(spark, folder)
    by_id(found, ["doc_id", "keep_id", "group_size", "kept"])
    for r in found.collect():
        body = squeezed(TEXTS[r.doc_id])
        keep = min(same[body])[1]
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (keep, len(same[body]), r.doc_id == keep, sha256(body.encode()))


def test_token_ids(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    expected = []
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append((i, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(decoded.encode())))
    assert [tuple(r) for r in by_id(queries.token_ids(spark, folder), ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])] == expected


def test_personal_data(spark, folder):
    row = by_id(queries.personal_data(spark, folder).select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"), ["doc_id"])[-1]
    places = [("email", "a.b@c.org"), ("ip", "10.0.0.1"), ("phone", "+1 (555) 123-4567"), ("card", "4111 1111 1111 1111")]
    spans = [f"{kind}:{(at := CONTACTS.index(value))}:{at + len(value)}" for kind, value in places]
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 1, 1)
    assert row.base_sha256 == sha256(",".join(spans).encode())
    assert set(spans) <= set(row.spans.split(","))


def test_source_mix(spark, folder):
    found = by_id(queries.source_mix(spark, folder), ["doc_id", "size", "source_size", "target", "taken"])
    assert [r.size for r in found] == [len(words(t)) for t in TEXTS]
    assert all(r.taken in (0, r.size, 2 * r.size) for r in found)
    assert sum({r.source_size: r.target for r in found}.values()) == pytest.approx(1.5 * sum(r.size for r in found))


def test_nearest_vectors(spark, folder):
    # In 256ths, rounded down; 50 and 51 lie equally near to 0.
    rows = [(0, [0.5, -0.001]), (50, [0.25, 0.0]), (51, [0.25, 0.0]), (52, [1.0, 0.5]), (53, [None, 1.0]), (54, None), (100, [float("nan"), 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    found = sorted(tuple(r) for r in queries.nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect())
    assert found == [
        (0, 1, 52, 128 * 256 - 128), (0, 2, 50, 128 * 64), (0, 3, 51, 128 * 64),
        (50, 1, 52, 64 * 256), (50, 2, 0, 64 * 128), (50, 3, 51, 64 * 64),
    ]


def test_url_verdicts(spark, folder):
    # Invented addresses.
    expected = {
        "http://Example.com/en/a?b#c": ("example.com", "/en/a", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://a.b.net/fr/x": ("a.b.net", "/fr/x", "net/fr/", "block"),
        "https://example.com?x=/en/": ("example.com", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(expected)], "page_id long, url string, html string")
    pages.write.parquet(f"{folder}/pages.parquet")
    found = queries.url_verdicts(spark, folder).orderBy("page_id").collect()
    assert [tuple(r) for r in found] == [(i, *e) for i, e in enumerate(expected.values())]


def passes_luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_known_forms_of_personal_data_in_the_sample(spark, data_root, name):
    digits = lambda v: re.sub("[^0-9]", "", v)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and passes_luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
    }
    found = {r.doc_id: r for r in queries.personal_data(spark, f"{data_root}/{name}").collect()}
    docs = spark.read.parquet(f"{data_root}/{name}/documents.parquet").select("doc_id", "text").collect()
    assert len(found) == len({d.doc_id for d in docs})
    total = 0
    for d in docs:
        spans = [(m.start(), i, m.end(), k) for i, (k, (p, ok)) in enumerate(kinds.items()) for m in re.finditer(p, d.text or "") if ok(m[0])]
        row = found[d.doc_id]
        assert [row[f"n_{k}"] for k in kinds] == [sum(s[3] == k for s in spans) for k in kinds]
        assert row.base_sha256 == sha256(",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(spans)).encode())
        total += len(spans)
    assert total > 0
