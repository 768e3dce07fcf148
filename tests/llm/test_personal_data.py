import re

from corpus_rows import documents, odd_texts

from devicetrends.llm.personal_data import KINDS, find_personal_data

#: Made-up addresses and numbers.
TEXTS = [
    "write a.b@c.de, or x@y or p@q@r.st.", "a@b.c_d@e.f..g@h.i-j", "é\U0001f600 me@mail.example.com\U0001f600 1.2.3.4", "1.2.3.4.5.6.7.8 256.1.1.1 0001.002.3.255",
    "4111 1111 1111 1111 and 4111111111111112", "4111-1111-1111-1111 5 4111  1111", "+1 (017) 555-7713 or +12345 +1234567890123456 ++49 30 1234567-",
    "+1 23456789.1.2.3", "7" * 5000, "1.1.1.1 " * 400, "a" * 100_000 + "@", "%@-.-", "4111111111111111@x.y",
]
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for n, kind in enumerate(KINDS):
        for m in re.finditer(PLAIN[kind], text or "") if len(text or "") < 60_000 else ():
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and max(map(int, m[0].split("."))) > 255 or kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            if kind != "card" or 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), n, m.end()))
    return sorted(found)


def test_known_forms_equal_plain_search(spark):
    texts = TEXTS + odd_texts()
    found = find_personal_data(documents(spark, texts)).collect()
    assert {r.doc_id: [tuple(s) for s in r.base] for r in found} == {i: plain_spans(t) for i, t in enumerate(texts)}
    assert sum(len(r.base) for r in found) > 400


def test_contexts_reveal_other_forms(spark):
    known = [f"You can call me at +1 (200) 555-{1000 + i} today" for i in range(9)]
    other = ["Please call me at 555-2368 now", "We sold 555-2368 lamps", "They call me at noon", "order number 5552368x"]
    found = {r.doc_id: r for r in find_personal_data(documents(spark, known + other)).collect()}
    assert [len(found[i].base) for i in range(9)] == [1] * 9
    assert [tuple(s) for s in found[9].found] == [(18, KINDS.index("phone"), 26)]
    assert not any(found[i].found for i in (*range(9), 10, 11, 12))


def test_contexts_reveal_numbers_in_groups_and_lists(spark):
    known = [f"You can call me at +1 (200) 555-{1000 + i} today" for i in range(9)]
    known += [f"it was paid by card {4000000000000002 + 10 * i}" for i in range(1, 99) if luhn(str(4000000000000002 + 10 * i))]
    expected = {  # made-up numbers
        "Please call me at (555) 123-4567 now": ["(555) 123-4567"],
        "Please call me at 030 1234 5678, or not": ["030 1234 5678"],
        "Please call me at 555-2368 or 555-2369, 555-2360 5 times": ["555-2368", "555-2369", "555-2360"],
        "Please call me at 555-2368. 5552369 lamps": ["555-2368"],
        "Please call me at " + "12 34 " * 500: [],
        "it was paid by card 4000 0000 0000 0001.": ["4000 0000 0000 0001"],
        "We sold 030 1234 5678 lamps": [],
    }
    found = {r.doc_id: r.found for r in find_personal_data(documents(spark, known + list(expected))).collect()}
    spans = {text: [text[s.start : s.end] for s in found[len(known) + i]] for i, text in enumerate(expected)}
    assert spans == expected


def test_found_identifiers_reveal_further_contexts(spark):
    known = [f"You can call me at +1 (200) 555-{1000 + i} today" for i in range(9)]  # made-up numbers
    found_first = [f"Please call me at 555-{2000 + i} now" for i in range(6)]
    same_elsewhere = [f"Our fax line 555-{2000 + i} is open" for i in range(6)]
    texts = known + found_first + same_elsewhere + ["Our fax line 555-7777 is open"]
    for generations, last in ((1, []), (2, ["555-7777"])):
        found = {r.doc_id: r.found for r in find_personal_data(documents(spark, texts), generations=generations).collect()}
        assert [texts[-1][s.start : s.end] for s in found[len(texts) - 1]] == last


def test_contexts_reach_over_long_words_and_gaps(spark):
    known = [f"You can call {'m' * 200}{' ' * 100}+1 (200) 555-{1000 + i} today" for i in range(9)]  # made-up numbers
    other = f"Please call {'m' * 200} 555-2368 now"
    found = {r.doc_id: r.found for r in find_personal_data(documents(spark, [*known, other])).collect()}
    assert [other[s.start : s.end] for s in found[9]] == ["555-2368"]


def test_very_many_numbers_in_one_text(spark):
    text = " ".join(f"row{i} 10.0.0.{i % 300}" for i in range(100_000))
    row = find_personal_data(documents(spark, [text])).first()
    assert len(row.base) == sum(i % 300 < 256 for i in range(100_000))
    assert all(text[s.start : s.end].startswith("10.0.0.") for s in row.base[::997])


def test_repeated_rows_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a@b.c"), (1, "a@b.c"), (None, None)], "doc_id long, text string")
    assert sorted(len(r.base) for r in find_personal_data(rows).collect()) == [0, 1, 1]
    assert find_personal_data(rows.limit(0)).collect() == []
