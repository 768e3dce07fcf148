import random
from collections import Counter

from devicetrends.llm.spelling import near_words, one_edit_pairs, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def made_up_words(count, seed=4, letters="abé\U0001f600", sizes=(1, 9)):
    rng = random.Random(seed)
    return sorted({"".join(rng.choice(letters) for _ in range(rng.randint(*sizes))) for _ in range(count)})


def test_sorted_scan_equals_all_pairs():
    for sizes in ((1, 4), (3, 9)):
        words = made_up_words(400, sizes=sizes)
        assert sorted(one_edit_pairs(words)) == sorted((a, b) for i, a in enumerate(words) for b in words[i + 1 :] if one_edit(a, b))


def test_near_words_equal_all_pairs(spark):
    words = made_up_words(700)
    rows = [(w, -1) for w in words + words[:50] + [None, ""]]
    found = sorted(map(tuple, near_words(spark.createDataFrame(rows, "word string, near int")).collect()))
    assert found == sorted((a, b) for a in [*words, ""] for b in [*words, ""] if one_edit(a, b))


def test_forms_and_roots_equal_plain_rules(spark):
    rng = random.Random(2)
    words = made_up_words(900, letters="abc", sizes=(5, 8))
    counts = {w: rng.choice([3, 5, 6, 30, 160, 900]) for w in words}
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, None), ("", "")]
    rng.shuffle(rows)
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    form = {}
    want = {}
    for w, n in kept.items():
        near = sorted((-kept[v], v) for v in kept if one_edit(w, v))
        form[w] = near[0][1] if near and -near[0][0] >= 5 * n else None
        want[w] = [form[w], None, n, len(near), kept.get(form[w])]
    for w in want:
        root = w
        while form[root]:
            root = form[root]
        want[w][1] = root
    found = spelling_variants(spark.createDataFrame(rows, "word string, n string")).collect()
    assert {r.word: list(r)[1:] for r in found} == want and len(found) == len(want)
    assert Counter(f is None for f in form.values())[False] > 50
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
