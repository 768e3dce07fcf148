import random

import pytest

from devicetrends.llm.vector_search import top_k

SCHEMA = "vec_id long, vector array<double>, rank string, score string"


def plain_top(rows, k):
    good = [(i, v) for i, v in rows if v and None not in v and all(abs(x) < float("inf") for x in v)]
    out = []
    for q, a in good:
        if q % 5 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in good if i != q and len(a) == len(b))
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("size, spread", [(300, 9), (300, 1), (3, 5)])
def test_equals_scoring_all_pairs(spark, size, spread):
    rng = random.Random(size + spread)
    rows = [(i, [float(rng.randint(-spread, spread)) for _ in range(7)]) for i in range(size)]
    rows += [(1000, None), (1005, []), (1010, [1.0, None, 2.0]), (1015, [float("nan")] * 7), (1020, [float("inf")] * 7), (1025, [1.0, 2.0]), (1030, [3.0, 1.0])]
    df = spark.createDataFrame([(i, v, "r", None) for i, v in rows], SCHEMA).repartition(5)
    found = top_k(df, df.where("vec_id % 5 = 0"), 4)
    assert sorted(tuple(r) for r in found.collect()) == plain_top(rows, 4)


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert top_k(empty, empty).collect() == []
    one = spark.createDataFrame([(5, [1.0], None, None)], SCHEMA)
    assert top_k(one, one).collect() == []
