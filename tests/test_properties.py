"""Properties of the matrix: independent of row order and partitioning, additive in hits,
and equal to the composition of the smaller weekly operators."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from devicetrends import jobs
from devicetrends.operators import aggregate as agg
from devicetrends.operators import reshape as rs
from devicetrends.plans.cleaning import clean_checkins
from devicetrends.plans.matrix import weekly_matrix
from devicetrends.sources.checkins import CHECKIN_SCHEMA

# Invented check-in rows drawn from small vocabularies, including odd spellings.
NAMES = ["Bazzite", "Bluefin", "Aurora", "Fedora Linux", "uCore", "Achillobator", "Bluefin LTS", "bazzite", "Other"]
VARIANTS = ["kinoite", "silverblue", "Workstation", "workstation", "kde", "ucore", "iot", None, " server"]
TAGS = ["fedora-42", "fedora-41", "epel-10", "fedora-42-debug", "fedora-42\n", None]
AGES = ["1", "-1", " -1", None, "3"]
WEEKS = [dt.date(2024, 12, 1), dt.date(2024, 12, 8), dt.date(2024, 12, 29), dt.date(2025, 8, 24), dt.date(2025, 8, 31), None]

row = st.tuples(
    st.sampled_from(WEEKS),
    st.one_of(st.none(), st.integers(min_value=0, max_value=10_000)),
    st.sampled_from(NAMES),
    st.sampled_from(VARIANTS),
    st.sampled_from(AGES),
    st.sampled_from(TAGS),
)


def _frame(spark, rows, partitions):
    full = [(None if w is None else w - dt.timedelta(days=6), w, h, n, "42", v, "x86_64", a, t, "x86_64")
            for w, h, n, v, a, t in rows]
    return spark.createDataFrame(full, CHECKIN_SCHEMA).repartition(partitions)


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=0, max_size=40), seed=st.randoms())
def test_order_partitioning_and_splitting_do_not_change_the_matrix(spark, rows, seed):
    base = _bag(weekly_matrix(clean_checkins(_frame(spark, rows, 1))))
    shuffled = list(rows)
    seed.shuffle(shuffled)
    assert _bag(weekly_matrix(clean_checkins(_frame(spark, shuffled, 3)))) == base
    split = []
    for w, h, n, v, a, t in rows:
        if h is not None and h > 1:
            split += [(w, h // 2, n, v, a, t), (w, h - h // 2, n, v, a, t)]
        else:
            split.append((w, h, n, v, a, t))
    assert _bag(weekly_matrix(clean_checkins(_frame(spark, split, 2)))) == base


def test_matrix_equals_composed_operators(spark, sf001):
    clean = jobs.cleaned(spark, sf001)
    names = ["Bluefin", "Bazzite", "Aurora", "uCore"]
    by_name = rs.select_series(rs.pivot_series(agg.hits_by_name(clean, names), "os_name", names), drop=["uCore"])
    labels = ["Workstation", "Server", "KDE", "CoreOS", "IoT", "Silverblue", "Kinoite", "uCore"]
    lowered = [x.lower() for x in labels]
    by_variant = rs.rename_series(
        rs.pivot_series(agg.hits_by_variant(clean, variants=lowered), "os_variant", lowered), dict(zip(lowered, labels))
    )
    alias = agg.hits_by_alias(clean).select("week_end", F.col("hits").alias("Bluefin_LTS"))
    composed = rs.align_on_weeks(agg.week_spine(clean), by_name, by_variant, alias)
    matrix = jobs.weekly_matrix(spark, sf001)
    assert _bag(composed.select(*matrix.columns)) == _bag(matrix)
