"""Property tests: the column functions agree with plain Python on random text."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelstar.functions.text import first_name, fold_ascii, last_name, split_list
from reelstar.operators.keys import dense_ids
from tests import brute

NAME_CHARS = st.sampled_from(list("abcXYZ éøßÆłĐ-,'") + ["Ж", "ﬁ", "́"])
names = st.text(NAME_CHARS, max_size=20)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(names, min_size=1, max_size=30))
def test_names_and_lists_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", first_name(F.col("v")).alias("f"), last_name(F.col("v")).alias("l"),
                     split_list(F.col("v")).alias("s"), fold_ascii(F.col("v")).alias("a")).collect()
    for r in rows:
        assert r.f == brute.first_name(r.v)
        assert r.l == brute.last_name(r.v)
        assert list(r.s) == r.v.split(", ")
        assert r.a == brute.fold(r.v)


@SETTINGS
@given(st.sets(st.integers(min_value=0, max_value=10 ** 9), min_size=1, max_size=60),
       st.integers(min_value=1, max_value=50))
def test_dense_ids_are_ranks_for_any_number_of_ranges(spark, positions, ranges):
    df = spark.createDataFrame([(p,) for p in positions], "row_pos long")
    got = {r.row_pos: r.k for r in dense_ids(df, ["row_pos"], "k", ranges=ranges).collect()}
    assert got == {p: i for i, p in enumerate(sorted(positions))}
