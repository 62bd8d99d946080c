"""The reading ordinal against a plain sort, on generated files with repeated lines."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from railspark.operators import ordinal

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "B", "ä", "10_x", "9_x"]), st.integers(min_value=1, max_value=40)),
    min_size=1,
    max_size=120,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(min_value=1, max_value=9), ranges=st.integers(min_value=1, max_value=7))
def test_ordinal_equals_sorted_position(spark, rows, parts, ranges):
    df = spark.createDataFrame(rows, "source_file string, line_no long").repartition(parts)
    got = ordinal.number_rows(df, partitions=ranges).collect()
    # Names compare as UTF-8 bytes, as Spark orders strings.
    want = sorted(rows, key=lambda r: (r[0].encode("utf-8"), r[1]))
    assert sorted(r.seq for r in got) == list(range(1, len(rows) + 1))
    assert [(r.source_file, r.line_no) for r in sorted(got, key=lambda r: r.seq)] == want
