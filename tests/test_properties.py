"""Generated small tables: the Spark results against a brute-force NumPy computation."""

import math
import os

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from zscorer import standardize
from zscorer.operators.series import top_abs_scores

values = st.one_of(st.none(), st.integers(min_value=-1000, max_value=1000))
rows = st.lists(st.tuples(values, values), min_size=0, max_size=25)


def brute_force(fit_rows, apply_rows):
    out = []
    stats = []
    for j in range(2):
        xs = np.array([r[j] for r in fit_rows if r[j] is not None], dtype=np.float64)
        if len(xs) < 2 or np.std(xs, ddof=1) == 0:
            return None
        stats.append((xs.mean(), np.std(xs, ddof=1)))
    for r in apply_rows:
        out.append(
            tuple(
                None if r[j] is None else float(np.float32((r[j] - stats[j][0]) / stats[j][1]))
                for j in range(2)
            )
        )
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(fit_rows=rows, apply_rows=rows)
def test_standardize_matches_brute_force(spark, fit_rows, apply_rows):
    schema = "id int, a int, b int"
    fit_df = spark.createDataFrame([(i, *r) for i, r in enumerate(fit_rows)], schema)
    app_df = spark.createDataFrame([(i, *r) for i, r in enumerate(apply_rows)], schema)
    expected = brute_force(fit_rows, apply_rows)
    if expected is None:
        with pytest.raises(ValueError):
            standardize(app_df, fit_on=fit_df, cols=["a", "b"])
        return
    got = [(r["a"], r["b"]) for r in standardize(app_df, fit_on=fit_df, cols=["a", "b"]).orderBy("id").collect()]
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        for x, y in zip(g, e):
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6)


cells = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=12),
        st.one_of(st.floats(min_value=-50, max_value=50), st.just(float("nan"))),
    ),
    min_size=0,
    max_size=30,
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=cells, n=st.integers(min_value=1, max_value=6))
def test_top_cells_match_brute_force(spark, data, n):
    # Rows with equal id are copies: the first value drawn for an id is used for all its rows.
    first = {}
    table = []
    for i, v in data:
        v = first.setdefault(i, v)
        table.append((i, i * 10, None if v is not None and v == 0 else v, v))
    df = spark.createDataFrame(table, "id long, id_job long, s1 double, s2 double")
    got = [tuple(r) for r in top_abs_scores(df, ["s1", "s2"], keep=("id", "id_job"), n=n).collect()]
    distinct = {
        (i, j, name, float(np.float64(v)))
        for i, j, a, b in table
        for name, v in (("s1", a), ("s2", b))
        if v is not None and not math.isnan(v)
    }
    ranked = sorted(distinct, key=lambda c: (-abs(c[3]), c[0], c[2]))[:n]
    assert got == [(k + 1, *c) for k, c in enumerate(ranked)]


def test_data_root_is_given():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])
