"""Tail probabilities against published table values and exact identities."""

import math

import pytest

from churnwise.functions.distributions import chi2_upper, t_two_sided


@pytest.mark.parametrize("t,df,p", [
    (2.0, 10.0, 0.07338803477074),      # two-sided t table value
    (1.959963984540054, 1e9, 0.05),     # large df tends to the normal
    (12.706204736174707, 1.0, 0.05),    # t(1) critical value
    (0.0, 5.0, 1.0),
])
def test_t_two_sided(t, df, p):
    assert math.isclose(t_two_sided(t, df), p, rel_tol=1e-6, abs_tol=1e-12)


def test_t_cauchy_identity():
    # With one degree of freedom t is Cauchy: P(|T| >= x) = 1 - 2 atan(x) / pi.
    for x in (0.3, 1.0, 4.5, 30.0):
        assert math.isclose(t_two_sided(x, 1.0), 1 - 2 * math.atan(x) / math.pi, rel_tol=1e-9)


@pytest.mark.parametrize("x,k,p", [
    (3.841458820694124, 1, 0.05),
    (5.991464547107979, 2, 0.05),
    (11.070497693516351, 5, 0.05),
    (0.0, 3, 1.0),
])
def test_chi2_upper(x, k, p):
    assert math.isclose(chi2_upper(x, k), p, rel_tol=1e-7, abs_tol=1e-12)


def test_chi2_two_df_identity():
    # With two degrees of freedom the upper tail is exp(-x / 2).
    for x in (0.1, 2.0, 40.0, 700.0):
        assert math.isclose(chi2_upper(x, 2), math.exp(-x / 2), rel_tol=1e-9)


def test_tiny_p_values_underflow_to_zero_not_negative():
    assert 0.0 <= t_two_sided(80.0, 5000.0) < 1e-300 or t_two_sided(80.0, 5000.0) == 0.0
    assert chi2_upper(5000.0, 3) >= 0.0


def test_significance_verdict_labels(spark):
    from churnwise.operators.inference import significance_verdict

    rows = spark.createDataFrame([(1e-20,), (0.2,), (None,)], "p_value double")
    out = {r["p_value"]: (r["verdict"], r["p_label"])
           for r in significance_verdict(rows).collect()}
    assert out[1e-20] == ("significant", "<0.001")
    assert out[0.2] == ("not significant", "0.2")
    assert out[None][1] is None
