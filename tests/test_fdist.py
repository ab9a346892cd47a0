import math

import pytest

from carelens.functions.fdist import f_survival


def _chi_square_tail(x: float, degrees: int) -> float:
    """Upper tail for even degrees of freedom, as a sum of Poisson terms."""
    return math.fsum(math.exp(k * math.log(x / 2) - x / 2 - math.lgamma(k + 1)) for k in range(degrees // 2))


@pytest.mark.parametrize("f", [1e-6, 0.3, 0.999, 1.0, 1.7, 12.0, 300.0])
@pytest.mark.parametrize("d", [1, 2, 7, 60, 5_000, 10**7])
def test_tail_has_closed_forms_for_two_degrees(f, d):
    assert math.isclose(f_survival(f, 2, d), math.exp(-d / 2 * math.log1p(2 * f / d)), rel_tol=1e-9, abs_tol=1e-300)
    assert math.isclose(f_survival(f, d, 2), -math.expm1(-d / 2 * math.log1p(2 / (d * f))), rel_tol=1e-9)


@pytest.mark.parametrize("groups", [2, 50, 1_000, 20_000])
@pytest.mark.parametrize("deviations", [-3, -0.5, 0, 1, 4, 8])
def test_tail_of_a_trillion_rows(groups, deviations):
    f = 1 + deviations * math.sqrt(2 / groups)
    if f > 0:
        assert math.isclose(f_survival(f, groups, 1e12), _chi_square_tail(groups * f, groups), rel_tol=1e-6)


def test_tail_with_many_groups_and_many_rows():
    # Two equal, huge degrees of freedom: F and 1 / F have the same distribution.
    assert math.isclose(f_survival(1.0, 1e12, 1e12), 0.5, rel_tol=1e-9)
    upper, lower = f_survival(1 + 2e-6, 1e12, 1e12), f_survival(1 / (1 + 2e-6), 1e12, 1e12)
    assert math.isclose(upper, 1 - lower, rel_tol=1e-6)
    # log F is then close to normal with variance 4 / 1e12.
    assert math.isclose(upper, math.erfc(1 / math.sqrt(2)) / 2, rel_tol=1e-5)


def test_odd_input():
    assert f_survival(math.nan, 1, 1) is None and f_survival(1.0, 0, 5) is None and f_survival(None, 1, 1) is None
    assert f_survival(0.0, 3, 5) == 1.0 and f_survival(math.inf, 3, 5) == 0.0
    assert math.isclose(f_survival(1e300, 1, 1), 2 / math.pi * 1e-150, rel_tol=1e-9)
