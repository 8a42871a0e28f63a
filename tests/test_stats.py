"""Distribution tails against published table values."""

import pytest

from txnrisk.functions.stats import _chi2_sf, _kolmogorov_sf, _normal_sf


def test_normal_tail():
    assert _normal_sf(1.959964) == pytest.approx(0.025, rel=1e-5)
    assert _normal_sf(0.0) == pytest.approx(0.5)


@pytest.mark.parametrize("x,dof", [(3.841459, 1), (5.991465, 2), (7.814728, 3), (9.487729, 4),
                                   (11.070498, 5), (16.918978, 9)])
def test_chi_square_five_percent_points(x, dof):
    assert _chi2_sf(x, dof) == pytest.approx(0.05, rel=1e-5)


def test_kolmogorov_tail():
    assert _kolmogorov_sf(1.358099) == pytest.approx(0.05, rel=1e-4)
    assert _kolmogorov_sf(1.627624) == pytest.approx(0.01, rel=1e-3)
