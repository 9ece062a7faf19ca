"""Approximate jobs stay within their error bounds of the exact results."""

from __future__ import annotations

import bisect

import pytest

from cohortlens.plans import jobs
from tests.conftest import data_dir


def _within(approx, exact, tol=0.05):
    return approx == 0 if exact == 0 else abs(approx - exact) <= tol * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weekly_adoption_approx(spark, scale):
    folder = data_dir(scale)
    key = ("week_start", "feature")
    exact = {tuple(r[k] for k in key): r for r in jobs.weekly_adoption(spark, folder).collect()}
    approx = {tuple(r[k] for k in key): r for r in jobs.weekly_adoption_approx(spark, folder).collect()}
    assert set(approx) == set(exact)
    for k, r in exact.items():
        for c in ("unique_users", "new_adopters", "repeat_users"):
            assert _within(approx[k][c], r[c]), (k, c, approx[k][c], r[c])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_users_approx(spark, scale):
    folder = data_dir(scale)
    exact = {r["day"]: r for r in jobs.active_users(spark, folder).collect()}
    approx = {r["day"]: r for r in jobs.active_users_approx(spark, folder).collect()}
    assert set(approx) == set(exact)
    for d, r in exact.items():
        for c in ("dau", "wau", "mau"):
            assert _within(approx[d][c], r[c]), (d, c, approx[d][c], r[c])


def test_session_duration_quantiles_ranks(spark):
    folder = data_dir("sf0.01")
    clean = jobs.clean_sessions(spark, folder).collect()
    by_device = {}
    for r in clean:
        by_device.setdefault(r["device_type"], []).append(r["duration_seconds"])
    got = {r["device_type"]: r for r in jobs.session_duration_quantiles(spark, folder).collect()}
    assert set(got) == set(by_device)
    for device, values in by_device.items():
        values.sort()
        n = len(values)
        row = got[device]
        assert row["n_sessions"] == n
        for q, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds"), (0.99, "p99_seconds")):
            v = row[col]
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert lo < hi, (device, col, v)
            # some rank held by this value lies within 0.01 n of q n
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n, (device, col, lo, hi, n)
