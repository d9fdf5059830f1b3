"""Estimating jobs stay within their stated error of brute-force answers."""

from __future__ import annotations

import pytest

from conftest import duck_rows
from logscope.plans import products, provinces, visits
from logscope.plans.sql_parts import ACCESS_CTE, ATTRIBUTED_CTE, PRODUCTS_CTE, RULES_CTE, VISITS_CTE, with_ctes


@pytest.fixture(params=["sf001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_ips_by_province(spark, data_dir):
    exact = dict(
        (p, (v, d))
        for p, v, d in duck_rows(
            data_dir,
            with_ctes(RULES_CTE, ACCESS_CTE, ATTRIBUTED_CTE)
            + "SELECT province, count(*), count(DISTINCT ip_num) FROM attributed GROUP BY province",
        )
    )
    got = {r["province"]: (r["visits"], r["distinct_ips_est"]) for r in provinces.approx_distinct_ips_by_province(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for province, (visits_est, distinct_est) in got.items():
        visits_exact, distinct_exact = exact[province]
        assert visits_est == visits_exact
        assert abs(distinct_est - distinct_exact) <= max(0.05 * distinct_exact, 2)


def test_approx_distinct_pages_per_subject(spark, data_dir):
    exact = {
        s: (v, d)
        for s, v, d in duck_rows(
            data_dir, with_ctes(VISITS_CTE) + "SELECT subject, count(*), count(DISTINCT page) FROM good_visits GROUP BY 1"
        )
    }
    got = {r["subject"]: (r["visits"], r["distinct_pages_est"]) for r in visits.approx_distinct_pages_per_subject(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for subject, (v, d) in got.items():
        assert v == exact[subject][0]
        assert abs(d - exact[subject][1]) <= max(0.05 * exact[subject][1], 2)


def test_approx_heavy_hitter_ips(spark, data_dir):
    rows = duck_rows(
        data_dir, with_ctes(ACCESS_CTE) + "SELECT ip_num, count(*) FROM access WHERE ip_num IS NOT NULL GROUP BY 1"
    )
    exact = dict(rows)
    n = sum(exact.values())
    got = {r["ip_num"]: (r["ip"], r["est_visits"]) for r in provinces.approx_heavy_hitter_ips(spark, data_dir).collect()}
    for ip_num, count in exact.items():
        if count >= 0.01 * n:
            assert ip_num in got
    for ip_num, (text, est) in got.items():
        assert exact[ip_num] >= 0.005 * n
        assert abs(est - exact[ip_num]) <= 0.001 * n
        assert text == ".".join(str((ip_num >> s) & 255) for s in (24, 16, 8, 0))


def test_approx_top_pages(spark, data_dir):
    exact = dict(duck_rows(data_dir, with_ctes(VISITS_CTE) + "SELECT page, count(*) FROM visits GROUP BY page"))
    n = sum(exact.values())
    counts = sorted(exact.values(), reverse=True)
    c10 = counts[min(9, len(counts) - 1)]
    got = {r["page"]: r["est_visits"] for r in visits.approx_top_pages(spark, data_dir).collect()}
    assert len(got) == min(10, len(exact))
    for page, count in exact.items():
        if count > c10 + 0.002 * n:
            assert page in got
    for page, est in got.items():
        assert exact[page] >= c10 - 0.002 * n
        assert abs(est - exact[page]) <= 0.002 * n


def test_approx_price_quantiles(spark, data_dir):
    prices = sorted(p for (p,) in duck_rows(data_dir, with_ctes(PRODUCTS_CTE) + "SELECT price FROM good_products"))
    n = len(prices)
    got = {r["quantile"]: r["price_est"] for r in products.approx_price_quantiles(spark, data_dir).collect()}
    assert sorted(got) == [0.1, 0.25, 0.5, 0.75, 0.9]
    for q, est in got.items():
        ranks = [i + 1 for i, p in enumerate(prices) if p == est]
        assert ranks, "estimate must be an input price"
        assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_sampled_visits_by_province_is_repeatable_and_unbiased(spark, sf001):
    first = {r["province"]: (r["sampled_lines"], r["visits_est"]) for r in provinces.sampled_visits_by_province(spark, sf001).collect()}
    again = {r["province"]: (r["sampled_lines"], r["visits_est"]) for r in provinces.sampled_visits_by_province(spark, sf001).collect()}
    assert first == again
    for sampled, est in first.values():
        assert est == pytest.approx(sampled / 0.01)
    exact_total = duck_rows(sf001, "SELECT count(*) FROM access_log")[0][0]
    sampled_total = sum(s for s, _ in first.values())
    # Binomial(n, 0.01): five standard deviations around the mean.
    mean = 0.01 * exact_total
    assert abs(sampled_total - mean) <= 5 * (mean * 0.99) ** 0.5
