"""Estimated reports against exact answers, within their stated error."""

import pytest

from oracle import duck
from wardbook import jobs


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_distinct_patients_within_five_percent(spark, sf001, odd_dir, dataset):
    location = sf001 if dataset == "sf0.01" else odd_dir
    got = {(r.month, r.visit_type): r.patients for r in jobs.approx_distinct_patients_by_month(spark, location).collect()}
    exact = {
        (m, t): n for m, t, n in duck(location).execute(jobs.APPROX_DISTINCT_PATIENTS_BY_MONTH_SQL).fetchall()
    }
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_numeric_quantiles_within_rank_or_relative_error(spark, sf001, odd_dir, dataset):
    location = sf001 if dataset == "sf0.01" else odd_dir
    got = {r.concept_id: r for r in jobs.numeric_obs_quantiles(spark, location).collect()}
    con = duck(location)
    exact = con.execute(
        """
        WITH v AS (SELECT DISTINCT obs_id, concept_id, value_numeric FROM obs WHERE NOT voided AND value_numeric IS NOT NULL)
        SELECT concept_id, count(*) AS n,
               quantile_disc(value_numeric, 0.49), quantile_disc(value_numeric, 0.5), quantile_disc(value_numeric, 0.51),
               quantile_disc(value_numeric, 0.89), quantile_disc(value_numeric, 0.9), quantile_disc(value_numeric, 0.91)
        FROM v GROUP BY concept_id
        """
    ).fetchall()
    assert set(got) == {row[0] for row in exact}

    def ok(est, lo, mid, hi):
        return lo <= est <= hi or abs(est - mid) <= 0.05 * abs(mid)

    for cid, n, a, b, c, d, e, f in exact:
        r = got[cid]
        assert r.n_obs == n
        assert ok(r.p50, a, b, c), (cid, r.p50, a, b, c)
        assert ok(r.p90, d, e, f), (cid, r.p90, d, e, f)


def test_lab_turnaround_within_rank_or_relative_error(spark, sf001):
    got = {(r.test_section, r.test_name): r for r in jobs.lab_turnaround_times(spark, sf001).collect()}
    exact = duck(sf001).execute(
        """
        WITH o AS (SELECT accession_number, date_created FROM clinical_order
                   WHERE NOT voided AND lower(trim(order_type)) = 'lab order' AND upper(trim(order_action)) = 'NEW'
                     AND date_created >= TIMESTAMP '2022-01-01' AND date_created < TIMESTAMP '2025-01-01'
                     AND accession_number IS NOT NULL),
        p AS (SELECT r.result_id, r.test_section, r.test_name,
                     (epoch_us(r.last_updated) - epoch_us(o.date_created)) / 3.6e9 AS h
              FROM o JOIN lab_result r ON r.accession_number = o.accession_number)
        SELECT test_section, test_name, count(DISTINCT result_id),
               quantile_disc(h, 0.49), quantile_disc(h, 0.5), quantile_disc(h, 0.51),
               quantile_disc(h, 0.89), quantile_disc(h, 0.9), quantile_disc(h, 0.91)
        FROM p GROUP BY ALL
        """
    ).fetchall()
    assert set(got) == {(a, b) for a, b, *_ in exact}
    for sec, name, n, a, b, c, d, e, f in exact:
        r = got[(sec, name)]
        assert r.results == n
        assert a <= r.median_hours <= c or abs(r.median_hours - b) <= 0.05 * abs(b)
        assert d <= r.p90_hours <= f or abs(r.p90_hours - e) <= 0.05 * abs(e)
