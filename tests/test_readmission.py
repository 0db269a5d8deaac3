"""Readmission labels against a brute-force pairing, and held-out ranking quality of the scores."""

import datetime as dt
import os

import pytest

from conftest import data_root
from wardbook.plans import readmission
from wardbook.sources.model import Model


def brute_labels(stays):
    by_patient = {}
    for s in stays:
        by_patient.setdefault(s.patient_id, []).append(s)
    out = {}
    for s in stays:
        limit = s.date_stopped + dt.timedelta(days=30)
        out[s.visit_id] = any(
            o.visit_id != s.visit_id and s.date_stopped < o.date_started <= limit for o in by_patient[s.patient_id]
        )
    return out


def auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_labels_match_brute_force(spark, sf001):
    m = Model(spark, sf001)
    stays = readmission.index_stays(m).collect()
    got = {r.visit_id: r.readmitted for r in readmission.stay_labels(readmission.index_stays(m)).collect()}
    assert got == brute_labels(stays)


def test_scores_rank_readmissions_above_chance(spark):
    location = os.path.join(data_root(), "sf0.1")
    if not os.path.isdir(location):
        pytest.skip("no sf0.1 tables")
    m = Model(spark, location)
    scores = {r.visit_id: r.score for r in readmission.readmission_risk_scores(m).collect()}
    labels = brute_labels(readmission.index_stays(m).collect())
    assert all(0.0 <= s <= 1.0 for s in scores.values())
    ys = [labels[v] for v in scores]
    if sum(ys) >= 20:
        assert auc(list(scores.values()), ys) >= 0.55
