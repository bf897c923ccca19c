"""Stored fiscal results against reports computed from the lines."""

from __future__ import annotations

import pytest

from tradeshare.functions import calendar
from tradeshare.plans import jobs
from tradeshare.plans.fiscal_store import FiscalStore
from tradeshare.plans.monthly import data_months
from tradeshare.sources.tables import Tables


@pytest.fixture(scope="module")
def loaded(spark, sf0001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("fiscal"))
    return path, [tuple(r) for r in jobs.fiscal_result_load(spark, sf0001, store=path).collect()]


def rows(df):
    return sorted(map(str, (tuple(r) for r in df.collect())))


def test_audit_counts_the_last_load(spark, sf0001, loaded):
    path, audit = loaded
    t = Tables(spark, sf0001)
    m = data_months(t)[-1]
    year, period = calendar.fiscal_year(m), calendar.fiscal_period(m)
    months = [x for x in data_months(t) if calendar.fiscal_year(x) == year]
    web = jobs.fiscal_json_view(spark, sf0001, m).where(f"FISCAL_YEAR = '{year}'").count()
    flat = [jobs.fiscal_presentation(spark, sf0001, x).where(f"FISCAL_PERIOD = '{calendar.fiscal_period(x)}'").count() for x in (months[0], m)]
    by_name = {r[0]: r[1:] for r in audit}
    assert by_name["WEB"] == (year, web, web, web)
    assert by_name["PERIOD"] == (period, 1, 1, len(months))
    assert by_name["FLAT"][:3] == (period, flat[-1], flat[-1])
    stored = FiscalStore(spark, path).flat.read()
    assert stored.count() == by_name["FLAT"][3] and stored.where(f"FISCAL_PERIOD = '{calendar.fiscal_period(months[0])}'").count() == flat[0]


def test_stored_history_gives_the_same_reports_without_the_lines(spark, sf0001, loaded, monkeypatch):
    path, _ = loaded
    want = rows(jobs.fiscal_json_view(spark, sf0001))
    monkeypatch.setattr("tradeshare.plans.fiscal_store.month_shares", None)  # nothing may be computed again
    assert rows(jobs.fiscal_json_view(spark, sf0001, store=path)) == want


def test_loading_again_changes_nothing(spark, sf0001, loaded):
    path, audit = loaded
    store = FiscalStore(spark, path)
    before = [rows(t.read()) for t in (store.history, store.web, store.flat, store.periods)]
    t = Tables(spark, sf0001)
    again = store.load(t, data_months(t)[-1], restate=True)
    assert [tuple(r) for r in again.collect()] == audit
    assert [rows(t.read()) for t in (store.history, store.web, store.flat, store.periods)] == before
