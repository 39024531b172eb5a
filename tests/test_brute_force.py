"""Queries without reference SQL, checked against plain-Python versions of
their definitions over the sf0.01 tables, plus the preview and estimate."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from tradelake import jobs
from tradelake.schemas import IMPORT_ROWS

INT_TYPES = (int,)


def _valid(status, body):
    if status is None or not 200 <= status <= 299 or not body:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    number = doc.get("number")
    if isinstance(number, bool) or not isinstance(number, INT_TYPES):
        return None
    if not isinstance(doc.get("people"), list):
        return None
    return doc


def _complete(people):
    for i, p in enumerate(people):
        if isinstance(p, dict) and isinstance(p.get("craft"), str) and isinstance(p.get("name"), str):
            yield i, p["craft"], p["name"]


@pytest.fixture(scope="module")
def valid_fetches(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/roster_payloads.parquet").collect()
    out = []
    for r in rows:
        doc = _valid(r.http_status, r.body)
        if doc is not None:
            out.append((r.fetched_at, r.payload_id, doc))
    return sorted(out, key=lambda t: (t[0], t[1]))


def test_current_roster(spark, sf001, valid_fetches):
    at, pid, doc = valid_fetches[-1]
    expected = sorted((pid, i, c, n) for i, c, n in _complete(doc["people"]))
    got = sorted((r.payload_id, r.element, r.craft, r.name) for r in jobs.current_roster(spark, sf001).collect())
    assert got == expected


def test_craft_headcount(spark, sf001, valid_fetches):
    last_of_day = {}
    for at, pid, doc in valid_fetches:
        last_of_day[at.date()] = (pid, doc)
    expected = Counter()
    for day, (pid, doc) in last_of_day.items():
        for _, craft, _ in _complete(doc["people"]):
            expected[(day, craft, pid)] += 1
    got = {(r.date, r.craft, r.payload_id): r.people for r in jobs.craft_headcount(spark, sf001).collect()}
    assert got == dict(expected)


def test_roster_changes(spark, sf001, valid_fetches):
    expected = set()
    for (_, _, before), (at, pid, after) in zip(valid_fetches, valid_fetches[1:]):
        old = {(c, n) for _, c, n in _complete(before["people"])}
        new = {(c, n) for _, c, n in _complete(after["people"])}
        expected |= {(pid, c, n, "joined") for c, n in new - old}
        expected |= {(pid, c, n, "left") for c, n in old - new}
    rows = jobs.roster_changes(spark, sf001).collect()
    got = [(r.payload_id, r.craft, r.name, r.change) for r in rows]
    assert len(got) == len(set(got))
    assert set(got) == expected


def test_approx_distinct_codes_within_five_percent(spark, sf001):
    exact = defaultdict(set)
    for r in jobs.silver_rows(spark, sf001).select("year", "state", "ncm_code").collect():
        exact[(r.year, r.state)]
        if r.ncm_code is not None:
            exact[(r.year, r.state)].add(r.ncm_code)
    got = {(r.year, r.state): r.distinct_codes for r in jobs.approx_distinct_codes(spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, codes in exact.items():
        assert abs(got[key] - len(codes)) <= 0.05 * len(codes), key


def test_bronze_preview_returns_lines_of_the_current_landing(spark, sf001):
    preview = jobs.bronze_preview(spark, sf001, 2024)
    assert preview.columns == IMPORT_ROWS.fieldNames()
    rows = preview.collect()
    assert len(rows) == 5
    current = {r.landing_id for r in jobs.current_landings(spark, sf001).where("file_year = 2024").collect()}
    assert {r.landing_id for r in rows} == current
    with pytest.raises(ValueError):
        jobs.bronze_preview(spark, sf001, 2009)
