"""Approximate reports stay within their stated error of the exact answers."""

import bisect
import math

import pytest

from tessera import jobs
from tests.compare import duck

CALLS = """
    SELECT DISTINCT span_id, "timestamp" AS ts, execution_time_ms AS ms
    FROM request_audit
    WHERE phase = 'END_REQUEST' AND service = 'authorization-server' AND "timestamp" IS NOT NULL
      AND execution_time_ms IS NOT NULL AND http_response_status IS NOT NULL
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_callers_within_five_percent(spark, folder, request):
    root = request.getfixturevalue(folder)
    got = {(r.day, r.service): (r.requests, r.approx_distinct_callers)
           for r in jobs.approx_distinct_callers_by_service_day(spark, root).collect()}
    exact = duck(root).sql("""
        SELECT CAST(epoch_ms("timestamp") AS DATE) AS day, service,
               count(DISTINCT span_id), count(DISTINCT organization_id)
        FROM request_audit
        WHERE phase = 'END_REQUEST' AND "timestamp" IS NOT NULL AND organization_id IS NOT NULL
        GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    for day, service, requests, callers in exact:
        n, est = got[(day, service)]
        assert n == requests
        assert abs(est - callers) <= 0.05 * callers


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_latency_quantiles_within_one_percent_of_rank(spark, folder, request):
    root = request.getfixturevalue(folder)
    rows = duck(root).sql(f"SELECT ((ts - ms) // 60000) * 60 AS slot, ms FROM ({CALLS})").fetchall()
    per_slot: dict[int, list[int]] = {}
    for slot, ms in rows:
        per_slot.setdefault(slot, []).append(ms)
    got = jobs.approx_auth_latency_quantiles(spark, root).collect()
    assert len(got) == len(per_slot)
    for r in got:
        values = sorted(per_slot[r.epoch_of_the_second_when_the_minute_slot_is_started])
        n = len(values)
        assert r.calls == n
        tolerance = max(1.0, 0.01 * n)
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            target = max(1, math.ceil(q * n))
            lo = bisect.bisect_left(values, v) + 1
            hi = bisect.bisect_right(values, v)
            assert hi >= lo, "estimate is not one of the slot's values"
            assert lo - tolerance <= target <= hi + tolerance
