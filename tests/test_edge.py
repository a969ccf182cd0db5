"""Load-balancer reports on made-up log lines: exact grammar, copies, hours, missing audits."""

import pytest

from tessera.operators import edge
from tessera.sources.access_log import line_fields
from tests.builders import table, ts


def line(time="2025-06-01T10:59:59.999999Z", seconds="0.5", caller="200", service="200", trace="t1",
         domain="a.example", agent='"x y"'):
    return (f'https {time} elb c:1 t:2 0.1 {seconds} 0.1 {caller} {service} 1 2 "GET / HTTP/1.1" {agent} c p g '
            f'"{trace}" "{domain}" "arn" 0 {time} "forward" "-" "-" "t" "200" "-" "" TID')


BAD = ["", "-", line()[:-4], line() + " more", " " + line(), line() + " ", "\n", line().replace(" c p", "  c p"),
       line(agent='"x"y'), line(agent="x\"y"), line(time="2025-06-01T24:00:00.000000Z"), line(time="2025-06-01 10:00"),
       line(service="20"), line(service="")]


@pytest.fixture
def log(spark):
    return lambda lines: table(spark, "access_log", [dict(line_id=k, line=x) for k, x in enumerate(lines)])


def test_fields_are_split_only_in_whole_lines(log):
    rows = log([line(), *BAD[:10]]).select(line_fields("line").alias("f")).collect()
    assert len(rows[0].f) == 30 and rows[0].f[13] == "x y" and rows[0].f[28] == ""
    assert [r.f for r in rows[1:]] == [None] * 10


def test_failures_at_the_edge_and_of_services(log):
    lines = [line(), line(), line(seconds="1.5", trace="t2"), line(seconds="-1", caller="502", service="-"),
             line(caller="503", service="503", seconds="0"), line(time="2025-06-01T11:00:00.000000Z", seconds="-1",
                                                                  caller="460", service="-"), *BAD]
    found = {tuple(r) for r in edge.edge_failures(log(lines)).collect()}
    assert {(r[0].hour, *r[1:]) for r in found} == {
        (10, "a.example", 4, 1, 1, 2 / 3, 1.5), (11, "a.example", 1, 0, 0, None, None)}
    assert edge.edge_failures(log([])).count() == 0


def test_answered_requests_without_an_end_message(spark, log):
    lines = [line(), line(), line(trace="t2"), line(trace="-"), line(trace="t4", service="-"), line(trace="T1"), *BAD]
    audit = table(spark, "request_audit", [
        dict(phase="END_REQUEST", amazon_trace_id="t1"), dict(phase="END_REQUEST", amazon_trace_id="t1"),
        dict(phase="BEGIN_REQUEST", amazon_trace_id="t2"), dict(phase="END_REQUEST", amazon_trace_id=None)])
    found = [tuple(r) for r in edge.edge_requests_without_audit(log(lines), audit).collect()]
    assert [r[1:] for r in found] == [("a.example", 4, 1, 3)]
    assert found[0][0].timestamp() == ts(2025, 6, 1, 10).timestamp()
