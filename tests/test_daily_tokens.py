"""Token records loaded day by day: tolerance, repeats, days that come again."""

import datetime as dt

from tessera.plans import daily_tokens
from tests.builders import table


def record(token, day, part=0):
    return dict(jwt_id=token, origin_file_reference=f"token-audit/2025/06/{day:02}/00/part-{part}")


def load(spark, store, rows, tolerance):
    records = table(spark, "token_audit", rows)
    for day in daily_tokens.delivery_days(records):
        daily_tokens.load_token_day(spark, store, records, day, tolerance)
    return {(r.delivery_date.day, *r[1:]) for r in daily_tokens.loaded_days(spark, store).collect()}


def test_copies_are_searched_within_the_tolerance(spark, scratch_dir):
    rows = [record("a", 1, 2), record("a", 1, 1), record("A", 1), record("a", 3), record("a", 4), record("b", 4),
            record("b", 4), record("a", 5), dict(jwt_id="lost", origin_file_reference="token-audit/2025/02/30/x"),
            dict(jwt_id="lost")]
    # on day 4 the copy of day 1 is out of reach, so the token is stored again and found on day 5
    wanted = {(1, 3, 2, 1, 0), (3, 1, 0, 0, 1), (4, 3, 2, 1, 0), (5, 1, 0, 0, 1)}
    assert load(spark, scratch_dir, rows, 2) == wanted
    assert load(spark, scratch_dir, rows + [record("new", 3)], 2) == wanted
    stored = spark.read.parquet(f"{scratch_dir}/{daily_tokens.TOKENS}").where("jwt_id = 'a'").collect()
    assert sorted((r.delivery_date, r.copies, r.origin_file_reference[-1]) for r in stored) == [
        (dt.date(2025, 6, 1), 2, "1"), (dt.date(2025, 6, 4), 1, "0")]
