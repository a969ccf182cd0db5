"""Laws of the loads: replays add nothing, rewrites replace, archives replay, schemas are enforced."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.sources import archive, request_audit, token_audit
from tessera.sources.scan import SchemaMismatch, Tables, read_table, typed_scan
from tessera.sources.schemas import schema
from tests.compare import spark_rows


def test_request_audit_batch_twice_adds_nothing(spark, odd, scratch_dir):
    messages = Tables(spark, odd).request_audit
    store = os.path.join(scratch_dir, "store")
    first = request_audit.load_request_audit(spark, messages, store).count()
    again = request_audit.load_request_audit(spark, messages, store).count()
    assert first > 0 and again == 0
    stored = sum(request_audit.read_audit_table(spark, store, t).count() for t in request_audit.TARGETS)
    assert stored == first
    rejects = request_audit.read_rejects(spark, store)
    assert rejects.count() == rejects.select("span_id", "phase").distinct().count()


def test_request_audit_split_batches_equal_one_batch(spark, odd, scratch_dir):
    messages = Tables(spark, odd).request_audit
    whole = request_audit.routed_messages(messages)
    store = os.path.join(scratch_dir, "split")
    halves = messages.randomSplit([0.5, 0.5], seed=7)
    for part in halves + halves:
        request_audit.load_request_audit(spark, part, store)
    stored = None
    for t in request_audit.TARGETS:
        rows = request_audit.read_audit_table(spark, store, t).select("span_id", "phase")
        stored = rows if stored is None else stored.unionByName(rows)
    assert spark_rows(stored) == spark_rows(whole.select("span_id", "phase"))


def test_token_audit_reload_adds_nothing(spark, odd, scratch_dir):
    records = Tables(spark, odd).token_audit
    store = os.path.join(scratch_dir, "tokens")
    first = token_audit.load_token_audit(spark, records, store).count()
    assert first == records.select("jwt_id").distinct().count()
    assert token_audit.load_token_audit(spark, records, store).count() == 0
    assert token_audit.read_table(spark, store, "token").count() == first
    assert token_audit.read_table(spark, store, "client_assertion").count() == first


def test_earliest_delivery_wins(spark):
    rows = [("t1", "token-audit/2025/06/02/10/b.json.gz"), ("t1", "token-audit/2025/06/01/09/a.json.gz")]
    base = spark.createDataFrame([], schema("token_audit"))
    records = (spark.createDataFrame(rows, "jwt_id string, origin_file_reference string")
               .join(base.drop("origin_file_reference").limit(0), "jwt_id", "left")
               .select(*base.columns))
    records = (records.withColumn("issued_at", F.lit(1748768400000))
               .withColumn("client_id", F.lit("c")).withColumn("agreement_id", F.lit("a"))
               .withColumn("eservice_id", F.lit("e")).withColumn("purpose_version_id", F.lit("v"))
               .withColumn("client_assertion", F.struct(*[F.lit(None).cast(f.dataType).alias(f.name)
                                                          for f in schema("token_audit")["client_assertion"].dataType.fields])))
    out = token_audit.earliest_deliveries(records).collect()
    assert [r.origin_file_reference for r in out] == ["token-audit/2025/06/01/09/a.json.gz"]
    late = token_audit.late_token_deliveries(records, threshold_minutes=0).collect()
    assert late[0].delay_minutes == 0


def test_bulk_write_twice_replaces(spark, odd, scratch_dir):
    rows = token_audit.token_rows(token_audit.earliest_deliveries(Tables(spark, odd).token_audit))
    rows = rows.withColumn("issue_date", F.to_date(F.col("issued_at_tz")))
    path = os.path.join(scratch_dir, "bulk")
    archive.bulk_write(rows, path, "issue_date", max_rows_per_file=50)
    archive.bulk_write(rows, path, "issue_date", max_rows_per_file=50)
    back = spark.read.parquet(path)
    assert back.count() == rows.count()
    per_file = back.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert per_file <= 50


def test_archive_replays_to_the_same_load(spark, odd, scratch_dir):
    messages = Tables(spark, odd).request_audit
    path = os.path.join(scratch_dir, "archive")
    archive.write_audit_archive(messages, path)
    replayed = archive.read_audit_archive(spark, path).drop("archive_date")
    assert replayed.count() == messages.count()
    assert spark_rows(request_audit.routed_messages(replayed)) == \
        spark_rows(request_audit.routed_messages(messages))
    assert any(name.endswith(".gz") for _, _, files in os.walk(path) for name in files)


def test_typed_scan_fails_on_mismatch(spark, scratch_dir):
    path = os.path.join(scratch_dir, "pv")
    spark.createDataFrame([("v1", "p1", "1")], "id string, purpose_id string, metadata_version string") \
        .write.parquet(path)
    with pytest.raises(SchemaMismatch):
        typed_scan(spark, path, schema("purpose_version"))


@pytest.mark.parametrize("column, value", [("metadata_version", "cast(1 as bigint)"), ("surplus", "1")])
def test_typed_scan_checks_every_file(spark, sf001, scratch_dir, column, value):
    good = read_table(spark, sf001, "purpose_version").limit(5)
    other = good.withColumn(column, F.expr(value))
    for k, files in enumerate([(good, other), (other, good)]):
        path = f"{scratch_dir}/{k}"
        for part in files:
            part.coalesce(1).write.mode("append").parquet(path)
        with pytest.raises(SchemaMismatch):
            typed_scan(spark, path, schema("purpose_version"))


def test_typed_scan_finds_a_column_that_one_file_lacks(spark, sf001, scratch_dir):
    good = read_table(spark, sf001, "purpose_version").limit(5)
    good.write.partitionBy("state").parquet(f"{scratch_dir}/whole")
    good.write.mode("append").partitionBy("state").parquet(f"{scratch_dir}/whole")
    moved = [*(c for c in good.columns if c != "state"), "state"]
    declared = good.select(moved).schema
    assert typed_scan(spark, f"{scratch_dir}/whole", declared).count() == 10
    for k, files in enumerate([(good, good.drop("state")), (good.drop("state"), good)]):
        path = f"{scratch_dir}/{k}"
        for part in files:
            part.write.mode("append").parquet(path)
        with pytest.raises(SchemaMismatch):
            typed_scan(spark, path, schema("purpose_version"))


def test_typed_scan_reads_declared_schema(spark, sf001):
    df = read_table(spark, sf001, "purpose_version")
    assert df.schema.simpleString() == schema("purpose_version").simpleString()


def test_full_refresh_twice_gives_same_rows(spark, sf001, scratch_dir):
    from tessera.plans import lineage, refresh
    target = os.path.join(scratch_dir, "reports")
    tables = Tables(spark, sf001)
    first = {r.report_name: r.row_count for r in refresh.refresh_all(spark, tables, target).collect()}
    stored = {n: spark_rows(refresh.read_report(spark, target, n)) for n in refresh.PUBLISHED}
    second = {r.report_name: r.row_count for r in refresh.refresh_all(spark, tables, target).collect()}
    assert first == second and set(first) == set(refresh.PUBLISHED)
    for n in refresh.PUBLISHED:
        assert spark_rows(refresh.read_report(spark, target, n)) == stored[n]
    log = refresh.read_run_log(spark, target)
    assert log.count() == 2 * len(refresh.PUBLISHED)
    assert lineage.last_successful_refresh(log).count() == len(refresh.PUBLISHED)


def test_token_load_completes_after_a_stop_between_tables(spark, odd, scratch_dir, monkeypatch):
    records = Tables(spark, odd).token_audit
    wanted = {}
    for stopped in (None, "dpop_rows", "token_rows"):
        store = os.path.join(scratch_dir, str(stopped))
        if stopped:
            with monkeypatch.context() as patch:
                patch.setattr(token_audit, stopped, lambda tokens: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    token_audit.load_token_audit(spark, records, store)
        token_audit.load_token_audit(spark, records, store)
        counts = {n: token_audit.read_table(spark, store, n).count()
                  for n in ("token", "client_assertion", "dpop")}
        wanted = wanted or counts
        assert counts == wanted and counts["dpop"] > 0


@pytest.fixture
def uneven_tasks(spark):
    """Keeps small shuffles in as many tasks as large ones have."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def files_of_days(path: str) -> list[int]:
    """How many files each folder of a partitioned table has."""
    found = [sum(f.endswith(".parquet") for f in files) for _, _, files in os.walk(path)]
    return [n for n in found if n]


DAY_MS = 86_400_000


def test_request_load_writes_one_file_for_each_table_and_day(spark, scratch_dir, uneven_tasks):
    base = spark.createDataFrame([], schema("request_audit"))
    made = {"span_id": "concat('s', id)", "phase": "'BEGIN_REQUEST'", "timestamp": f"id % 3 * {DAY_MS}"}
    messages = spark.range(300).selectExpr(*[f"cast({made.get(f.name, 'null')} as {f.dataType.simpleString()}) {f.name}"
                                             for f in base.schema])
    for loads in (1, 2):
        batch = messages.withColumn("span_id", F.concat("span_id", F.lit(f"-{loads}")))
        added = request_audit.load_request_audit(spark, batch.union(batch), scratch_dir)
        assert added.count() == 300
        assert files_of_days(os.path.join(scratch_dir, request_audit.AUDIT)) == [loads] * 3


def test_token_load_writes_one_file_for_each_table_and_day(spark, scratch_dir, uneven_tasks):
    base = spark.createDataFrame([], schema("token_audit"))
    made = {"jwt_id": "concat('t', id)", "issued_at": f"id % 3 * {DAY_MS}",
            **{c: "'x'" for c in ("client_id", "agreement_id", "eservice_id", "purpose_version_id")}}
    parts = base.schema["client_assertion"].dataType.fields
    made["client_assertion"] = "named_struct({})".format(
        ", ".join(f"'{f.name}', cast(null as {f.dataType.simpleString()})" for f in parts))
    records = spark.range(300).selectExpr(*[f"cast({made.get(f.name, 'null')} as {f.dataType.simpleString()}) {f.name}"
                                            for f in base.schema])
    assert token_audit.load_token_audit(spark, records.union(records), scratch_dir).count() == 300
    assert token_audit.load_token_audit(spark, records, scratch_dir).count() == 0
    for name in ("token", "client_assertion"):
        assert files_of_days(os.path.join(scratch_dir, name)) == [1] * 3


def test_facts_without_copies_are_not_stored_again(spark, sf001, scratch_dir):
    from tessera.plans import refresh
    tables = Tables(spark, sf001)
    shared = refresh.shared_inputs(spark, tables, scratch_dir, distinct=True)
    assert os.listdir(scratch_dir) == ["token_audit"]
    assert shared["request_audit"].count() == tables.request_audit.count()
