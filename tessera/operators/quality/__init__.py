"""Data-quality jobs: declared-key breaches, namesake tenants, read-model reconciliation.

The warehouse declares primary and foreign keys but does not enforce them, and
the reports group tenants by name.  These jobs measure how far the stored data
departs from those assumptions.  Every check aggregates first: key values are
counted per value, so a table with billions of rows meets the join as one row
per distinct value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import is_live
from tessera.operators.entities import COMPARED_COLUMNS
from tessera.operators.inputs import END, distinct_tokens

# Tables whose ``id`` is a declared primary key.
PRIMARY_KEY_TABLES = ["tenant", "client", "eservice", "eservice_descriptor", "agreement", "purpose",
                      "purpose_version"]

# Declared foreign keys: (table, column, target table); targets are referenced by ``id``.
FOREIGN_KEYS = [
    ("client", "consumer_id", "tenant"),
    ("eservice", "producer_id", "tenant"),
    ("agreement", "producer_id", "tenant"),
    ("agreement", "consumer_id", "tenant"),
    ("eservice_descriptor", "eservice_id", "eservice"),
    ("agreement", "eservice_id", "eservice"),
    ("purpose", "eservice_id", "eservice"),
    ("agreement", "descriptor_id", "eservice_descriptor"),
    ("purpose", "consumer_id", "tenant"),
    ("purpose_version", "purpose_id", "purpose"),
    ("token_audit", "client_id", "client"),
    ("token_audit", "agreement_id", "agreement"),
    ("token_audit", "purpose_version_id", "purpose_version"),
]


def _rule_row(table: str, rule: str, violations: DataFrame) -> DataFrame:
    return violations.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                             F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared key rule with the number of rows breaking it, zeros included.

    ``tables`` maps table names to DataFrames.  A primary-key breach is a row
    whose id occurs in more than one row; a foreign-key breach is a row with a
    non-NULL value that no id of the target holds.  Token records count once
    per ``jwt_id``.
    """
    results = []
    for name in PRIMARY_KEY_TABLES:
        per_id = tables[name].filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        dup = per_id.filter(F.col("n") > 1).agg(F.sum("n").alias("violations"))
        results.append(_rule_row(name, "primary_key:id", dup))
    for name, column, target in FOREIGN_KEYS:
        if name == "token_audit":
            continue
        per_value = (tables[name].filter(F.col(column).isNotNull())
                     .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")))
        ids = tables[target].select(F.col("id").alias("value"))
        orphans = per_value.join(ids, "value", "left_anti").agg(F.sum("n").alias("violations"))
        results.append(_rule_row(name, f"foreign_key:{column}", orphans))
    return reduce(DataFrame.unionByName, [*results, _token_orphans(tables)])


def _token_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """The foreign-key rows of the token audit, all from one pass over its distinct tokens."""
    targets = {column: target for name, column, target in FOREIGN_KEYS if name == "token_audit"}
    tokens = distinct_tokens(tables["token_audit"], *targets)
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                                 for c in targets]))
    per_value = (tokens.select(values.alias("v")).select("v.*").filter(F.col("value").isNotNull())
                 .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))
    ids = reduce(DataFrame.unionByName, [
        tables[target].select(F.lit(c).alias("column"), F.col("id").alias("value"))
        for c, target in targets.items()])
    sums = per_value.join(ids, ["column", "value"], "left_anti").agg(
        *[F.sum(F.when(F.col("column") == c, F.col("n"))).alias(c) for c in targets])
    rules = F.array(*[F.struct(F.lit("token_audit").alias("table_name"),
                               F.lit(f"foreign_key:{c}").alias("rule"),
                               F.coalesce(c, F.lit(0)).cast("long").alias("violations")) for c in targets])
    return sums.select(F.explode(rules).alias("r")).select("r.*")


def normalized_name(name) -> F.Column:
    """Name with surrounding white space removed, lower-cased; inner spaces and accents kept."""
    c = F.col(name) if isinstance(name, str) else name
    return F.lower(F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def tenant_namesakes(tenant: DataFrame) -> DataFrame:
    """Normalised tenant names held by two or more tenants."""
    return (tenant.groupBy(normalized_name("name").alias("normalized_name"))
            .agg(F.count(F.lit(1)).alias("tenant_count"),
                 F.count_distinct("name").alias("exact_name_count"),
                 F.count_if(is_live()).alias("live_tenant_count"))
            .filter(F.col("tenant_count") >= 2))


def reconcile(read_model: DataFrame, copy: DataFrame, key: str = "id",
              columns: list[str] | None = None) -> DataFrame:
    """Rows missing from, extra in, or different in ``copy`` relative to ``read_model``.

    Soft-deleted rows are set aside on both sides first.  ``differing_columns``
    names, in table order, the compared columns whose values differ, NULL
    equal to NULL; rows equal in all of them are not reported.
    """
    columns = columns or COMPARED_COLUMNS
    a = read_model.filter(is_live()).select(key, *columns).alias("a")
    b = copy.filter(is_live()).select(key, *columns).alias("b")
    joined = a.join(b, F.col(f"a.{key}") == F.col(f"b.{key}"), "full_outer")
    in_a, in_b = F.col(f"a.{key}").isNotNull(), F.col(f"b.{key}").isNotNull()
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in columns]))
    status = (F.when(in_a & ~in_b, F.lit("missing")).when(~in_a & in_b, F.lit("extra"))
              .otherwise(F.lit("different")))
    empty = F.array().cast("array<string>")
    out = joined.select(F.coalesce(F.col(f"a.{key}"), F.col(f"b.{key}")).alias(key),
                        status.alias("status"),
                        F.when(in_a & in_b, diffs).otherwise(empty).alias("differing_columns"))
    return out.filter((F.col("status") != "different") | (F.size("differing_columns") > 0))


# Declared widths in bytes, by table and column.
MAX_LENGTHS = [
    ("request_audit", "correlation_id", 36), ("request_audit", "endpoint", 255), ("tenant", "name", 2048),
    ("client", "name", 2048), ("client", "description", 2048), ("eservice", "name", 2048),
    ("eservice", "description", 2048), ("eservice_descriptor", "description", 2048), ("purpose", "title", 2048),
    ("purpose", "description", 2048), ("agreement", "consumer_notes", 2048),
]
# Columns that messages must have, the last two only at the end of a request.
REQUIRED_MESSAGE_COLUMNS = [("timestamp", False), ("http_response_status", True), ("execution_time_ms", True)]


def _repeated_kinds() -> F.Column:
    """How many of an agreement's stamps have a kind that another one has, too."""
    kinds = F.filter(F.transform("stamps", lambda s: s["kind"]), lambda k: k.isNotNull())
    return F.size(F.filter(kinds, lambda k: F.size(F.filter(kinds, lambda other: other == k)) > 1))


def load_constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that the declared tables forbid, one row per rule, zeros included.

    The rules are missing required values, text of too many bytes, and repeated (agreement, kind)
    keys among stamps.  All rules of a table are counted in one pass over it.  Repeated
    messages of the request audit count once; only their keys and which rules they break
    are shuffled.
    """
    rules: dict[str, dict[str, F.Column]] = {}
    for column, at_end in REQUIRED_MESSAGE_COLUMNS:
        missing = F.col(column).isNull()
        rules.setdefault("request_audit", {})[f"not_null:{column}"] = (
            missing & (F.col("phase") == END) if at_end else missing)
    for name, column, width in MAX_LENGTHS:
        rules.setdefault(name, {})[f"max_length:{column}"] = F.octet_length(column) > width
    results = []
    for name, broken in rules.items():
        rows = tables[name]
        counts = {rule: F.coalesce(condition, F.lit(False)) for rule, condition in broken.items()}
        if name == "request_audit":
            rows = rows.groupBy("span_id", "phase").agg(*[F.max(c).alias(rule) for rule, c in counts.items()])
            counts = {rule: F.col(f"`{rule}`") for rule in counts}
        found = [(name, rule, F.count_if(c)) for rule, c in counts.items()]
        if name == "agreement":
            found.append(("agreement_stamp", "primary_key:agreement_id,kind",
                          F.coalesce(F.sum(_repeated_kinds()), F.lit(0))))
        totals = rows.agg(F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(rule).alias("rule"),
                                             n.cast("long").alias("violations")) for t, rule, n in found]).alias("r"))
        results.append(totals.select(F.inline("r")))
    return reduce(DataFrame.unionByName, results)


def stamp_differences(read_model: DataFrame, copy: DataFrame) -> DataFrame:
    """Agreement stamps that two states of the agreements hold in different numbers.

    Stamps have no key, so equal ones are counted on each side.  Deleted stamps and those of
    deleted agreements are left out.
    """
    def held(side: DataFrame, name: str, other: str) -> DataFrame:
        return (side.filter(is_live()).select(F.col("id").alias("agreement_id"), F.inline("stamps"))
                .filter(is_live()).select("agreement_id", "kind", "who", "delegation_id", "when",
                                          F.lit(1).alias(name), F.lit(0).alias(other)))

    rows = held(read_model, "in_read_model", "in_copy").unionByName(held(copy, "in_copy", "in_read_model"))
    return (rows.groupBy("agreement_id", "kind", "who", "delegation_id", "when")
            .agg(F.sum("in_read_model").alias("in_read_model"), F.sum("in_copy").alias("in_copy"))
            .where("in_read_model <> in_copy"))
