"""Load of token-audit records into the token, client-assertion and DPoP tables.

Each delivery file holds records of issued access tokens.  A record may be
delivered again in a later file or twice in one file; the copies are
identical except for the file name, and the earliest delivery is kept.
"Earliest" is a ``min_by`` per ``jwt_id``, which Spark folds map-side, so a
token redelivered many times never gathers its copies in one task before
being reduced.  Records missing a required field are quarantined instead.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tessera.functions import ms_to_timestamp, utc_date_of_ms
from tessera.session import run_dir
from tessera.sources.schemas import TOKEN_TOP_COLUMNS, schema

TOP_COLUMNS = [c.split(" ")[0] for c in TOKEN_TOP_COLUMNS.split(", ")]

# Fields a record must carry, in the order their absence is reported.
REQUIRED = ["jwt_id", "issued_at", "client_id", "agreement_id", "eservice_id", "purpose_version_id",
            "client_assertion"]

TOKEN_COLUMNS = [
    "jwt_id", "correlation_id", "issued_at", "issued_at_tz", "client_id", "organization_id",
    "agreement_id", "eservice_id", "descriptor_id", "purpose_id", "purpose_version_id", "algorithm",
    "key_id", "audience", "subject", "not_before", "not_before_tz", "expiration_time",
    "expiration_time_tz", "issuer", "client_assertion_jwt_id", "origin_file_reference", "typ",
    "cnf_jkt", "dpop_jwt_id",
]

ASSERTION_COLUMNS = [
    "jwt_id", "issued_at", "issued_at_tz", "algorithm", "key_id", "issuer", "subject", "audience",
    "expiration_time", "expiration_time_tz", "generated_token_jwt_id", "issued_at_raw",
    "expiration_time_raw", "origin_file_reference", "generated_token_issued_at",
    "generated_token_issued_at_tz", "digest_alg", "digest_val",
]

DPOP_COLUMNS = [
    "typ", "alg", "jwk_kty", "jwk_n", "jwk_e", "jwk_crv", "jwk_x", "jwk_y", "htm", "htu", "iat", "jti",
    "generated_token_jwt_id", "origin_file_reference", "generated_token_issued_at",
    "generated_token_issued_at_tz",
]

# Value given to raw claim times that records written before they existed lack.
MISSING_RAW_TIME = -1.0

PARTITION = "issue_date"
TABLES = ("token", "client_assertion", "dpop")
# The column of each table that names the token.
TOKEN_KEY = {"token": "jwt_id", "client_assertion": "generated_token_jwt_id",
             "dpop": "generated_token_jwt_id"}
QUARANTINE = "rejects"


def reject_reason() -> Column:
    """``missing_<field>`` for the first required field that is NULL; NULL when valid."""
    return reduce(lambda acc, f: acc.when(F.col(f).isNull(), F.lit(f"missing_{f}")),
                  REQUIRED[1:], F.when(F.col(REQUIRED[0]).isNull(), F.lit(f"missing_{REQUIRED[0]}")))


def _file() -> Column:
    """The delivery file as a sort key; a record that names none comes first."""
    return F.coalesce("origin_file_reference", F.lit(""))


def earliest_deliveries(records: DataFrame) -> DataFrame:
    """Valid records, one per ``jwt_id``, taken from the smallest ``origin_file_reference``."""
    valid = records.filter(reject_reason().isNull())
    payload = F.struct(*[F.col(c) for c in TOP_COLUMNS + ["client_assertion", "dpop",
                                                          "origin_file_reference"] if c != "jwt_id"])
    return (valid.groupBy("jwt_id")
            .agg(F.min_by(payload, _file()).alias("r"))
            .select("jwt_id", "r.*"))


def token_rows(tokens: DataFrame) -> DataFrame:
    """Token table rows: top-level columns with the ``*_tz`` timestamp twins."""
    twins = {"issued_at_tz": "issued_at", "not_before_tz": "not_before",
             "expiration_time_tz": "expiration_time"}
    return tokens.select(*[ms_to_timestamp(twins[c]).alias(c) if c in twins else F.col(c)
                           for c in TOKEN_COLUMNS])


def assertion_rows(tokens: DataFrame) -> DataFrame:
    """Client-assertion table rows, keyed by the token that carried them."""
    a = F.col("client_assertion")
    return tokens.select(
        a["jwt_id"].alias("jwt_id"), a["issued_at"].alias("issued_at"),
        ms_to_timestamp(a["issued_at"]).alias("issued_at_tz"), a["algorithm"].alias("algorithm"),
        a["key_id"].alias("key_id"), a["issuer"].alias("issuer"), a["subject"].alias("subject"),
        a["audience"].alias("audience"), a["expiration_time"].alias("expiration_time"),
        ms_to_timestamp(a["expiration_time"]).alias("expiration_time_tz"),
        F.col("jwt_id").alias("generated_token_jwt_id"),
        F.coalesce(a["issued_at_raw"], F.lit(MISSING_RAW_TIME)).alias("issued_at_raw"),
        F.coalesce(a["expiration_time_raw"], F.lit(MISSING_RAW_TIME)).alias("expiration_time_raw"),
        "origin_file_reference", F.col("issued_at").alias("generated_token_issued_at"),
        ms_to_timestamp("issued_at").alias("generated_token_issued_at_tz"),
        a["digest_alg"].alias("digest_alg"), a["digest_val"].alias("digest_val"))


def dpop_rows(tokens: DataFrame) -> DataFrame:
    """DPoP proof table rows for the tokens that have a proof."""
    d = F.col("dpop")
    proof = [d[c].alias(c) for c in DPOP_COLUMNS[:12]]
    return tokens.filter(d.isNotNull()).select(
        *proof, F.col("jwt_id").alias("generated_token_jwt_id"), "origin_file_reference",
        F.col("issued_at").alias("generated_token_issued_at"),
        ms_to_timestamp("issued_at").alias("generated_token_issued_at_tz"))


def rejected_records(records: DataFrame) -> DataFrame:
    """Distinct records missing a required field, with the first missing one."""
    return (records.select("jwt_id", "origin_file_reference", reject_reason().alias("reason"))
            .filter(F.col("reason").isNotNull()).distinct())


def schema_backfill(records: DataFrame) -> DataFrame:
    """Old records brought to the current schema: missing raw claim times become -1.0."""
    a = F.col("client_assertion")
    raw_iat, raw_exp = a["issued_at_raw"], a["expiration_time_raw"]
    return (records.select("jwt_id", "origin_file_reference",
                           F.coalesce(raw_iat, F.lit(MISSING_RAW_TIME)).alias("issued_at_raw"),
                           F.coalesce(raw_exp, F.lit(MISSING_RAW_TIME)).alias("expiration_time_raw"),
                           (raw_iat.isNull() | raw_exp.isNull()).alias("backfilled"))
            .dropDuplicates(["jwt_id", "origin_file_reference"]))


def delivery_hour_ms(path) -> Column:
    """Start of the UTC hour named in a ``token-audit/YYYY/MM/DD/HH/...`` path, in epoch ms."""
    p = F.col(path) if isinstance(path, str) else path
    part = r"token-audit/(\d{4})/(\d{2})/(\d{2})/(\d{2})/"

    def group(i):
        return F.regexp_extract(p, part, i).cast("int")
    day = F.unix_date(F.make_date(group(1), group(2), group(3))).cast("long")
    return (day * 24 + group(4)) * 3600000


def late_token_deliveries(records: DataFrame, threshold_minutes: int = 60) -> DataFrame:
    """Tokens whose earliest delivery hour starts at least ``threshold_minutes`` after issue."""
    first = (records.filter(F.col("jwt_id").isNotNull() & F.col("issued_at").isNotNull())
             .groupBy("jwt_id")
             .agg(F.min_by(F.struct("issued_at", "origin_file_reference"),
                           F.col("origin_file_reference")).alias("r"))
             .select("jwt_id", "r.issued_at", "r.origin_file_reference"))
    hour = delivery_hour_ms("origin_file_reference")
    lag = hour - F.col("issued_at")
    return (first.filter(lag >= F.lit(threshold_minutes * 60000))
            .select("jwt_id", ms_to_timestamp("issued_at").alias("issued_at_tz"),
                    ms_to_timestamp(hour).alias("delivered_hour"),
                    F.floor(lag / F.lit(60000)).cast("long").alias("delay_minutes")))


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _stored_files(spark: SparkSession, store: str, days: list) -> DataFrame | None:
    """``known`` tokens of some issue days, with the earliest file that each table has them from."""
    found = None
    for name in TABLES:
        stored = _read(spark, os.path.join(store, name))
        if stored is not None:
            rows = stored.where(F.col(PARTITION).isin(days)).select(
                F.col(TOKEN_KEY[name]).alias("known"), *[(_file() if t == name else F.lit(None).cast("string"))
                                                         .alias(f"{t}_file") for t in TABLES])
            found = rows if found is None else found.union(rows)
    return None if found is None else found.groupBy("known").agg(
        *[F.min(f"{t}_file").alias(f"{t}_file") for t in TABLES])


def load_token_audit(spark: SparkSession, records: DataFrame, store: str) -> DataFrame:
    """Append a batch of token records to the three tables under ``store``.

    A table takes the tokens that it doesn't hold yet, and those that it holds
    from a later delivery file; ``read_table`` returns each token from its
    earliest file.  As every table is checked by itself, a load that was stopped
    between two tables completes them when it runs again.  Only the stored issue
    days that the batch touches are searched, once for all tables.  The tokens
    that any table lacks are then stored by day in the shared folder, from where
    the tables take them.  Returns the token rows this batch added.
    """
    tokens, day = earliest_deliveries(records), utc_date_of_ms("issued_at").alias(PARTITION)
    days = [r[0] for r in records.filter(reject_reason().isNull()).select(day).distinct().collect()]
    known = _stored_files(spark, store, days)
    lacks = {name: F.lit(True) for name in TABLES}
    if known is not None:
        tokens = tokens.join(known, F.col("jwt_id") == F.col("known"), "left")
        lacks = {name: F.coalesce(F.col(f"{name}_file") > _file(), F.lit(True)) for name in TABLES}
    lacks["dpop"] &= F.col("dpop").isNotNull()
    staged = run_dir(spark, "new-tokens")
    (tokens.select(*records.columns, *[lacks[name].alias(f"{name}_lacks") for name in TABLES], day)
     .where(" or ".join(f"{name}_lacks" for name in TABLES)).hint("rebalance", PARTITION)
     .sortWithinPartitions(PARTITION).write.parquet(staged))
    new = spark.read.parquet(staged)
    for name, rows in {"client_assertion": assertion_rows, "dpop": dpop_rows, "token": token_rows}.items():
        issued = "issued_at" if name == "token" else "generated_token_issued_at"
        (rows(new.where(f"{name}_lacks")).withColumn(PARTITION, utc_date_of_ms(issued))
         .write.mode("append").partitionBy(PARTITION).parquet(os.path.join(store, name)))
    rejects = rejected_records(records)
    old = _read(spark, os.path.join(store, QUARANTINE))
    if old is not None:
        rejects = rejects.exceptAll(old.select(*rejects.columns))
    rejects.write.mode("append").parquet(os.path.join(store, QUARANTINE))
    return token_rows(new.where("token_lacks"))


def read_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """One stored token table without its partition column (empty when nothing was stored).

    A token that was delivered in several files is returned as its earliest file has it.
    """
    shapes = {"token": token_rows, "client_assertion": assertion_rows, "dpop": dpop_rows,
              QUARANTINE: rejected_records}
    empty = shapes[name](spark.createDataFrame([], schema("token_audit")))
    stored = _read(spark, os.path.join(store, name))
    if stored is None:
        return empty
    if name == QUARANTINE:
        return stored.select(*empty.columns)
    row = F.struct(*empty.columns)
    return (stored.groupBy(F.col(TOKEN_KEY[name]).alias("token"))
            .agg(F.min_by(row, _file()).alias("r")).select("r.*"))
