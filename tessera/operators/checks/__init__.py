"""Data-quality counters linking issued tokens to authorization-server calls.

A token and a call pair when their correlation ids are equal (NULLs never
match).  Each side is first reduced to counts per correlation id, so the
fact-to-fact join meets one row per id on the call side; the token side keeps
one row per (minute, correlation id), so tokens with a NULL id collapse to one
row per minute instead of piling into a single join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import minute_slot_epoch, status_starts
from tessera.operators.inputs import auth_calls, distinct_tokens

SLOT = "epoch_of_the_second_when_the_minute_slot_is_started"


def _calls_per_correlation(request_audit: DataFrame) -> DataFrame:
    return (auth_calls(request_audit, "correlation_id", "timestamp")
            .filter(F.col("correlation_id").isNotNull())
            .groupBy("correlation_id")
            .agg(F.count(F.lit(1)).alias("calls"), F.max("timestamp").alias("last_call_ts")))


def _tokens_per_correlation(token_audit: DataFrame) -> DataFrame:
    return (distinct_tokens(token_audit, "correlation_id")
            .filter(F.col("correlation_id").isNotNull())
            .groupBy("correlation_id").agg(F.count(F.lit(1)).alias("tokens")))


def correlation_fanout(token_audit: DataFrame, request_audit: DataFrame) -> DataFrame:
    """Correlation ids on both sides; 1 when they form more than one token-call pair."""
    pairs = _tokens_per_correlation(token_audit).join(_calls_per_correlation(request_audit),
                                                      "correlation_id")
    return pairs.select(
        "correlation_id",
        F.when(F.col("tokens") * F.col("calls") > 1, 1).otherwise(0).cast("int")
        .alias("calls_associated_to_more_than_one_token"),
        minute_slot_epoch("last_call_ts").alias(SLOT))


def token_call_checks(token_audit: DataFrame, request_audit: DataFrame,
                      strict: bool = False) -> DataFrame:
    """Per-minute counters that should all be zero.

    By default the counters are computed as the published report defines
    them: tokens minus token-call pairs (negative when a token has several
    calls), and tokens whose ``jwt_id`` is NULL (always 0).  With ``strict``
    they count tokens without any pair and tokens without a correlation id.
    The multi-pair flag of each correlation id sits at the minute of its
    latest paired call.
    """
    per_slot_id = (distinct_tokens(token_audit, "correlation_id", "issued_at")
                   .groupBy(minute_slot_epoch("issued_at").alias(SLOT), "correlation_id")
                   .agg(F.count(F.lit(1)).alias("tokens")))
    same_id = Window.partitionBy("correlation_id")
    tokens = (per_slot_id.join(_calls_per_correlation(request_audit), "correlation_id", "left")
              .withColumn("pairs", F.sum("tokens").over(same_id) * F.col("calls"))
              .withColumn("nth", F.row_number().over(same_id.orderBy(SLOT))))
    n, zero = F.col("tokens"), F.lit(0).cast("long")
    if strict:
        without_call = F.when(F.col("calls").isNull(), n).otherwise(zero)
        without_id = F.when(F.col("correlation_id").isNull(), n).otherwise(zero)
    else:
        without_call = n - n * F.coalesce("calls", zero)
        without_id = zero
    cols = ["token_without_related_call", "token_issued_without_correlation_id",
            "calls_associated_to_more_than_one_token"]

    def counters(slot: Column, *values: Column) -> Column:
        return F.struct(slot.alias(SLOT), *[v.alias(c) for c, v in zip(cols, values)])

    # a correlation id with calls counts once more, at the minute of its latest call
    several = F.when(F.col("pairs") > 1, 1).otherwise(0).cast("long")
    once = F.when((F.col("nth") == 1) & F.col("calls").isNotNull(),
                  counters(minute_slot_epoch("last_call_ts"), zero, zero, several))
    both = F.array_compact(F.array(counters(F.col(SLOT), without_call, without_id, zero), once))
    return (tokens.select(F.explode(both).alias("c")).select("c.*")
            .groupBy(SLOT).agg(*[F.sum(c).cast("long").alias(c) for c in cols])
            .select(*cols, SLOT, F.timestamp_seconds(F.col(SLOT)).alias("minute_slot")))


def auth_calls_without_token(request_audit: DataFrame, token_audit: DataFrame) -> DataFrame:
    """Per minute of the call: successful calls, and those no token records."""
    calls = (auth_calls(request_audit, "correlation_id", "timestamp", "http_response_status")
             .filter(status_starts("http_response_status", "2"))
             .groupBy(minute_slot_epoch("timestamp").alias(SLOT), "correlation_id")
             .agg(F.count(F.lit(1)).alias("n")))
    known = (token_audit.filter(F.col("correlation_id").isNotNull())
             .select("correlation_id").distinct().withColumn("has_token", F.lit(True)))
    return (calls.join(known, "correlation_id", "left")
            .groupBy(SLOT)
            .agg(F.sum("n").cast("long").alias("calls_2xx"),
                 F.sum(F.when(F.col("has_token").isNull(), F.col("n")).otherwise(0)).cast("long")
                 .alias("calls_2xx_without_token"))
            .select(SLOT, F.timestamp_seconds(F.col(SLOT)).alias("minute_slot"),
                    "calls_2xx", "calls_2xx_without_token"))
