"""Refresh bookkeeping: last successful runs, stale lineage, run statistics.

Derived datasets are refreshed by a scheduler outside this package; these
queries read its run log (``mv_refresh_history``) and dataset catalog
(``mv_catalog``) and tell the scheduler what is stale and what ran.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import epoch_seconds_of_ntz

DEFAULT_DATABASE = "analytics"
DEFAULT_SCHEMAS = "views, sub_views"
MAX_HOPS = 100

# Statuses of runs that leave a dataset current.
SUCCESS_PREFIXES = ("Refresh successfully", "Refresh partially updated")
SUCCESS_INFIX = "already updated"

RUN_COLUMNS = ["database_name", "schema_name", "mv_name", "refresh_type", "start_time", "end_time",
               "duration"]


def schema_list(schemas: str) -> list[str]:
    """A comma list of schema names, white space around each name ignored."""
    return [s.strip() for s in schemas.split(",") if s.strip()]


def is_success(status="status") -> Column:
    c = F.col(status) if isinstance(status, str) else status
    return c.startswith(SUCCESS_PREFIXES[0]) | c.startswith(SUCCESS_PREFIXES[1]) | c.contains(SUCCESS_INFIX)


def _latest_first(*keys: str) -> Window:
    # Latest start first; ties to the later end (NULL earliest), the longer run, then refresh type.
    return (Window.partitionBy(*keys)
            .orderBy(F.col("start_time").desc(), F.col("end_time").desc_nulls_last(),
                     F.col("duration").desc_nulls_last(), F.col("refresh_type").asc_nulls_last()))


def last_successful_refresh(history: DataFrame, database: str = DEFAULT_DATABASE,
                            schemas: str = DEFAULT_SCHEMAS) -> DataFrame:
    """Latest successful run per dataset of the given database and schemas.

    The run log holds one row per refresh run, so ranking runs within each
    dataset is a small per-key window; filtering on success happens first, so
    a later failure never hides an earlier success.
    """
    keys = ["database_name", "schema_name", "mv_name"]
    runs = history.filter((F.col("database_name") == database)
                          & F.col("schema_name").isin(schema_list(schemas)) & is_success())
    return (runs.withColumn("rank", F.row_number().over(_latest_first(*keys)))
            .filter(F.col("rank") == 1).select(*RUN_COLUMNS))


def refresh_duration_stats(history: DataFrame) -> DataFrame:
    """Runs, successful runs, mean and longest successful duration in seconds, latest start."""
    ok = is_success() & F.col("end_time").isNotNull()
    secs = F.when(ok, F.col("duration") / F.lit(1_000_000))
    return (history.groupBy("database_name", "schema_name", "mv_name")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(is_success()).alias("successful_runs"),
                 F.avg(secs).alias("avg_success_seconds"),
                 F.max(secs).alias("max_success_seconds"),
                 F.max("start_time").alias("last_start_time")))


def lineage_edges(catalog: DataFrame) -> DataFrame:
    """Edges from each input (schema, name) to the catalog dataset that depends on it."""
    return (catalog.select(F.trim("schema_name").alias("to_schema"), F.trim("name").alias("to_name"),
                           F.explode("depends_on").alias("d"))
            .select(F.trim(F.col("d.schema_name")).alias("schema"), F.trim(F.col("d.name")).alias("name"),
                    "to_schema", "to_name")
            .distinct())


def downstream_walk(seeds: DataFrame, edges: DataFrame, max_hops: int = MAX_HOPS) -> DataFrame:
    """Every (schema, name) reachable from a seed within ``max_hops`` edges, with flag and depth.

    The walk keeps, per hop, only the distinct (node, flag) pairs reached by a
    path of exactly that length, so its size is bounded by twice the number
    of datasets whatever the number of paths.  Each hop is checkpointed to
    the shared folder, which keeps the plan short; the loop stops as soon as
    a hop reaches nothing.
    """
    frontier = seeds.select("schema", "name", "flag").distinct()
    reached = [frontier.withColumn("dist", F.lit(0))]
    for hop in range(1, max_hops + 1):
        frontier = (frontier.join(edges, ["schema", "name"])
                    .select(F.col("to_schema").alias("schema"), F.col("to_name").alias("name"), "flag")
                    .distinct().checkpoint(eager=True))
        if frontier.isEmpty():
            break
        reached.append(frontier.withColumn("dist", F.lit(hop)))
    walk = reached[0]
    for part in reached[1:]:
        walk = walk.unionByName(part)
    return (walk.groupBy("schema", "name")
            .agg(F.bool_or("flag").alias("incremental_refresh_not_supported"),
                 F.max("dist").alias("dist")))


def stale_lineage(catalog: DataFrame, history: DataFrame, database: str = DEFAULT_DATABASE,
                  schemas: str = DEFAULT_SCHEMAS, max_hops: int = MAX_HOPS) -> DataFrame:
    """Stale datasets and everything downstream, with depth, refresh-mode flag and latest run."""
    listed = schema_list(schemas)
    seeds = (catalog.filter((F.col("is_stale") == "t") & (F.trim("database_name") == database)
                            & F.trim("schema_name").isin(listed))
             .select(F.trim("schema_name").alias("schema"), F.trim("name").alias("name"),
                     (F.col("state") != 1).alias("flag")))
    walk = downstream_walk(seeds, lineage_edges(catalog), max_hops)
    level = F.regexp_extract("name", r"^mv_(\d{2})", 1)
    levelled = (walk.filter(level != "")
                .select(F.col("schema").alias("mv_schema"), F.col("name").alias("mv_name"),
                        level.cast("int").alias("mv_level"), "incremental_refresh_not_supported",
                        F.col("dist").cast("int").alias("dist")))
    runs = (history.filter(F.col("database_name") == database)
            .withColumn("mv_schema", F.trim("schema_name")).withColumn("mv_name", F.trim("mv_name")))
    latest = (runs.withColumn("rank", F.row_number().over(_latest_first("mv_schema", "mv_name")))
              .filter(F.col("rank") == 1)
              .select("mv_schema", "mv_name", F.col("start_time").alias("last_refresh_start_time"),
                      F.col("end_time").alias("last_refresh_end_time")))
    return (levelled.join(latest, ["mv_schema", "mv_name"], "left")
            .select("mv_schema", "mv_name", "mv_level", "incremental_refresh_not_supported",
                    "last_refresh_start_time", "last_refresh_end_time",
                    epoch_seconds_of_ntz("last_refresh_start_time").alias("last_refresh_start_time_epoch"),
                    epoch_seconds_of_ntz("last_refresh_end_time").alias("last_refresh_end_time_epoch"),
                    "dist"))
