-- Stale datasets of 'analytics' (views, sub_views) and all downstream of them within 100 hops,
-- with the OR of the seeds' flags, the longest distance and the latest run of any status.
WITH RECURSIVE
dep AS (SELECT trim(schema_name) AS ts, trim(name) AS tn, unnest(depends_on) AS d FROM mv_catalog),
edges AS (SELECT DISTINCT trim(d.schema_name) AS s, trim(d.name) AS n, ts, tn FROM dep),
seeds AS (
    SELECT DISTINCT trim(schema_name) AS s, trim(name) AS n, state <> 1 AS flag
    FROM mv_catalog
    WHERE is_stale = 't' AND trim(database_name) = 'analytics'
      AND trim(schema_name) IN ('views', 'sub_views')
),
walk(s, n, flag, dist) AS (
    SELECT s, n, flag, 0 FROM seeds
    UNION
    SELECT e.ts, e.tn, w.flag, w.dist + 1
    FROM walk w JOIN edges e ON e.s = w.s AND e.n = w.n
    WHERE w.dist < 100
),
agg AS (SELECT s, n, bool_or(flag) AS f, max(dist) AS dist FROM walk GROUP BY s, n),
runs AS (
    SELECT trim(schema_name) AS s, trim(mv_name) AS n, start_time, end_time,
           row_number() OVER (PARTITION BY trim(schema_name), trim(mv_name)
                              ORDER BY start_time DESC, end_time DESC NULLS LAST,
                                       duration DESC NULLS LAST, refresh_type ASC NULLS LAST) AS rn
    FROM mv_refresh_history WHERE database_name = 'analytics'
)
SELECT agg.s AS mv_schema, agg.n AS mv_name, CAST(substr(agg.n, 4, 2) AS INTEGER) AS mv_level,
       agg.f AS incremental_refresh_not_supported,
       runs.start_time AS last_refresh_start_time, runs.end_time AS last_refresh_end_time,
       epoch_us(runs.start_time) / 1000000.0 AS last_refresh_start_time_epoch,
       epoch_us(runs.end_time) / 1000000.0 AS last_refresh_end_time_epoch,
       CAST(agg.dist AS INTEGER) AS dist
FROM agg LEFT JOIN runs ON runs.s = agg.s AND runs.n = agg.n AND runs.rn = 1
WHERE regexp_matches(agg.n, '^mv_[0-9]{2}')
