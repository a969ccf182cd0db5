-- The overbooking report with each booking counted only against its agreement's descriptor.
WITH chain AS (
    SELECT pt.name AS producer_name, d.eservice_id, e.name AS eservice_name, ct.name AS consumer_name,
           d.daily_calls_per_consumer AS eservice_declared_calls_per_consumer,
           d.daily_calls_total AS eservice_declared_daily_calls_total,
           v.daily_calls AS consumer_daily_calls
    FROM eservice_descriptor d
    JOIN eservice e ON e.id = d.eservice_id
    JOIN tenant pt ON pt.id = e.producer_id
    JOIN agreement a ON a.producer_id = e.producer_id AND a.eservice_id = d.eservice_id AND a.descriptor_id = d.id
    JOIN purpose p ON p.consumer_id = a.consumer_id AND p.eservice_id = a.eservice_id
    JOIN purpose_version v ON v.purpose_id = p.id
    JOIN tenant ct ON ct.id = a.consumer_id
    WHERE d.state IN ('Published', 'Suspended', 'Deprecated') AND a.state = 'Active' AND v.state = 'Active'
      AND NOT coalesce(d.deleted, false) AND NOT coalesce(e.deleted, false)
      AND NOT coalesce(a.deleted, false) AND NOT coalesce(p.deleted, false)
      AND NOT coalesce(v.deleted, false)
      AND NOT coalesce(p.suspended_by_consumer, false) AND NOT coalesce(p.suspended_by_producer, false)
),
g AS (
    SELECT producer_name, eservice_id, min(eservice_name) AS eservice_name,
           min(eservice_declared_daily_calls_total) AS q, sum(consumer_daily_calls) AS s
    FROM chain GROUP BY producer_name, eservice_id
)
SELECT producer_name, eservice_id, eservice_name, q AS eservice_declared_daily_calls_total,
       CAST(s AS BIGINT) AS consumers_declared_daily_calls_sum,
       CAST(CASE WHEN q = 0 THEN NULL ELSE (100 * s) // q END AS BIGINT) AS total_booked_percentage
FROM g
