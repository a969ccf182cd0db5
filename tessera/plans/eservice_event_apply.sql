WITH events AS (
    SELECT DISTINCT ON (id, event_offset) *, coalesce(metadata_version, -1e12) AS v FROM eservice_event
), ranked AS (
    SELECT *, max(v) OVER (PARTITION BY id ORDER BY event_offset
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM events
), applied AS (
    SELECT *, max(event_offset) OVER (PARTITION BY id) AS last FROM ranked WHERE before IS NULL OR v > before
), descriptors AS (
    SELECT id, event_offset, metadata_version, unnest(descriptors) AS d FROM applied
), held AS (
    SELECT 'eservice' AS table_name, id, NULL AS descriptor_id, NULL AS item_id, NULL AS group_id,
           event_offset, metadata_version FROM applied
    UNION ALL
    SELECT 'eservice_descriptor', id, d.id, NULL, NULL, event_offset, metadata_version
    FROM descriptors WHERE d.id IS NOT NULL
    UNION ALL
    SELECT 'eservice_descriptor_document', id, descriptor, x.id, NULL, event_offset, metadata_version
    FROM (SELECT *, d.id AS descriptor, unnest(d.documents) AS x FROM descriptors)
    WHERE descriptor IS NOT NULL AND x.id IS NOT NULL
    UNION ALL
    SELECT 'eservice_descriptor_attribute', id, descriptor, x.attribute_id, x.group_id, event_offset, metadata_version
    FROM (SELECT *, d.id AS descriptor, unnest(d.attributes) AS x FROM descriptors)
    WHERE descriptor IS NOT NULL AND x.attribute_id IS NOT NULL AND x.group_id IS NOT NULL
), latest AS (
    SELECT table_name, id, descriptor_id, item_id, group_id, max(event_offset) AS event_offset,
           arg_max(struct_pack(v := metadata_version), event_offset).v AS metadata_version
    FROM held GROUP BY table_name, id, descriptor_id, item_id, group_id
), ends AS (
    SELECT id, event_offset AS last, event_type = 'eservice.deleted' AS ended FROM applied WHERE event_offset = last
)
SELECT table_name, id AS eservice_id, descriptor_id, item_id, CAST(group_id AS INTEGER) AS group_id,
       metadata_version, ended OR event_offset < last AS deleted
FROM latest JOIN ends USING (id)
