WITH live AS (
    SELECT s.id AS eservice_id, s.name AS eservice_name, a.id AS agreement_id, a.consumer_id, a.state
    FROM eservice s
    LEFT JOIN agreement a ON a.eservice_id = s.id AND a.deleted IS NOT TRUE AND a.consumer_id IS DISTINCT FROM s.producer_id
    WHERE s.deleted IS NOT TRUE
), activated AS (
    SELECT DISTINCT eservice_id, consumer_id FROM live WHERE state = 'Active'
), authorized AS (
    SELECT DISTINCT eservice_id, consumer_id FROM activated JOIN purpose p USING (eservice_id, consumer_id)
    JOIN purpose_version v ON v.purpose_id = p.id
    WHERE p.deleted IS NOT TRUE AND v.deleted IS NOT TRUE AND v.state = 'Active'
), users AS (
    SELECT DISTINCT eservice_id, consumer_id FROM authorized JOIN live USING (eservice_id, consumer_id)
    JOIN (SELECT DISTINCT agreement_id FROM token_audit) USING (agreement_id)
)
SELECT eservice_id, eservice_name, count(DISTINCT consumer_id) AS subscribed,
       (SELECT count(*) FROM activated x WHERE x.eservice_id = live.eservice_id) AS activated,
       (SELECT count(*) FROM authorized x WHERE x.eservice_id = live.eservice_id) AS authorized,
       (SELECT count(*) FROM users x WHERE x.eservice_id = live.eservice_id) AS "using"
FROM live GROUP BY eservice_id, eservice_name
