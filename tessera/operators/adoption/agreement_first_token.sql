-- Earliest live activation stamp and earliest token of each ever-active agreement.
WITH st AS (SELECT id, unnest(stamps) AS s FROM agreement),
act AS (
    SELECT id, min(s."when") AS activation
    FROM st WHERE s.kind = 'activation' AND NOT coalesce(s.deleted, false)
    GROUP BY id
),
ft AS (SELECT agreement_id, min(issued_at) AS first_ms FROM token_audit GROUP BY agreement_id)
SELECT t.name AS producer_name, a.eservice_id, a.id AS agreement_id,
       act.activation AS agreement_activation_ts, epoch_ms(ft.first_ms) AS first_jwt_issued_at_tz
FROM agreement a
JOIN tenant t ON t.id = a.producer_id
JOIN act ON act.id = a.id
JOIN ft ON ft.agreement_id = a.id
WHERE a.state IN ('Active', 'Suspended', 'Archived', 'MissingCertifiedAttributes')
  AND NOT coalesce(a.deleted, false) AND NOT coalesce(t.deleted, false)
