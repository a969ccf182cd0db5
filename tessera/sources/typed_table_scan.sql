-- Every purpose-version row with its declared columns.
SELECT id, purpose_id, metadata_version, state, daily_calls, rejection_reason, created_at, updated_at,
       first_activation_at, suspended_at, deleted
FROM purpose_version
