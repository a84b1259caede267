WITH counts AS (
    SELECT (SELECT count(*) FROM all_keys) AS n_keys,
           (SELECT count(*) FROM (SELECT DISTINCT strain FROM strain_matches)) AS n_seen,
           (SELECT count(*) FROM pending) AS n_pending,
           (SELECT count(*) FROM strain_matches) + (SELECT count(*) FROM added_rows) AS n_state_rows
)
SELECT 1 AS run_no, n_keys, n_seen, n_pending, n_pending > 0 AS has_work, n_state_rows FROM counts
UNION ALL
SELECT 2, n_keys, n_seen + n_pending, 0, false, n_state_rows FROM counts
