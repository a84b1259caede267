WITH monthly AS (
    SELECT master_strain, date_trunc('month', seen_at)::DATE AS seen_month,
           count(DISTINCT row_id) AS n_listings
    FROM listings JOIN matches USING (strain)
    WHERE row_id IS NOT NULL AND seen_at IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, m.n_listings - coalesce(earlier.n_listings, 0) AS n_change
FROM monthly m
LEFT JOIN monthly earlier ON earlier.master_strain = m.master_strain
    AND earlier.seen_month + INTERVAL 1 MONTH = m.seen_month
