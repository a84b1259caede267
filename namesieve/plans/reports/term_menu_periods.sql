WITH sightings AS (
    SELECT store_id, master_strain, seen_at, row_id AS listing_id,
           date_diff('day', lag(seen_at::DATE) OVER in_time, seen_at::DATE) > 14 AS after_pause
    FROM listings JOIN matches USING (strain)
    WHERE store_id IS NOT NULL AND seen_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY store_id, master_strain ORDER BY seen_at)
)
SELECT store_id, master_strain, min(seen_at) AS first_seen, max(seen_at) AS last_seen,
       count(DISTINCT listing_id) AS n_listings
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER in_time AS pauses FROM sightings
    WINDOW in_time AS (PARTITION BY store_id, master_strain ORDER BY seen_at)
)
GROUP BY store_id, master_strain, pauses
