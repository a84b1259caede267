SELECT master_strain, count(strain) AS n_rows, count(DISTINCT strain) AS n_keys,
       count(DISTINCT store_id) AS n_stores,
       count(*) FILTER (strain = master_strain) AS n_exact_rows,
       min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM terms LEFT JOIN (FROM listings JOIN matches USING (strain)) USING (master_strain)
GROUP BY master_strain
