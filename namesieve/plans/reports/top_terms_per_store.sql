SELECT store_id,
       row_number() OVER (PARTITION BY store_id ORDER BY n_listings DESC, master_strain)::INT
           AS place,
       master_strain, n_listings
FROM (
    SELECT store_id, master_strain, count(DISTINCT row_id) AS n_listings
    FROM listings JOIN matches USING (strain)
    WHERE row_id IS NOT NULL AND store_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 5
