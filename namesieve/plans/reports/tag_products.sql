WITH latest AS (
    SELECT product_id, name, strain
    FROM source_rows
    WHERE source = 'product' AND product_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id ORDER BY loaded_at DESC NULLS LAST, name NULLS LAST
    )
)
SELECT product_id, name AS raw_name,
       coalesce(list(master_strain ORDER BY master_strain) FILTER (master_strain IS NOT NULL), [])
           AS master_strains
FROM latest LEFT JOIN matches USING (strain)
GROUP BY product_id, name
