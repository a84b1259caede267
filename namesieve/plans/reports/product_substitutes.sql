WITH latest AS (
    SELECT product_id, strain, regexp_replace(lower(category), '[^a-z0-9]', '', 'g') AS kind
    FROM source_rows
    WHERE source = 'product' AND product_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id
        ORDER BY loaded_at DESC NULLS LAST, name NULLS LAST, category NULLS LAST
    )
),
shelved AS (
    SELECT product_id, master_strain, kind,
           (SELECT count(DISTINCT store_id) FROM retail WHERE retail.product_id = latest.product_id)
               AS n_stores
    FROM latest JOIN matches USING (strain)
    WHERE kind <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id ORDER BY length(master_strain) DESC, strpos(strain, master_strain)
    )
)
SELECT own.product_id,
       row_number() OVER (
           PARTITION BY own.product_id ORDER BY other.n_stores DESC, other.product_id
       )::INTEGER AS place,
       other.product_id AS substitute_id, master_strain, other.n_stores
FROM shelved AS own JOIN shelved AS other USING (master_strain, kind)
WHERE other.product_id <> own.product_id
QUALIFY place <= 5
