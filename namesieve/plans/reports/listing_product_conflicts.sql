WITH product_terms AS (
    SELECT product_id, list(master_strain) AS of_product
    FROM source_rows JOIN matches USING (strain)
    WHERE source = 'product'
    GROUP BY product_id
),
key_terms AS (SELECT strain, list(master_strain) AS of_listing FROM matches GROUP BY strain)
SELECT product_id, strain, count(*) AS n_rows, count(DISTINCT store_id) AS n_stores
FROM listings JOIN product_terms USING (product_id) JOIN key_terms USING (strain)
WHERE NOT list_has_any(of_product, of_listing)
GROUP BY product_id, strain
