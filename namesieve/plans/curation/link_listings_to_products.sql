WITH catalogue AS (
    SELECT strain, min(product_id) AS product_id
    FROM source_rows
    WHERE source = 'product'
    GROUP BY strain
    HAVING count(DISTINCT product_id) = 1
)
SELECT DISTINCT row_id AS listing_id, strain, catalogue.product_id
FROM listings JOIN catalogue USING (strain)
WHERE listings.product_id IS NULL AND row_id IS NOT NULL
