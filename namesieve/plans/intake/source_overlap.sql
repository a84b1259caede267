SELECT in_retail, in_historical, in_product, count(*) AS n_keys,
       count(*) FILTER (strain IN (SELECT strain FROM pending)) AS n_pending
FROM (
    SELECT strain, bool_or(source = 'retail') AS in_retail,
           bool_or(source = 'retail_historical') AS in_historical,
           bool_or(source = 'product') AS in_product
    FROM source_rows
    WHERE strain IS NOT NULL
    GROUP BY strain
)
GROUP BY in_retail, in_historical, in_product
