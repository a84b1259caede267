WITH current_products AS (
    SELECT product_id, strain
    FROM source_rows
    WHERE source = 'product'
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY loaded_at DESC NULLS LAST, name NULLS LAST
    ) = 1
),
product_terms AS (
    SELECT product_id,
           first(master_strain ORDER BY length(master_strain) DESC, instr(strain, master_strain))
               AS master_strain
    FROM current_products JOIN matches USING (strain)
    GROUP BY product_id
),
votes AS (
    SELECT strain, master_strain, count(*) AS votes
    FROM listings JOIN unmatched USING (strain) JOIN product_terms USING (product_id)
    GROUP BY ALL
)
SELECT strain, first(master_strain ORDER BY votes DESC, master_strain) AS master_strain,
       max(votes) AS n_rows, max(votes) / sum(votes) AS agreement
FROM votes
GROUP BY strain
