WITH brands AS (
    SELECT DISTINCT regexp_replace(lower(brand), '[^a-z0-9]', '', 'g') AS brand_key FROM product
),
suspects AS (
    SELECT *, unnest(range(1, length(strain) + 1)) AS start
    FROM matches JOIN brands ON contains(brand_key, master_strain) AND brand_key <> master_strain
    WHERE contains(strain, brand_key)
),
term_starts AS (SELECT * FROM suspects WHERE starts_with(strain[start:], master_strain)),
brand_starts AS (SELECT * FROM suspects WHERE starts_with(strain[start:], brand_key)),
genuine AS (
    SELECT strain, master_strain
    FROM term_starts t
    WHERE NOT EXISTS (
        FROM brand_starts b
        WHERE (b.strain, b.master_strain) = (t.strain, t.master_strain)
            AND b.start <= t.start
            AND t.start + length(t.master_strain) <= b.start + length(b.brand_key)
    )
)
SELECT strain, master_strain, min(brand_key) AS brand_key
FROM brand_starts ANTI JOIN genuine USING (strain, master_strain)
GROUP BY ALL
