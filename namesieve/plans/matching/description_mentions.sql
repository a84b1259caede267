WITH RECURSIVE texts AS (
    SELECT DISTINCT product_id, md5(description) AS text_id,
           regexp_extract_all(lower(description), '[a-z0-9]+') AS words
    FROM product
    WHERE product_id IS NOT NULL AND description IS NOT NULL
),
placed AS (
    SELECT product_id, text_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
),
runs AS (
    SELECT product_id, text_id, word AS master_strain, place FROM placed
    UNION ALL
    SELECT r.product_id, r.text_id, master_strain || word, p.place
    FROM runs r
    JOIN placed p ON p.product_id = r.product_id AND p.text_id = r.text_id AND p.place = r.place + 1
    WHERE length(master_strain) < (SELECT max(length(master_strain)) FROM terms)
)
SELECT product_id, master_strain, count(*) AS n_mentions
FROM runs JOIN terms USING (master_strain)
GROUP BY ALL
