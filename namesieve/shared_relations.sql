WITH RECURSIVE
source_rows AS (
    SELECT *, nullif(regexp_replace(lower(name), '[^a-z0-9]', '', 'g'), '') AS strain
    FROM (
        SELECT 'retail' AS source, strain AS name, listing_id AS row_id, store_id, product_id,
               category, price_cents, seen_at, loaded_at
        FROM retail
        UNION ALL
        SELECT 'retail_historical', strain, listing_id, store_id, product_id,
               category, price_cents, seen_at, loaded_at
        FROM retail_historical
        UNION ALL
        SELECT 'product', strain, product_id, NULL, product_id, category, NULL, NULL, updated_at
        FROM product
    )
),
sources AS (SELECT unnest(['retail', 'retail_historical', 'product']) AS source),
listings AS (SELECT * FROM source_rows WHERE source <> 'product'),
all_names AS (SELECT DISTINCT name FROM source_rows),
name_words AS (
    SELECT name AS raw_name, regexp_extract_all(lower(name), '[a-z0-9]+') AS words,
           regexp_replace(lower(name), '[^a-z0-9]', '', 'g') AS strain
    FROM all_names
    WHERE name IS NOT NULL
),
all_keys AS (SELECT DISTINCT strain FROM source_rows WHERE strain IS NOT NULL),
entries AS (SELECT strain AS master_strain, * EXCLUDE (strain) FROM master_strain_list),
terms AS (SELECT DISTINCT master_strain FROM entries WHERE master_strain <> ''),
matches AS (SELECT * FROM all_keys JOIN terms ON contains(strain, master_strain)),
unmatched AS (SELECT * FROM all_keys ANTI JOIN matches USING (strain)),
pending AS (SELECT * FROM all_keys ANTI JOIN strain_matches USING (strain)),
full_mapping AS (
    SELECT strain, coalesce(master_strain, '') AS master_strain
    FROM all_keys LEFT JOIN entries ON contains(strain, master_strain)
),
added_rows AS (SELECT * FROM full_mapping SEMI JOIN pending USING (strain)),
decisions AS (
    SELECT strain AS master_strain, edit_kind, strain_type, edited_at
    FROM master_strain_edits
    WHERE strain <> '' AND edited_at IS NOT NULL AND edit_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY strain ORDER BY edited_at DESC, edit_id DESC) = 1
),
edited_terms AS (
    SELECT master_strain FROM terms ANTI JOIN decisions USING (master_strain)
    UNION ALL
    SELECT master_strain FROM decisions WHERE edit_kind = 'upsert'
),
verdicts AS (
    SELECT DISTINCT review_id, regexp_replace(lower(strain), '[^a-z0-9]', '', 'g') AS strain,
           master_strain, accepted, reviewed_at
    FROM match_reviews
    WHERE accepted IS NOT NULL AND regexp_matches(lower(strain), '[a-z0-9]')
)
