SELECT row_id AS listing_id, name AS raw_name,
       if(strain IS NULL, NULL, coalesce(m.master_strain, '')) AS master_strain,
       price_cents, loaded_at
FROM source_rows LEFT JOIN matches m USING (strain)
WHERE source = 'retail' AND row_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY row_id
    ORDER BY loaded_at DESC NULLS LAST, price_cents DESC NULLS LAST, name DESC NULLS LAST,
             length(m.master_strain) DESC, instr(strain, m.master_strain)
)
