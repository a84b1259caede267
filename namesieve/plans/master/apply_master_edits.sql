SELECT master_strain, strain_type, added_at AS changed_at
FROM entries ANTI JOIN decisions USING (master_strain)
WHERE master_strain <> ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY master_strain ORDER BY added_at DESC NULLS LAST, strain_type NULLS LAST
)
UNION ALL
SELECT master_strain, strain_type, edited_at FROM decisions WHERE edit_kind = 'upsert'
