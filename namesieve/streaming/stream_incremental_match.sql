SELECT strain, master_strain
FROM added_rows
WHERE strain IN (SELECT strain FROM source_rows WHERE source = 'retail')
