SELECT DISTINCT strain, source FROM source_rows JOIN pending USING (strain)
