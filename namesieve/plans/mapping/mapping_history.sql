WITH changes AS (
    SELECT master_strain, moment, edit_kind
    FROM (
        SELECT strain AS master_strain, edited_at AS moment, edit_kind, edit_id
        FROM master_strain_edits WHERE edited_at IS NOT NULL AND edit_kind IN ('upsert', 'delete')
        UNION ALL
        SELECT master_strain, coalesce(added_at, '-infinity'), 'upsert', NULL FROM entries
    )
    WHERE master_strain <> ''
    QUALIFY 1 = row_number() OVER (PARTITION BY master_strain, moment ORDER BY edit_id DESC NULLS LAST)
),
periods AS (
    SELECT master_strain, min(moment) AS valid_from, valid_to
    FROM (
        SELECT master_strain, moment, (
            SELECT coalesce(min(later.moment), 'infinity') FROM changes AS later
            WHERE later.master_strain = upserts.master_strain AND later.moment > upserts.moment
                AND later.edit_kind = 'delete'
        ) AS valid_to
        FROM changes AS upserts WHERE edit_kind = 'upsert'
    )
    GROUP BY master_strain, valid_to
),
held AS (SELECT * FROM all_keys JOIN periods ON contains(strain, master_strain)),
gaps AS (
    SELECT strain, '' AS master_strain, moment AS valid_from, (
        SELECT coalesce(min(held.valid_from), 'infinity') FROM held
        WHERE held.strain = starts.strain AND held.valid_from > moment
    ) AS valid_to
    FROM (
        SELECT strain, '-infinity'::TIMESTAMP AS moment FROM all_keys
        UNION SELECT strain, valid_to FROM held WHERE isfinite(valid_to)
    ) AS starts
    WHERE NOT EXISTS (
        FROM held
        WHERE held.strain = starts.strain AND held.valid_from <= moment AND moment < held.valid_to
    )
)
SELECT strain, master_strain, nullif(valid_from, '-infinity') AS valid_from,
       nullif(valid_to, 'infinity') AS valid_to
FROM (FROM held UNION ALL FROM gaps)
