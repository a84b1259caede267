WITH RECURSIVE starts AS (
    SELECT strain, start, max(length(master_strain)) AS longest
    FROM (SELECT *, unnest(range(length(strain))) AS start FROM matches)
    WHERE substr(strain, start + 1, length(master_strain)) = master_strain
    GROUP BY ALL
),
piece_at AS (
    SELECT strain, start AS pos, longest IS NOT NULL AS is_term,
           coalesce(
               start + longest,
               min(start) FILTER (longest IS NOT NULL)
                   OVER (PARTITION BY strain ORDER BY start DESC),
               length(strain)
           ) AS next_pos
    FROM (SELECT strain, unnest(range(length(strain))) AS start FROM all_keys)
    LEFT JOIN starts USING (strain, start)
),
pieces AS (
    SELECT * FROM piece_at WHERE pos = 0
    UNION ALL
    SELECT p.* FROM pieces JOIN piece_at p ON p.strain = pieces.strain AND p.pos = pieces.next_pos
)
SELECT strain, pos, substr(strain, pos + 1, next_pos - pos) AS piece, is_term FROM pieces
