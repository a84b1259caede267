WITH places AS (SELECT raw_name, words, unnest(range(1, len(words) + 1)) AS place FROM name_words),
signs AS (SELECT * FROM places WHERE words[place] = 'x'),
neighbours AS (
    SELECT raw_name, place, far < place AS is_before,
           array_to_string(if(far < place, words[far:place - 1], words[place + 1:far]), '')
               AS master_strain
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS far FROM signs)
),
parents AS (
    SELECT raw_name,
           arg_max(master_strain, length(master_strain)) FILTER (is_before) AS one,
           arg_max(master_strain, length(master_strain)) FILTER (NOT is_before) AS other
    FROM neighbours JOIN terms USING (master_strain)
    GROUP BY raw_name, place
),
crosses AS (
    SELECT DISTINCT raw_name, least(one, other) AS term_a, greatest(one, other) AS term_b
    FROM parents
    WHERE one IS NOT NULL AND other IS NOT NULL
)
SELECT term_a, term_b, count(DISTINCT raw_name) AS n_names, count(*) AS n_rows
FROM crosses JOIN source_rows ON name = raw_name
GROUP BY ALL
