WITH arrivals AS (SELECT strain, min(loaded_at) AS arrived_at FROM source_rows GROUP BY strain),
listed AS (
    SELECT master_strain, min(added_at) AS listed_at
    FROM entries
    GROUP BY master_strain
    HAVING count(added_at) = count(*)
)
SELECT master_strain, listed_at, min(arrived_at) AS first_arrival, count(*) AS n_earlier_keys,
       (listed_at::DATE - min(arrived_at)::DATE)::INT AS days_late
FROM matches JOIN arrivals USING (strain) JOIN listed USING (master_strain)
WHERE arrived_at < listed_at
GROUP BY master_strain, listed_at
