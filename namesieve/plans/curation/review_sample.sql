SELECT master_strain, strain, count(*) OVER (PARTITION BY master_strain) AS n_open
FROM matches ANTI JOIN verdicts USING (strain, master_strain)
QUALIFY 3 >= row_number() OVER (
    PARTITION BY master_strain ORDER BY sha256(master_strain || ':' || strain)
)
