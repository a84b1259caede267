SELECT strain, n_rows, row_number() OVER queue AS place,
       sum(n_rows) OVER queue / sum(n_rows) OVER () AS cumulative_share
FROM (SELECT strain, count(*) AS n_rows FROM source_rows JOIN unmatched USING (strain) GROUP BY ALL)
WINDOW queue AS (ORDER BY n_rows DESC, strain)
