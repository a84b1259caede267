WITH months AS (
    SELECT store_id, date_trunc('month', loaded_at)::DATE AS load_month, count(*) AS n_rows,
           count(*) FILTER (strain IN (SELECT strain FROM matches)) AS n_matched_rows
    FROM listings
    WHERE store_id IS NOT NULL AND loaded_at IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT this.*, sum(past.n_rows) AS past_rows, sum(past.n_matched_rows) AS past_matched
    FROM months this
    LEFT JOIN months past ON past.store_id = this.store_id AND past.load_month < this.load_month
    GROUP BY ALL
),
tested AS (
    SELECT *, n_matched_rows / n_rows AS match_rate, past_matched / past_rows AS earlier_rate,
           (n_matched_rows + past_matched) / (n_rows + past_rows) AS pooled,
           sqrt(pooled * (1 - pooled) * (1 / n_rows + 1 / past_rows)) AS standard_error
    FROM compared
)
SELECT store_id, load_month, n_rows, n_matched_rows, match_rate, earlier_rate,
       (earlier_rate - match_rate > 3 * standard_error) IS TRUE AS is_drop
FROM tested
