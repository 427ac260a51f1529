WITH RECURSIVE moves AS (
    SELECT from_bucket AS here, to_bucket AS there,
        sum(loan_count) / sum(sum(loan_count)) OVER (PARTITION BY from_bucket) AS odds
    FROM roll_rate_matrix WHERE month_end < $run_date - 1 GROUP BY from_bucket, to_bucket
),
walk AS (
    SELECT DISTINCT here AS from_bucket, 0 AS months_ahead, here AS bucket, 1::DOUBLE AS chance FROM moves
    UNION ALL
    SELECT from_bucket, months_ahead + 1, coalesce(there, bucket), sum(chance * coalesce(odds, 1))
    FROM walk LEFT JOIN moves ON here = bucket WHERE months_ahead < 60 GROUP BY ALL
)
SELECT from_bucket, months_ahead, sum(if(bucket = 'WRITTEN OFF', chance, 0)) AS p_written_off,
    sum(if(bucket = 'REFINANCED', chance, 0)) AS p_refinanced, sum(if(bucket = 'PAID OFF', chance, 0)) AS p_paid_off
FROM walk
WHERE months_ahead > 0
GROUP BY ALL
