-- A fall is a rise of the negated rate, with the same percent change.
WITH rates AS (SELECT * REPLACE (-exchange_rate AS exchange_rate) FROM exchange_rates),
$steps,
$streaks,
boards AS (
    SELECT *, 'length' AS board, rank() OVER (ORDER BY avg_cons_pos_days DESC) AS board_rank
    FROM momentum
    UNION ALL
    SELECT *, 'change', rank() OVER (ORDER BY avg_cons_perc_change) FROM momentum
)
SELECT board, currency_symbol, board_rank, avg_cons_pos_days AS avg_cons_neg_days,
       avg_cons_perc_change AS avg_cons_neg_change
FROM boards
WHERE board_rank <= 5
