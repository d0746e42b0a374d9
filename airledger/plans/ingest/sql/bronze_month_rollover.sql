WITH counted AS (
    SELECT date_trunc('month', poll_date)::DATE AS from_date, count(*) AS row_count
    FROM bronze_states
    GROUP BY from_date
), months AS (
    SELECT from_date, from_date NOT BETWEEN '2026-06-01' AND '2026-11-01' AS added,
           coalesce(row_count, 0) AS row_count
    FROM (
        SELECT make_date(2026, month_no, 1) AS from_date FROM range(6, 12) AS t(month_no)
        UNION SELECT from_date FROM counted
        UNION SELECT (max(from_date) + INTERVAL 1 MONTH)::DATE FROM counted HAVING count(*) > 0
    ) LEFT JOIN counted USING (from_date)
)
SELECT strftime(from_date, 'states_%Y_%m') AS partition_name, from_date,
       (from_date + INTERVAL 1 MONTH)::DATE AS to_date, added,
       if(added, 0, row_count) AS rows_before, row_count AS rows_after
FROM months
UNION ALL
SELECT 'states_default', NULL, NULL, false, coalesce(sum(row_count) FILTER (added), 0)::BIGINT, 0
FROM months
