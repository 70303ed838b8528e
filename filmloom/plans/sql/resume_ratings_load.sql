SELECT date_trunc('month', received_on)::DATE AS delivery_month, count(*) AS rows_loaded,
       (sum(count(*)) OVER (ORDER BY delivery_month))::BIGINT AS total_rows
FROM ratings
GROUP BY delivery_month
