WITH measured AS {{measure_values}},
points AS (
    SELECT measure, round(coalesce(page, 0)) AS x, round(coalesce(catalogue, 0)) AS y
    FROM (FROM measured
          UNION ALL
          SELECT * REPLACE ('revenue_under_billion' AS measure) FROM measured
          WHERE measure = 'revenue' AND page < 1e9)
), placed AS (
    SELECT measure,
           20 * (x - min(x) OVER own) / nullif(max(x) OVER own - min(x) OVER own, 0) AS x_steps,
           20 * (y - min(y) OVER own) / nullif(max(y) OVER own - min(y) OVER own, 0) AS y_steps
    FROM points WINDOW own AS (PARTITION BY measure)
)
SELECT measure, least(1 + floor(coalesce(x_steps, 0)), 20)::INT AS wiki_bin,
       least(1 + floor(coalesce(y_steps, 0)), 20)::INT AS kaggle_bin, count(*) AS n_films
FROM placed
GROUP BY ALL
