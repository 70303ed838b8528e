WITH gaps AS (
    SELECT *, (release_date_wiki - release_date_kaggle)::INT AS gap_days,
           quantile_cont(gap_days, [0.25, 0.75]) OVER () AS q
    FROM {{joined_pairs}}
)
SELECT row_pos, imdb_id, gap_days, q[1] - 1.5 * (q[2] - q[1]) AS low_fence,
       q[2] + 1.5 * (q[2] - q[1]) AS high_fence, false_match AS known_rule
FROM gaps
WHERE gap_days NOT BETWEEN low_fence AND high_fence
