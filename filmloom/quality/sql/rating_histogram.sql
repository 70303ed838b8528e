WITH finite AS (SELECT rating FROM ratings WHERE isfinite(rating)),
span AS (
    SELECT if(min(rating) = max(rating), 0.5, 0) AS margin,
           min(rating) - margin AS low, max(rating) + margin AS high
    FROM finite HAVING count(*) > 0
), bins AS (
    SELECT bin_no::INT AS bin_no, low + (high - low) * (bin_no - 1) / 10 AS bin_low,
           if(bin_no = 10, high, low + (high - low) * bin_no / 10) AS bin_high
    FROM (SELECT *, unnest(range(1, 11)) AS bin_no FROM span)
)
SELECT bin_no, bin_low, bin_high, count(rating) AS n_ratings
FROM bins LEFT JOIN finite ON rating >= bin_low AND (rating < bin_high OR bin_no = 10)
GROUP BY ALL
