SELECT measure, count(*) FILTER (catalogue != 0) AS n_kept,
       count(*) FILTER (NOT false_match AND catalogue IS NULL) AS n_null,
       count(*) FILTER (catalogue = 0 AND page != 0) AS n_filled,
       count(*) FILTER (catalogue = 0) - n_filled AS n_unfilled,
       count(*) FILTER (known) AS n_both,
       nullif(corr(page, catalogue) FILTER (known), 'nan'::DOUBLE) AS correlation,
       median(page / catalogue) FILTER (known) AS median_ratio
FROM (VALUES ('runtime'), ('budget'), ('revenue')) AS measures(measure)
LEFT JOIN (SELECT *, page > 0 AND catalogue > 0 AS known
           FROM {{measure_values}} WHERE NOT false_match) USING (measure)
GROUP BY measure
