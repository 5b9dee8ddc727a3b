-- uses: cohort_values
WITH placed AS (
    SELECT variable, value, (max(value) OVER whole - min(value) OVER whole) / 29 AS width,
           if(width = 0, 0, ceil(value / width - 0.5 - 1e-8)::BIGINT) AS multiple
    FROM cohort_values WHERE value IS NOT NULL WINDOW whole AS (PARTITION BY variable)
), bins AS (
    SELECT variable, width, min(value) AS least, min(multiple) AS lowest,
           unnest(generate_series(min(multiple), max(multiple))) AS multiple
    FROM placed GROUP BY variable, width
)
SELECT variable, (multiple - lowest + 1)::INT AS bin, if(b.width = 0, least, multiple * b.width) AS center, b.width,
       count(value) AS n
FROM bins b LEFT JOIN placed USING (variable, multiple) GROUP BY ALL
