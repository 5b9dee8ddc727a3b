-- uses: whole_analysis_cohort
WITH placed AS (
    SELECT hypero2, twavg_po2, (max(twavg_po2) OVER () - min(twavg_po2) OVER ()) / 74 AS width,
           if(width = 0, 0, ceil(twavg_po2 / width - 0.5 - 1e-8)::BIGINT) AS multiple
    FROM whole_analysis_cohort
), bins AS (
    SELECT width, min(twavg_po2) AS least, min(multiple) AS lowest,
           unnest(generate_series(min(multiple), max(multiple))) AS multiple
    FROM placed GROUP BY width
)
SELECT (multiple - lowest + 1)::INT AS bin, if(b.width = 0, least, multiple * b.width) AS center, b.width,
       count(*) FILTER (hypero2 = 'normo') AS n_normo, count(*) FILTER (hypero2 = 'hyper') AS n_hyper
FROM bins b LEFT JOIN placed USING (multiple) GROUP BY ALL
