-- uses: all_stay_features, antibiotic_infection, within_stay_po2, arterial_gases, review_merge
WITH variants(variant, antibiotics, own_gases, closed) AS (
    VALUES ('as_written', false, false, false), ('antibiotics', true, false, false),
           ('within_stay', false, true, false), ('closed_tail', false, false, true), ('all_three', true, true, true)
), samples AS (
    SELECT variant, closed, f.icustay_id, death_icu, (po2 * 1e6)::HUGEINT AS millionths,
           date_diff('microsecond', intime, charttime) AS elapsed,
           lag(elapsed) OVER (PARTITION BY variant, f.icustay_id ORDER BY charttime) AS earlier
    FROM all_stay_features f
    JOIN antibiotic_infection a USING (icustay_id)
    JOIN within_stay_po2 w USING (icustay_id)
    JOIN arterial_gases g USING (icustay_id)
    JOIN variants ON if(antibiotics, infection_antibiotic, infection) = 1 AND if(own_gases, w.abg_count, f.abg_count) > 0
    WHERE flag_include = 1 AND sofa >= 2 AND vaso_firstday = 1 AND lactate_max_firstday >= 2
      AND f.subject_id NOT IN (SELECT subject_id FROM review_merge WHERE not_sepsis = 1)
      AND po2 IS NOT NULL AND charttime >= intime
), stays AS (
    -- With halves rounded to even, a mean is above 70 or 120 exactly if it exceeds 70.005 or 120.005.
    SELECT variant, icustay_id, death_icu = 1 AS died, sum(millionths * weight) > 120005000 * sum(weight) AS exposed
    FROM (
        SELECT *, CASE WHEN earlier IS NULL THEN elapsed WHEN elapsed < 86400000000 THEN elapsed - earlier
                       WHEN closed THEN greatest(86400000000 - earlier, 0) ELSE 0 END AS weight
        FROM samples
    )
    GROUP BY ALL HAVING sum(millionths * weight) > 70005000 * sum(weight)
), cells AS (
    SELECT variant, count(*) FILTER (exposed AND died) AS a, count(*) FILTER (exposed AND NOT died) AS b,
           count(*) FILTER (NOT exposed AND died) AS c, count(*) FILTER (NOT exposed AND NOT died) AS d,
           if(least(a, b, c, d) > 0, a * d / (b * c), NULL) AS ratio,
           if(least(a, b, c, d) > 0, sqrt(1 / a + 1 / b + 1 / c + 1 / d), NULL) AS se
    FROM variants LEFT JOIN stays USING (variant) GROUP BY variant
)
SELECT variant, a AS hyper_deaths, b AS hyper_survivors, c AS normo_deaths, d AS normo_survivors, ratio,
       ratio / exp(1.959964 * se) AS low, ratio * exp(1.959964 * se) AS high,
       if(x > 30, 0, 1 - list_sum([pow(x, k + 0.5) * exp(-x - lgamma(k + 1.5)) FOR k IN range(150)])) AS p_value
FROM (SELECT *, pow(ln(ratio) / se, 2) / 2 AS x FROM cells)
