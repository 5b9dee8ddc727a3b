-- uses: arterial_gases
-- Means are rounded in whole numbers: sums are in millionths, results in hundredths.
SELECT icustay_id, abg_count, first_po2,
       sign(early_sum) * ((2 * abs(early_sum) + early_n * 10000) // nullif(early_n * 20000, 0)) / 100 AS avg_24_po2,
       min_24_po2, max_24_po2,
       sign(whole_sum) * ((2 * abs(whole_sum) + whole_n * 10000) // nullif(whole_n * 20000, 0)) / 100 AS avg_whole_po2,
       min_whole_po2, max_whole_po2
FROM (
    SELECT icustay_id, count(specimen) AS abg_count,
           first(po2 ORDER BY charttime) FILTER (po2 IS NOT NULL) AS first_po2,
           sum(millionths) FILTER (early) AS early_sum, count(po2) FILTER (early) AS early_n,
           min(po2) FILTER (early) AS min_24_po2, max(po2) FILTER (early) AS max_24_po2,
           sum(millionths) AS whole_sum, count(po2) AS whole_n, min(po2) AS min_whole_po2, max(po2) AS max_whole_po2
    FROM (
        SELECT s.icustay_id, specimen, charttime, po2, (po2 * 1e6)::HUGEINT AS millionths,
               charttime <= intime + INTERVAL 24 HOURS AS early
        FROM icustays s LEFT JOIN arterial_gases g
          ON g.icustay_id = s.icustay_id AND charttime BETWEEN intime AND coalesce(outtime, 'infinity')
    )
    GROUP BY icustay_id
)
