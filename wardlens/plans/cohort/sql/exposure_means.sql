-- uses: weighted_samples
-- One row per stay and weighting. Rounding, halves to even, is done in whole hundredths.
WITH sums AS (
    SELECT icustay_id, weighting, count(*) AS n_samples, sum((po2 * 1e6)::HUGEINT * micros) AS top,
           nullif(sum(micros), 0) * 10000 AS bottom
    FROM weighted_samples UNPIVOT (micros FOR weighting IN (weight, closed_weight))
    GROUP BY ALL
), divided AS (
    SELECT *, abs(top) // bottom AS whole, 2 * (abs(top) % bottom) AS twice_rest FROM sums
)
SELECT icustay_id, weighting, n_samples,
       sign(top) * (whole + if(twice_rest = bottom, whole % 2, (twice_rest > bottom)::INT)) / 100 AS po2,
       CASE WHEN po2 > 120 THEN 'hyper' WHEN po2 > 70 THEN 'normo' WHEN po2 >= 0 THEN 'hypo' END AS class
FROM divided
