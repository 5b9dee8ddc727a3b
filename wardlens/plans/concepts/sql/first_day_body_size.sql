-- uses: bedside_readings
-- Rounding is done in whole numbers: sizes are in millionths, results in hundredths.
SELECT icustay_id, ((height + 5000) // 10000) / 100 AS height_firstday,
       ((weight + 5000) // 10000) / 100 AS weight_firstday,
       ((weight * 2000000000000 + height * height) // (2 * height * height)) / 100 AS bmi_firstday
FROM icustays LEFT JOIN (
    SELECT icustay_id,
           (first(value ORDER BY charttime) FILTER (label = 'height') * 1e6)::HUGEINT AS height,
           (first(value ORDER BY charttime) FILTER (label = 'weight') * 1e6)::HUGEINT AS weight
    FROM bedside_readings WHERE value > 0 AND abs(hour) <= 24 GROUP BY icustay_id
) USING (icustay_id)
