-- uses: bedside_readings
SELECT icustay_id, (row_number() OVER stay)::INT AS interval_num,
       if(row_number() OVER stay = 1, intime, charttime) AS starttime,
       coalesce(lead(charttime) OVER stay, outtime) AS endtime, value AS weight
FROM bedside_readings
WHERE label = 'weight' AND value > 0 AND hour >= 0 AND charttime < coalesce(outtime, 'infinity')
WINDOW stay AS (PARTITION BY icustay_id ORDER BY charttime)
