-- uses: arterial_gases, bedside_readings, therapy_episodes, vasopressor_episodes
WITH hours AS (
    SELECT icustay_id, intime, (number - 1)::INT AS hour, hour_start, least(hour_start + INTERVAL 1 HOUR, outtime) AS hour_end
    FROM (
        SELECT *, unnest(starts) AS hour_start, generate_subscripts(starts, 1) AS number
        FROM (SELECT *, range(intime, outtime, INTERVAL 1 HOUR) AS starts FROM icustays WHERE outtime > intime)
    )
), measured AS (
    SELECT icustay_id, label, charttime, value FROM bedside_readings WHERE label IN ('fio2', 'spo2', 'heart_rate', 'mean_bp')
    UNION ALL SELECT icustay_id, 'po2', charttime, po2 FROM arterial_gases WHERE po2 IS NOT NULL
), latest AS (
    SELECT icustay_id, hour, max(charttime) FILTER (label = 'po2') AS po2_time,
           arg_max(value, charttime) FILTER (label = 'po2') AS po2,
           arg_max(value, charttime) FILTER (label = 'fio2') AS fio2,
           arg_max(value, charttime) FILTER (label = 'spo2') AS spo2,
           arg_max(value, charttime) FILTER (label = 'heart_rate') AS heart_rate,
           arg_max(value, charttime) FILTER (label = 'mean_bp') AS mean_bp
    FROM hours JOIN measured USING (icustay_id) WHERE charttime >= intime AND charttime < hour_end GROUP BY ALL
), episodes AS (
    SELECT icustay_id, true AS ventilated, starttime, endtime FROM therapy_episodes WHERE therapy = 'ventilation'
    UNION ALL SELECT icustay_id, false, starttime, endtime FROM vasopressor_episodes
), covered AS (
    SELECT icustay_id, hour, sum(micros) FILTER (ventilated) AS vent, sum(micros) FILTER (NOT ventilated) AS vaso
    FROM (
        SELECT *, date_diff('microsecond', greatest(starttime, hour_start), least(endtime, hour_end)) AS micros
        FROM hours JOIN episodes USING (icustay_id)
    )
    WHERE micros > 0 GROUP BY ALL
)
SELECT icustay_id, hour, hour_start, po2, po2_time, fio2, spo2, heart_rate, mean_bp,
       coalesce(vent, 0) / 3600e6 AS vent_hours, coalesce(vaso, 0) / 3600e6 AS vaso_hours
FROM hours LEFT JOIN latest USING (icustay_id, hour) LEFT JOIN covered USING (icustay_id, hour)
