-- uses: arterial_gases, bedside_readings
SELECT icustay_id, charttime, po2, coalesce(own, charted) AS fio2,
       CASE WHEN own IS NOT NULL THEN 'gas' WHEN charted IS NOT NULL THEN 'chart' END AS fio2_source,
       100 * po2 / coalesce(own, charted) AS pao2fio2
FROM (
    SELECT g.icustay_id, g.charttime, g.po2, if(g.fio2 BETWEEN 21 AND 100, g.fio2, NULL) AS own,
           arg_max(r.value, r.charttime) AS charted
    FROM arterial_gases g
    JOIN icustays s ON s.icustay_id = g.icustay_id
    LEFT JOIN (SELECT * FROM bedside_readings WHERE label = 'fio2' AND value BETWEEN 21 AND 100) r
      ON r.icustay_id = g.icustay_id AND r.charttime BETWEEN g.charttime - INTERVAL 4 HOURS AND g.charttime
    WHERE g.po2 IS NOT NULL AND date_diff('microsecond', s.intime, g.charttime) / 3600e6 BETWEEN -6 AND 24
    GROUP BY ALL
)
