SELECT *, date_diff('microsecond', lag(charttime) OVER series, charttime) / 3600e6 AS gap_hours,
       valuenum - lag(valuenum) OVER series AS change
FROM (
    SELECT subject_id, itemid, charttime, max(valuenum) AS valuenum
    FROM labevents WHERE charttime IS NOT NULL AND isfinite(valuenum) GROUP BY ALL
)
WINDOW series AS (PARTITION BY subject_id, itemid ORDER BY charttime)
