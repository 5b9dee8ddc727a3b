-- uses: stay_details, mortality_flags
WITH scored AS (
    SELECT * FROM (
        SELECT los_icu, death_icu, sofa, sapsii, apsiii
        FROM icustays JOIN stay_details USING (icustay_id) JOIN mortality_flags USING (icustay_id) WHERE los_icu >= 0
    ) UNPIVOT (points FOR score IN (sofa, sapsii, apsiii))
), pairs AS (
    SELECT score, sign(d.points - o.points) AS lead
    FROM scored d JOIN scored o USING (score)
    WHERE d.death_icu = 1 AND (o.los_icu > d.los_icu OR o.los_icu = d.los_icu AND o.death_icu = 0)
)
SELECT score, (SELECT count(*) FROM scored WHERE scored.score = scores.score) AS n_stays,
       count(*) FILTER (lead = 1) AS concordant, count(*) FILTER (lead = -1) AS discordant,
       count(*) FILTER (lead = 0) AS tied, avg((lead + 1) / 2) AS concordance
FROM (VALUES ('sofa'), ('sapsii'), ('apsiii')) scores(score) LEFT JOIN pairs USING (score)
GROUP BY score
