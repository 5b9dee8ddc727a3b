SELECT subject_id, charttime, texts[50800] AS specimen,
       numbers[50801] AS aa_gradient, numbers[50802] AS base_excess, numbers[50803] AS hco3,
       numbers[50804] AS total_co2, numbers[50805] AS carboxy_hb, numbers[50806] AS chloride,
       texts[50807] AS comments, numbers[50808] AS calcium, numbers[50809] AS glucose,
       numbers[50810] AS hematocrit, numbers[50811] AS hb, numbers[50812] AS intubated,
       numbers[50813] AS lactate, numbers[50814] AS met_hb, numbers[50815] AS o2_flow,
       numbers[50816] AS fio2, numbers[50818] AS pco2, numbers[50819] AS peep, numbers[50820] AS ph,
       numbers[50821] AS po2, numbers[50822] AS potassium, numbers[50823] AS required_o2,
       numbers[50824] AS sodium, numbers[50825] AS temperature, numbers[50826] AS tidal_volume,
       numbers[50827] AS ventilation_rate, numbers[50828] AS ventilator, n_results
FROM (
    SELECT subject_id, charttime, sum(n)::BIGINT AS n_results,
           map_from_entries(list((itemid, text))) AS texts, map_from_entries(list((itemid, number))) AS numbers
    FROM (
        SELECT subject_id, charttime, itemid, count(DISTINCT row_id) AS n,
               max(value) AS text, max(valuenum) FILTER (isfinite(valuenum)) AS number
        FROM labevents WHERE itemid >= 50800 AND itemid <= 50828 GROUP BY ALL
    )
    GROUP BY ALL
)
