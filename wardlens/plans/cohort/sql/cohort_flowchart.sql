-- uses: selection_steps, exposure_groups
SELECT node, parent, (
           SELECT count(*) FROM selection_steps LEFT JOIN exposure_groups USING (icustay_id)
           WHERE last_step + coalesce(list_position(['hypo', 'normo', 'hyper'], hypero2), 0) BETWEEN low AND high
       ) AS n_stays
FROM (
    VALUES ('all', NULL, 0, 12), ('ineligible', 'all', 0, 5), ('eligible', 'all', 6, 12),
           ('under_18', 'ineligible', 0, 0), ('not_first_stay', 'ineligible', 1, 1), ('short_stay', 'ineligible', 2, 2),
           ('excluded_unit', 'ineligible', 3, 3), ('no_gas', 'ineligible', 4, 4), ('short_ventilation', 'ineligible', 5, 5),
           ('excluded', 'eligible', 6, 10), ('final', 'eligible', 11, 12),
           ('no_sepsis', 'excluded', 6, 6), ('no_shock', 'excluded', 7, 7), ('manual_review', 'excluded', 8, 8),
           ('no_exposure', 'excluded', 9, 9), ('hypo', 'excluded', 10, 10),
           ('normo', 'final', 11, 11), ('hyper', 'final', 12, 12)
) nodes(node, parent, low, high)
