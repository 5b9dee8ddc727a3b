-- uses: selection_steps
SELECT step, criterion,
       (SELECT count(*) FROM selection_steps WHERE last_step >= step) AS n_remaining,
       (SELECT count(*) FROM selection_steps WHERE last_step = step - 1) AS n_excluded
FROM (
    VALUES (0, 'all'), (1, 'adult'), (2, 'first_stay'), (3, 'stay_one_day'), (4, 'care_unit'), (5, 'arterial_gas'),
           (6, 'ventilation'), (7, 'sepsis'), (8, 'shock'), (9, 'review')
) steps(step, criterion)
