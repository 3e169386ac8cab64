SELECT * EXCLUDE (entered_at, left_at),
       CASE
           WHEN stage_1_ms >= wait_ms AND stage_1_ms >= stage_2_ms THEN 'stage_1'
           WHEN wait_ms >= stage_2_ms THEN 'wait'
           ELSE 'stage_2'
       END AS slowest_step
FROM finished_products
