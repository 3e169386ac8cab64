WITH counted AS (
    SELECT reason_label, count(*) AS stops, count(DISTINCT equipment_id) AS machines FROM stage_reasons GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS row_no, sum(stops) OVER ranking / sum(stops) OVER () AS cumulative_share
FROM counted
WINDOW ranking AS (ORDER BY stops DESC, reason_label)
