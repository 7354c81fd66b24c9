SELECT category_group, status AS imss_status_defense_position,
       (row_number() OVER (stratum ORDER BY sha256('2026-03:' || earner_uuid)))::INTEGER AS draw_no,
       earner_uuid, count(*) OVER stratum AS stratum_earners
FROM (
    SELECT DISTINCT category_group, status, earner_uuid
    FROM $scored_month WHERE clean AND earner_uuid IS NOT NULL
)
WINDOW stratum AS (PARTITION BY category_group, status)
QUALIFY draw_no <= 25
