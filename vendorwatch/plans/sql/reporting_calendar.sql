WITH d AS (SELECT DISTINCT date_kpi AS as_of FROM kpi_snapshots WHERE date_kpi IS NOT NULL),
a AS (SELECT as_of, CAST(as_of - INTERVAL (dayofweek(as_of) - 1) DAY AS DATE) AS anchor_monday FROM d)
SELECT as_of, anchor_monday,
       CAST(anchor_monday - INTERVAL 7 DAY AS DATE) AS prev_week_monday,
       CAST(anchor_monday - INTERVAL 1 DAY AS DATE) AS prev_week_sunday,
       strftime(anchor_monday - INTERVAL 7 DAY, '%Y-%m-%d') || ' to ' || strftime(anchor_monday - INTERVAL 1 DAY, '%Y-%m-%d') AS time_period,
       'Week ' || CAST(datediff('day', DATE '2025-03-10', anchor_monday) // 7 + 1 AS VARCHAR) AS week_number,
       isodow(as_of) = 1 AS is_monday
FROM a
