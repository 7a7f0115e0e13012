WITH runs AS (
    SELECT file_id, period, kind, arrived_at,
           (strptime(period || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH + INTERVAL 14 DAY + INTERVAL 9 HOUR)::TIMESTAMP
               AS scheduled_run
    FROM export_files
)
SELECT file_id, period, kind, scheduled_run, arrived_at,
       date_diff('microsecond', scheduled_run, arrived_at) / 3600000000.0 AS hours_late
FROM runs WHERE arrived_at > scheduled_run
