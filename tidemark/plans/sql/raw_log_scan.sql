-- The zqgf folder of 2026-03-31, the day before the run date.
SELECT source_file, value FROM tslog_lines
WHERE tenant = 'zqgf' AND report_day = DATE '2026-03-31' AND value IS NOT NULL
