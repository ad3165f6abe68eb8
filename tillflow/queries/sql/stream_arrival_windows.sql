SELECT time_bucket(INTERVAL 6 HOURS, landed_at) - to_hours(hours_back) AS window_start,
       window_start + INTERVAL 24 HOURS AS window_end, count(*) AS record_count,
       count(*) FILTER (NOT complete) AS incomplete_count,
       count(*) FILTER (parsed_status = 'CANCELLED') AS cancelled_count
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM parsed_order_records)
GROUP BY window_start
