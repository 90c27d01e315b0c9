-- Per data-call function: calls, timing, slow calls, errors and success rate.
SELECT function, count(*) AS calls,
       round_even(avg(execution_time) * 1000, 0) / 1000 AS avg_seconds,
       round_even(max(execution_time) * 1000, 0) / 1000 AS max_seconds,
       round_even(min(execution_time) * 1000, 0) / 1000 AS min_seconds,
       count(*) FILTER (WHERE execution_time > 1.0) AS slow_calls,
       count(*) FILTER (WHERE NOT ok) AS errors,
       100.0 * count(*) FILTER (WHERE ok) / count(*) AS success_rate
FROM query_log GROUP BY function
