"""DuckDB statements (SQL) stating what the insight jobs return, where SQL can state it."""

from logtide.plans.log_queries_sql import REQUESTS_CTE

EVENT_DEDUP_SQL = "SELECT DISTINCT event_id, source, arrival_ts, body FROM log_events"

LAST_SUCCESS_BEFORE_ERROR_SQL = (
    f"WITH {REQUESTS_CTE},\n"
    "once AS (SELECT DISTINCT event_id, arrival_ts, request, respcode FROM requests),\n"
    "success AS (SELECT request, arrival_ts, max(event_id) AS event_id FROM once WHERE respcode LIKE '2%'"
    " GROUP BY request, arrival_ts)\n"
    "SELECT e.event_id, e.request, e.respcode, e.arrival_ts AS error_ts, s.event_id AS success_id,"
    " s.arrival_ts AS success_ts FROM (SELECT * FROM once WHERE respcode LIKE '5%') e"
    " ASOF LEFT JOIN success s ON e.request = s.request AND e.arrival_ts > s.arrival_ts")

ERROR_BURST_ALERTS_SQL = (
    f"WITH {REQUESTS_CTE},\n"
    "errors AS (SELECT DISTINCT event_id, arrival_ts AS t, ip FROM requests WHERE respcode[1] IN ('4', '5')),\n"
    "paused AS (SELECT *, t - lag(t) OVER v >= INTERVAL 10 MINUTE AS starts FROM errors"
    " WINDOW v AS (PARTITION BY ip ORDER BY t, event_id)),\n"
    "numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER"
    " (PARTITION BY ip ORDER BY t, event_id ROWS UNBOUNDED PRECEDING) AS burst FROM paused)\n"
    "SELECT ip, min(t) AS burst_start, max(t) AS burst_end, list(t ORDER BY t)[5] AS alert_ts, count(*) AS errors"
    " FROM numbered GROUP BY ip, burst HAVING count(*) >= 5")

CONVERSION_FUNNEL_SQL = (
    f"WITH {REQUESTS_CTE},\n"
    "once AS (SELECT DISTINCT event_id, arrival_ts AS t, ip, request FROM requests),\n"
    "paused AS (SELECT *, t - lag(t) OVER v >= INTERVAL 30 MINUTE AS starts FROM once"
    " WINDOW v AS (PARTITION BY ip ORDER BY t, event_id)),\n"
    "steps AS (SELECT ip, t, request, row_number() OVER v AS place, count(*) FILTER (WHERE starts) OVER v AS visit"
    " FROM paused WINDOW v AS (PARTITION BY ip ORDER BY t, event_id ROWS UNBOUNDED PRECEDING)),\n"
    "visits AS (SELECT ip, visit, date_trunc('hour', min(t)) AS hour_start FROM steps GROUP BY ip, visit),\n"
    "one AS (SELECT ip, visit, min(place) AS place FROM steps WHERE starts_with(request, '/product/') GROUP BY ip, visit),\n"
    "two AS (SELECT s.ip, s.visit, min(s.place) AS place FROM steps s JOIN one o ON s.ip = o.ip AND s.visit = o.visit"
    " AND s.place > o.place WHERE starts_with(request, '/cart') GROUP BY s.ip, s.visit),\n"
    "three AS (SELECT s.ip, s.visit, min(s.place) AS place FROM steps s JOIN two o ON s.ip = o.ip AND s.visit = o.visit"
    " AND s.place > o.place WHERE starts_with(request, '/api/v1/orders/') GROUP BY s.ip, s.visit)\n"
    "SELECT hour_start, 1 AS step, '/product/' AS prefix, count(one.place) AS visits"
    " FROM visits LEFT JOIN one USING (ip, visit) GROUP BY hour_start\n"
    "UNION ALL SELECT hour_start, 2, '/cart', count(two.place) FROM visits LEFT JOIN two USING (ip, visit) GROUP BY hour_start\n"
    "UNION ALL SELECT hour_start, 3, '/api/v1/orders/', count(three.place)"
    " FROM visits LEFT JOIN three USING (ip, visit) GROUP BY hour_start")
