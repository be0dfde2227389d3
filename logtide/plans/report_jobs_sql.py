"""DuckDB statements (SQL) stating what the report jobs return."""

from logtide.plans.log_queries_sql import DECODED_EVENTS_CTE, LOG_PATTERN_SQL, REQUESTS_CTE
from logtide.plans.text_queries_sql import TOKENIZE_LINES_SQL

TRAFFIC_REPORT_SQL = (
    f"WITH {REQUESTS_CTE},\n"
    "once AS (SELECT DISTINCT event_id, source, date_trunc('hour', arrival_ts) AS hour_start, ip, respcode,"
    " CASE WHEN regexp_full_match(size, '[0-9]+') THEN try_cast(size AS BIGINT) END AS n FROM requests)\n"
    "SELECT hour_start, source, count(*) AS requests, count(DISTINCT ip) AS visitors,"
    " CAST(coalesce(sum(n), 0) AS DECIMAL(38, 0)) AS bytes,"
    " count(*) FILTER (WHERE respcode LIKE '4%') AS client_errors,"
    " count(*) FILTER (WHERE respcode LIKE '5%') AS server_errors"
    " FROM once GROUP BY CUBE (hour_start, source)")

REFERRING_SITES_SQL = (
    f"WITH {DECODED_EVENTS_CTE},\n"
    f"once AS (SELECT DISTINCT event_id, regexp_extract(line, '{LOG_PATTERN_SQL} \"([^\"]*)\"',"
    " ['ip', 'client', 'user', 'date', 'method', 'request', 'protocol', 'respcode', 'size', 'referer']) AS f"
    " FROM decoded),\n"
    "visits AS (SELECT f.ip AS ip, split_part(f.request, '?', 1) AS page, translate(regexp_extract(f.referer,"
    " '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',"
    " 'abcdefghijklmnopqrstuvwxyz') AS site FROM once)\n"
    "SELECT site, page, count(*) AS requests, count(DISTINCT ip) AS visitors FROM visits"
    " WHERE site <> '' GROUP BY site, page")

FEED_DELIVERY_AUDIT_SQL = (
    f"WITH {DECODED_EVENTS_CTE},\n"
    "sources AS (SELECT source FROM log_events UNION SELECT source FROM feeds),\n"
    "times AS (SELECT source, arrival_ts AS t FROM log_events UNION SELECT source, t FROM sources,"
    " (SELECT min(arrival_ts) AS t FROM log_events UNION SELECT max(arrival_ts) FROM log_events)),\n"
    "gaps AS (SELECT source, lag(t) OVER (PARTITION BY source ORDER BY t) AS silence_start,"
    " t AS silence_end FROM times),\n"
    "longest AS (SELECT * FROM gaps WHERE silence_start IS NOT NULL QUALIFY row_number() OVER"
    " (PARTITION BY source ORDER BY silence_end - silence_start DESC, silence_start) = 1),\n"
    "counts AS (SELECT source, count(*) AS events, count(*) - count(DISTINCT event_id) AS copies,"
    f" count(*) FILTER (WHERE NOT regexp_matches(line, '{LOG_PATTERN_SQL}')) AS unparsable"
    " FROM decoded GROUP BY source)\n"
    "SELECT source, host, port, coalesce(events, 0), coalesce(copies, 0), coalesce(unparsable, 0),"
    " silence_start, silence_end FROM sources LEFT JOIN feeds USING (source)"
    " LEFT JOIN counts USING (source) LEFT JOIN longest USING (source)")

TRENDING_WORDS_SQL = (
    f"WITH tokens AS ({TOKENIZE_LINES_SQL}),\n"
    "hourly AS (SELECT date_trunc('hour', arrival_ts) AS hour_start, word, count(*) AS n"
    " FROM tokens JOIN text_lines USING (line_id) WHERE word <> '' GROUP BY 1, 2),\n"
    "rises AS (SELECT h.hour_start, h.word, h.n, h.n - coalesce(b.n, 0) AS rise FROM hourly h LEFT JOIN hourly b"
    " ON b.word = h.word AND b.hour_start = h.hour_start - INTERVAL 1 HOUR)\n"
    "SELECT hour_start, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY rise DESC, word) AS INTEGER) AS rank,"
    " word, n AS count, rise FROM rises WHERE rise > 0 QUALIFY rank <= 10")

VISITOR_SESSIONS_SQL = (
    f"WITH {REQUESTS_CTE},\n"
    "once AS (SELECT DISTINCT event_id, arrival_ts, ip, request FROM requests),\n"
    "paused AS (SELECT *, arrival_ts - lag(arrival_ts) OVER v >= INTERVAL 30 MINUTE AS starts FROM once"
    " WINDOW v AS (PARTITION BY ip ORDER BY arrival_ts, event_id)),\n"
    "numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER"
    " (PARTITION BY ip ORDER BY arrival_ts, event_id ROWS UNBOUNDED PRECEDING) AS visit FROM paused)\n"
    "SELECT ip, min(arrival_ts) AS visit_start, max(arrival_ts) AS visit_end, count(*) AS requests,"
    " first(request ORDER BY arrival_ts, event_id) AS entry_request,"
    " last(request ORDER BY arrival_ts, event_id) AS exit_request FROM numbered GROUP BY ip, visit")
