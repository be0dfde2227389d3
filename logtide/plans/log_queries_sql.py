"""DuckDB statements (SQL) stating what the log queries return.

Each constant is one self-contained statement over tables registered under
their own names (``log_events``, ...). Tests run them in DuckDB on small
tables and compare with the Spark queries. They spell out the semantics
independently of the Spark plans:

* bodies are decoded as UTF-8 with U+FFFD per maximal invalid subpart, by
  tokenizing the body's hex digits into valid sequences, truncated sequences
  and stray bytes;
* the access-log grammar is written with explicit Java whitespace classes,
  since DuckDB's ``\\s`` lacks the vertical tab.
"""

# One valid UTF-8 sequence, in hex digits.
_UTF8_VALID = ("[0-7][0-9A-F]"
               "|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
               "|E0[AB][0-9A-F][89AB][0-9A-F]"
               "|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]"
               "|ED[89][0-9A-F][89AB][0-9A-F]"
               "|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]"
               "|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
               "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]")
# A valid sequence cut short: one maximal subpart, replaced by one U+FFFD.
_UTF8_TRUNCATED = ("E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]"
                   "|F0(?:9[0-9A-F]|[AB][0-9A-F])(?:[89AB][0-9A-F])?"
                   "|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?"
                   "|F48[0-9A-F](?:[89AB][0-9A-F])?")


def decode_utf8_sql(blob: str) -> str:
    """DuckDB expression decoding ``blob`` with U+FFFD replacement."""
    return (f"coalesce(try(decode({blob})), decode(unhex(array_to_string(list_transform("
            f"regexp_extract_all(hex({blob}), '(?:{_UTF8_VALID}|{_UTF8_TRUNCATED}|[0-9A-F]{{2}})'),"
            f" lambda t: CASE WHEN regexp_full_match(t, '{_UTF8_VALID}') THEN t"
            f" ELSE 'EFBFBD' END), ''))))")


_WS = r"[ \t\n\x0B\f\r]"
_NWS = r"[^ \t\n\x0B\f\r]"
# The access-log grammar with Java's whitespace classes spelt out.
LOG_PATTERN_SQL = (f"^({_NWS}+) ({_NWS}+) ({_NWS}+) \\[([0-9A-Za-z_:/]+{_WS}[+\\-][0-9]{{4}})\\]"
                   f" \"({_NWS}+) ({_NWS}+) ({_NWS}+)\" ([0-9]{{3}}) ({_NWS}+)")

_FIELDS = "['ip', 'client', 'user', 'date', 'method', 'request', 'protocol', 'respcode', 'size']"

DECODED_EVENTS_CTE = (f"decoded AS (SELECT event_id, source, arrival_ts, {decode_utf8_sql('body')}"
                      f" AS line FROM log_events)")

REQUESTS_CTE = (DECODED_EVENTS_CTE + ",\n"
                f"matched AS (SELECT event_id, source, arrival_ts,"
                f" regexp_extract(line, '{LOG_PATTERN_SQL}', {_FIELDS}) AS f FROM decoded"
                f" WHERE regexp_matches(line, '{LOG_PATTERN_SQL}')),\n"
                "requests AS (SELECT event_id, source, arrival_ts, f.ip AS ip, f.client AS client,"
                " f.user AS \"user\", f.date AS \"date\", f.method AS method, f.request AS request,"
                " f.protocol AS protocol, f.respcode AS respcode, f.size AS size FROM matched)")


def _batch(seconds: int, ts: str = "arrival_ts") -> str:
    return f"(epoch_us({ts}) // {seconds * 1_000_000})"


def _zero_filled(counts_cte: str, value: str, seconds: int) -> str:
    return (f"WITH {counts_cte},\n"
            f"grid AS (SELECT unnest(range((SELECT min(idx) FROM c), (SELECT max(idx) FROM c) + 1))"
            f" AS idx)\n"
            f"SELECT to_timestamp(g.idx * {seconds}) AS batch_start,"
            f" to_timestamp(g.idx * {seconds} + {seconds}) AS batch_end,"
            f" CAST(coalesce(c.n, 0) AS BIGINT) AS {value} FROM grid g LEFT JOIN c USING (idx)")


TUMBLING_BATCHES_SQL = (
    f"SELECT event_id, arrival_ts, to_timestamp({_batch(10)} * 10) AS batch_start,"
    f" to_timestamp({_batch(10)} * 10 + 10) AS batch_end FROM log_events")

EVENT_COUNT_PER_BATCH_SQL = _zero_filled(
    f"c AS (SELECT {_batch(2)} AS idx, count(*) AS n FROM log_events GROUP BY 1)", "events", 2)

DECODE_EVENT_BODY_SQL = f"WITH {DECODED_EVENTS_CTE} SELECT event_id, source, line FROM decoded"

PARSE_ACCESS_LOG_SQL = (f"WITH {REQUESTS_CTE} SELECT event_id, ip, client, \"user\", \"date\","
                        f" method, request, protocol, respcode, size FROM requests")

REJECT_MALFORMED_LINES_SQL = (f"WITH {DECODED_EVENTS_CTE} SELECT event_id, source, arrival_ts, line"
                              f" FROM decoded WHERE NOT regexp_matches(line, '{LOG_PATTERN_SQL}')")

TYPED_LOG_COLUMNS_SQL = (
    f"WITH {REQUESTS_CTE} SELECT event_id, \"date\","
    f" try_strptime(\"date\", '%d/%b/%Y:%H:%M:%S %z') AS event_ts, size,"
    f" CASE WHEN regexp_full_match(size, '[0-9]+') THEN try_cast(size AS BIGINT) END AS size_bytes"
    f" FROM requests")

FLATTEN_LOG_FIELDS_SQL = (
    f"WITH {REQUESTS_CTE} SELECT event_id,"
    f" unnest(['IP', 'client', 'user', 'date', 'method', 'request', 'protocol', 'respcode',"
    f" 'size']) AS key,"
    f" unnest([ip, client, \"user\", \"date\", method, request, protocol, respcode, size])"
    f" AS value FROM requests")

SELECT_LOG_FIELD_SQL = (
    f"WITH long_view AS ({FLATTEN_LOG_FIELDS_SQL})"
    f" SELECT value, CAST(1 AS INTEGER) AS one FROM long_view WHERE contains(key, 'request')")

FILTER_GET_REQUESTS_SQL = (f"WITH {REQUESTS_CTE} SELECT event_id, arrival_ts, method, request"
                           f" FROM requests WHERE contains(method, 'GET')")

GET_COUNT_PER_BATCH_SQL = _zero_filled(
    f"{REQUESTS_CTE},\nc AS (SELECT {_batch(10)} AS idx,"
    f" count(*) FILTER (WHERE contains(method, 'GET')) AS n FROM requests GROUP BY 1)",
    "get_requests", 10)


def _key_counts(key: str, value: str) -> str:
    return (f"WITH {REQUESTS_CTE} SELECT to_timestamp({_batch(10)} * 10) AS batch_start,"
            f" to_timestamp({_batch(10)} * 10 + 10) AS batch_end, {key},"
            f" count(*) AS {value} FROM requests GROUP BY 1, 2, 3")


URL_HITS_PER_BATCH_SQL = _key_counts("request", "hits")
METHOD_COUNT_PER_BATCH_SQL = _key_counts("method", "requests")

RUNNING_METHOD_TOTALS_SQL = (
    f"WITH {REQUESTS_CTE},\n"
    f"per AS (SELECT {_batch(10)} AS idx, method, count(*) AS n FROM requests GROUP BY 1, 2),\n"
    f"grid AS (SELECT unnest(range(min(idx), max(idx) + 1)) AS idx FROM per),\n"
    f"firsts AS (SELECT method, min(idx) AS first_idx FROM per GROUP BY method)\n"
    f"SELECT to_timestamp(g.idx * 10) AS batch_start, m.method,"
    f" CAST(sum(coalesce(p.n, 0)) OVER (PARTITION BY m.method ORDER BY g.idx) AS BIGINT) AS total"
    f" FROM grid g JOIN firsts m ON g.idx >= m.first_idx"
    f" LEFT JOIN per p ON p.idx = g.idx AND p.method = m.method")

SLIDING_WINDOW_ROWS_SQL = (
    f"SELECT event_id, to_timestamp({_batch(20)} * 20 - k * 20) AS window_start,"
    f" to_timestamp({_batch(20)} * 20 - k * 20 + 40) AS window_end"
    f" FROM log_events, (SELECT unnest([0, 1]) AS k)")


def _status_counts(offset: int = 0, source: str = f"WITH {REQUESTS_CTE}") -> str:
    start = (f"(({offset} + ((epoch_us(arrival_ts) - {offset * 1_000_000}) // 20000000) * 20)"
             f" - k * 20)")
    return (f"{source} SELECT to_timestamp({start}) AS window_start,"
            f" to_timestamp({start} + 40) AS window_end, respcode, count(*) AS requests"
            f" FROM requests, (SELECT unnest([0, 1]) AS k) GROUP BY 1, 2, 3")


STATUS_COUNTS_WINDOW_SQL = _status_counts()
STATUS_COUNTS_WINDOW_OFFSET_SQL = _status_counts(10)

STATUS_GROUPS_WINDOW_SQL = (
    f"WITH {REQUESTS_CTE} SELECT to_timestamp({_batch(20)} * 20 - k * 20) AS window_start,"
    f" to_timestamp({_batch(20)} * 20 - k * 20 + 40) AS window_end, respcode,"
    f" list(CAST(1 AS INTEGER)) AS ones FROM requests, (SELECT unnest([0, 1]) AS k)"
    f" GROUP BY 1, 2, 3")

LOG_RECORD_MAP_SQL = (
    f"WITH {REQUESTS_CTE} SELECT event_id, MAP {{'IP': ip, 'client': client, 'user': \"user\","
    f" 'date': \"date\", 'method': method, 'request': request, 'protocol': protocol,"
    f" 'respcode': respcode, 'size': size}} AS record FROM requests")

# Streaming forms: their final results, stated as tables.

EVENT_COUNT_STREAM_SQL = (
    f"SELECT to_timestamp({_batch(2)} * 2) AS batch_start,"
    f" to_timestamp({_batch(2)} * 2 + 2) AS batch_end, count(*) AS events"
    f" FROM log_events GROUP BY 1, 2")

GET_COUNT_STREAM_SQL = (
    f"WITH {REQUESTS_CTE} SELECT to_timestamp({_batch(10)} * 10) AS batch_start,"
    f" to_timestamp({_batch(10)} * 10 + 10) AS batch_end,"
    f" count(*) FILTER (WHERE contains(method, 'GET')) AS get_requests FROM requests GROUP BY 1, 2")

BATCH_DUMP_SINK_SQL = (
    f"WITH {REQUESTS_CTE} SELECT to_timestamp({_batch(10)} * 10) AS batch_start, event_id,"
    f" unnest(['IP', 'client', 'user', 'date', 'method', 'request', 'protocol', 'respcode',"
    f" 'size']) AS key,"
    f" unnest([ip, client, \"user\", \"date\", method, request, protocol, respcode, size])"
    f" AS value FROM requests")

LOG_ARCHIVE_JOB_SQL = (
    f"WITH {DECODED_EVENTS_CTE} SELECT source,"
    f" CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS line"
    f" FROM decoded")

CHECKPOINTED_TOTALS_SQL = (
    f"WITH {REQUESTS_CTE} SELECT method, count(*) AS total FROM requests GROUP BY method")

ACCESS_LOG_ANALYTICS_JOB_SQL = (
    f"WITH {REQUESTS_CTE},\n"
    f"b AS (SELECT *, {_batch(10)} AS idx FROM requests),\n"
    f"per AS (SELECT idx, method, count(*) AS n FROM b GROUP BY 1, 2),\n"
    f"occupied AS (SELECT DISTINCT idx FROM b),\n"
    f"firsts AS (SELECT method, min(idx) AS first_idx FROM per GROUP BY method),\n"
    f"totals AS (SELECT o.idx, m.method, sum(coalesce(p.n, 0)) OVER"
    f" (PARTITION BY m.method ORDER BY o.idx) AS total FROM occupied o"
    f" JOIN firsts m ON o.idx >= m.first_idx LEFT JOIN per p ON p.idx = o.idx AND p.method = m.method)\n"
    f"SELECT 'get_count' AS report, to_timestamp(idx * 10) AS window_start,"
    f" to_timestamp(idx * 10 + 10) AS window_end, NULL::VARCHAR AS key,"
    f" count(*) FILTER (WHERE contains(method, 'GET')) AS value FROM b GROUP BY idx\n"
    f"UNION ALL SELECT 'url_hits', to_timestamp(idx * 10), to_timestamp(idx * 10 + 10), request,"
    f" count(*) FROM b GROUP BY idx, request\n"
    f"UNION ALL SELECT 'method_count', to_timestamp(idx * 10), to_timestamp(idx * 10 + 10), method,"
    f" count(*) FROM b GROUP BY idx, method\n"
    f"UNION ALL SELECT 'status_count', to_timestamp({_batch(20)} * 20 - k * 20),"
    f" to_timestamp({_batch(20)} * 20 - k * 20 + 40), respcode, count(*)"
    f" FROM b, (SELECT unnest([0, 1]) AS k) GROUP BY 2, 3, 4\n"
    f"UNION ALL SELECT 'method_total', to_timestamp(idx * 10), to_timestamp(idx * 10 + 10), method,"
    f" CAST(total AS BIGINT) FROM totals")

BYTES_SERVED_PER_BATCH_SQL = (
    f"WITH {REQUESTS_CTE} SELECT to_timestamp({_batch(10)} * 10) AS batch_start,"
    f" to_timestamp({_batch(10)} * 10 + 10) AS batch_end, source, count(*) AS requests,"
    f" CAST(coalesce(sum(CASE WHEN regexp_full_match(size, '[0-9]+')"
    f" THEN try_cast(size AS BIGINT) END), 0) AS BIGINT) AS bytes"
    f" FROM requests GROUP BY 1, 2, 3")

STATUS_CLASS_SHARE_WINDOW_SQL = (
    f"WITH {REQUESTS_CTE} SELECT to_timestamp({_batch(20)} * 20 - k * 20) AS window_start,"
    f" to_timestamp({_batch(20)} * 20 - k * 20 + 40) AS window_end, count(*) AS requests,"
    f" count(*) FILTER (WHERE left(respcode, 1) = '2') / count(*) AS share_2xx,"
    f" count(*) FILTER (WHERE left(respcode, 1) = '3') / count(*) AS share_3xx,"
    f" count(*) FILTER (WHERE left(respcode, 1) = '4') / count(*) AS share_4xx,"
    f" count(*) FILTER (WHERE left(respcode, 1) = '5') / count(*) AS share_5xx,"
    f" count(*) FILTER (WHERE left(respcode, 1) NOT IN ('2', '3', '4', '5')) / count(*)"
    f" AS share_other FROM requests, (SELECT unnest([0, 1]) AS k) GROUP BY 1, 2")

LATE_LOG_LINES_SQL = (
    f"WITH {REQUESTS_CTE},\n"
    f"dated AS (SELECT source, arrival_ts,"
    f" floor(epoch(arrival_ts))::BIGINT"
    f" - floor(epoch(try_strptime(\"date\", '%d/%b/%Y:%H:%M:%S %z')))::BIGINT"
    f" AS lag FROM requests WHERE try_strptime(\"date\", '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL)\n"
    f"SELECT to_timestamp({_batch(3600)} * 3600) AS hour_start, source, count(*) AS requests,"
    f" count(*) FILTER (WHERE lag > 600) AS late_requests, max(lag) AS max_lag_seconds"
    f" FROM dated GROUP BY 1, 2")
