"""DuckDB statements (SQL) stating what the text-line and employee queries return."""

# Tokens of ``line``: trailing spaces dropped, '' for an empty line, none for
# a non-empty line of only spaces, else a split at every single space.
_TOKENS = ("CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]"
           " ELSE string_split(rtrim(line, ' '), ' ') END")

TOKENIZE_LINES_SQL = (
    f"WITH t AS (SELECT line_id, {_TOKENS} AS tokens FROM text_lines)"
    f" SELECT line_id, CAST(generate_subscripts(tokens, 1) AS INTEGER) AS pos,"
    f" unnest(tokens) AS word FROM t")

WORD_COUNT_PER_BATCH_SQL = (
    f"WITH t AS (SELECT epoch_us(arrival_ts) // 2000000 AS idx, unnest({_TOKENS}) AS word"
    f" FROM text_lines)"
    f" SELECT to_timestamp(idx * 2) AS batch_start, to_timestamp(idx * 2 + 2) AS batch_end,"
    f" word, count(*) AS count FROM t GROUP BY idx, word")

FIRST_ROWS_SQL = "SELECT id, name, age FROM emp ORDER BY id LIMIT 10"

# The streaming word count's final result equals the table form.
STREAMING_WORD_COUNT_JOB_SQL = WORD_COUNT_PER_BATCH_SQL
