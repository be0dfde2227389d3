"""logtide: web-server access logs and free text as Spark DataFrame jobs.

The package turns raw log events, typed text lines and stored text files into
parsed requests, per-interval counts, running totals and sliding-window
statistics, over tables and Structured Streaming alike. Everything is built
from built-in column expressions so Catalyst plans it and whole-stage codegen
runs it.

Layout:
    functions/  column expressions (byte decoding, the access-log grammar,
                tokenizing)
    operators/  DataFrame -> DataFrame steps (parse, windows, counts, sketches)
    sources/    table, file, relational (JDBC) and stream readers
    streaming/  stream sinks and stateful stream queries
    plans/      end-to-end jobs and the named queries over a table folder
"""

__version__ = "0.1.0"
