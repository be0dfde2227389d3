"""Column expressions shared by the operators."""

from logtide.functions.access_log import (
    FIELDS,
    LOG_PATTERN,
    RECORD_KEYS,
    event_time,
    log_fields,
    matches_log_grammar,
    size_in_bytes,
)
from logtide.functions.text import decode_text, split_tokens, strip_final_cr

__all__ = [
    "FIELDS", "LOG_PATTERN", "RECORD_KEYS", "decode_text", "event_time", "log_fields",
    "matches_log_grammar", "size_in_bytes", "split_tokens", "strip_final_cr",
]
