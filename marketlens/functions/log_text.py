"""Column expressions for parsing job logs: line endings, record types, headers and stack traces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line with this prefix starts a new record. Use "20" to match any year of the century.
RECORD_PREFIX = "2024"

PROGRESS = "progress"
ERROR = "error"
WARN = "warn"
OTHER = "other"

# Substring that identifies each record type, in order of precedence.
KIND_MARKERS = {
    PROGRESS: "Streaming query made progress",
    ERROR: "ERROR",
    WARN: "WARN",
}

# Matches the start of the log4j layout "%d{ISO8601} %-5p %c{1}:%L - %m". The timestamp is 23 characters long.
_HEADER_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} [A-Z]+ +[^ :]+:(?:\d+|\?) - "
_TIMESTAMP_LENGTH = 23
_EXCEPTION_LINE_PATTERN = (
    r"\n(?:Caused by: )?([A-Za-z0-9_$.]*(?:Exception|Error))(?=:|\n|\z)"
)


def normalize_line_endings(content: Column) -> Column:
    """Convert line endings to LF and strip the final newline; null for empty input."""
    text = F.replace(
        F.replace(content, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    return F.when(content != "", F.regexp_replace(text, r"\n\z", ""))


def classify_record(record: Column | str = "record") -> Column:
    """Classify a record by the highest-precedence marker it contains, regardless of log level."""
    matches = [
        F.when(F.contains(record, F.lit(marker)), kind)
        for kind, marker in KIND_MARKERS.items()
    ]
    return F.coalesce(*matches, F.lit(OTHER))


def extract_header_line(record: Column | str = "record") -> Column:
    """Return the record's first line if it matches the log layout, otherwise null."""
    line = F.substring_index(record, "\n", 1)
    return F.when(line.rlike(_HEADER_PATTERN), line)


def log_time(header: Column) -> Column:
    """Parse a header line's timestamp as UTC; null if the date is invalid."""
    iso_timestamp = F.translate(F.substring(header, 1, _TIMESTAMP_LENGTH), " ,", "T.")
    return F.concat(iso_timestamp, F.lit("Z")).try_cast("timestamp")


def parse_header_fields(header: Column) -> dict[str, Column]:
    """Split a header line into named fields. The layout is fixed, so substring operations are sufficient."""
    after_time = F.substr(header, F.lit(_TIMESTAMP_LENGTH + 2))
    level = F.substring_index(after_time, " ", 1)
    after_level = F.ltrim(F.substr(after_time, F.length(level) + 1))
    location = F.substring_index(after_level, " ", 1)
    return {
        "log_time": log_time(header),
        "level": level,
        "logger": F.substring_index(location, ":", 1),
        "code_line": F.nullif(
            F.substring_index(location, ":", -1), F.lit("?")
        ).try_cast("int"),
        "message": F.substr(after_level, F.length(location) + len(" - ") + 1),
    }


def extract_exception_chain(record: Column | str = "record") -> Column:
    """Extract exception class names from a record's stack trace, from the outermost to the root cause."""
    return F.regexp_extract_all(record, F.lit(_EXCEPTION_LINE_PATTERN), 1)
