"""DuckDB statements for the queries over stored job logs."""

from marketlens.plans.shared_sql import (
    ALERT_DIGESTS,
    FILE_LINES,
    STORED_RECORDS,
    STORED_REPORTS,
    integer_at,
    number_at,
    text_at,
)

_DURATIONS = ", ".join(
    f"{integer_at('report', f'durationMs.{phase}', 'BIGINT')} AS duration_{phase}"
    for phase in (
        "addBatch commitOffsets getBatch latestOffset queryPlanning triggerExecution walCommit"
    ).split()
)

LOG_FILE_LINES = f"SELECT * FROM {FILE_LINES}"

LOG_RECORDS = f"""
WITH {STORED_RECORDS}
SELECT file, first_line, row_number() OVER (PARTITION BY file ORDER BY first_line) AS record_no,
    line_count, kind, record
FROM records"""

LOG_HEADERS = f"""
WITH {STORED_RECORDS}
SELECT file, first_line, has_header, log_time, header.level AS level, header.logger AS logger,
    try_cast(header.code_line AS INTEGER) AS code_line, header.message AS message
FROM records"""

ERROR_FEED = f"""
WITH {STORED_RECORDS}
SELECT file, first_line, row_number() OVER (PARTITION BY file ORDER BY first_line) - 1 AS position,
    record
FROM records WHERE kind = 'error'"""

WARN_FEED = f"""
WITH {STORED_RECORDS}
SELECT file, first_line, row_number() OVER (PARTITION BY file ORDER BY first_line) - 1 AS position,
    record
FROM records WHERE kind = 'warn'"""

ALERT_DIGEST = f"WITH {STORED_RECORDS} {ALERT_DIGESTS}"

PARSE_PROGRESS = f"""
WITH {STORED_REPORTS}
SELECT file, first_line, query_id AS id, run_id AS runId, batch_id AS batchId, timestamp
FROM reports"""

BATCH_METRICS = f"""
WITH {STORED_REPORTS}
SELECT file, first_line, timestamp, input_rows AS numInputRows,
    {number_at("report", "inputRowsPerSecond")} AS inputRowsPerSecond,
    {number_at("report", "processedRowsPerSecond")} AS processedRowsPerSecond, {_DURATIONS}
FROM reports"""

SOURCE_METRICS = f"""
WITH {STORED_REPORTS}
SELECT file, first_line, {text_at("report", "sources[0].description")} AS description,
    start_offset AS startOffset, end_offset AS endOffset, latest_offset AS latestOffset,
    {integer_at("report", "sources[0].numInputRows", "BIGINT")} AS numInputRows,
    {number_at("report", "sources[0].inputRowsPerSecond")} AS inputRowsPerSecond,
    {number_at("report", "sources[0].processedRowsPerSecond")} AS processedRowsPerSecond,
    avg_lag AS avgOffsetsBehindLatest, max_lag AS maxOffsetsBehindLatest,
    min_lag AS minOffsetsBehindLatest
FROM reports"""

SOURCE_OFFSETS_ALL = f"""
WITH {STORED_REPORTS},
sources AS (
    SELECT file, first_line, json_extract(report, '$.sources[*]') AS listed,
        generate_subscripts(listed, 1) - 1 AS source_pos, unnest(listed) AS source
    FROM reports),
edges AS (SELECT *, unnest(['startOffset', 'endOffset', 'latestOffset']) AS edge FROM sources),
topics AS (SELECT *, unnest(json_keys(source, '/' || edge)) AS topic FROM edges),
partitions AS (
    SELECT *, unnest(json_keys(source, '/' || edge || '/' || topic)) AS partition_id FROM topics),
offsets AS (
    SELECT *, try_cast(json_extract_string(source, '/' || edge || '/' || topic || '/' || partition_id)
        AS BIGINT) AS found
    FROM partitions)
SELECT file, first_line, source_pos::INTEGER AS source_pos, topic, partition_id,
    max(found) FILTER (edge = 'startOffset') AS start_offset,
    max(found) FILTER (edge = 'endOffset') AS end_offset,
    max(found) FILTER (edge = 'latestOffset') AS latest_offset,
    end_offset - start_offset AS consumed, latest_offset - end_offset AS backlog
FROM offsets GROUP BY 1, 2, 3, 4, 5"""

LOG_LEVEL_ROLLUP = f"""
WITH {STORED_RECORDS},
dated AS (
    SELECT *, date_trunc('hour', log_time) AS hour, header.level AS level, header.logger AS logger
    FROM records WHERE log_time IS NOT NULL)
SELECT (3 - bit_count(grouping(hour, level, logger)))::INTEGER AS depth, hour, level, logger,
    count(*) AS records, coalesce(sum(line_count), 0)::BIGINT AS lines,
    count(*) FILTER (kind = 'error') AS errors, count(*) FILTER (kind = 'warn') AS warnings
FROM dated GROUP BY ROLLUP (hour, level, logger)"""

EXCEPTION_SUMMARY = f"""
WITH {STORED_RECORDS},
chains AS (
    SELECT *, list_filter(
        list_transform(string_split(record, chr(10))[2:], lambda line: regexp_extract(
            line, '^(?:Caused by: )?([A-Za-z0-9_$.]*(?:Exception|Error))(?::|$)', 1)),
        lambda name: name <> '') AS chain
    FROM records WHERE kind = 'error')
SELECT chain[1] AS exception, chain[-1] AS root_cause, count(*) AS records,
    count(DISTINCT file) AS files, min(log_time) AS first_time, max(log_time) AS last_time
FROM chains GROUP BY 1, 2"""

QUERY_HEALTH = f"""
WITH {STORED_REPORTS}
SELECT file, query_id, count(*) AS reports, count(DISTINCT run_id) AS runs,
    count(*) FILTER (input_rows = 0) AS idle_reports, sum(input_rows)::BIGINT AS input_rows,
    avg(ms) AS mean_ms, max(ms) AS max_ms,
    (list(ms ORDER BY ms) FILTER (ms IS NOT NULL))[(95 * count(ms) + 99) // 100] AS p95_ms,
    1000 * sum(input_rows) FILTER (ms IS NOT NULL)
        / nullif(sum(ms) FILTER (input_rows IS NOT NULL), 0) AS rows_per_second,
    max(max_lag) AS max_lag
FROM reports GROUP BY file, query_id"""

BATCH_PHASE_BREAKDOWN = f"""
WITH {STORED_REPORTS},
phases AS (
    SELECT file, query_id, phase,
        try_cast(json_extract_string(report, '/durationMs/' || phase) AS BIGINT) AS spent
    FROM (SELECT *, unnest(json_keys(report, '$.durationMs')) AS phase FROM reports))
SELECT file, query_id, phase, count(*) AS reports, sum(spent)::BIGINT AS total_ms,
    max(spent) AS max_ms,
    sum(spent) / nullif(sum(sum(spent)) OVER (PARTITION BY file, query_id), 0) AS share
FROM phases WHERE phase <> 'triggerExecution' AND spent IS NOT NULL
GROUP BY file, query_id, phase"""

BATCH_DURATION_MODEL = f"""
WITH {STORED_REPORTS},
sums AS (
    SELECT file, query_id, count(*) AS batches, avg(input_rows) AS mean_rows, avg(ms) AS mean_ms,
        (count(*) * sum(input_rows * input_rows) - sum(input_rows) * sum(input_rows))::DOUBLE AS xx,
        (count(*) * sum(input_rows * ms) - sum(input_rows) * sum(ms))::DOUBLE AS xy,
        (count(*) * sum(ms * ms) - sum(ms) * sum(ms))::DOUBLE AS yy
    FROM reports WHERE query_id IS NOT NULL AND input_rows > 0 AND ms IS NOT NULL
    GROUP BY file, query_id)
SELECT file, query_id, batches, mean_ms - xy / nullif(xx, 0) * mean_rows AS overhead_ms,
    xy / nullif(xx, 0) AS ms_per_row, xy * xy / nullif(xx * yy, 0) AS r2,
    CASE WHEN ms_per_row > 0 THEN 1000 / ms_per_row END AS capacity_rows_per_second
FROM sums"""

CONSUMER_LAG_EPISODES = f"""
WITH {STORED_REPORTS},
lags AS (
    SELECT *, count(CASE WHEN max_lag <= 0 THEN 1 END) OVER along AS episode,
        lead(first_line) OVER along IS NOT NULL AS is_followed
    FROM reports WHERE query_id IS NOT NULL AND max_lag IS NOT NULL
    WINDOW along AS (PARTITION BY file, query_id ORDER BY first_line))
SELECT file, query_id, min(lags.first_line) AS first_line, max(lags.first_line) AS last_line,
    count(*) AS reports, max(max_lag) AS peak_lag,
    first(batch_start ORDER BY lags.first_line) AS started_at, bool_and(is_followed) AS recovered
FROM lags WHERE max_lag > 0 GROUP BY file, query_id, episode"""

OFFSET_CONTINUITY_AUDIT = f"""
WITH {STORED_REPORTS},
batches AS (
    SELECT * FROM reports WHERE query_id IS NOT NULL AND end_offset IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY file, query_id, run_id, batch_id, timestamp ORDER BY first_line) = 1)
SELECT file, first_line, query_id, lag(end_offset) OVER along AS previous_end, start_offset,
    CASE WHEN start_offset > previous_end THEN 'skipped' ELSE 'replayed' END AS finding,
    abs(start_offset - previous_end) AS messages,
    run_id IS DISTINCT FROM lag(run_id) OVER along AS restarted
FROM batches WINDOW along AS (PARTITION BY file, query_id ORDER BY first_line)
QUALIFY start_offset <> previous_end"""

BATCH_ALERT_CONTEXT = f"""
WITH {STORED_REPORTS},
alerts AS (SELECT file AS alert_file, kind, log_time FROM records WHERE kind IN ('error', 'warn'))
SELECT file, first_line, query_id, batch_start, ms AS duration_ms,
    count(*) FILTER (kind = 'error') AS errors, count(*) FILTER (kind = 'warn') AS warnings
FROM reports LEFT JOIN alerts
    ON file = alert_file AND log_time BETWEEN batch_start AND batch_start + to_milliseconds(ms)
WHERE batch_start IS NOT NULL AND ms IS NOT NULL GROUP BY 1, 2, 3, 4, 5"""
