"""DuckDB SQL stating what the jobs compute, for checking them on small tables.

Each constant is one self-contained query over views named after the tables
(``sensor_messages``, ``raw_readings``, ``band_limits``, ...).  The SQL is
written independently of the Spark plans: bands are spelled out as CASE
tests, windows from epoch microseconds, exact means from DECIMAL sums.
Timestamps come out as naive UTC ``TIMESTAMP`` values.
"""

from __future__ import annotations

# Every message with its reject reason (NULL when accepted) and parsed fields.
_PARSED_TEMPLATE = r"""
msgs AS (
    SELECT *, CASE WHEN octet_length(value) > 0 THEN TRY(decode(value)) END AS txt
    FROM ({source})
),
valid AS (
    SELECT *, CASE WHEN json_valid(txt) THEN txt END AS jtxt FROM msgs
),
objects AS (
    SELECT *, json_type(jtxt) AS top, CASE WHEN json_type(jtxt) = 'OBJECT' THEN jtxt END AS otxt FROM valid
),
typed AS (
    SELECT *,
           json_type(otxt, '$.id') AS t_id,
           json_type(otxt, '$.time') AS t_time,
           json_type(otxt, '$.motor_power') AS t_mp,
           json_type(otxt, '$.pressure') AS t_p,
           json_type(otxt, '$.temperature') AS t_t
    FROM objects
),
parsed AS (
    SELECT * EXCLUDE (txt, jtxt, top, otxt, t_id, t_time, t_mp, t_p, t_t),
           CASE
               WHEN octet_length(value) = 0 THEN 'empty'
               WHEN txt IS NULL THEN 'not_utf8'
               WHEN top IS DISTINCT FROM 'OBJECT' THEN 'not_object'
               WHEN coalesce(t_id, 'NULL') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
                 OR coalesce(t_time, 'NULL') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
                 OR coalesce(t_mp, 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
                 OR coalesce(t_p, 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
                 OR coalesce(t_t, 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') THEN 'bad_type'
           END AS reason,
           CASE WHEN t_id = 'VARCHAR' THEN json_extract_string(otxt, '$.id')
                WHEN t_id IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(otxt, '$.id') AS VARCHAR) END AS id,
           CASE WHEN t_time = 'VARCHAR' THEN json_extract_string(otxt, '$.time')
                WHEN t_time IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(otxt, '$.time') AS VARCHAR) END AS time,
           CASE WHEN t_mp IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(otxt, '$.motor_power') AS DOUBLE) END AS motor_power,
           CASE WHEN t_p IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(otxt, '$.pressure') AS DOUBLE) END AS pressure,
           CASE WHEN t_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(otxt, '$.temperature') AS DOUBLE) END AS temperature
    FROM typed
),
readings AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY publish_ts) AS copy_no
        FROM parsed WHERE reason IS NULL
    ) WHERE copy_no = 1
),
long_readings AS (
    SELECT message_id, publish_ts, ordering_key, 'temperature' AS metric, temperature AS x FROM readings
    UNION ALL SELECT message_id, publish_ts, ordering_key, 'pressure', pressure FROM readings
    UNION ALL SELECT message_id, publish_ts, ordering_key, 'motor_power', motor_power FROM readings
)
"""

_PARSED = _PARSED_TEMPLATE.replace(
    "{source}", "SELECT message_id, value, publish_ts, ordering_key FROM sensor_messages"
)

# Window means: exact decimal sums unless a value is NaN, infinite or >= 1e29.
_MEANS = r"""
windowed AS (
    SELECT make_timestamp(epoch_us(publish_ts) - (epoch_us(publish_ts) % 60000000)) AS window_start,
           metric, x, ordering_key
    FROM long_readings WHERE x IS NOT NULL
),
means AS (
    SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, metric,
           count(*) AS n,
           bool_or(isnan(x) OR abs(x) >= 1e29) AS float_path,
           sum(CASE WHEN NOT (isnan(x) OR abs(x) >= 1e29) THEN CAST(x AS DECIMAL(38, 9)) END) AS dsum,
           avg(x) AS fmean
    FROM windowed GROUP BY window_start, metric
),
rated AS (
    SELECT window_start, window_end, metric, n,
           CASE WHEN float_path THEN fmean ELSE CAST(dsum AS DOUBLE) / n END AS mean,
           CASE
             WHEN float_path AND isnan(fmean) THEN 'red'
             WHEN metric = 'temperature' THEN
               CASE WHEN (float_path AND fmean >= 45 AND fmean <= 47) OR (NOT float_path AND dsum >= 45 * n AND dsum <= 47 * n) THEN 'green'
                    WHEN (float_path AND ((fmean >= 44 AND fmean < 45) OR (fmean > 47 AND fmean <= 48)))
                      OR (NOT float_path AND ((dsum >= 44 * n AND dsum < 45 * n) OR (dsum > 47 * n AND dsum <= 48 * n))) THEN 'yellow'
                    ELSE 'red' END
             WHEN metric = 'pressure' THEN
               CASE WHEN (float_path AND fmean >= 60 AND fmean <= 70) OR (NOT float_path AND dsum >= 60 * n AND dsum <= 70 * n) THEN 'green'
                    WHEN (float_path AND ((fmean >= 58 AND fmean < 60) OR (fmean > 70 AND fmean <= 72)))
                      OR (NOT float_path AND ((dsum >= 58 * n AND dsum < 60 * n) OR (dsum > 70 * n AND dsum <= 72 * n))) THEN 'yellow'
                    ELSE 'red' END
             ELSE
               CASE WHEN (float_path AND fmean >= 11 AND fmean <= 13) OR (NOT float_path AND dsum >= 11 * n AND dsum <= 13 * n) THEN 'green'
                    WHEN (float_path AND ((fmean >= 9 AND fmean < 11) OR (fmean > 13 AND fmean <= 15)))
                      OR (NOT float_path AND ((dsum >= 9 * n AND dsum < 11 * n) OR (dsum > 13 * n AND dsum <= 15 * n))) THEN 'yellow'
                    ELSE 'red' END
           END AS colour
    FROM means
),
alerts AS (
    SELECT window_start, window_end, metric, mean, n,
           CASE metric WHEN 'temperature' THEN 'temp' WHEN 'pressure' THEN 'pressure' ELSE 'mpower' END || '_' || colour AS status,
           colour,
           CASE colour
             WHEN 'green' THEN 'The ' || replace(metric, '_', ' ') || ' is in the optimum range.'
             WHEN 'yellow' THEN 'Caution! Actions might be neccessary, as the measured ' || replace(metric, '_', ' ') || ' is out of the optimum range.'
             ELSE 'Error! Machine is not working properly, the ' || replace(metric, '_', ' ') || ' is way out of the optimum range. Help is needed.'
           END AS notification
    FROM rated
)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts) + "\n"


PARSE_MESSAGES = _with(_PARSED) + """
SELECT message_id, publish_ts, id, time, motor_power, pressure, temperature FROM parsed WHERE reason IS NULL
"""

REJECT_MESSAGES = _with(_PARSED) + """
SELECT message_id, publish_ts, value, reason FROM parsed WHERE reason IS NOT NULL
"""

DEDUPE_MESSAGES = """
SELECT message_id, any_value(value) AS value, any_value(attributes) AS attributes,
       any_value(publish_ts) AS publish_ts, any_value(ordering_key) AS ordering_key
FROM sensor_messages GROUP BY message_id
"""

MACHINE_ALERTS = _with(_PARSED, _MEANS) + """
SELECT window_start, window_end, metric, mean, status, notification FROM alerts
"""


def _metric_mean(metric: str) -> str:
    return _with(_PARSED, _MEANS) + f"""
SELECT window_start, window_end, mean, n AS n_values FROM alerts WHERE metric = '{metric}'
"""


def _metric_status(metric: str) -> str:
    return _with(_PARSED, _MEANS) + f"""
SELECT window_start, window_end, mean, status, notification FROM alerts WHERE metric = '{metric}'
"""


MEAN_TEMPERATURE = _metric_mean("temperature")
MEAN_PRESSURE = _metric_mean("pressure")
MEAN_MOTOR_POWER = _metric_mean("motor_power")
STATUS_TEMPERATURE = _metric_status("temperature")
STATUS_PRESSURE = _metric_status("pressure")
STATUS_MOTOR_POWER = _metric_status("motor_power")

WINDOW_READING_COUNTS = _with(_PARSED) + """
SELECT make_timestamp(epoch_us(publish_ts) - (epoch_us(publish_ts) % 60000000)) AS window_start,
       make_timestamp(epoch_us(publish_ts) - (epoch_us(publish_ts) % 60000000) + 60000000) AS window_end,
       count(*) AS n_readings, count(temperature) AS n_temperature, count(pressure) AS n_pressure,
       count(motor_power) AS n_motor_power, count(DISTINCT ordering_key) AS n_producers
FROM readings GROUP BY 1, 2
"""

READING_BAND_COUNTS = _with(_PARSED) + """
SELECT metric,
       CASE
         WHEN isnan(x) THEN 'red'
         WHEN metric = 'temperature' THEN CASE WHEN x >= 45 AND x <= 47 THEN 'green' WHEN (x >= 44 AND x < 45) OR (x > 47 AND x <= 48) THEN 'yellow' ELSE 'red' END
         WHEN metric = 'pressure' THEN CASE WHEN x >= 60 AND x <= 70 THEN 'green' WHEN (x >= 58 AND x < 60) OR (x > 70 AND x <= 72) THEN 'yellow' ELSE 'red' END
         ELSE CASE WHEN x >= 11 AND x <= 13 THEN 'green' WHEN (x >= 9 AND x < 11) OR (x > 13 AND x <= 15) THEN 'yellow' ELSE 'red' END
       END AS colour,
       count(*) AS n_readings
FROM long_readings WHERE x IS NOT NULL GROUP BY 1, 2
"""

HOURLY_METRIC_SUMMARY = _with(_PARSED) + """
SELECT make_timestamp(epoch_us(publish_ts) - (epoch_us(publish_ts) % 3600000000)) AS hour, metric,
       count(x) AS n_values, count(*) FILTER (WHERE isnan(x)) AS n_nan,
       min(x) FILTER (WHERE NOT isnan(x)) AS min_value, max(x) FILTER (WHERE NOT isnan(x)) AS max_value,
       avg(x) FILTER (WHERE NOT isnan(x)) AS mean_value
FROM long_readings WHERE x IS NOT NULL GROUP BY 1, 2
"""

STATUS_COUNTS_DAILY = _with(_PARSED, _MEANS) + """
SELECT CAST(window_start AS DATE) AS day, metric, colour, count(*) AS n_alerts FROM alerts GROUP BY 1, 2, 3
"""

TOP_RED_HOURS = _with(_PARSED, _MEANS) + """
, per_hour AS (
    SELECT date_trunc('hour', window_start) AS hour,
           count(*) FILTER (WHERE colour = 'red') AS n_red, count(*) AS n_alerts
    FROM alerts GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n_red DESC, hour) AS INTEGER) AS rank, hour, n_red, n_alerts
FROM per_hour WHERE n_red > 0 ORDER BY n_red DESC, hour LIMIT 10
"""

MESSAGE_REJECT_SUMMARY = _with(_PARSED) + """
, once AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY message_id) AS k FROM parsed) WHERE k = 1)
SELECT make_timestamp(epoch_us(publish_ts) - (epoch_us(publish_ts) % 3600000000)) AS hour, reason,
       count(*) AS n_rejects, count(DISTINCT ordering_key) AS n_producers
FROM once WHERE reason IS NOT NULL GROUP BY 1, 2
"""

READING_QUALITY_REPORT = _with(_PARSED) + """
, once AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY message_id) AS k FROM parsed) WHERE k = 1)
SELECT ordering_key AS producer, CAST(make_timestamp(epoch_us(publish_ts)) AS DATE) AS day,
       count(*) AS n_messages,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected,
       count(*) FILTER (WHERE reason IS NULL AND temperature IS NULL) AS n_null_temperature,
       count(*) FILTER (WHERE reason IS NULL AND pressure IS NULL) AS n_null_pressure,
       count(*) FILTER (WHERE reason IS NULL AND motor_power IS NULL) AS n_null_motor_power,
       count(*) FILTER (WHERE reason IS NULL AND (isnan(temperature) OR isnan(pressure) OR isnan(motor_power))) AS n_nan
FROM once GROUP BY 1, 2
"""

SNAPSHOT_RESEND_REPORT = _with(_PARSED) + """
SELECT ordering_key AS producer, count(*) AS n_readings, count(DISTINCT id) AS n_distinct_ids,
       count(id) - count(DISTINCT id) AS n_resent
FROM readings GROUP BY 1
"""

LATEST_READING = _with(_PARSED) + """
SELECT message_id, publish_ts, id, time, motor_power, pressure, temperature
FROM readings ORDER BY publish_ts DESC, id DESC NULLS LAST, message_id DESC LIMIT 1
"""

LATEST_READING_PER_PRODUCER = _with(_PARSED) + """
SELECT producer, message_id, publish_ts, id, time, motor_power, pressure, temperature FROM (
    SELECT ordering_key AS producer, *,
           row_number() OVER (PARTITION BY ordering_key ORDER BY publish_ts DESC, id DESC NULLS LAST, message_id DESC) AS k
    FROM readings
) WHERE k = 1
"""

STATUS_CHANGES = _with(_PARSED, _MEANS) + """
SELECT window_start, window_end, metric, mean, status, notification, previous_status FROM (
    SELECT *, lag(status) OVER (PARTITION BY metric ORDER BY window_start) AS previous_status FROM alerts
) WHERE previous_status IS NULL OR previous_status <> status
"""

MACHINE_SILENCE_GAPS = _with(_PARSED) + """
, minutes AS (
    SELECT DISTINCT epoch_us(publish_ts) - (epoch_us(publish_ts) % 60000000) AS m FROM readings
),
nexts AS (SELECT m, lead(m) OVER (ORDER BY m) AS nm FROM minutes)
SELECT make_timestamp(m + 60000000) AS gap_start, make_timestamp(nm) AS gap_end,
       CAST((nm - m) / 60000000 - 1 AS BIGINT) AS n_minutes
FROM nexts WHERE nm > m + 60000000
"""

DEDUPE_RAW_READINGS = """
SELECT DISTINCT id, time, motor_power, pressure, temperature FROM raw_readings
"""

RAW_TABLE_ALERTS_BACKFILL = r"""
WITH timed AS (
    SELECT *,
           coalesce(
             CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                  THEN TRY_CAST(time AS TIMESTAMP) END,
             CASE WHEN regexp_full_match(time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                  THEN try_strptime(time, '%d/%m/%Y %H:%M') END
           ) AS ts
    FROM raw_readings
),
long AS (
    SELECT ts, 'temperature' AS metric, temperature AS d FROM timed WHERE ts IS NOT NULL
    UNION ALL SELECT ts, 'pressure', pressure FROM timed WHERE ts IS NOT NULL
    UNION ALL SELECT ts, 'motor_power', motor_power FROM timed WHERE ts IS NOT NULL
),
means AS (
    SELECT date_trunc('minute', ts) AS window_start, metric, count(d) AS n, sum(d) AS dsum
    FROM long WHERE d IS NOT NULL GROUP BY 1, 2
),
rated AS (
    SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, metric,
           CAST(dsum AS DOUBLE) / n AS mean,
           CASE
             WHEN metric = 'temperature' THEN CASE WHEN dsum >= 45 * n AND dsum <= 47 * n THEN 'green' WHEN (dsum >= 44 * n AND dsum < 45 * n) OR (dsum > 47 * n AND dsum <= 48 * n) THEN 'yellow' ELSE 'red' END
             WHEN metric = 'pressure' THEN CASE WHEN dsum >= 60 * n AND dsum <= 70 * n THEN 'green' WHEN (dsum >= 58 * n AND dsum < 60 * n) OR (dsum > 70 * n AND dsum <= 72 * n) THEN 'yellow' ELSE 'red' END
             ELSE CASE WHEN dsum >= 11 * n AND dsum <= 13 * n THEN 'green' WHEN (dsum >= 9 * n AND dsum < 11 * n) OR (dsum > 13 * n AND dsum <= 15 * n) THEN 'yellow' ELSE 'red' END
           END AS colour
    FROM means
)
SELECT window_start, window_end, metric, mean,
       CASE metric WHEN 'temperature' THEN 'temp' WHEN 'pressure' THEN 'pressure' ELSE 'mpower' END || '_' || colour AS status,
       CASE colour
         WHEN 'green' THEN 'The ' || replace(metric, '_', ' ') || ' is in the optimum range.'
         WHEN 'yellow' THEN 'Caution! Actions might be neccessary, as the measured ' || replace(metric, '_', ' ') || ' is out of the optimum range.'
         ELSE 'Error! Machine is not working properly, the ' || replace(metric, '_', ' ') || ' is way out of the optimum range. Help is needed.'
       END AS notification
FROM rated
"""


TUMBLING_WINDOW = _with(_PARSED) + """
SELECT message_id, publish_ts,
       make_timestamp(epoch_us(publish_ts) - (epoch_us(publish_ts) % 60000000)) AS window_start,
       make_timestamp(epoch_us(publish_ts) - (epoch_us(publish_ts) % 60000000) + 60000000) AS window_end
FROM parsed WHERE reason IS NULL
"""

EXTRACT_METRICS = _with(_PARSED) + """
SELECT message_id, publish_ts, 'temperature' AS metric, temperature AS value FROM parsed WHERE reason IS NULL
UNION ALL SELECT message_id, publish_ts, 'pressure', pressure FROM parsed WHERE reason IS NULL
UNION ALL SELECT message_id, publish_ts, 'motor_power', motor_power FROM parsed WHERE reason IS NULL
"""

CONFLICTING_READING_IDS = _with(_PARSED) + """
, versions AS (
    SELECT id, time, motor_power, pressure, temperature, count(*) AS c, min(publish_ts) AS f, max(publish_ts) AS l
    FROM readings WHERE id IS NOT NULL GROUP BY ALL
)
SELECT id, CAST(sum(c) AS BIGINT) AS n_readings, count(*) AS n_versions,
       min(f) AS first_publish_ts, max(l) AS last_publish_ts
FROM versions GROUP BY id HAVING count(*) > 1
"""

MACHINE_ALERTS_BY_PRODUCER = _with(_PARSED) + """
, windowed AS (
    SELECT ordering_key AS producer,
           make_timestamp(epoch_us(publish_ts) - (epoch_us(publish_ts) % 60000000)) AS window_start,
           metric, x
    FROM long_readings WHERE x IS NOT NULL
),
means AS (
    SELECT producer, window_start, metric, count(*) AS n,
           bool_or(isnan(x) OR abs(x) >= 1e29) AS float_path,
           sum(CASE WHEN NOT (isnan(x) OR abs(x) >= 1e29) THEN CAST(x AS DECIMAL(38, 9)) END) AS dsum,
           avg(x) AS fmean
    FROM windowed GROUP BY ALL
),
edges AS (
    SELECT *, CASE metric WHEN 'temperature' THEN 45 WHEN 'pressure' THEN 60 ELSE 11 END AS gl,
              CASE metric WHEN 'temperature' THEN 47 WHEN 'pressure' THEN 70 ELSE 13 END AS gh,
              CASE metric WHEN 'temperature' THEN 44 WHEN 'pressure' THEN 58 ELSE 9 END AS yl,
              CASE metric WHEN 'temperature' THEN 48 WHEN 'pressure' THEN 72 ELSE 15 END AS yh
    FROM means
),
rated AS (
    SELECT producer, window_start, metric,
           CASE WHEN float_path THEN fmean ELSE CAST(dsum AS DOUBLE) / n END AS mean,
           CASE
             WHEN float_path AND isnan(fmean) THEN 'red'
             WHEN (float_path AND fmean >= gl AND fmean <= gh) OR (NOT float_path AND dsum >= gl * n AND dsum <= gh * n) THEN 'green'
             WHEN (float_path AND ((fmean >= yl AND fmean < gl) OR (fmean > gh AND fmean <= yh)))
               OR (NOT float_path AND ((dsum >= yl * n AND dsum < gl * n) OR (dsum > gh * n AND dsum <= yh * n))) THEN 'yellow'
             ELSE 'red'
           END AS colour
    FROM edges
)
SELECT producer, window_start, window_start + INTERVAL 60 SECOND AS window_end, metric, mean,
       CASE metric WHEN 'temperature' THEN 'temp' WHEN 'pressure' THEN 'pressure' ELSE 'mpower' END || '_' || colour AS status,
       CASE colour
         WHEN 'green' THEN 'The ' || replace(metric, '_', ' ') || ' is in the optimum range.'
         WHEN 'yellow' THEN 'Caution! Actions might be neccessary, as the measured ' || replace(metric, '_', ' ') || ' is out of the optimum range.'
         ELSE 'Error! Machine is not working properly, the ' || replace(metric, '_', ' ') || ' is way out of the optimum range. Help is needed.'
       END AS notification
FROM rated
"""

SLIDING_WINDOW_MEANS = _with(_PARSED) + """
, starts AS (
    SELECT metric, x, epoch_us(publish_ts) - (epoch_us(publish_ts) % 60000000) - k * 60000000 AS ws
    FROM long_readings, range(5) AS r(k) WHERE x IS NOT NULL
),
agg AS (
    SELECT ws, metric, count(*) AS n,
           bool_or(isnan(x) OR abs(x) >= 1e29) AS float_path,
           sum(CASE WHEN NOT (isnan(x) OR abs(x) >= 1e29) THEN CAST(x AS DECIMAL(38, 9)) END) AS dsum,
           avg(x) AS fmean
    FROM starts GROUP BY ws, metric
)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end, metric,
       CASE WHEN float_path THEN fmean ELSE CAST(dsum AS DOUBLE) / n END AS mean, n AS n_values
FROM agg
"""

NORMALIZE_READING_TIME = _with(_PARSED) + r"""
, timed AS (
    SELECT message_id, time,
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST(time AS TIMESTAMP) END AS clock_ts,
           CASE WHEN regexp_full_match(time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                THEN try_strptime(time, '%d/%m/%Y %H:%M') END AS plant_ts
    FROM parsed WHERE reason IS NULL
)
SELECT message_id, time, coalesce(clock_ts, plant_ts) AS time_ts,
       CASE WHEN clock_ts IS NOT NULL THEN 'clock' WHEN plant_ts IS NOT NULL THEN 'plant' END AS time_format
FROM timed
"""

PRODUCER_CLOCK_SKEW = _with(_PARSED) + r"""
, skews AS (
    SELECT ordering_key AS producer,
           (epoch_us(TRY_CAST(time AS TIMESTAMP)) - epoch_us(publish_ts)) / 1e6 AS skew
    FROM readings
    WHERE regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
      AND TRY_CAST(time AS TIMESTAMP) IS NOT NULL
)
SELECT producer, count(*) AS n_clock, median(skew) AS median_skew_seconds,
       min(skew) AS min_skew_seconds, max(skew) AS max_skew_seconds
FROM skews GROUP BY producer
"""


READ_MESSAGE_STREAM = """
SELECT message_id, value, attributes, publish_ts, ordering_key FROM sensor_messages
"""

CONFORM_TO_SCHEMA = _with(_PARSED) + """
SELECT id, time, CAST(NULL AS VARCHAR) AS producer,
       TRY_CAST(CASE WHEN NOT (isnan(motor_power) OR isinf(motor_power)) THEN motor_power END AS DECIMAL(38, 9)) AS motor_power,
       TRY_CAST(CASE WHEN NOT (isnan(pressure) OR isinf(pressure)) THEN pressure END AS DECIMAL(38, 9)) AS pressure,
       TRY_CAST(CASE WHEN NOT (isnan(temperature) OR isinf(temperature)) THEN temperature END AS DECIMAL(38, 9)) AS temperature
FROM readings WHERE id IS NOT NULL
"""

SAMPLE_AND_HOLD = _with(_PARSED) + """
, newest AS (
    SELECT * FROM (
        SELECT *, epoch_us(publish_ts) AS us,
               row_number() OVER (PARTITION BY publish_ts ORDER BY id DESC NULLS LAST, message_id DESC) AS k
        FROM readings
    ) WHERE k = 1
),
bounds AS (
    SELECT min(us) AS lo, max(us) AS hi FROM newest
),
ticks AS (
    SELECT unnest(generate_series(
        CAST(ceil(lo / 5000000.0) AS BIGINT) * 5000000,
        CAST(ceil(hi / 5000000.0) AS BIGINT) * 5000000,
        5000000)) AS t
    FROM bounds
)
SELECT make_timestamp(t) AS tick, n.message_id, n.publish_ts, n.id, n.time, n.motor_power, n.pressure, n.temperature
FROM ticks ASOF JOIN newest n ON ticks.t >= n.us
"""

STREAM_WINDOW_CLOSE = _with(_PARSED, _MEANS) + """
SELECT window_start, window_end, metric, mean, n AS n_values FROM alerts
WHERE epoch_us(window_end) <= (SELECT max(epoch_us(publish_ts)) FROM readings)
"""

SCAN_JSON_READINGS = _with(
    _PARSED_TEMPLATE.replace(
        "{source}",
        "SELECT path, modification_time, encode(content) AS value, NULL AS message_id, "
        "modification_time AS publish_ts, NULL AS ordering_key FROM snapshot_files",
    )
) + """
SELECT path, modification_time, id, time, motor_power, pressure, temperature, reason IS NOT NULL AS corrupt FROM parsed
"""

_ARCHIVE = r"""
pushes AS (
    SELECT event_id, any_value(event_ts) AS event_ts, any_value(data) AS data FROM alert_pushes GROUP BY event_id
),
decoded AS (
    SELECT *, CASE WHEN regexp_full_match(data, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                   THEN TRY(decode(TRY(from_base64(data)))) END AS txt
    FROM pushes
),
objects AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(CASE WHEN json_valid(txt) THEN txt END) = 'OBJECT'
                   THEN txt END AS otxt
    FROM decoded
),
typed AS (
    SELECT *, json_type(otxt, '$.processingTime') AS t_pt, json_type(otxt, '$.mean') AS t_mean,
           json_type(otxt, '$.status') AS t_st, json_type(otxt, '$.notification') AS t_nt
    FROM objects
),
archive AS (
    SELECT event_id, event_ts,
           json_extract_string(otxt, '$.processingTime') AS processingTime,
           CAST(json_extract(otxt, '$.mean') AS DOUBLE) AS mean,
           json_extract_string(otxt, '$.status') AS status,
           json_extract_string(otxt, '$.notification') AS notification
    FROM typed
    WHERE otxt IS NOT NULL
      AND coalesce(t_pt, 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(t_mean, 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
      AND coalesce(t_st, 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(t_nt, 'NULL') IN ('VARCHAR', 'NULL')
)
"""

ALERT_ARCHIVE = _with(_ARCHIVE) + """
SELECT event_id, event_ts, processingTime, mean, status, notification FROM archive
"""

ARCHIVED_ALERT_COUNTS = _with(_ARCHIVE) + r"""
SELECT CASE WHEN regexp_full_match(processingTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
            THEN date_trunc('hour', TRY_CAST(processingTime AS TIMESTAMP)) END AS hour,
       status, count(*) AS n_alerts, count(*) FILTER (WHERE isnan(mean)) AS n_nan
FROM archive GROUP BY 1, 2
"""

# Plant export lines: physical line number, cleaned text, header and cells.
_PLANT_LINES = r"""
files AS (
    SELECT path, string_split(body, chr(10)) AS pieces FROM plant_files
),
pieces AS (
    SELECT path, unnest(pieces) AS raw, unnest(generate_series(1, len(pieces))) AS line_no, len(pieces) AS n
    FROM files
),
cleaned AS (
    SELECT path, line_no, n, raw,
           regexp_replace(regexp_replace(raw, '^' || chr(65279), ''), chr(13) || '$', '') AS text
    FROM pieces
),
headers AS (
    SELECT path, text AS header_text, CASE WHEN contains(text, ';') THEN ';' ELSE ',' END AS sep
    FROM cleaned WHERE line_no = 1
),
lines AS (
    SELECT c.path, CAST(c.line_no AS INTEGER) AS line_no, h.sep,
           CASE WHEN c.text = h.header_text THEN 'header' WHEN c.text = '' THEN 'empty' ELSE 'data' END AS kind,
           string_split(c.text, h.sep) AS fields, string_split(h.header_text, h.sep) AS header
    FROM cleaned c JOIN headers h USING (path)
    WHERE NOT (c.line_no = c.n AND c.raw = '')
),
plant AS (
    SELECT path, line_no, fields[1] AS time,
           CASE WHEN regexp_full_match(fields[1], '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                THEN try_strptime(fields[1], '%d/%m/%Y %H:%M') END AS event_ts,
           CASE WHEN regexp_full_match(fields[list_position(header, 'Par agitador')], '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*')
                THEN TRY_CAST(fields[list_position(header, 'Par agitador')] AS DOUBLE) END AS motor_power,
           CASE WHEN regexp_full_match(fields[list_position(header, 'P abs SW mb')], '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*')
                THEN TRY_CAST(fields[list_position(header, 'P abs SW mb')] AS DOUBLE) END AS pressure,
           CASE WHEN regexp_full_match(fields[list_position(header, 'Tª SW')], '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*')
                THEN TRY_CAST(fields[list_position(header, 'Tª SW')] AS DOUBLE) END AS temperature
    FROM lines WHERE kind = 'data'
)
"""

PLANT_BAND_COUNTS = _with(_PLANT_LINES) + """
, long AS (
    SELECT path, 'temperature' AS metric, temperature AS x FROM plant
    UNION ALL SELECT path, 'pressure', pressure FROM plant
    UNION ALL SELECT path, 'motor_power', motor_power FROM plant
)
SELECT path, metric,
       CASE
         WHEN isnan(x) THEN 'red'
         WHEN metric = 'temperature' THEN CASE WHEN x >= 45 AND x <= 47 THEN 'green' WHEN (x >= 44 AND x < 45) OR (x > 47 AND x <= 48) THEN 'yellow' ELSE 'red' END
         WHEN metric = 'pressure' THEN CASE WHEN x >= 60 AND x <= 70 THEN 'green' WHEN (x >= 58 AND x < 60) OR (x > 70 AND x <= 72) THEN 'yellow' ELSE 'red' END
         ELSE CASE WHEN x >= 11 AND x <= 13 THEN 'green' WHEN (x >= 9 AND x < 11) OR (x > 13 AND x <= 15) THEN 'yellow' ELSE 'red' END
       END AS colour,
       count(*) AS n_lines
FROM long WHERE x IS NOT NULL GROUP BY 1, 2, 3
"""

PLANT_HISTORY_ALERTS = _with(
    _PLANT_LINES,
    """long_readings AS (
    SELECT event_ts AS publish_ts, NULL AS ordering_key, 'temperature' AS metric, temperature AS x FROM plant WHERE event_ts IS NOT NULL
    UNION ALL SELECT event_ts, NULL, 'pressure', pressure FROM plant WHERE event_ts IS NOT NULL
    UNION ALL SELECT event_ts, NULL, 'motor_power', motor_power FROM plant WHERE event_ts IS NOT NULL
)""",
    _MEANS,
) + """
SELECT window_start, window_end, metric, mean, status, notification FROM alerts
"""

PLANT_CSV_VALIDATION = _with(_PLANT_LINES) + r"""
, cells AS (
    SELECT path, sep, kind, fields, len(fields) AS nf,
           len(list_filter(fields[2:14], lambda c: c <> '' AND NOT regexp_full_match(c, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*'))) AS bad
    FROM lines
)
SELECT c.path, any_value(c.sep) AS separator,
       any_value(starts_with(f.body, chr(65279))) AS has_bom,
       count(*) FILTER (WHERE c.kind = 'data') AS n_data_lines,
       greatest(count(*) FILTER (WHERE c.kind = 'header') - 1, 0) AS n_header_repeats,
       count(*) FILTER (WHERE c.kind = 'data' AND c.nf < 14) AS n_short_lines,
       CAST(coalesce(sum(c.bad) FILTER (WHERE c.kind = 'data'), 0) AS BIGINT) AS n_bad_cells,
       count(*) FILTER (WHERE c.kind = 'data' AND NOT coalesce(
           regexp_full_match(c.fields[1], '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
           AND try_strptime(c.fields[1], '%d/%m/%Y %H:%M') IS NOT NULL, false)) AS n_bad_fecha,
       count(*) FILTER (WHERE c.kind = 'data') - count(DISTINCT c.fields[1]) FILTER (WHERE c.kind = 'data') AS n_repeated_minutes
FROM cells c JOIN plant_files f ON f.path = c.path
GROUP BY c.path
"""

SCAN_PLANT_CSV = _with(_PLANT_LINES) + """
SELECT l.path, l.line_no, l.sep AS separator, starts_with(f.body, chr(65279)) AS has_bom, l.fields
FROM lines l JOIN plant_files f ON f.path = l.path
WHERE l.kind = 'data'
"""

PLANT_WIDE_TO_LONG = _with(_PLANT_LINES) + r"""
, data AS (
    SELECT path, line_no, fields, header,
           CASE WHEN regexp_full_match(fields[1], '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                THEN try_strptime(fields[1], '%d/%m/%Y %H:%M') END AS event_ts
    FROM lines WHERE kind = 'data'
),
cells AS (
    SELECT path, line_no, event_ts, header[i] AS instrument, fields[i] AS cell
    FROM data, range(2, 15) AS r(i)
)
SELECT path, line_no, event_ts, instrument,
       CASE WHEN regexp_full_match(cell, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*')
            THEN TRY_CAST(cell AS DOUBLE) END AS value
FROM cells
"""

RED_STREAKS = _with(_PARSED, _MEANS) + """
, red AS (
    SELECT metric, window_start, window_end, mean,
           epoch_us(window_start) // 60000000
             - row_number() OVER (PARTITION BY metric ORDER BY window_start) AS island
    FROM alerts WHERE colour = 'red'
)
SELECT metric, min(window_start) AS streak_start, max(window_end) AS streak_end,
       count(*) AS n_windows,
       CASE WHEN bool_or(isnan(mean)) THEN CAST('NaN' AS DOUBLE) ELSE max(mean) END AS max_mean
FROM red GROUP BY metric, island
"""

PAYLOAD_EXTRA_KEYS = _with(_PARSED) + """
, once AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY message_id) AS k FROM msgs) WHERE k = 1
),
keyed AS (
    SELECT message_id, publish_ts, ordering_key, unnest(list_distinct(json_keys(jtxt))) AS key_name
    FROM (SELECT *, CASE WHEN json_valid(txt) AND json_type(CASE WHEN json_valid(txt) THEN txt END) = 'OBJECT'
                         THEN txt END AS jtxt FROM once)
    WHERE jtxt IS NOT NULL
)
SELECT key_name, count(*) AS n_messages, count(DISTINCT ordering_key) AS n_producers,
       min(publish_ts) AS first_seen, max(publish_ts) AS last_seen
FROM keyed WHERE key_name NOT IN ('id', 'time', 'motor_power', 'pressure', 'temperature')
GROUP BY key_name
"""

PRODUCER_SESSIONS = _with(_PARSED) + """
, once AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY message_id) AS k FROM parsed) WHERE k = 1
),
gaps AS (
    SELECT ordering_key AS producer, epoch_us(publish_ts) AS us, reason IS NOT NULL AS rejected,
           CASE WHEN epoch_us(publish_ts) - lag(epoch_us(publish_ts)) OVER w < 30000000 THEN 0 ELSE 1 END AS new_session
    FROM once WHERE ordering_key IS NOT NULL
    WINDOW w AS (PARTITION BY ordering_key ORDER BY publish_ts)
),
numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY producer ORDER BY us ROWS UNBOUNDED PRECEDING) AS session
    FROM gaps
)
SELECT producer, make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + 30000000) AS session_end,
       count(*) AS n_messages, count(*) FILTER (WHERE rejected) AS n_rejected
FROM numbered GROUP BY producer, session
"""

SNAPSHOT_LATEST_EXPORT = _with(
    _PARSED_TEMPLATE.replace(
        "{source}",
        "SELECT path, modification_time, encode(content) AS value, NULL AS message_id, "
        "modification_time AS publish_ts, NULL AS ordering_key FROM snapshot_files",
    )
) + """
SELECT path, modification_time, id, time, motor_power, pressure, temperature FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modification_time DESC) AS k
    FROM parsed WHERE reason IS NULL
) WHERE k = 1
"""

_RAW_ROWS = """
SELECT id, time,
       TRY_CAST(CASE WHEN NOT (isnan(motor_power) OR isinf(motor_power)) THEN motor_power END AS DECIMAL(38, 9)) AS motor_power,
       TRY_CAST(CASE WHEN NOT (isnan(pressure) OR isinf(pressure)) THEN pressure END AS DECIMAL(38, 9)) AS pressure,
       TRY_CAST(CASE WHEN NOT (isnan(temperature) OR isinf(temperature)) THEN temperature END AS DECIMAL(38, 9)) AS temperature
FROM readings
"""

RAW_TABLE_INGEST = _with(_PARSED) + _RAW_ROWS

APPEND_RAW_TABLE = _with(_PARSED) + """
SELECT id, time, motor_power, pressure, temperature FROM raw_readings
UNION ALL
""" + _RAW_ROWS

ALERT_CONSISTENCY_CHECK = _with(_ARCHIVE) + """
, matched AS (
    SELECT a.*, b.status_prefix, b.label, b.green_low, b.green_high, b.yellow_low, b.yellow_high,
           row_number() OVER (PARTITION BY a.event_id ORDER BY length(b.status_prefix) DESC NULLS LAST) AS k
    FROM archive a LEFT JOIN band_limits b ON starts_with(a.status, b.status_prefix || '_')
),
rated AS (
    SELECT *,
           CASE
             WHEN mean IS NULL OR status_prefix IS NULL THEN NULL
             WHEN isnan(mean) THEN 'red'
             WHEN mean >= green_low AND mean <= green_high THEN 'green'
             WHEN (mean >= yellow_low AND mean < green_low) OR (mean > green_high AND mean <= yellow_high) THEN 'yellow'
             ELSE 'red'
           END AS colour
    FROM matched WHERE k = 1
),
expected AS (
    SELECT *,
           CASE WHEN colour IS NOT NULL THEN status_prefix || '_' || colour END AS expected_status,
           CASE colour
             WHEN 'green' THEN 'The ' || label || ' is in the optimum range.'
             WHEN 'yellow' THEN 'Caution! Actions might be neccessary, as the measured ' || label || ' is out of the optimum range.'
             WHEN 'red' THEN 'Error! Machine is not working properly, the ' || label || ' is way out of the optimum range. Help is needed.'
           END AS expected_text
    FROM rated
)
SELECT event_id, mean, status, expected_status, expected_text IS NOT DISTINCT FROM notification AS notification_ok
FROM expected
WHERE status_prefix IS NULL OR expected_status IS DISTINCT FROM status OR expected_text IS DISTINCT FROM notification
"""

#: Query name -> DuckDB SQL.
BY_QUERY = {
    "parse_messages": PARSE_MESSAGES,
    "reject_messages": REJECT_MESSAGES,
    "dedupe_messages": DEDUPE_MESSAGES,
    "machine_alerts": MACHINE_ALERTS,
    "mean_temperature": MEAN_TEMPERATURE,
    "mean_pressure": MEAN_PRESSURE,
    "mean_motor_power": MEAN_MOTOR_POWER,
    "status_temperature": STATUS_TEMPERATURE,
    "status_pressure": STATUS_PRESSURE,
    "status_motor_power": STATUS_MOTOR_POWER,
    "window_reading_counts": WINDOW_READING_COUNTS,
    "reading_band_counts": READING_BAND_COUNTS,
    "hourly_metric_summary": HOURLY_METRIC_SUMMARY,
    "status_counts_daily": STATUS_COUNTS_DAILY,
    "top_red_hours": TOP_RED_HOURS,
    "message_reject_summary": MESSAGE_REJECT_SUMMARY,
    "reading_quality_report": READING_QUALITY_REPORT,
    "snapshot_resend_report": SNAPSHOT_RESEND_REPORT,
    "latest_reading": LATEST_READING,
    "latest_reading_per_producer": LATEST_READING_PER_PRODUCER,
    "status_changes": STATUS_CHANGES,
    "machine_silence_gaps": MACHINE_SILENCE_GAPS,
    "dedupe_raw_readings": DEDUPE_RAW_READINGS,
    "raw_table_alerts_backfill": RAW_TABLE_ALERTS_BACKFILL,
    "tumbling_window": TUMBLING_WINDOW,
    "extract_metrics": EXTRACT_METRICS,
    "conflicting_reading_ids": CONFLICTING_READING_IDS,
    "machine_alerts_by_producer": MACHINE_ALERTS_BY_PRODUCER,
    "sliding_window_means": SLIDING_WINDOW_MEANS,
    "normalize_reading_time": NORMALIZE_READING_TIME,
    "producer_clock_skew": PRODUCER_CLOCK_SKEW,
    "conform_to_schema": CONFORM_TO_SCHEMA,
    "sample_and_hold": SAMPLE_AND_HOLD,
    "scan_json_readings": SCAN_JSON_READINGS,
    "alert_archive": ALERT_ARCHIVE,
    "archived_alert_counts": ARCHIVED_ALERT_COUNTS,
    "plant_band_counts": PLANT_BAND_COUNTS,
    "plant_history_alerts": PLANT_HISTORY_ALERTS,
    "plant_csv_validation": PLANT_CSV_VALIDATION,
    "scan_plant_csv": SCAN_PLANT_CSV,
    "plant_wide_to_long": PLANT_WIDE_TO_LONG,
    "red_streaks": RED_STREAKS,
    "payload_extra_keys": PAYLOAD_EXTRA_KEYS,
    "producer_sessions": PRODUCER_SESSIONS,
    "snapshot_latest_export": SNAPSHOT_LATEST_EXPORT,
    "raw_table_ingest": RAW_TABLE_INGEST,
    "alert_consistency_check": ALERT_CONSISTENCY_CHECK,
}
