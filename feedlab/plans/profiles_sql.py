"""Reference SQL (DuckDB dialect) stating what the profile, message and cell jobs return."""

from feedlab.plans.profiles import AGE_PREDICATES, PROFILE_FIELDS

_STR = ["ceil", "qq", "birthday", "province", "city", "recipient", "recip_ceil"]
_INTS = ["age", "is_married", "duration_of_menstruation", "menstrual_cycle", "star_sign"]
_DBL = ["height", "weight"]


def _field(f: str) -> str:
    x = f"json_extract_string(j, '$.{f}')"
    if f == "uid":
        return f"CAST({x} AS BIGINT) AS uid"
    if f in _INTS:
        return f"TRY_CAST({x} AS INTEGER) AS {f}"
    if f in _DBL:
        return f"TRY_CAST({x} AS DOUBLE) AS {f}"
    return f"{x} AS {f}"


VALID_MESSAGES_SQL = f"""
SELECT kafka_partition, kafka_offset, ts, {", ".join(_field(f) for f in PROFILE_FIELDS)} FROM (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j FROM profile_messages)
WHERE j IS NOT NULL AND json_type(j, '$.uid') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
  AND (json_type(j, '$.uid') <> 'VARCHAR' OR regexp_full_match(json_extract_string(j, '$.uid'), '[0-9]+'))
  AND TRY_CAST(json_extract_string(j, '$.uid') AS BIGINT) IS NOT NULL
"""

MINORS_SQL = f"SELECT kafka_partition, kafka_offset, ts, uid, age FROM ({VALID_MESSAGES_SQL}) WHERE age <= 20"

_SLIDE_3H_2H = """
  SELECT *, to_timestamp((floor(epoch(ts) / 7200) + 1) * 7200 - 10800) AS ws FROM {src}
  UNION ALL
  SELECT *, to_timestamp((floor(epoch(ts) / 7200) + 1) * 7200 - 3600) AS ws FROM {src}
  WHERE epoch(ts) >= (floor(epoch(ts) / 7200) + 1) * 7200 - 3600
"""

YOUNGEST_SQL = f"""
WITH v AS (SELECT * FROM ({VALID_MESSAGES_SQL}) WHERE age IS NOT NULL),
w AS (
  SELECT 'hour' AS kind, date_trunc('hour', ts) AS ws, date_trunc('hour', ts) + INTERVAL 1 HOUR AS we, * FROM v
  UNION ALL
  SELECT 'sliding', ws, ws + INTERVAL 3 HOUR, * EXCLUDE (ws) FROM ({_SLIDE_3H_2H.format(src='v')})
)
SELECT kind, ws AS window_start, we AS window_end, kafka_partition, kafka_offset, uid, age FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, ws ORDER BY age, ts, kafka_partition, kafka_offset) AS rn FROM w)
WHERE rn = 1
"""

STAR_SIGN_COUNTS_SQL = f"""
WITH v AS (SELECT * FROM ({VALID_MESSAGES_SQL}) WHERE star_sign IS NOT NULL),
w AS (
  SELECT 'hour' AS kind, date_trunc('hour', ts) AS ws, INTERVAL 1 HOUR AS len, star_sign FROM v
  UNION ALL SELECT 'sliding', date_trunc('hour', ts) - INTERVAL 1 HOUR, INTERVAL 2 HOUR, star_sign FROM v
  UNION ALL SELECT 'sliding', date_trunc('hour', ts), INTERVAL 2 HOUR, star_sign FROM v
)
SELECT kind, ws AS window_start, ws + any_value(len) AS window_end, star_sign, count(*) AS messages
FROM w GROUP BY kind, ws, star_sign
"""

WINDOW_MESSAGE_COUNTS_SQL = f"""
SELECT ws AS window_start, ws + INTERVAL 3 HOUR AS window_end, count(*) AS messages
FROM ({_SLIDE_3H_2H.format(src='profile_messages')}) GROUP BY ws
"""

OFFSET_MOD_SQL = """
SELECT date_trunc('hour', ts) AS batch_start, CAST(kafka_offset % 5 AS INTEGER) AS residue, count(*) AS messages
FROM profile_messages GROUP BY ALL
"""

RUNNING_TOTALS_SQL = f"""
WITH v AS (SELECT date_trunc('hour', ts) AS h, star_sign FROM ({VALID_MESSAGES_SQL}) WHERE star_sign IS NOT NULL),
b AS (SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) + INTERVAL 1 HOUR AS batch_end FROM v),
s AS (SELECT DISTINCT star_sign FROM v)
SELECT b.batch_end, s.star_sign, count(*) AS total
FROM b, s JOIN v ON v.star_sign = s.star_sign WHERE v.h < b.batch_end GROUP BY b.batch_end, s.star_sign
"""

RUNNING_STATE_SQL = f"""
SELECT kafka_partition, kafka_offset, star_sign,
  count(*) OVER (PARTITION BY star_sign ORDER BY ts, kafka_partition, kafka_offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM ({VALID_MESSAGES_SQL}) WHERE star_sign IS NOT NULL
"""

RECENT_SAME_SIGN_SQL = f"""
WITH v AS (SELECT * FROM ({VALID_MESSAGES_SQL}) WHERE star_sign IS NOT NULL)
SELECT m.kafka_partition, m.kafka_offset, m.star_sign, count(*) AS matches
FROM v m JOIN v x ON x.star_sign = m.star_sign AND x.ts > m.ts - INTERVAL 2 HOUR AND x.ts <= m.ts
GROUP BY m.kafka_partition, m.kafka_offset, m.star_sign
"""

JOIN_WINDOW_TOTALS_SQL = f"""
WITH v AS (SELECT *, date_trunc('hour', ts) AS h FROM ({VALID_MESSAGES_SQL}) WHERE star_sign IS NOT NULL)
SELECT m.kafka_partition, m.kafka_offset, m.star_sign, count(*) AS window_total
FROM v m JOIN v x ON x.star_sign = m.star_sign AND x.ts >= m.h - INTERVAL 1 HOUR AND x.ts < m.h + INTERVAL 1 HOUR
GROUP BY m.kafka_partition, m.kafka_offset, m.star_sign
"""

SILENT_PROFILES_SQL = f"""
SELECT uid, province, star_sign FROM user_profiles p
WHERE NOT EXISTS (SELECT 1 FROM ({VALID_MESSAGES_SQL}) v WHERE v.uid = p.uid)
"""

BMI_SQL = """
SELECT uid, CASE WHEN (CASE WHEN height > 100 THEN height / 100 ELSE height END) <> 0
  THEN weight / pow(CASE WHEN height > 100 THEN height / 100 ELSE height END, 2) END AS bmi
FROM user_profiles
"""

MEAN_AGE_SQL = """
SELECT 'province' AS scope, province, avg(age) AS mean_age, count(age) AS ages FROM user_profiles GROUP BY province
UNION ALL SELECT 'all', NULL, avg(age), count(age) FROM user_profiles
"""

TALLEST_REFERENCE_SQL = """
SELECT star_sign, province, CAST(rank AS INTEGER) AS rank, uid, ceil, qq, birthday, height, weight, recipient FROM (
  SELECT *, row_number() OVER (PARTITION BY star_sign, province ORDER BY height DESC, uid) AS rank
  FROM user_profiles WHERE height IS NOT NULL) WHERE rank <= 3
"""

AGE_RANGES_SQL = " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS slice, uid, age, province FROM user_profiles WHERE {p}"
    for i, p in enumerate(AGE_PREDICATES))

BUCKETED_SQL = f"SELECT {', '.join(PROFILE_FIELDS)} FROM user_profiles"

_NEWEST = "arg_max(value, (version_ts, value))"

CELL_SCAN_SQL = f"""
SELECT row_key, {", ".join(f"{_NEWEST} FILTER (WHERE qualifier = '{q}') AS {q}" for q in PROFILE_FIELDS)}
FROM profile_cells WHERE family = 'info' GROUP BY row_key
"""

CELL_RANGE_SQL = f"""
SELECT row_key, {_NEWEST} AS value, max(version_ts) AS version_ts FROM profile_cells
WHERE row_key >= '4' AND row_key < '8' AND family = 'info' AND qualifier = 'age' GROUP BY row_key
"""

_KEY = "substr(md5(CAST(uid AS VARCHAR)), 1, 8) || '_' || CAST(uid AS VARCHAR)"

CELL_MULTI_GET_SQL = f"""
SELECT row_key, family, qualifier, {_NEWEST} AS value, max(version_ts) AS version_ts FROM profile_cells
WHERE row_key IN (SELECT {_KEY} FROM user_profiles WHERE star_sign = 7) GROUP BY row_key, family, qualifier
"""

CELL_DELETE_SQL = f"""
SELECT row_key, family, qualifier, value, version_ts FROM profile_cells
WHERE row_key NOT IN (SELECT {_KEY} FROM user_profiles WHERE star_sign = 12)
"""

CELL_RETENTION_SQL = """
WITH d AS (SELECT row_key, family, qualifier, version_ts, max(value) AS value FROM profile_cells GROUP BY ALL)
SELECT row_key, family, qualifier, value, version_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version_ts DESC) AS rn FROM d
  WHERE version_ts >= TIMESTAMPTZ '2026-03-15 00:00:00+00' - INTERVAL 86400 SECOND) WHERE rn <= 5
"""

CELL_GET_VERSION_SQL = """
WITH l AS (SELECT DISTINCT row_key, version_ts FROM profile_cells WHERE qualifier = 'age')
SELECT c.row_key, c.version_ts, c.qualifier, arg_max(c.family, c.value) AS family, max(c.value) AS value
FROM profile_cells c JOIN l ON l.row_key = c.row_key AND l.version_ts = c.version_ts
GROUP BY c.row_key, c.version_ts, c.qualifier
"""

_CELL_TEXT = {f: (f"CAST({f} AS VARCHAR)" if f not in _STR else f) for f in PROFILE_FIELDS}

BULK_LOAD_SQL = f"""
WITH loaded AS (
  {" UNION ALL ".join(f"SELECT {_KEY} AS row_key, 'info' AS family, '{f}' AS qualifier, {_CELL_TEXT[f]} AS value, "
                      f"TIMESTAMPTZ '2026-03-15 00:00:00+00' AS version_ts, 1 AS r FROM user_profiles WHERE {f} IS NOT NULL"
                      for f in PROFILE_FIELDS)}
), merged AS (
  SELECT row_key, family, qualifier, value, version_ts, 0 AS r FROM profile_cells UNION ALL SELECT * FROM loaded
), newest AS (
  SELECT row_key, family, qualifier, arg_max(value, (version_ts, r, value)) AS value FROM merged GROUP BY ALL
)
SELECT row_key, {", ".join(f"max(value) FILTER (WHERE qualifier = '{q}') AS {q}" for q in PROFILE_FIELDS)}
FROM newest WHERE family = 'info' GROUP BY row_key
"""

RECONCILIATION_SQL = f"""
WITH wanted AS (
  {" UNION ALL ".join(f"SELECT {_KEY} AS row_key, '{f}' AS qualifier, {_CELL_TEXT[f]} AS value FROM user_profiles WHERE {f} IS NOT NULL"
                      for f in PROFILE_FIELDS)}
), stored AS (
  SELECT row_key, qualifier, arg_max(value, (version_ts, value)) AS value FROM profile_cells
  WHERE family = 'info' AND qualifier IN {tuple(PROFILE_FIELDS)} GROUP BY ALL
)
SELECT row_key, qualifier, CASE WHEN s.value IS NULL THEN 'missing' WHEN w.value IS NULL THEN 'extra' ELSE 'different' END AS status,
       w.value AS table_value, s.value AS store_value
FROM wanted w FULL JOIN stored s USING (row_key, qualifier)
WHERE (w.value = s.value OR qualifier IN ('height', 'weight') AND TRY_CAST(w.value AS DECIMAL(38, 12)) = TRY_CAST(s.value AS DECIMAL(38, 12))) IS NOT TRUE
"""

_MSG_KV = f"""
SELECT m.kafka_partition, m.kafka_offset, m.ts AS version_ts, substr(md5(CAST(m.uid AS VARCHAR)), 1, 8) || '_' || CAST(m.uid AS VARCHAR) AS row_key,
       unnest(json_keys(p.value)) AS qualifier, p.value AS j
FROM ({VALID_MESSAGES_SQL}) m JOIN profile_messages p ON p.kafka_partition = m.kafka_partition AND p.kafka_offset = m.kafka_offset
"""

STREAM_UPSERT_SQL = f"""
WITH kv AS ({_MSG_KV}),
sc AS (SELECT row_key, 'info' AS family, qualifier,
              CASE WHEN json_type(j, '$."' || qualifier || '"') = 'VARCHAR' THEN json_extract_string(j, '$."' || qualifier || '"')
                   ELSE CAST(json_extract(j, '$."' || qualifier || '"') AS VARCHAR) END AS value,
              version_ts, kafka_partition AS p, kafka_offset AS o
       FROM kv WHERE json_type(j, '$."' || qualifier || '"') <> 'NULL'),
allc AS (SELECT row_key, family, qualifier, value, version_ts, -1 AS p, CAST(-1 AS BIGINT) AS o FROM profile_cells
         UNION ALL SELECT * FROM sc)
SELECT row_key, family, qualifier, arg_max(value, (version_ts, p, o, value)) AS value, max(version_ts) AS version_ts
FROM allc GROUP BY row_key, family, qualifier
"""
