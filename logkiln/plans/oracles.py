"""DuckDB SQL that states what the named queries return.

Each query body lives in ``sql/<name>.sql`` beside this module; its first
line lists the shared views it reads (``-- uses: parsed kept``). The views
below are the parsing steps written once in DuckDB's dialect, so every body
stays short. The tables themselves are expected as views named after them.
"""

from __future__ import annotations

import os
import re

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

# Every raw row split by the logcat line pattern (RE2 reads it like Java here).
PARSED_VIEW = r"""parsed AS (
  SELECT file_id, line_no, value,
    regexp_extract(value, '(\d{2}-\d{2})\s+(\d{2}:\d{2}:\d{2}\.\d{3})\s+(\d+)\s+(\d+)\s+(\w)\s+(\w+):\s+(.*)', 1) AS date,
    regexp_extract(value, '(\d{2}-\d{2})\s+(\d{2}:\d{2}:\d{2}\.\d{3})\s+(\d+)\s+(\d+)\s+(\w)\s+(\w+):\s+(.*)', 2) AS time,
    TRY_CAST(regexp_extract(value, '(\d{2}-\d{2})\s+(\d{2}:\d{2}:\d{2}\.\d{3})\s+(\d+)\s+(\d+)\s+(\w)\s+(\w+):\s+(.*)', 3) AS INTEGER) AS pid,
    TRY_CAST(regexp_extract(value, '(\d{2}-\d{2})\s+(\d{2}:\d{2}:\d{2}\.\d{3})\s+(\d+)\s+(\d+)\s+(\w)\s+(\w+):\s+(.*)', 4) AS INTEGER) AS tid,
    regexp_extract(value, '(\d{2}-\d{2})\s+(\d{2}:\d{2}:\d{2}\.\d{3})\s+(\d+)\s+(\d+)\s+(\w)\s+(\w+):\s+(.*)', 5) AS level,
    regexp_extract(value, '(\d{2}-\d{2})\s+(\d{2}:\d{2}:\d{2}\.\d{3})\s+(\d+)\s+(\d+)\s+(\w)\s+(\w+):\s+(.*)', 6) AS component,
    regexp_extract(value, '(\d{2}-\d{2})\s+(\d{2}:\d{2}:\d{2}\.\d{3})\s+(\d+)\s+(\d+)\s+(\w)\s+(\w+):\s+(.*)', 7) AS content
  FROM log_lines)"""

# Distinct lines at the five kept levels.
KEPT_VIEW = """kept AS (
  SELECT DISTINCT ON (file_id, line_no) file_id, line_no, date, time, pid, tid, level, component, content, value
  FROM parsed WHERE level IN ('V', 'D', 'I', 'W', 'E'))"""

# Distinct lines that parse, any level.
ANY_VIEW = """anylevel AS (
  SELECT DISTINCT ON (file_id, line_no) file_id, line_no, date, time, pid, tid, level, component, content, value
  FROM parsed WHERE level <> '')"""

# Distinct parsed lines with device and wall-clock time from their file.
TIMED_VIEW = r"""timed AS (
  SELECT a.*, f.device_id,
    TRY_CAST(try_strptime(
      lpad(CAST(f.capture_year + CASE WHEN TRY_CAST(regexp_extract(f.file_name, '_main_\d{4}(\d{2})\d{2}', 1) AS INTEGER)
             - CAST(substr(a.date, 1, 2) AS INTEGER) > 6 THEN 1 ELSE 0 END AS VARCHAR), 4, '0')
      || '-' || a.date || ' ' || a.time, '%Y-%m-%d %H:%M:%S.%g') AS TIMESTAMP) AS line_time
  FROM anylevel a LEFT JOIN log_files f USING (file_id))"""

# Kept-level timed lines.
TIMED_KEPT_VIEW = """timed_kept AS (
  SELECT * FROM timed WHERE level IN ('V', 'D', 'I', 'W', 'E'))"""

# Files whose lines another file of the same name and device repeats in full.
DROPPED_VIEW = """dropped AS (
  WITH d AS (SELECT DISTINCT ON (file_id, line_no) file_id, line_no, value FROM log_lines),
  n AS (SELECT f.file_id, f.file_name, f.device_id, f.uploaded_at, count(d.line_no) AS n
        FROM log_files f LEFT JOIN d USING (file_id) GROUP BY ALL),
  p AS (SELECT a.file_id AS fa, b.file_id AS fb, a.n AS na, b.n AS nb, a.uploaded_at AS ua, b.uploaded_at AS ub
        FROM n a JOIN n b ON a.file_name = b.file_name AND a.device_id IS NOT DISTINCT FROM b.device_id
         AND a.file_id <> b.file_id AND a.n = b.n),
  m AS (SELECT p.fa, p.fb, p.na, p.ua, p.ub,
          (SELECT count(*) FROM d x JOIN d y ON x.line_no = y.line_no AND x.value IS NOT DISTINCT FROM y.value
           WHERE x.file_id = p.fa AND y.file_id = p.fb) AS matched
        FROM p)
  SELECT DISTINCT fa AS file_id FROM m WHERE matched = na AND (ub < ua OR (ub = ua AND fb < fa)))"""

# Hourly counts of kept timed lines.
HOURLY_VIEW = """hourly AS (
  SELECT date_trunc('hour', line_time) AS hour, level, count(*) AS count
  FROM timed_kept WHERE line_time IS NOT NULL GROUP BY 1, 2)"""

# Global series: lags and six-row rolling statistics ordered by hour, level.
ROLLING_VIEW = """rolling AS (
  SELECT hour, level, count,
    lag(count, 1) OVER w AS prev_count, lag(count, 5) OVER w AS prev_5_count,
    avg(count) OVER f AS rolling_mean, stddev_samp(count) OVER f AS rolling_stddev,
    count(*) OVER f AS n, sum(count) OVER f AS s, sum(count * count) OVER f AS q
  FROM hourly
  WINDOW w AS (ORDER BY hour, level), f AS (ORDER BY hour, level ROWS BETWEEN 5 PRECEDING AND CURRENT ROW))"""

# Burst flags of the global series, exact in integers.
FLAGS_VIEW = """flags AS (
  SELECT hour, level, count, prev_count, coalesce(prev_5_count, 0) AS prev_5_count,
    rolling_mean, rolling_stddev,
    CAST((n * count - s > 0 AND 4 * CAST(n * count - s AS HUGEINT) * (n * count - s) * (n - 1)
          > CAST(n AS HUGEINT) * (n * q - s * s)) AS INTEGER) AS anomaly
  FROM rolling WHERE n > 1)"""

# Unicode White_Space as an RE2 class body.
_WS = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# Alphabetic tokens of kept lines, and the same without the custom stop words.
TOKENS_VIEW = r"""tokens AS (
  SELECT file_id, line_no,
    list_filter(regexp_split_to_array(content, '[{_WS}]+'), lambda t: regexp_full_match(t, '\pL+')) AS tokens
  FROM kept)""".replace("{_WS}", _WS)

CLEAN_VIEW = """clean AS (
  SELECT t.file_id, t.line_no, list_filter(t.tokens, lambda x: NOT list_contains(s.words, x)) AS tokens
  FROM tokens t, (SELECT list(word) AS words FROM log_stopwords) s)"""

# Per (line, term) counts of clean tokens.
TERMS_VIEW = """terms AS (
  SELECT file_id, line_no, term, count(*) AS tf
  FROM (SELECT file_id, line_no, unnest(tokens) AS term FROM clean) GROUP BY ALL)"""

# Last value of each key in each kept line's pairs, typed.
PAIRS_VIEW = r"""pairs AS (
  SELECT file_id, line_no, key, value AS raw,
    CASE WHEN lower(value) IN ('true', 'false') THEN lower(value) ELSE value END AS value,
    CASE WHEN lower(value) IN ('true', 'false') THEN 'boolean'
         WHEN regexp_full_match(value, '[+-]?(?:(?:[0-9](?:_?[0-9])*(?:\.(?:[0-9](?:_?[0-9])*)?)?|\.[0-9](?:_?[0-9])*)(?:[eE][+-]?[0-9](?:_?[0-9])*)?|(?i:inf|infinity|nan))')
           THEN 'number' ELSE 'text' END AS value_type
  FROM (
    SELECT file_id, line_no, key, arg_max(value, i) AS value
    FROM (
      SELECT file_id, line_no, unnest(ks) AS key, unnest(vs) AS value, unnest(range(1, len(ks) + 1)) AS i
      FROM (SELECT file_id, line_no,
              regexp_extract_all(content, '([\p{L}\p{Nd}_]+)[{_WS}]*[:=][{_WS}]*([^{_WS},]+)', 1) AS ks,
              regexp_extract_all(content, '([\p{L}\p{Nd}_]+)[{_WS}]*[:=][{_WS}]*([^{_WS},]+)', 2) AS vs
            FROM kept))
    GROUP BY ALL))""".replace("{_WS}", _WS)

# Typed pairs with their numbers.
NUMBERS_VIEW = """numbers AS (
  SELECT file_id, line_no, key, value, value_type,
    CASE WHEN value_type = 'boolean' THEN CASE WHEN value = 'true' THEN 1.0 ELSE 0.0 END
         WHEN value_type = 'number' THEN TRY_CAST(replace(value, '_', '') AS DOUBLE) END AS number
  FROM pairs)"""

# Stand-in predictions: each kept line's component majority level.
BASELINE_VIEW = """baseline AS (
  SELECT k.file_id, k.line_no, k.level, m.predicted_level FROM kept k JOIN (
    SELECT component, arg_min(level, (-n, level)) AS predicted_level
    FROM (SELECT component, level, count(*) AS n FROM kept GROUP BY ALL) GROUP BY component) m
  USING (component))"""

_VIEWS = {
    "parsed": PARSED_VIEW, "kept": KEPT_VIEW, "anylevel": ANY_VIEW, "timed": TIMED_VIEW,
    "timed_kept": TIMED_KEPT_VIEW, "hourly": HOURLY_VIEW, "rolling": ROLLING_VIEW, "flags": FLAGS_VIEW, "dropped": DROPPED_VIEW,
    "tokens": TOKENS_VIEW, "clean": CLEAN_VIEW, "terms": TERMS_VIEW, "pairs": PAIRS_VIEW,
    "numbers": NUMBERS_VIEW, "baseline": BASELINE_VIEW,
}
_ORDER = list(_VIEWS)

# Views each view reads, so a body names only what it uses directly.
_NEEDS = {"kept": ["parsed"], "anylevel": ["parsed"], "timed": ["anylevel"],
          "timed_kept": ["timed"], "hourly": ["timed_kept"], "rolling": ["hourly"], "flags": ["rolling"],
          "tokens": ["kept"], "clean": ["tokens"], "terms": ["clean"], "pairs": ["kept"],
          "numbers": ["pairs"], "baseline": ["kept"]}


def _closure(names: list[str]) -> list[str]:
    out: set[str] = set()
    stack = list(names)
    while stack:
        n = stack.pop()
        if n not in out:
            out.add(n)
            stack.extend(_NEEDS.get(n, []))
    return [n for n in _ORDER if n in out]


def compose(body: str) -> str:
    """Prefix a query body with the shared views its ``-- uses:`` line names."""
    first = body.lstrip().splitlines()[0] if body.strip() else ""
    m = re.match(r"--\s*uses:\s*(.*)", first)
    names = m.group(1).split() if m else []
    views = _closure(names)
    if not views:
        return body
    rest = body.lstrip().split("\n", 1)[1].lstrip() if m else body.lstrip()
    if rest.upper().startswith("WITH "):
        return "WITH " + ",\n".join(_VIEWS[v] for v in views) + ",\n" + rest[5:]
    return "WITH " + ",\n".join(_VIEWS[v] for v in views) + "\n" + rest


def oracle_queries() -> dict[str, str]:
    """Every ``sql/<name>.sql`` body, composed into standalone DuckDB SQL."""
    out = {}
    for fname in sorted(os.listdir(_SQL_DIR)):
        if fname.endswith(".sql"):
            with open(os.path.join(_SQL_DIR, fname), encoding="utf-8") as fh:
                out[fname[:-4]] = compose(fh.read())
    return out
