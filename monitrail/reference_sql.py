"""Reference SQL of the jobs, for DuckDB with every table registered as a view of its name.

Each constant states in plain SQL what one job in ``monitrail.jobs`` returns with the default
parameters; ``tests/`` runs both and compares the rows. The SQL is written independently of the
Spark plans (correlated subqueries where the jobs use windows, ordered aggregates where they use
struct ordering), so that agreement is evidence rather than repetition. Jobs whose result
depends on a secret, a random key or measured time have no entry here.
"""

from __future__ import annotations

# fold(x): trailing spaces removed, lower-cased.
_IDS = """
ids AS (
  SELECT patient_id, ts, name, value FROM patient_attribute
  WHERE lower(rtrim(name)) = 'lifetimeid' AND lower(rtrim(value)) <> ''
)"""

_DENY = "('test', '0000', '12345', 'test patient', '999999-9999', 'tst')"
_WARDS = "('neo-a', 'neo-b', 'nicu-2')"
_DISCHARGE_CUTOFF = "TIMESTAMPTZ '2026-02-01 00:00:00+00'"
_STATE_CUTOFF = "TIMESTAMPTZ '2026-02-01 00:00:00+00'"
_START = "TIMESTAMPTZ '2026-02-01 00:00:00+00'"
_END = "TIMESTAMPTZ '2026-02-08 00:00:00+00'"
_AS_OF = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"

_COHORT = f"""
{_IDS},
kept AS (
  SELECT * FROM ids
  WHERE lower(rtrim(value)) NOT IN {_DENY}
    AND patient_id IN (SELECT patient_id FROM patient_state WHERE lower(rtrim(clinical_unit)) IN {_WARDS})
    AND patient_id NOT IN (
      SELECT s.patient_id FROM patient_state s
      WHERE s.admit_state = 2
        AND s.ts = (SELECT max(t.ts) FROM patient_state t
                    WHERE t.patient_id = s.patient_id AND t.ts <= {_DISCHARGE_CUTOFF}))
),
cohort AS (
  SELECT patient_id,
         min(ts) AS cohort_ts,
         first(name ORDER BY lower(rtrim(name)), name) AS name,
         first(value ORDER BY lower(rtrim(value)) DESC, value DESC) AS value
  FROM kept GROUP BY patient_id
),
candidates AS (
  SELECT lower(rtrim(value)) AS id_key, min(value) AS lifetime_id, max(cohort_ts) AS latest_cohort_ts
  FROM cohort WHERE regexp_matches(value, '[0-9]') GROUP BY 1
)"""

IDENTIFIER_ROWS = f"WITH {_IDS} SELECT * FROM ids"

DENYLISTED_IDENTIFIERS = f"""
WITH {_IDS}
SELECT patient_id, value, count(*) AS hits FROM ids
WHERE lower(rtrim(value)) IN {_DENY} GROUP BY patient_id, value"""

IDENTITY_COLLAPSE = f"""
WITH {_IDS}
SELECT patient_id, min(ts) AS cohort_ts,
       first(name ORDER BY lower(rtrim(name)), name) AS name,
       first(value ORDER BY lower(rtrim(value)) DESC, value DESC) AS value,
       count(DISTINCT lower(rtrim(value))) AS value_count
FROM ids WHERE lower(rtrim(value)) NOT IN {_DENY} GROUP BY patient_id"""

WARD_MEMBERS = f"""
SELECT patient_id, min(ts) AS first_ts, max(ts) AS last_ts FROM patient_state
WHERE lower(rtrim(clinical_unit)) IN {_WARDS} GROUP BY patient_id"""

STATE_AS_OF = f"""
SELECT s.patient_id, s.ts, s.admit_state, s.clinical_unit, s.bed_label FROM patient_state s
WHERE s.ts = (SELECT max(t.ts) FROM patient_state t WHERE t.patient_id = s.patient_id AND t.ts <= {_STATE_CUTOFF})"""

DISCHARGED_AT_CUTOFF = f"""
SELECT s.patient_id, max(s.ts) AS discharge_ts FROM patient_state s
WHERE s.admit_state = 2
  AND s.ts = (SELECT max(t.ts) FROM patient_state t WHERE t.patient_id = s.patient_id AND t.ts <= {_DISCHARGE_CUTOFF})
GROUP BY s.patient_id"""

LIFETIME_ID_FIRST_SEEN = f"""
WITH {_IDS}
SELECT lower(rtrim(value)) AS id_key, min(ts) AS first_ts, count(DISTINCT patient_id) AS patients
FROM ids GROUP BY 1"""

COHORT_BUILD = f"WITH {_COHORT} SELECT * FROM cohort"

VALID_IDENTIFIER_SPLIT = f"""
WITH {_COHORT} SELECT patient_id, value, regexp_matches(value, '[0-9]') AS is_valid FROM cohort"""

COHORT_ID_LIST = f"""
WITH {_COHORT}
SELECT CAST(row_number() OVER (ORDER BY cohort_ts DESC, patient_id) AS INTEGER) AS position,
       '(''' || value || ''')' AS line
FROM cohort"""

CONSENTED_PATIENTS = f"""
WITH {_IDS}
SELECT lower(rtrim(i.value)) AS id_key, min(i.patient_id) AS patient_id FROM ids i
WHERE lower(rtrim(i.value)) IN (SELECT lower(rtrim(lifetime_id)) FROM allowlist WHERE lifetime_id IS NOT NULL)
  AND EXISTS (SELECT 1 FROM numeric_value n WHERE n.patient_id = i.patient_id)
GROUP BY 1"""

APPROVED_COHORT = f"""
WITH {_COHORT},
approved AS (SELECT lower(rtrim(lifetime_id)) AS k, count(*) AS approved FROM allowlist
             WHERE lifetime_id IS NOT NULL GROUP BY 1)
SELECT c.patient_id, c.cohort_ts, c.name, c.value, a.approved
FROM cohort c JOIN approved a ON lower(rtrim(c.value)) = a.k
WHERE EXISTS (SELECT 1 FROM numeric_value n WHERE n.patient_id = c.patient_id)"""

PSEUDONYM_LOOKUP = f"""
WITH {_COHORT}
SELECT c.id_key, r.subject_no, r.day_offset, r.subject_no IS NULL AS is_new
FROM candidates c LEFT JOIN registry r ON r.id_key = c.id_key"""

SUBJECT_NUMBER_ASSIGNMENT = f"""
WITH {_COHORT}
SELECT c.id_key,
       (SELECT coalesce(max(subject_no), 0) FROM registry)
         + row_number() OVER (ORDER BY c.latest_cohort_ts DESC, c.id_key) AS subject_no,
       c.latest_cohort_ts
FROM candidates c WHERE c.id_key NOT IN (SELECT id_key FROM registry)"""

_PATIENT_SUBJECT = """
ps AS (
  SELECT pl.patient_id, min(r.subject_no) AS subject_no FROM patient_list pl
  JOIN registry r ON lower(rtrim(pl.lifetime_id)) = r.id_key GROUP BY pl.patient_id
)"""

DATE_SHIFT = f"""
WITH {_PATIENT_SUBJECT}
SELECT ps.subject_no, n.ts + to_days(r.day_offset) AS shifted_ts, n.sequence_number, n.numeric_id, n.value
FROM numeric_value n JOIN ps ON ps.patient_id = n.patient_id JOIN registry r ON r.subject_no = ps.subject_no"""

PSEUDONYMIZE = f"""
WITH {_PATIENT_SUBJECT}
SELECT ps.subject_no, n.ts, n.sequence_number, n.numeric_id, n.value
FROM numeric_value n JOIN ps ON ps.patient_id = n.patient_id"""

_ADMITTED = """
admitted AS (
  SELECT v.patient_id, v.lifetime_id, lower(rtrim(v.lifetime_id)) AS id_key, p.ts, p.bed_label, p.clinical_unit
  FROM patient_list v JOIN patient_state p ON v.patient_id = p.patient_id WHERE p.admit_state = 1
),
adm AS (
  SELECT patient_id, id_key, bed_label, clinical_unit, min(ts) AS admit_ts FROM admitted
  GROUP BY patient_id, id_key, bed_label, clinical_unit
),
pick AS (
  SELECT id_key, patient_id, bed_label, clinical_unit, admit_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY id_key ORDER BY admit_ts DESC, patient_id NULLS FIRST,
                                 bed_label NULLS FIRST, clinical_unit NULLS FIRST) AS rn
    FROM adm WHERE id_key IS NOT NULL) WHERE rn = 1
)"""

ADMITTED_ROWS = f"WITH {_ADMITTED} SELECT * FROM admitted"
ADMISSIONS = f"WITH {_ADMITTED} SELECT * FROM adm"
ADMISSION_PICK = f"WITH {_ADMITTED} SELECT * FROM pick"

NUMERIC_TIME_SLICE = f"SELECT * FROM numeric_value WHERE ts >= {_START} AND ts < {_END}"

NUMERIC_DEF_BAND_JOIN = f"""
SELECT v.patient_id, v.ts, v.sequence_number, v.value, d.id, d.ts AS def_ts, d.label, d.sub_label, d.unit_label
FROM numeric_value v JOIN numeric_def d ON d.id = v.numeric_id
WHERE v.ts >= {_START} AND v.ts < {_END}
  AND d.ts >= {_START} - INTERVAL 2 HOUR AND d.ts < {_END} + INTERVAL 2 HOUR"""

WAVE_DEF_BAND_JOIN = f"""
SELECT v.patient_id, v.ts, v.sequence_number, v.wave_samples, v.wave_id, d.ts AS def_ts, d.label, d.sample_period
FROM wave_sample v JOIN wave_def d ON d.id = v.wave_id
WHERE v.ts >= {_START} AND v.ts < {_END}
  AND d.ts >= {_START} - INTERVAL 2 HOUR AND d.ts < {_END} + INTERVAL 2 HOUR"""

UNMATCHED_NUMERIC_SAMPLES = f"""
WITH sliced AS (SELECT * FROM numeric_value WHERE ts >= {_START} AND ts < {_END})
SELECT patient_id,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM numeric_def d WHERE d.id = s.numeric_id
           AND d.ts >= {_START} - INTERVAL 2 HOUR AND d.ts < {_END} + INTERVAL 2 HOUR)) AS dropped,
       count(*) AS sliced
FROM sliced s GROUP BY patient_id HAVING dropped > 0"""

WAVE_HEX_RENDER = """
SELECT wave_id, sequence_number, '0x' || hex(wave_samples) AS hex, CAST(length('0x' || hex(wave_samples)) AS INTEGER) AS length
FROM wave_sample"""

_ROUTED = """
routed AS (
  SELECT path, length, content,
         substr(path, strpos(path, '/srv/extract/') + length('/srv/extract/')) AS rel_path,
         contains(substr(path, strpos(path, '/srv/extract/') + length('/srv/extract/')), '.csv') AS is_data,
         lower(sha256(content)) AS sha256
  FROM source_files
)"""

FILE_ROUTING = f"""
WITH {_ROUTED}
SELECT rel_path, is_data, CASE WHEN is_data THEN 'encrypt' ELSE 'copy' END AS route,
       CASE WHEN is_data THEN rel_path || '.gpg' ELSE rel_path END AS dest_path
FROM routed"""

FILE_HASH_DIFF = f"""
WITH {_ROUTED}
SELECT r.rel_path, r.sha256, CASE WHEN m.sha256 = r.sha256 THEN 'skip' ELSE 'copy' END AS action
FROM routed r LEFT JOIN manifest m ON m.rel_path = r.rel_path WHERE NOT r.is_data"""

DATA_FILE_GROWTH_DIFF = f"""
WITH {_ROUTED}
SELECT r.rel_path, r.length - m.size AS growth,
       CASE WHEN m.rel_path IS NULL THEN 'send'
            WHEN r.length > m.size + 2 THEN 'send'
            WHEN r.sha256 = m.sha256 THEN 'skip'
            ELSE 'conflict' END AS action
FROM routed r LEFT JOIN manifest m ON m.rel_path = r.rel_path WHERE r.is_data"""

REMOVABLE_SOURCES = f"""
WITH {_ROUTED}
SELECT r.rel_path, r.length FROM routed r
WHERE r.is_data AND EXISTS (SELECT 1 FROM manifest m WHERE m.rel_path = r.rel_path AND m.sha256 = r.sha256)"""

_SYNC = f"""
{_ROUTED},
decided AS (
  SELECT r.rel_path, r.is_data AS encrypted, r.length AS size, r.sha256,
         CASE WHEN r.is_data THEN
                CASE WHEN m.rel_path IS NULL THEN 'send' WHEN r.length > m.size + 2 THEN 'send'
                     WHEN r.sha256 = m.sha256 THEN 'skip' ELSE 'conflict' END
              ELSE CASE WHEN m.sha256 = r.sha256 THEN 'skip' ELSE 'copy' END END AS action
  FROM routed r LEFT JOIN manifest m ON m.rel_path = r.rel_path
)"""

ENCRYPTED_SYNC = f"""
WITH {_SYNC}
SELECT rel_path, action, encrypted, size FROM decided
UNION ALL
SELECT m.rel_path, 'untouched', m.encrypted, m.size FROM manifest m
WHERE m.rel_path NOT IN (SELECT rel_path FROM routed)"""

MANIFEST_REFRESH = f"""
WITH {_SYNC}
SELECT d.rel_path, d.size, d.sha256, d.encrypted, 'run-next' AS run_id FROM decided d WHERE d.action IN ('send', 'copy')
UNION ALL
SELECT m.* FROM manifest m
WHERE m.rel_path NOT IN (SELECT rel_path FROM decided WHERE action IN ('send', 'copy'))"""

METADATA_VERSION_OVERLAP = f"""
SELECT id, count(*) AS versions, count(DISTINCT label) AS labels FROM numeric_def
WHERE ts >= {_START} - INTERVAL 2 HOUR AND ts < {_END} + INTERVAL 2 HOUR
GROUP BY id HAVING count(*) >= 2"""

DUPLICATE_SAMPLE_KEYS = """
SELECT 'numeric' AS source, patient_id, numeric_id AS signal_id, ts, sequence_number, count(*) AS copies,
       count(DISTINCT coalesce(CAST(value AS VARCHAR), '<null>')) = 1 AS identical
FROM numeric_value GROUP BY patient_id, numeric_id, ts, sequence_number HAVING count(*) >= 2
UNION ALL
SELECT 'wave', patient_id, wave_id, ts, sequence_number, count(*),
       count(DISTINCT coalesce(hex(wave_samples), '<null>')) = 1
FROM wave_sample GROUP BY patient_id, wave_id, ts, sequence_number HAVING count(*) >= 2"""

WAVE_BLOCK_PROFILE = """
WITH first_label AS (
  SELECT id, first(label ORDER BY ts, label) AS label FROM wave_def GROUP BY id
)
SELECT f.label, count(*) AS blocks,
       count(*) FILTER (WHERE w.wave_samples IS NULL) AS null_blocks,
       count(*) FILTER (WHERE octet_length(w.wave_samples) = 0) AS empty_blocks,
       count(*) FILTER (WHERE octet_length(w.wave_samples) > 7999) AS over_limit,
       CAST(max(octet_length(w.wave_samples)) AS INTEGER) AS max_bytes
FROM wave_sample w LEFT JOIN first_label f ON f.id = w.wave_id GROUP BY f.label"""

IDENTIFIER_VALUE_VARIANTS = f"""
WITH {_IDS},
sp AS (SELECT value AS s FROM ids UNION ALL SELECT lifetime_id FROM patient_list WHERE lifetime_id IS NOT NULL)
SELECT lower(regexp_replace(s, '\\s+', '', 'g')) AS key, count(DISTINCT s) AS spellings,
       count(DISTINCT lower(rtrim(s))) AS fold_keys
FROM sp GROUP BY 1 HAVING count(DISTINCT s) >= 2"""

SAMPLE_GAP_REPORT = """
WITH t AS (SELECT DISTINCT patient_id, numeric_id, ts FROM numeric_value),
g AS (SELECT patient_id, numeric_id, lag(ts) OVER (PARTITION BY patient_id, numeric_id ORDER BY ts) AS gap_start,
             ts AS gap_end FROM t)
SELECT patient_id, numeric_id, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS minutes
FROM g WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 30 * 60000000"""

_RESOLVED_TAIL = """
seen AS (SELECT lower(rtrim(value)) AS id_key, min(ts) AS first_ts FROM ids GROUP BY 1),
cur AS (SELECT DISTINCT * FROM cursors),
resolved AS (
  SELECT r.subject_no, e.extract, r.id_key,
         CASE WHEN c.ts IS NOT NULL THEN c.ts ELSE s.first_ts END AS start_ts,
         CASE WHEN c.ts IS NOT NULL THEN c.sequence_number END AS start_seq,
         CASE WHEN c.ts IS NOT NULL THEN c.signal_id END AS start_signal,
         c.ts IS NOT NULL AS from_cursor
  FROM registry r CROSS JOIN (VALUES ('numeric'), ('wave')) e(extract)
  LEFT JOIN cur c ON c.subject_no = r.subject_no AND c.extract = e.extract
  LEFT JOIN seen s ON s.id_key = r.id_key
)"""

_RESOLVED = f"""
{_IDS},{_RESOLVED_TAIL}"""

CURSOR_RESOLVE = f"""
WITH {_RESOLVED}
SELECT subject_no, extract, start_ts, start_seq, start_signal, from_cursor FROM resolved"""

_PENDING = f"""
pending AS (
  SELECT r.subject_no, n.ts, n.sequence_number, n.numeric_id, n.value
  FROM resolved r JOIN pick p ON p.id_key = r.id_key JOIN numeric_value n ON n.patient_id = p.patient_id
  WHERE r.extract = 'numeric' AND n.ts < {_AS_OF}
    AND CASE WHEN r.from_cursor THEN (n.ts, n.sequence_number, n.numeric_id) > (r.start_ts, r.start_seq, r.start_signal)
             ELSE n.ts >= r.start_ts END
)"""

ROWS_AFTER_CURSOR = f"""
WITH {_RESOLVED}, {_ADMITTED.strip()}, {_PENDING.strip()}
SELECT * FROM pending"""

# Pending samples on the fixed 4-hour grid (multiples of 4 h since 1970-01-01 UTC), band +-2 h.
WINDOW_ASSIGNMENT = f"""
WITH {_RESOLVED}, {_ADMITTED.strip()}, {_PENDING.strip()},
w AS (SELECT *, make_timestamp((epoch_us(ts) // 14400000000) * 14400000000) AS ws FROM pending)
SELECT subject_no, ts, sequence_number, numeric_id,
       ws AS window_start, ws + INTERVAL 4 HOUR AS window_end,
       ws - INTERVAL 2 HOUR AS band_start, ws + INTERVAL 6 HOUR AS band_end
FROM w"""

# Label in force at each reading: the latest version at or before it, else the earliest one;
# versions stamped at the same instant count with their least label.
SIGNAL_COVERAGE = f"""
WITH {_ADMITTED.strip()},
subj AS (SELECT r.subject_no, p.patient_id FROM registry r JOIN pick p ON p.id_key = r.id_key),
ver AS (SELECT id, ts, min(label) AS label FROM numeric_def GROUP BY id, ts),
lab AS (
  SELECT s.subject_no, n.ts, n.value, n.numeric_id,
         coalesce((SELECT max(v.ts) FROM ver v WHERE v.id = n.numeric_id AND v.ts <= n.ts),
                  (SELECT min(v.ts) FROM ver v WHERE v.id = n.numeric_id)) AS def_ts
  FROM numeric_value n JOIN subj s ON s.patient_id = n.patient_id
)
SELECT l.subject_no, v.label, count(*) AS samples, count(l.value) AS non_null,
       min(l.ts) AS first_ts, max(l.ts) AS last_ts
FROM lab l LEFT JOIN ver v ON v.id = l.numeric_id AND v.ts = l.def_ts
GROUP BY l.subject_no, v.label"""

LATE_ROW_REPORT = f"""
WITH {_RESOLVED}, {_ADMITTED.strip()}
SELECT r.subject_no, count(*) AS behind, min(n.ts) AS oldest_ts
FROM resolved r JOIN pick p ON p.id_key = r.id_key JOIN numeric_value n ON n.patient_id = p.patient_id
JOIN seen s ON s.id_key = r.id_key
WHERE r.extract = 'numeric' AND r.from_cursor
  AND NOT ((n.ts, n.sequence_number, n.numeric_id) > (r.start_ts, r.start_seq, r.start_signal))
  AND n.ts >= s.first_ts
GROUP BY r.subject_no"""

OUT_OF_LIMIT_READINGS = """
WITH v AS (
  SELECT n.numeric_id, n.value,
         (SELECT max(d.ts) FROM numeric_def d WHERE d.id = n.numeric_id AND d.ts <= n.ts) AS def_ts
  FROM numeric_value n WHERE n.value IS NOT NULL
),
lim AS (
  SELECT id, ts, count(DISTINCT (lower_limit, upper_limit)) AS n, min(lower_limit) AS lo, min(upper_limit) AS hi
  FROM numeric_def GROUP BY id, ts
)
SELECT v.numeric_id, count(*) AS matched,
       count(*) FILTER (WHERE v.value < l.lo) AS below,
       count(*) FILTER (WHERE v.value > l.hi) AS above
FROM v JOIN lim l ON l.id = v.numeric_id AND l.ts = v.def_ts
WHERE l.n = 1 GROUP BY v.numeric_id"""

WARD_CENSUS_DAILY = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-01-01', DATE '2026-04-01', INTERVAL 1 DAY) t(d)),
latest AS (
  SELECT d.day, s.patient_id, max(s.ts) AS ts FROM days d
  JOIN patient_state s ON s.ts < CAST(d.day + INTERVAL 1 DAY AS TIMESTAMPTZ)
  GROUP BY d.day, s.patient_id
)
SELECT l.day, lower(rtrim(s.clinical_unit)) AS ward, count(DISTINCT l.patient_id) AS patients
FROM latest l JOIN patient_state s ON s.patient_id = l.patient_id AND s.ts = l.ts
WHERE s.admit_state = 1 AND s.clinical_unit IS NOT NULL
GROUP BY 1, 2"""

# Four wall-clock hours later in the site's time zone, as an instant, and the hours elapsed. A
# wall-clock time that occurs twice takes the earlier instant (the site's changes are one hour).
CURSOR_WINDOW_END = """
WITH l AS (
  SELECT subject_no, extract, ts, timezone('Europe/Warsaw', ts) + INTERVAL 4 HOUR AS local_end
  FROM cursors WHERE ts IS NOT NULL
),
c AS (SELECT *, timezone('Europe/Warsaw', local_end) AS later FROM l),
e AS (
  SELECT subject_no, extract, ts,
         CASE WHEN timezone('Europe/Warsaw', later - INTERVAL 1 HOUR) = local_end
              THEN later - INTERVAL 1 HOUR ELSE later END AS window_end
  FROM c
)
SELECT subject_no, extract, ts, window_end, (epoch_us(window_end) - epoch_us(ts)) / 3600000000.0 AS elapsed_hours
FROM e"""

# Rows one pass reads per subject and extract: cohort subjects already in the registry, samples
# after the resume point and before as_of, one row per metadata version in the grid window's band.
_PASS_COUNT = """
SELECT s.subject_no, '{extract}' AS extract, count(*) AS n
FROM subj s JOIN resolved r ON r.subject_no = s.subject_no AND r.extract = '{extract}'
JOIN {samples} v ON v.patient_id = s.patient_id
JOIN {defs} d ON d.id = v.{signal}
 AND epoch_us(d.ts) >= (epoch_us(v.ts) // 14400000000) * 14400000000 - 7200000000
 AND epoch_us(d.ts) < (epoch_us(v.ts) // 14400000000) * 14400000000 + 21600000000
WHERE v.ts < {as_of}
  AND CASE WHEN r.from_cursor THEN (v.ts, v.sequence_number, v.{signal}) > (r.start_ts, r.start_seq, r.start_signal)
           ELSE v.ts >= r.start_ts END
GROUP BY s.subject_no"""

COMPLETION_STATUS = f"""
WITH {_COHORT}, {_ADMITTED.strip()},{_RESOLVED_TAIL},
subj AS (
  SELECT r.subject_no, p.patient_id FROM candidates c JOIN registry r ON r.id_key = c.id_key
  JOIN pick p ON p.id_key = r.id_key
),
counts AS (
  {_PASS_COUNT.format(extract="numeric", samples="numeric_value", defs="numeric_def", signal="numeric_id", as_of=_AS_OF)}
  UNION ALL
  {_PASS_COUNT.format(extract="wave", samples="wave_sample", defs="wave_def", signal="wave_id", as_of=_AS_OF)}
)
SELECT r.subject_no, r.extract, coalesce(c.n, 0) AS rows_read,
       CASE WHEN r.start_ts IS NULL THEN 'no_start' WHEN coalesce(c.n, 0) = 0 THEN 'empty' ELSE 'caught_up' END
         AS stop_reason,
       coalesce(c.n, 0) = 0 AS done
FROM resolved r LEFT JOIN counts c ON c.subject_no = r.subject_no AND c.extract = r.extract"""

# Subjects of a pass: cohort keys with their registry number, new keys numbered after the
# highest, each with its chosen admission; and the first time each key was seen.
_PASS_SUBJECTS = """
seen AS (SELECT lower(rtrim(value)) AS id_key, min(ts) AS first_ts FROM ids GROUP BY 1),
new_ids AS (
  SELECT c.id_key, (SELECT coalesce(max(subject_no), 0) FROM registry)
           + row_number() OVER (ORDER BY c.latest_cohort_ts DESC, c.id_key) AS subject_no
  FROM candidates c WHERE c.id_key NOT IN (SELECT id_key FROM registry)
),
keyed AS (
  SELECT c.id_key, r.subject_no FROM candidates c JOIN registry r ON r.id_key = c.id_key
  UNION ALL SELECT id_key, subject_no FROM new_ids
),
subj AS (SELECT k.subject_no, k.id_key, p.patient_id FROM keyed k JOIN pick p ON p.id_key = k.id_key)"""

# One extract's pass rows: samples after the resume point (saved cursor, else first seen) and
# before as_of, one row per metadata version in the band of the sample's 4-hour grid window.
_PASS_LABELLED = """
starts_{extract} AS (
  SELECT s.subject_no, s.patient_id, c.ts IS NOT NULL AS from_cursor,
         CASE WHEN c.ts IS NOT NULL THEN c.ts ELSE f.first_ts END AS start_ts,
         c.sequence_number AS start_seq, c.signal_id AS start_signal
  FROM subj s
  LEFT JOIN (SELECT DISTINCT * FROM cursors WHERE extract = '{extract}') c ON c.subject_no = s.subject_no
  LEFT JOIN seen f ON f.id_key = s.id_key
),
labelled_{extract} AS (
  SELECT st.subject_no, v.ts, v.sequence_number, d.id, d.ts AS def_ts, {labels}
  FROM starts_{extract} st JOIN {samples} v ON v.patient_id = st.patient_id
  JOIN {defs} d ON d.id = v.{signal}
   AND epoch_us(d.ts) >= (epoch_us(v.ts) // 14400000000) * 14400000000 - 7200000000
   AND epoch_us(d.ts) < (epoch_us(v.ts) // 14400000000) * 14400000000 + 21600000000
  WHERE v.ts < {as_of}
    AND CASE WHEN st.from_cursor THEN (v.ts, v.sequence_number, v.{signal}) > (st.start_ts, st.start_seq, st.start_signal)
             ELSE v.ts >= st.start_ts END
)"""

_NUMERIC_PASS = _PASS_LABELLED.format(
    extract="numeric", samples="numeric_value", defs="numeric_def", signal="numeric_id",
    labels="d.label, d.sub_label, d.unit_label", as_of=_AS_OF,
)
_WAVE_PASS = _PASS_LABELLED.format(
    extract="wave", samples="wave_sample", defs="wave_def", signal="wave_id", labels="d.label", as_of=_AS_OF
)

# The numeric pass paged: rows numbered per subject in export order, 50,000 per page.
PAGE_STATS = f"""
WITH {_COHORT}, {_ADMITTED.strip()},{_PASS_SUBJECTS},{_NUMERIC_PASS},
paged AS (
  SELECT *, (row_number() OVER (PARTITION BY subject_no ORDER BY ts, sequence_number, id, def_ts,
             label NULLS FIRST, sub_label NULLS FIRST, unit_label NULLS FIRST) - 1) // 50000 AS page_no
  FROM labelled_numeric
),
stats AS (
  SELECT subject_no, page_no, count(*) AS rows, count(ts) AS timed, min(ts) AS first_ts,
         max({{'t': ts, 's': sequence_number, 'i': id}}) AS last_key
  FROM paged GROUP BY subject_no, page_no
)
SELECT subject_no, CAST(page_no AS INTEGER) AS page_no, rows, timed, first_ts,
       last_key.t AS last_ts, last_key.s AS last_seq, last_key.i AS last_id, rows = timed AS consistent
FROM stats"""

# Next cursors after one numeric and one waveform pass: the greatest real sample key read per
# subject and extract; untouched cursors kept, cursors without a time replaced once rows are read.
CURSOR_ADVANCE = f"""
WITH {_COHORT}, {_ADMITTED.strip()},{_PASS_SUBJECTS},{_NUMERIC_PASS},{_WAVE_PASS},
reads AS (
  SELECT subject_no, 'numeric' AS extract, max({{'t': ts, 's': sequence_number, 'i': id}}) AS k
  FROM labelled_numeric GROUP BY subject_no
  UNION ALL
  SELECT subject_no, 'wave' AS extract, max({{'t': ts, 's': sequence_number, 'i': id}}) AS k
  FROM labelled_wave GROUP BY subject_no
),
old AS (SELECT DISTINCT subject_no, extract, ts, sequence_number, signal_id FROM cursors),
merged AS (
  SELECT coalesce(o.subject_no, r.subject_no) AS subject_no, coalesce(o.extract, r.extract) AS extract,
         r.k IS NOT NULL AND (o.ts IS NULL OR (r.k.t, r.k.s, r.k.i) > (o.ts, o.sequence_number, o.signal_id))
           AS take_read,
         o.ts AS o_ts, o.sequence_number AS o_seq, o.signal_id AS o_sig, r.k
  FROM old o FULL JOIN reads r ON o.subject_no = r.subject_no AND o.extract = r.extract
)
SELECT subject_no, extract,
       CASE WHEN take_read THEN k.t ELSE o_ts END AS ts,
       CASE WHEN take_read THEN k.s ELSE o_seq END AS sequence_number,
       CASE WHEN take_read THEN k.i ELSE o_sig END AS signal_id
FROM merged"""

# Legacy pointer files subjN/ptr_export_LF.txt (numeric) and ..._HF.txt (wave) holding
# 'counter;sequence;yyyy-MM-dd HH:mm:ss.SSS +hh:mm'; a field that does not parse is NULL.
_POINTER_PATH = r"'^subj([0-9]+)/ptr_export_(LF|HF)\.txt$'"
POINTER_FILE_PARSE = f"""
WITH {_ROUTED},
p AS (
  SELECT regexp_extract(rel_path, {_POINTER_PATH}, 1) AS n, regexp_extract(rel_path, {_POINTER_PATH}, 2) AS kind,
         string_split(regexp_replace(decode(content), '[\\r\\n]+$', ''), ';') AS f
  FROM routed WHERE regexp_matches(rel_path, {_POINTER_PATH})
)
SELECT CAST(n AS BIGINT) AS subject_no, CASE WHEN kind = 'LF' THEN 'numeric' ELSE 'wave' END AS extract,
       TRY_CAST(trim(f[1]) AS BIGINT) AS counter, TRY_CAST(trim(f[2]) AS BIGINT) AS sequence_number,
       try_strptime(trim(f[3]), '%Y-%m-%d %H:%M:%S.%g %z') AS ts
FROM p"""

# File name of each numeric page of a registered subject: the first row's shifted time as UTC
# text with space, '.' and ':' turned into '-', then its sequence number and signal id.
PAGE_NAMING = f"""
WITH {_COHORT}, {_ADMITTED.strip()},{_PASS_SUBJECTS},{_NUMERIC_PASS},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY subject_no ORDER BY ts, sequence_number, id, def_ts,
             label NULLS FIRST, sub_label NULLS FIRST, unit_label NULLS FIRST) AS position
  FROM labelled_numeric
),
firsts AS (
  SELECT n.subject_no, (n.position - 1) // 50000 AS page_no, n.sequence_number, n.id,
         translate(strftime(n.ts + to_days(r.day_offset), '%Y-%m-%d %H:%M:%S.%g +00:00'), ' .:', '---') AS stamp
  FROM numbered n JOIN registry r ON r.subject_no = n.subject_no
  WHERE (n.position - 1) % 50000 = 0
)
SELECT subject_no, CAST(page_no AS INTEGER) AS page_no,
       'subj' || subject_no || '/subj' || subject_no || '_export_LF_start_' || stamp || '_' || sequence_number
         || '_' || id || '_next_50000.csv' AS file_name
FROM firsts"""

# Rows each view must have to be accepted: its always-present columns, and for patient_state an
# admit_state of 0, 1 or 2. Accepted plus rejected rows equal the input rows.
_ACCEPT_RULES = {
    "patient_state": "patient_id IS NOT NULL AND ts IS NOT NULL AND coalesce(admit_state IN (0, 1, 2), false)",
    "patient_attribute": "patient_id IS NOT NULL AND ts IS NOT NULL",
    "patient_list": "patient_id IS NOT NULL",
    "numeric_value": "patient_id IS NOT NULL AND ts IS NOT NULL AND numeric_id IS NOT NULL AND sequence_number IS NOT NULL",
    "numeric_def": "id IS NOT NULL AND ts IS NOT NULL",
    "wave_sample": "patient_id IS NOT NULL AND ts IS NOT NULL AND wave_id IS NOT NULL AND sequence_number IS NOT NULL",
    "wave_def": "id IS NOT NULL AND ts IS NOT NULL",
}

SOURCE_SNAPSHOT_INGEST = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, count(*) AS input_rows, count(*) FILTER (WHERE {rule}) AS accepted_rows, "
    f"count(*) - count(*) FILTER (WHERE {rule}) AS rejected_rows FROM {table}"
    for table, rule in _ACCEPT_RULES.items()
)

# At an instant with both states the discharge counts; a stay runs from an admission that no other
# admission directly precedes to the next discharge.
PATIENT_STAYS = """
WITH e AS (
  SELECT patient_id, ts, max(admit_state) AS state FROM patient_state
  WHERE admit_state IN (1, 2) AND ts IS NOT NULL GROUP BY patient_id, ts
),
s AS (
  SELECT a.patient_id, a.ts FROM e a WHERE a.state = 1
    AND coalesce((SELECT arg_max(b.state, b.ts) FROM e b WHERE b.patient_id = a.patient_id AND b.ts < a.ts), 2) = 2
),
t AS (
  SELECT patient_id, ts, (SELECT min(e.ts) FROM e WHERE e.patient_id = s.patient_id AND e.ts > s.ts AND e.state = 2) AS end_ts
  FROM s
)
SELECT t.patient_id, CAST(row_number() OVER (PARTITION BY t.patient_id ORDER BY t.ts) AS INTEGER) AS stay_no,
       t.ts AS start_ts, t.end_ts, (epoch_us(t.end_ts) - epoch_us(t.ts)) / 3600000000.0 AS hours,
       (SELECT count(DISTINCT lower(rtrim(p.clinical_unit))) FROM patient_state p
        WHERE p.patient_id = t.patient_id AND p.admit_state = 1 AND p.ts >= t.ts AND (t.end_ts IS NULL OR p.ts <= t.end_ts)) AS wards
FROM t"""

APPROVED_HOURLY_VITALS = f"""
WITH {_ADMITTED.strip()},
subj AS (
  SELECT r.subject_no, r.day_offset, p.patient_id FROM registry r JOIN pick p ON p.id_key = r.id_key
  WHERE r.id_key IN (SELECT lower(rtrim(lifetime_id)) FROM allowlist WHERE lifetime_id IS NOT NULL)
),
ver AS (SELECT id, ts, min(label) AS label FROM numeric_def GROUP BY id, ts),
lab AS (
  SELECT s.subject_no, s.day_offset, n.ts, n.value, n.numeric_id,
         coalesce((SELECT max(v.ts) FROM ver v WHERE v.id = n.numeric_id AND v.ts <= n.ts),
                  (SELECT min(v.ts) FROM ver v WHERE v.id = n.numeric_id)) AS def_ts
  FROM (SELECT DISTINCT * FROM numeric_value WHERE isfinite(value)) n JOIN subj s ON s.patient_id = n.patient_id
)
SELECT l.subject_no, date_trunc('hour', l.ts) + to_days(l.day_offset) AS hour, lower(rtrim(v.label)) AS label,
       count(*) AS readings, avg(l.value) AS mean, min(l.value) AS least, max(l.value) AS greatest
FROM lab l LEFT JOIN ver v ON v.id = l.numeric_id AND v.ts = l.def_ts GROUP BY 1, 2, 3"""

WAVE_SIGNAL_COVERAGE = f"""
WITH {_ADMITTED.strip()},
subj AS (SELECT r.subject_no, p.patient_id FROM registry r JOIN pick p ON p.id_key = r.id_key),
ver AS (SELECT id, ts, min(label) AS label FROM wave_def GROUP BY id, ts),
lab AS (
  SELECT s.subject_no, w.ts, w.wave_id, coalesce(octet_length(w.wave_samples), 0) // 2 AS samples,
         coalesce((SELECT max(v.ts) FROM ver v WHERE v.id = w.wave_id AND v.ts <= w.ts),
                  (SELECT min(v.ts) FROM ver v WHERE v.id = w.wave_id)) AS def_ts
  FROM wave_sample w JOIN subj s ON s.patient_id = w.patient_id
)
SELECT l.subject_no, v.label, count(*) AS blocks, CAST(sum(l.samples) AS BIGINT) AS samples,
       min(l.ts) AS first_ts, max(l.ts) AS last_ts
FROM lab l LEFT JOIN ver v ON v.id = l.wave_id AND v.ts = l.def_ts GROUP BY l.subject_no, v.label"""

CURSOR_LAG_REPORT = f"""
WITH {_ADMITTED.strip()},
newest AS (
  SELECT 'numeric' AS extract, patient_id, max(ts) AS ts FROM numeric_value GROUP BY patient_id
  UNION ALL SELECT 'wave', patient_id, max(ts) FROM wave_sample GROUP BY patient_id
)
SELECT r.subject_no, x.extract, c.ts AS cursor_ts, n.ts AS newest_ts,
       CASE WHEN c.ts IS NOT NULL AND n.ts IS NOT NULL
            THEN greatest(epoch_us(n.ts) - epoch_us(c.ts), 0) / 3600000000.0 END AS lag_hours
FROM registry r CROSS JOIN (VALUES ('numeric'), ('wave')) x(extract)
LEFT JOIN (SELECT DISTINCT * FROM cursors) c ON c.subject_no = r.subject_no AND c.extract = x.extract
LEFT JOIN pick p ON p.id_key = r.id_key
LEFT JOIN newest n ON n.patient_id = p.patient_id AND n.extract = x.extract"""

REGISTRY_INTEGRITY_CHECK = """
WITH k AS (SELECT *, lower(rtrim(lifetime_id)) AS expected_key FROM registry_restored),
n AS (SELECT expected_key, count(*) AS key_rows FROM k GROUP BY expected_key)
SELECT k.subject_no, k.id_key, k.lifetime_id, k.expected_key, k.id_key IS DISTINCT FROM k.expected_key AS wrong_key, n.key_rows
FROM k JOIN n ON n.expected_key IS NOT DISTINCT FROM k.expected_key
WHERE k.id_key IS DISTINCT FROM k.expected_key OR n.key_rows > 1"""

DELIVERY_COMPLETENESS = f"""
WITH {_ROUTED},
pages AS (
  SELECT CAST(regexp_extract(r.rel_path, '^subj([0-9]+)/', 1) AS BIGINT) AS subject_no, r.length,
         NOT EXISTS (SELECT 1 FROM manifest m WHERE m.rel_path = r.rel_path) AS missing,
         EXISTS (SELECT 1 FROM manifest m WHERE m.rel_path = r.rel_path AND m.sha256 <> r.sha256) AS outdated
  FROM routed r WHERE r.is_data AND regexp_matches(r.rel_path, '^subj[0-9]+/')
)
SELECT subject_no, count(*) AS pages, count(*) FILTER (WHERE missing) AS missing, count(*) FILTER (WHERE outdated) AS outdated,
       CAST(coalesce(sum(length) FILTER (WHERE missing OR outdated), 0) AS BIGINT) AS open_bytes
FROM pages GROUP BY subject_no"""

# A pass over four extracts, two of them limited to some metadata rows: rows and pages per subject.
_LISTED = {
    "numeric": ("numeric_value", "numeric_def", "numeric_id", 50000),
    "wave": ("wave_sample", "wave_def", "wave_id", 5000),
    "aperiodic": ("numeric_value", "(SELECT * FROM numeric_def WHERE is_aperiodic)", "numeric_id", 1000),
    "slow_wave": ("wave_sample", "(SELECT * FROM wave_def WHERE is_slow_wave)", "wave_id", 500),
}
LISTED_EXTRACTS = f"WITH {_COHORT}, {_ADMITTED.strip()},{_PASS_SUBJECTS}," + ",".join(
    _PASS_LABELLED.format(extract=name, samples=samples, defs=defs, signal=signal, labels="d.label", as_of=_AS_OF)
    for name, (samples, defs, signal, _) in _LISTED.items()
) + " UNION ALL ".join(
    f"""
SELECT subject_no, '{name}' AS extract, count(*) AS rows, (count(*) + {size - 1}) // {size} AS pages,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM labelled_{name} GROUP BY subject_no"""
    for name, (_, _, _, size) in _LISTED.items()
)

# Every different sample of a registered subject since its lifetime id was first seen, with all
# metadata versions in the band of the sample's 4-hour grid window.
ENROLMENT_BACKFILL = f"""
WITH {_IDS}, {_ADMITTED.strip()},
seen AS (SELECT lower(rtrim(value)) AS id_key, min(ts) AS first_ts FROM ids GROUP BY 1)
SELECT r.subject_no, v.ts + to_days(r.day_offset) AS ts, v.sequence_number, v.value, d.id, d.label, d.sub_label, d.unit_label,
       p.bed_label, p.clinical_unit
FROM registry r JOIN pick p ON p.id_key = r.id_key JOIN seen f ON f.id_key = r.id_key
JOIN (SELECT DISTINCT * FROM numeric_value) v ON v.patient_id = p.patient_id AND v.ts >= f.first_ts
JOIN numeric_def d ON d.id = v.numeric_id
 AND epoch_us(d.ts) >= (epoch_us(v.ts) // 14400000000) * 14400000000 - 7200000000
 AND epoch_us(d.ts) < (epoch_us(v.ts) // 14400000000) * 14400000000 + 21600000000"""

# Data lines of the extracted pages by header name, where all fields are there and readable.
_PAGE_PATH = r"'^subj([0-9]+)/.*_export_(LF|HF)_.*\.csv$'"
DELIVERED_PAGES = f"""
WITH {_ROUTED},
pages AS (
  SELECT regexp_extract(rel_path, {_PAGE_PATH}, 1) AS n, regexp_extract(rel_path, {_PAGE_PATH}, 2) AS kind,
         string_split(decode(content), chr(13) || chr(10)) AS lines
  FROM routed WHERE regexp_matches(rel_path, {_PAGE_PATH})
),
cut AS (
  SELECT n, kind, string_split(trim(lines[1], '"'), '";"') AS h, string_split(line[2:-2], '";"') AS f
  FROM (SELECT n, kind, lines, unnest(lines[2:]) AS line FROM pages) WHERE line <> ''
),
named AS (
  SELECT n, kind, {", ".join(f"nullif(f[list_position(h, '{c}')], '') AS {c}" for c in ("Timestamp", "SequenceNumber", "Value", "Id", "Label", "BedLabel", "ClinicalUnit"))}
  FROM cut WHERE len(h) = len(f)
),
typed AS (
  SELECT *, try_strptime(Timestamp, '%Y-%m-%d %H:%M:%S.%g %z') AS t, TRY_CAST(SequenceNumber AS BIGINT) AS s,
         TRY_CAST(Value AS DOUBLE) AS v, TRY_CAST(Id AS BIGINT) AS i
  FROM named
)
SELECT DISTINCT CAST(n AS BIGINT) AS subject_no, CASE WHEN kind = 'LF' THEN 'numeric' ELSE 'wave' END AS extract,
       t AS ts, s AS sequence_number, v AS value, i AS id, Label AS label, BedLabel AS bed_label, ClinicalUnit AS clinical_unit
FROM typed
WHERE (t IS NULL) = (Timestamp IS NULL) AND (s IS NULL) = (SequenceNumber IS NULL)
  AND (v IS NULL) = (Value IS NULL) AND (i IS NULL) = (Id IS NULL)"""

# A pass over two extracts written as query text, and two texts that are refused.
_QUERY_ROWS = """
SELECT s.subject_no, '{name}' AS extract, {size} AS size FROM subj s JOIN ({text}) v ON v.patient_id = s.patient_id
LEFT JOIN (SELECT DISTINCT * FROM cursors WHERE extract = '{name}') c ON c.subject_no = s.subject_no
LEFT JOIN seen f ON f.id_key = s.id_key
WHERE v.ts < {as_of} AND CASE WHEN c.ts IS NOT NULL THEN (v.ts, v.sequence_number, v.id) > (c.ts, c.sequence_number, c.signal_id) ELSE v.ts >= f.first_ts END"""
QUERY_TEXT_EXTRACTS = f"""
WITH {_COHORT}, {_ADMITTED.strip()},{_PASS_SUBJECTS},
read AS (
  {_QUERY_ROWS.format(name="raw_numeric", size=1000, as_of=_AS_OF, text="SELECT *, numeric_id AS id FROM numeric_value")}
  UNION ALL
  {_QUERY_ROWS.format(name="bed_log", size=10, as_of=_AS_OF, text="SELECT *, 0 AS sequence_number, admit_state AS id FROM patient_state WHERE bed_label IS NOT NULL")}
),
counted AS (SELECT extract, subject_no, count(*) AS n, (count(*) + min(size) - 1) // min(size) AS pages FROM read GROUP BY ALL)
SELECT e.extract, e.accepted, CASE WHEN e.accepted THEN count(n) END AS subjects,
       CASE WHEN e.accepted THEN CAST(coalesce(sum(n), 0) AS BIGINT) END AS rows,
       CASE WHEN e.accepted THEN CAST(coalesce(sum(pages), 0) AS BIGINT) END AS pages
FROM (VALUES ('raw_numeric', true), ('bed_log', true), ('unordered', false), ('misspelt', false)) e(extract, accepted)
LEFT JOIN counted USING (extract) GROUP BY e.extract, e.accepted"""

# The exports of one window for subjects whose day offset is registered; new ones get a secret offset.
_WINDOW_EXPORT = """
FROM candidates c JOIN registry r ON r.id_key = c.id_key JOIN pick p ON p.id_key = r.id_key
JOIN {samples} v ON v.patient_id = p.patient_id AND v.ts >= {start} AND v.ts < {end}
JOIN {defs} d ON d.id = v.{signal} AND d.ts >= {start} - INTERVAL 2 HOUR AND d.ts < {end} + INTERVAL 2 HOUR"""
REGISTERED_NUMERIC_EXTRACT = f"""
WITH {_COHORT}, {_ADMITTED.strip()}
SELECT r.subject_no, v.ts + to_days(r.day_offset) AS ts, v.sequence_number, v.value, d.id, d.base_physio_id, d.physio_id, d.sub_physio_id,
       d.label, d.sub_label, d.unit_label, p.bed_label, p.clinical_unit
{_WINDOW_EXPORT.format(samples="numeric_value", defs="numeric_def", signal="numeric_id", start=_START, end=_END)}"""
REGISTERED_WAVE_EXTRACT = f"""
WITH {_COHORT}, {_ADMITTED.strip()}
SELECT r.subject_no, v.ts + to_days(r.day_offset) AS ts, v.sequence_number, v.wave_samples, v.wave_id, d.* EXCLUDE (id, ts), p.bed_label, p.clinical_unit
{_WINDOW_EXPORT.format(samples="wave_sample", defs="wave_def", signal="wave_id", start=_START, end=_END)}"""

# What a numeric pass records per subject, without the size and speed of the written text.
PASS_RECORD = f"""
WITH {_COHORT}, {_ADMITTED.strip()},{_PASS_SUBJECTS},{_NUMERIC_PASS},
pend AS (
  SELECT st.subject_no, count(*) FILTER (NOT EXISTS (
    SELECT 1 FROM numeric_def d WHERE d.id = v.numeric_id
     AND epoch_us(d.ts) >= (epoch_us(v.ts) // 14400000000) * 14400000000 - 7200000000
     AND epoch_us(d.ts) < (epoch_us(v.ts) // 14400000000) * 14400000000 + 21600000000)) AS unmatched
  FROM starts_numeric st JOIN numeric_value v ON v.patient_id = st.patient_id
  WHERE v.ts < {_AS_OF}
    AND CASE WHEN st.from_cursor THEN (v.ts, v.sequence_number, v.numeric_id) > (st.start_ts, st.start_seq, st.start_signal) ELSE v.ts >= st.start_ts END
  GROUP BY st.subject_no
),
done AS (SELECT subject_no, count(*) AS n FROM labelled_numeric GROUP BY subject_no)
SELECT DISTINCT s.subject_no, CASE WHEN s.id_key IN (SELECT id_key FROM registry) THEN 'Known' ELSE 'New' END AS status,
       (coalesce(d.n, 0) + 49999) // 50000 AS pages, coalesce(d.n, 0) AS rows, coalesce(p.unmatched, 0) AS unmatched
FROM subj s LEFT JOIN done d USING (subject_no) LEFT JOIN pend p USING (subject_no)"""

# Runs of instants outside the limits in force: an instant belongs to the run that began last before it.
LIMIT_EPISODES = f"""
WITH {_ADMITTED.strip()},
lim AS (
  SELECT id, ts, min(lower_limit) AS lo, min(upper_limit) AS hi FROM numeric_def
  GROUP BY id, ts HAVING count(DISTINCT (lower_limit, upper_limit)) = 1
),
read AS (
  SELECT r.subject_no, r.day_offset, n.numeric_id, n.ts, n.value, l.lo, l.hi
  FROM registry r JOIN pick p ON p.id_key = r.id_key JOIN numeric_value n ON n.patient_id = p.patient_id
  JOIN lim l ON l.id = n.numeric_id AND l.ts = (SELECT max(d.ts) FROM numeric_def d WHERE d.id = n.numeric_id AND d.ts <= n.ts)
  WHERE n.value IS NOT NULL AND NOT isnan(n.value)
),
inst AS (
  SELECT subject_no, day_offset, numeric_id, ts, 'low' AS kind, coalesce(bool_or(value < lo AND NOT isnan(lo)), false) AS outside, min(value) AS extreme FROM read GROUP BY ALL
  UNION ALL
  SELECT subject_no, day_offset, numeric_id, ts, 'high', coalesce(bool_or(value > hi AND NOT isnan(hi)), false), max(value) FROM read GROUP BY ALL
),
prior AS (SELECT *, lag(ts) OVER w AS t, lag(outside) OVER w AS o FROM inst WINDOW w AS (PARTITION BY subject_no, numeric_id, kind ORDER BY ts)),
begun AS (SELECT * FROM prior WHERE outside AND NOT coalesce(o AND ts <= t + INTERVAL 4 HOUR, false))
SELECT i.subject_no, i.numeric_id, i.kind, b.ts + to_days(i.day_offset) AS start_ts, max(i.ts) + to_days(i.day_offset) AS end_ts,
       count(*) AS instants, CASE WHEN i.kind = 'low' THEN min(i.extreme) ELSE max(i.extreme) END AS extreme
FROM inst i ASOF JOIN begun b ON b.subject_no = i.subject_no AND b.numeric_id = i.numeric_id AND b.kind = i.kind AND i.ts >= b.ts
WHERE i.outside GROUP BY i.subject_no, i.numeric_id, i.kind, b.ts, i.day_offset"""

WITHDRAWN_APPROVAL_HOLDINGS = f"""
WITH {_ROUTED},
gone AS (SELECT subject_no FROM registry WHERE NOT EXISTS (SELECT 1 FROM allowlist a WHERE lower(rtrim(a.lifetime_id)) = id_key))
SELECT subject_no, 'registry' AS kind, CAST(subject_no AS VARCHAR) AS item, NULL::BIGINT AS bytes FROM gone
UNION ALL SELECT DISTINCT subject_no, 'cursor', extract, NULL::BIGINT FROM cursors JOIN gone USING (subject_no)
UNION ALL SELECT subject_no, 'source', rel_path, length FROM routed JOIN gone ON starts_with(rel_path, 'subj' || subject_no || '/')
UNION ALL SELECT subject_no, 'delivered', rel_path, size FROM manifest JOIN gone ON starts_with(rel_path, 'subj' || subject_no || '/')"""

BY_QUERY = {
    "limit_episodes": LIMIT_EPISODES,
    "withdrawn_approval_holdings": WITHDRAWN_APPROVAL_HOLDINGS,
    "query_text_extracts": QUERY_TEXT_EXTRACTS,
    "stored_rows_after_cursor": ROWS_AFTER_CURSOR,
    "listed_extracts": LISTED_EXTRACTS,
    "enrolment_backfill_stream": ENROLMENT_BACKFILL,
    "late_metadata_stream": ENROLMENT_BACKFILL,
    "delivered_pages_import": DELIVERED_PAGES,
    "patient_stays": PATIENT_STAYS,
    "approved_hourly_vitals": APPROVED_HOURLY_VITALS,
    "wave_signal_coverage": WAVE_SIGNAL_COVERAGE,
    "cursor_lag_report": CURSOR_LAG_REPORT,
    "registry_integrity_check": REGISTRY_INTEGRITY_CHECK,
    "delivery_completeness": DELIVERY_COMPLETENESS,
    "source_snapshot_ingest": SOURCE_SNAPSHOT_INGEST,
    "page_naming": PAGE_NAMING,
    "cursor_advance": CURSOR_ADVANCE,
    "pointer_file_parse": POINTER_FILE_PARSE,
    "page_stats": PAGE_STATS,
    "completion_status": COMPLETION_STATUS,
    "cursor_window_end": CURSOR_WINDOW_END,
    "window_assignment": WINDOW_ASSIGNMENT,
    "signal_coverage": SIGNAL_COVERAGE,
    "identifier_rows": IDENTIFIER_ROWS,
    "denylisted_identifiers": DENYLISTED_IDENTIFIERS,
    "identity_collapse": IDENTITY_COLLAPSE,
    "valid_identifier_split": VALID_IDENTIFIER_SPLIT,
    "ward_members": WARD_MEMBERS,
    "state_as_of": STATE_AS_OF,
    "discharged_at_cutoff": DISCHARGED_AT_CUTOFF,
    "lifetime_id_first_seen": LIFETIME_ID_FIRST_SEEN,
    "cohort_build": COHORT_BUILD,
    "cohort_id_list": COHORT_ID_LIST,
    "consented_patients": CONSENTED_PATIENTS,
    "approved_cohort": APPROVED_COHORT,
    "pseudonym_lookup": PSEUDONYM_LOOKUP,
    "subject_number_assignment": SUBJECT_NUMBER_ASSIGNMENT,
    "date_shift": DATE_SHIFT,
    "pseudonymize": PSEUDONYMIZE,
    "admitted_rows": ADMITTED_ROWS,
    "admissions": ADMISSIONS,
    "admission_pick": ADMISSION_PICK,
    "numeric_time_slice": NUMERIC_TIME_SLICE,
    "numeric_def_band_join": NUMERIC_DEF_BAND_JOIN,
    "wave_def_band_join": WAVE_DEF_BAND_JOIN,
    "unmatched_numeric_samples": UNMATCHED_NUMERIC_SAMPLES,
    "wave_hex_render": WAVE_HEX_RENDER,
    "file_routing": FILE_ROUTING,
    "file_hash_diff": FILE_HASH_DIFF,
    "data_file_growth_diff": DATA_FILE_GROWTH_DIFF,
    "removable_sources": REMOVABLE_SOURCES,
    "encrypted_sync": ENCRYPTED_SYNC,
    "manifest_refresh": MANIFEST_REFRESH,
    "metadata_version_overlap": METADATA_VERSION_OVERLAP,
    "duplicate_sample_keys": DUPLICATE_SAMPLE_KEYS,
    "wave_block_profile": WAVE_BLOCK_PROFILE,
    "identifier_value_variants": IDENTIFIER_VALUE_VARIANTS,
    "sample_gap_report": SAMPLE_GAP_REPORT,
    "cursor_resolve": CURSOR_RESOLVE,
    "rows_after_cursor": ROWS_AFTER_CURSOR,
    "late_row_report": LATE_ROW_REPORT,
    "out_of_limit_readings": OUT_OF_LIMIT_READINGS,
    "ward_census_daily": WARD_CENSUS_DAILY,
}
