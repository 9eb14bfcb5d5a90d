"""Plain SQL statements of the data-quality views, for cross-checking in DuckDB.

They read the raw tables registered as views under their own names.
"""

from __future__ import annotations

from campusflow.entities import ENTITIES, LANDING_COLUMNS
from campusflow.plans.marts_sql import WITH_SILVER


def _profile(name: str, key: str) -> str:
    t = f"{name}_raw"
    return f"""
SELECT '{name}' AS entity, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE {key} IS NULL) AS null_keys,
       COUNT(DISTINCT {key}) AS distinct_keys,
       (SELECT COUNT(*) FROM (SELECT {key} FROM {t} WHERE {key} IS NOT NULL
                              GROUP BY {key} HAVING COUNT(*) >= 2)) AS repeated_keys,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS exact_repeats
FROM {t}"""


RAW_INPUT_PROFILE_SQL = "\nUNION ALL".join(_profile(e.name, e.key) for e in ENTITIES)


def _conflicts(name: str, key: str, content: list[str]) -> str:
    t = f"{name}_raw"
    cols = ", ".join(content)
    return f"""
SELECT '{name}' AS entity, v.key_id, v.versions, f.batch_id AS kept_batch_id,
       f.src_file AS kept_src_file, f.src_line AS kept_src_line
FROM (SELECT {key} AS key_id, COUNT(*) AS versions
      FROM (SELECT DISTINCT {cols} FROM {t} WHERE {key} IS NOT NULL) GROUP BY {key}
      HAVING COUNT(*) >= 2) v
JOIN (SELECT {key} AS key_id, batch_id, src_file, src_line FROM {t} WHERE {key} IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY batch_id, src_file, src_line) = 1) f
  ON v.key_id = f.key_id"""


DUPLICATE_KEY_CONFLICTS_SQL = "\nUNION ALL".join(
    _conflicts(e.name, e.key, [c for c in e.columns if c not in LANDING_COLUMNS]) for e in ENTITIES
)


def _orphans(child: str, ref: str, parent: str, parent_key: str) -> str:
    return f"""
SELECT '{child}' AS child, '{ref}' AS ref_column,
       COUNT(*) FILTER (WHERE c.{ref} IS NOT NULL AND p.{parent_key} IS NULL) AS orphan_rows,
       COUNT(DISTINCT CASE WHEN p.{parent_key} IS NULL THEN c.{ref} END) AS orphan_keys,
       COUNT(*) FILTER (WHERE c.{ref} IS NULL) AS null_refs
FROM {child} c LEFT JOIN {parent} p ON c.{ref} = p.{parent_key}"""


_KEYS = {e.name: e.key for e in ENTITIES}

ORPHAN_REFERENCES_SQL = WITH_SILVER + "\nUNION ALL".join(
    _orphans(e.name, ref, parent, _KEYS[parent])
    for e in ENTITIES
    for ref, parent in e.references.items()
)

NULL_KEY_QUARANTINE_SQL = "\nUNION ALL".join(
    f"\nSELECT DISTINCT '{e.name}' AS entity, batch_id, src_file, src_line "
    f"FROM {e.name}_raw WHERE {e.key} IS NULL"
    for e in ENTITIES
)

PAYMENT_STATUS_VARIANTS_SQL = f"""{WITH_SILVER}
SELECT status, lower(trim(status)) AS normalized, COUNT(*) AS payments,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount,
       coalesce(status = 'completed', false) AS counted
FROM payments GROUP BY status
"""

_DELIVERED = "\nUNION ALL".join(
    f"\nSELECT src_file AS file_path, '{e.name}' AS entity, MIN(batch_id) AS batch_id, COUNT(*) AS rows "
    f"FROM {e.name}_raw GROUP BY src_file"
    for e in ENTITIES
)

MISSING_INPUT_FILES_SQL = f"""
WITH delivered AS ({_DELIVERED})
SELECT file_path, entity, batch_id, 'missing' AS problem FROM ingest_files
WHERE file_path NOT IN (SELECT file_path FROM delivered)
UNION ALL
SELECT file_path, entity, batch_id, 'unannounced' AS problem FROM delivered
WHERE file_path NOT IN (SELECT file_path FROM ingest_files)
"""

CSV_INGEST_MANIFEST_SQL = f"""
WITH delivered AS ({_DELIVERED}),
counts AS (SELECT file_path, SUM(rows) AS rows FROM delivered GROUP BY file_path)
SELECT m.file_path, m.entity, m.batch_id,
       CASE WHEN c.rows > 0 THEN 'loaded' ELSE 'skipped' END AS status,
       CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM ingest_files m LEFT JOIN counts c ON m.file_path = c.file_path
"""

LATE_ACTIVITY_BY_LOAD_SQL = """
WITH f AS (SELECT * FROM activity_raw WHERE activity_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY batch_id, src_file, src_line) = 1),
t AS (SELECT batch_id, activity_ts IS NOT NULL
             AND ingested_at > date_trunc('hour', activity_ts) + INTERVAL 1 HOUR + INTERVAL 10 DAY AS late
      FROM f)
SELECT batch_id, COUNT(*) AS rows, COUNT(*) FILTER (WHERE late) AS late_rows,
       round(COUNT(*) FILTER (WHERE late) / COUNT(*), 6) AS late_share
FROM t GROUP BY batch_id
"""

COURSE_COENROLLMENT_COMPONENTS_SQL = "WITH RECURSIVE " + WITH_SILVER.removeprefix("WITH ") + """,
links AS (SELECT DISTINCT en.student_id, en.course_id FROM enrollments en
          WHERE en.student_id IN (SELECT student_id FROM students)
            AND en.course_id IN (SELECT course_id FROM courses)),
reach(course_id, label) AS (
  SELECT course_id, course_id FROM courses
  UNION
  SELECT b.course_id, r.label
  FROM reach r JOIN links a ON r.course_id = a.course_id JOIN links b ON a.student_id = b.student_id
)
SELECT course_id, MIN(label) AS component_id FROM reach GROUP BY course_id
"""
