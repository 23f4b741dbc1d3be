"""File triage report: joins the load audit, raw tables and rejects to flag files to follow up with the sender."""

from __future__ import annotations

from hirelake.entities import ENTITIES

_RAW_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{entity.label}', file_name FROM {entity.raw_table}" for entity in ENTITIES
)

# Spark SQL for a privileged role. Uses each file's latest audit entry and the rejects from the latest audit run.
FILE_TRIAGE_SQL = f"""
WITH logged AS (
    SELECT entity, file_name, max_by(struct(status, expected_rows), (load_ts, row_count, expected_rows)) AS entry
    FROM load_audit WHERE malformed_rows IS NOT NULL GROUP BY ALL),
stored AS (
    SELECT entity, file_name, count(*) AS stored_rows FROM ({_RAW_ROWS_SQL}) AS raw(entity, file_name) GROUP BY ALL),
found AS (
    SELECT entity, file_name, row_number, check_no, reject_reason FROM rejects
    WHERE file_name IS NOT NULL
      AND batch_id = (SELECT max_by(batch_id, load_ts) FROM load_audit WHERE entity = 'ALL_ENTITIES')),
reasons AS (
    SELECT entity, file_name, sum(times) AS violations, max_by(reject_reason, (times, -check_no)) AS top_reason
    FROM (SELECT entity, file_name, check_no, reject_reason, count(*) AS times FROM found GROUP BY ALL) GROUP BY ALL),
records AS (SELECT entity, file_name, count(DISTINCT row_number) AS rejected_records FROM found GROUP BY ALL)
SELECT entity, file_name, entry.status AS load_status, entry.expected_rows,
       coalesce(stored_rows, 0) AS stored_rows, coalesce(violations, 0) AS violations,
       coalesce(rejected_records, 0) AS rejected_records, top_reason,
       coalesce(entry.status <> 'SUCCESS' OR violations > 0, false) AS needs_attention
FROM logged FULL JOIN stored USING (entity, file_name)
LEFT JOIN reasons USING (entity, file_name)
LEFT JOIN records USING (entity, file_name)
"""
