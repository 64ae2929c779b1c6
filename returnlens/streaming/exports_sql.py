"""DuckDB reference SQL for the final ledger of the CSV export stream."""

from returnlens.plans.ingestion_sql import PARSED_LINES

STREAM_CSV_INGEST = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (fate = 'skipped') AS n_skipped,
    count(*) FILTER (fate NOT IN ('skipped', 'accepted')) AS n_rejected,
    count(*) FILTER (fate = 'accepted') AS n_accepted,
    count(*) FILTER (fate = 'accepted' AND returned = 1) AS n_returned
FROM {PARSED_LINES} GROUP BY file_name
"""
