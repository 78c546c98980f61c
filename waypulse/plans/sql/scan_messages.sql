-- scan_messages: DuckDB statement of the expected result
WITH scanned AS (
  SELECT doc_id, message_id, group_name,
         CASE WHEN regexp_full_match(sent_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
              THEN TRY_CAST(sent_time AS TIMESTAMPTZ) END AS sent_time,
         text, is_admin, is_reply
  FROM archived_messages
)
SELECT CAST(row_number() OVER (ORDER BY sent_time DESC, doc_id DESC) AS INTEGER) AS rank, doc_id, message_id, group_name, sent_time, text, is_admin, is_reply FROM scanned WHERE sent_time >= TIMESTAMPTZ '2025-03-25 00:00:00+00' AND sent_time < TIMESTAMPTZ '2025-04-01 00:00:00+00'
