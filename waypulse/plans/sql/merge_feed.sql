-- merge_feed: DuckDB statement of the expected result
WITH scanned AS (
  SELECT doc_id, message_id, group_name,
         CASE WHEN regexp_full_match(sent_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
              THEN TRY_CAST(sent_time AS TIMESTAMPTZ) END AS sent_time,
         text, is_admin, is_reply
  FROM archived_messages
),
fresh AS (SELECT *, 1 AS prio FROM scanned WHERE sent_time >= TIMESTAMPTZ '2025-03-25 00:00:00+00' AND sent_time < TIMESTAMPTZ '2025-04-01 00:00:00+00'),
prev AS (SELECT *, 0 AS prio FROM scanned WHERE sent_time >= TIMESTAMPTZ '2025-03-24 00:00:00+00' AND sent_time < TIMESTAMPTZ '2025-03-31 00:00:00+00'),
allr AS (SELECT * FROM fresh UNION ALL SELECT * FROM prev),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY group_name, message_id ORDER BY prio DESC, doc_id DESC) AS rn FROM allr) WHERE rn = 1)
SELECT group_name, message_id,
  CAST(row_number() OVER (ORDER BY sent_time DESC, group_name DESC, message_id DESC) AS INTEGER) AS rank,
  doc_id, sent_time, text, CASE WHEN prio = 1 THEN 'fresh' ELSE 'previous' END AS source
FROM best
