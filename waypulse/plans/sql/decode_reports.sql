-- decode_reports: DuckDB statement of the expected result
WITH r AS (
  SELECT topic_partition, record_offset, TRY_CAST(decode(value) AS JSON) AS j
  FROM raw_records WHERE topic = 'parsed-reports'
)
SELECT topic_partition, record_offset,
  CASE WHEN json_type(j, '$.group') = 'VARCHAR' THEN j ->> '$.group' END AS group_name,
  CASE WHEN json_type(j, '$.sentTime') = 'VARCHAR'
        AND regexp_full_match(j ->> '$.sentTime', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
       THEN TRY_CAST(j ->> '$.sentTime' AS TIMESTAMPTZ) END AS sent_time,
  CASE WHEN json_type(j, '$.isAdmin') = 'BOOLEAN' THEN CAST(j ->> '$.isAdmin' AS BOOLEAN) END AS is_admin,
  CASE WHEN json_type(j, '$.checkpoint') = 'VARCHAR' THEN j ->> '$.checkpoint' END AS checkpoint,
  CASE WHEN json_type(j, '$.city') = 'VARCHAR' THEN j ->> '$.city' END AS city,
  CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN j ->> '$.status' END AS status,
  CASE WHEN json_type(j, '$.direction') = 'VARCHAR' THEN j ->> '$.direction' END AS direction,
  CASE WHEN json_type(j, '$.messageId') IN ('BIGINT', 'UBIGINT') THEN CAST(j ->> '$.messageId' AS BIGINT) END AS message_id,
  CASE WHEN json_type(j, '$.pos') IN ('BIGINT', 'UBIGINT') THEN CAST(j ->> '$.pos' AS INTEGER) END AS pos
FROM r
