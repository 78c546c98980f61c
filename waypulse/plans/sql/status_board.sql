-- status_board: DuckDB statement of the expected result
WITH c AS (WITH r AS (SELECT DISTINCT * FROM reports), lb AS (SELECT * FROM r WHERE sent_time >= TIMESTAMPTZ '2025-03-27 00:00:00+00' AND sent_time < TIMESTAMPTZ '2025-04-01 00:00:00+00' AND city IS NOT NULL),
cs AS (
  SELECT city, checkpoint,
    arg_max(status, [lpad(epoch_us(sent_time)::VARCHAR, 20, '0'), group_name, lpad(message_id::VARCHAR, 20, '0'), lpad(pos::VARCHAR, 10, '0')]) FILTER (WHERE direction IN ('in','both')) AS enter_status,
    arg_max(sent_time, [lpad(epoch_us(sent_time)::VARCHAR, 20, '0'), group_name, lpad(message_id::VARCHAR, 20, '0'), lpad(pos::VARCHAR, 10, '0')]) FILTER (WHERE direction IN ('in','both')) AS enter_time,
    arg_max(status, [lpad(epoch_us(sent_time)::VARCHAR, 20, '0'), group_name, lpad(message_id::VARCHAR, 20, '0'), lpad(pos::VARCHAR, 10, '0')]) FILTER (WHERE direction IN ('out','both')) AS exit_status,
    arg_max(sent_time, [lpad(epoch_us(sent_time)::VARCHAR, 20, '0'), group_name, lpad(message_id::VARCHAR, 20, '0'), lpad(pos::VARCHAR, 10, '0')]) FILTER (WHERE direction IN ('out','both')) AS exit_time
  FROM lb GROUP BY city, checkpoint
)
SELECT * FROM cs)
SELECT city, checkpoint,
  CAST(row_number() OVER (PARTITION BY city ORDER BY enter_time DESC NULLS LAST, exit_time DESC NULLS LAST, checkpoint) AS INTEGER) AS rank,
  enter_status, enter_time, CASE WHEN enter_time IS NULL THEN NULL WHEN floor((epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(enter_time)) / 1000000.0)::BIGINT < 60 THEN floor((epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(enter_time)) / 1000000.0)::BIGINT WHEN floor((epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(enter_time)) / 1000000.0)::BIGINT < 3600 THEN floor((epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(enter_time)) / 1000000.0)::BIGINT // 60 ELSE floor((epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(enter_time)) / 1000000.0)::BIGINT // 3600 END AS enter_age_value, CASE WHEN enter_time IS NULL THEN NULL WHEN floor((epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(enter_time)) / 1000000.0)::BIGINT < 60 THEN 'seconds' WHEN floor((epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(enter_time)) / 1000000.0)::BIGINT < 3600 THEN 'minutes' ELSE 'hours' END AS enter_age_unit, exit_status, exit_time, CASE WHEN exit_time IS NULL THEN NULL WHEN floor((epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(exit_time)) / 1000000.0)::BIGINT < 60 THEN floor((epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(exit_time)) / 1000000.0)::BIGINT WHEN floor((epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(exit_time)) / 1000000.0)::BIGINT < 3600 THEN floor((epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(exit_time)) / 1000000.0)::BIGINT // 60 ELSE floor((epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(exit_time)) / 1000000.0)::BIGINT // 3600 END AS exit_age_value, CASE WHEN exit_time IS NULL THEN NULL WHEN floor((epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(exit_time)) / 1000000.0)::BIGINT < 60 THEN 'seconds' WHEN floor((epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(exit_time)) / 1000000.0)::BIGINT < 3600 THEN 'minutes' ELSE 'hours' END AS exit_age_unit
FROM c
