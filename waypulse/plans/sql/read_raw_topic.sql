-- read_raw_topic: DuckDB statement of the expected result
SELECT key, value, topic, topic_partition, record_offset, record_time FROM raw_records WHERE topic = 'inbound-messages'
