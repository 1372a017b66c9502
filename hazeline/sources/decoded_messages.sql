-- Every message with the fields of its reading.
WITH objects AS (
    SELECT msg_offset, arrived_at, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload::JSON END AS j
    FROM reading_messages
), typed AS (
    SELECT *, list_transform(['value', 'lat', 'lon', 'ts'], lambda name:
        CASE WHEN json_type(j, name) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j ->> name)::DOUBLE END) AS numbers
    FROM objects
)
SELECT msg_offset, arrived_at, j IS NOT NULL AS readable,
       j ->> 'source' AS source, j ->> 'sensor_id' AS sensor_id, j ->> 'pollutant' AS pollutant, numbers[1] AS value,
       j ->> 'unit' AS unit, numbers[2] AS lat, numbers[3] AS lon,
       CASE WHEN numbers[4] >= -62135596800 AND numbers[4] < 253402300800
            THEN make_timestamp(round(numbers[4] * 1e6)::BIGINT)::TIMESTAMPTZ END AS ts
FROM typed
