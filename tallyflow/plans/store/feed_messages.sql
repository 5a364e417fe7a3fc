-- Every published message with its JSON object and its valid time, where it has them.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS json_text FROM turnover_feed
), objects AS (
    SELECT *, CASE WHEN json_type(json_text) = 'OBJECT' THEN json_text END AS body FROM parsed
), split AS (
    SELECT *, regexp_extract(
                  body ->> '/__time',
                  '^(\d{4}-\d\d-\d\d)(?:T([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d+))?'
                      || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
                  ['ymd', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']) AS t
    FROM objects
)
SELECT msg_partition, msg_offset, make_timestamp(epoch_us(msg_time)) AS msg_time, msg_value, body,
       TRY_CAST(t.ymd AS DATE) + to_milliseconds(
           (('0' || t.h)::BIGINT * 3600 + ('0' || t.m)::BIGINT * 60 + ('0' || t.s)::BIGINT) * 1000
           + rpad(t.fraction, 3, '0')::BIGINT
           + if(t.sign = '+', -60000, 60000) * (('0' || t.zone_h)::BIGINT * 60 + ('0' || t.zone_m)::BIGINT)
       ) AS __time
FROM split
