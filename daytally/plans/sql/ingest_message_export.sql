WITH parsed AS (
    SELECT line_id, if(json_valid(line), line, 'null')::JSON AS j FROM message_export
),
judged AS (
    SELECT line_id, j,
           CASE
               WHEN json_type(j) <> 'OBJECT' THEN 'bad_shape'
               WHEN strftime(try_cast(j ->> 'time' AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                    IS DISTINCT FROM (j ->> 'time')
                    OR length(j ->> 'time') <> 19 OR (j ->> 'time') < '0001' THEN 'bad_time'
               WHEN json_type(j, 'os') NOT IN ('VARCHAR', 'NULL')
                 OR len(list_filter([j ->> 'user_id', j ->> 'reciever_id'],
                                    lambda x: NOT regexp_full_match(x, '-?[0-9]+')
                                    OR (x IS NOT NULL AND try_cast(x AS BIGINT) IS NULL))) > 0
                 OR len(list_filter([j ->> 'gender', j ->> 'age'],
                                    lambda x: NOT regexp_full_match(x, '-?[0-9]+')
                                    OR (x IS NOT NULL AND try_cast(x AS INTEGER) IS NULL))) > 0 THEN 'bad_value'
               ELSE 'ok'
           END AS status
    FROM parsed
)
SELECT line_id, status, (v ->> 'time')::TIMESTAMP AS time, (v ->> 'user_id')::BIGINT AS user_id,
       (v ->> 'reciever_id')::BIGINT AS receiver_id, (v ->> 'gender')::INTEGER AS gender,
       v ->> 'os' AS os, (v ->> 'age')::INTEGER AS age
FROM (SELECT line_id, status, if(status = 'ok', j, NULL) AS v FROM judged)
