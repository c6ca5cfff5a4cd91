WITH split AS (
    SELECT line_id, line, list_transform(string_split(line, chr(9)), lambda x: nullif(x, '\N')) AS f
    FROM feed_export
),
judged AS (
    SELECT line_id, f,
           CASE
               WHEN line = concat_ws(chr(9), 'time', 'user_id', 'action', 'gender', 'os', 'age', 'post_id')
                   THEN 'header'
               WHEN len(f) <> 7 THEN 'bad_shape'
               WHEN strftime(try_cast(f[1] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM f[1]
                    OR length(f[1]) <> 19 OR f[1] < '0001' THEN 'bad_time'
               WHEN len(list_filter([f[2], f[7]], lambda x: NOT regexp_full_match(x, '-?[0-9]+')
                                    OR (x IS NOT NULL AND try_cast(x AS BIGINT) IS NULL))) > 0
                 OR len(list_filter([f[4], f[6]], lambda x: NOT regexp_full_match(x, '-?[0-9]+')
                                    OR (x IS NOT NULL AND try_cast(x AS INTEGER) IS NULL))) > 0 THEN 'bad_number'
               ELSE 'ok'
           END AS status
    FROM split
)
SELECT line_id, status, v[1]::TIMESTAMP AS time, v[2]::BIGINT AS user_id, v[3] AS action,
       v[4]::INTEGER AS gender, v[5] AS os, v[6]::INTEGER AS age, v[7]::BIGINT AS post_id
FROM (SELECT line_id, status, if(status = 'ok', f, NULL) AS v FROM judged)
