WITH firsts AS (
  SELECT update_id, arg_min(src, ingest_time) AS src, arg_min(dst, ingest_time) AS dst,
         arg_min(weight, ingest_time) AS weight, arg_min(op, ingest_time) AS op,
         arg_min(event_time, ingest_time) AS event_time, min(ingest_time) AS ingest_time
  FROM link_updates GROUP BY update_id),
typed AS (
  SELECT *, lower(regexp_replace(op, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS op_n FROM firsts),
checked AS (
  SELECT *, CASE WHEN op_n IS NULL OR op_n NOT IN ('upsert', 'delete') THEN 'bad_op'
                 WHEN op_n = 'upsert' AND (weight IS NULL OR isnan(weight) OR isinf(weight)) THEN 'bad_weight' END AS reason
  FROM typed)
SELECT update_id, src, dst, op, reason FROM checked WHERE reason IS NOT NULL
