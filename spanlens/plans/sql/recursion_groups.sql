SELECT a.capture_id, a.caller AS name, min(a.callee) AS group_name, count(*) AS group_size,
       bool_or(a.callee = a.caller AND a.hops = 1) AS calls_itself
FROM reach a
JOIN reach b ON b.capture_id = a.capture_id AND b.caller = a.callee AND b.callee = a.caller
GROUP BY ALL
