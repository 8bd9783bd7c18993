SELECT capture_id, name, sum(tsc)::BIGINT AS incl_tsc, sum(self_tsc)::BIGINT AS excl_tsc
FROM self_timed WHERE is_known GROUP BY ALL
