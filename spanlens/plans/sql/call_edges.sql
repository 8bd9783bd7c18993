SELECT *, callee_tsc / nullif(sum(callee_tsc) OVER (PARTITION BY capture_id, callee), 0) AS share_of_callee FROM edges
