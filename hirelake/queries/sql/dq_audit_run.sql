SELECT check_no, entity, count(found.reject_reason) AS violations, if(violations = 0, 'PASSED', 'FAILED') AS status
FROM quality_checks LEFT JOIN dq_rejects AS found USING (check_no, entity)
GROUP BY check_no, entity
