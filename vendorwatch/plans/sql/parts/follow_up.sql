follow AS (
    SELECT *, CASE WHEN NOT response_received THEN 'NEEDS RESPONSE'
                   WHEN resolution_status IN ('Pending', 'In Progress') THEN 'IN PROGRESS'
                   WHEN resolution_status = 'Resolved' THEN 'RESOLVED'
                   ELSE upper(coalesce(resolution_status, '')) END AS follow_up_state
    FROM notice_state
)
