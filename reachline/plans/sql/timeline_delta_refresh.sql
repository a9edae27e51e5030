-- uses: runs_by_scope
SELECT area AS delivery_area_id, run_start AS event_started,
       CASE WHEN was.scope IS NULL THEN 'insert' WHEN now.scope IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       was.run_end AS old_ended, now.run_end AS new_ended,
       was.default_radius AS old_default, now.default_radius AS new_default
FROM (FROM runs_by_scope WHERE scope = 'loaded before March 31') AS was
FULL JOIN (FROM runs_by_scope WHERE scope = 'all') AS now USING (area, run_start)
WHERE change_type <> 'update'
   OR old_ended IS DISTINCT FROM new_ended OR old_default IS DISTINCT FROM new_default
