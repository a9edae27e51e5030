-- uses: events_by_scope
SELECT * EXCLUDE (scope, island) FROM events_by_scope WHERE scope = 'all'
