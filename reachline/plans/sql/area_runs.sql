-- uses: runs_by_scope
SELECT * EXCLUDE (scope) FROM runs_by_scope WHERE scope = 'all'
