-- uses: period_decisions
SELECT period AS week_start, * EXCLUDE (grain, period) FROM period_decisions WHERE grain = 'week'
