-- uses: dashboard_stats
SELECT * FROM dashboard_stats
