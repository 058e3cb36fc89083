SELECT race_year, team, sum(points) AS total_points FROM race_results_default GROUP BY race_year, team
