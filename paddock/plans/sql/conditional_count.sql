SELECT race_year, team, count(*) FILTER (WHERE position = 1) AS wins FROM race_results_default GROUP BY race_year, team
