SELECT * FROM clean_results
