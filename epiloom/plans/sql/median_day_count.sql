-- uses: coverage_report
SELECT max(median_rows) AS median_rows FROM coverage_report
