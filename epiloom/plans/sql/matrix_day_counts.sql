-- uses: coverage_report
SELECT province, n_rows FROM coverage_report
