-- uses: coverage_report, placeholder_row
SELECT 'coverage' AS kind, label FROM coverage_report
UNION ALL SELECT 'title', 'Covid Cases in Cantabria (' || coalesce(fecha, '') || ')' FROM placeholder_row
