-- uses: census_figures
SELECT province_id, max(figure) AS population
FROM census_figures WHERE sexo = 'Total' AND periodo = 2019 GROUP BY province_id
