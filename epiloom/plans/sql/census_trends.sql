-- uses: census_figures
WITH yearly AS (
    SELECT province_id, periodo AS census_year, max(figure) FILTER (sexo = 'Total') AS population,
           max(figure) FILTER (sexo = 'Hombres') AS men, max(figure) FILTER (sexo = 'Mujeres') AS women
    FROM census_figures GROUP BY ALL
)
SELECT y.*, y.women / nullif(y.population, 0) AS women_share,
       y.population / nullif(b.population, 0) AS growth_factor, y.men + y.women = y.population AS adds_up
FROM yearly y LEFT JOIN yearly b ON b.province_id = y.province_id AND b.census_year = y.census_year - 1
