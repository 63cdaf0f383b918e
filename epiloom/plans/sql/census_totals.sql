SELECT * FROM province_census WHERE sexo = 'Total' AND periodo = 2019 AND provincias <> 'Total'
