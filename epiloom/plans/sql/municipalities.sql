SELECT codigo, municio AS municipality, total AS population FROM municipal_census
