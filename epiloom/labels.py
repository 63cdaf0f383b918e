"""Column display labels used in files and dashboards."""

PROVINCE_METRICS = {
    "cases_new": "cases new (pcr)",
    "cases_acc": "cases acc (pcr)",
    "cases_inc": "cases inc (pcr)",
    "incidence_7": "incidence 7",
    "incidence_14": "incidence 14",
}
MUNICIPAL_METRICS = {
    "activos": "Activos",
    "curados": "Curados",
    "casos": "Casos",
    "fallecidos": "Fallecidos",
    "incidence_rel": "incidence rel",
    "incidence_100k": "incidence 100k",
}
LABELS = {
    **PROVINCE_METRICS,
    **MUNICIPAL_METRICS,
    "province_id": "province id",
    "region_id": "region id",
    "flux_intra": "flux intra",
    "origin_incidence_14": "origin incidence 14",
    "origin_incidence_7": "origin incidence 7",
    "fecha": "Fecha",
    "codigo": "Codigo",
    "municipality": "Municipio",
    "population": "Poblacion",
}
