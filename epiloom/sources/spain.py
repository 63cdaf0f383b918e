"""Province codes for Spain's case feed, used as a build's default lookup table."""

from pyspark.sql import DataFrame, SparkSession

from epiloom.sources.tables import SCHEMAS

# ISO 3166-2:ES province codes with the statistics office's spelling of each name.
PROVINCE_CODES = {
    "C": "Coruña, A",
    "VI": "Araba/Álava",
    "AB": "Albacete",
    "A": "Alicante/Alacant",
    "AL": "Almería",
    "O": "Asturias",
    "AV": "Ávila",
    "BA": "Badajoz",
    "PM": "Balears, Illes",
    "B": "Barcelona",
    "BI": "Bizkaia",
    "BU": "Burgos",
    "CC": "Cáceres",
    "CA": "Cádiz",
    "S": "Cantabria",
    "CS": "Castellón/Castelló",
    "CE": "Ceuta",
    "CR": "Ciudad Real",
    "CO": "Córdoba",
    "CU": "Cuenca",
    "SS": "Gipuzkoa",
    "GI": "Girona",
    "GR": "Granada",
    "GU": "Guadalajara",
    "H": "Huelva",
    "HU": "Huesca",
    "J": "Jaén",
    "LO": "Rioja, La",
    "GC": "Palmas, Las",
    "LE": "León",
    "L": "Lleida",
    "LU": "Lugo",
    "M": "Madrid",
    "MA": "Málaga",
    "ML": "Melilla",
    "MU": "Murcia",
    "NA": "Navarra",
    "OR": "Ourense",
    "P": "Palencia",
    "PO": "Pontevedra",
    "SA": "Salamanca",
    "TF": "Santa Cruz de Tenerife",
    "SG": "Segovia",
    "SE": "Sevilla",
    "SO": "Soria",
    "T": "Tarragona",
    "TE": "Teruel",
    "TO": "Toledo",
    "V": "Valencia/València",
    "VA": "Valladolid",
    "ZA": "Zamora",
    "Z": "Zaragoza",
}
# The feed also reports Navarra's cases under its region code, NC.
CODE_ALIASES = {"NC": "NA"}


def build_spanish_province_codes(spark: SparkSession) -> DataFrame:
    """Return :data:`PROVINCE_CODES` as a DataFrame with the ``province_codes`` schema."""
    return spark.createDataFrame(
        list(PROVINCE_CODES.items()), SCHEMAS["province_codes"]
    )
