"""Jobs on the study's CSV exports, under the headers that their sources give them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.operators.features import attach_water
from cropcast.operators.panel import parse_water, rollup_season
from cropcast.operators.water import yearly_water_balance
from cropcast.plans.panels import daily_from
from cropcast.session import scratch_path
from cropcast.sources.files import BAD_RECORD, scan_csv

NDVI_HEADERS = {"data": "obs_date", "valor": "ndvi", "municipio": "entity_raw"}
HARVEST_HEADERS = {"SAFRA": "season", "Município": "entity", "REGIAO": "region", "AREA TOTAL": "area_ha",
                   "PRODUCAO": "production_text"}
WEATHER_HEADERS = {"Data": "obs_date", "Municipio": "entity", "Solo": "soil", "Altitude (m)": "altitude",
                   "Latitude": "latitude", "Longitude": "longitude", "Tmax (°C)": "tmax", "Tmin (°C)": "tmin",
                   "Tmed (°C)": "tmean", "UR (%)": "rh", "U2 (m/s)": "wind", "RS (MJ/m²d)": "radiation", "Chuva (mm)": "rain"}
WATER_HEADERS = {"Data": "obs_date", "Municipio": "entity", "Chuva (mm)": "rain_text", "ETo (mm/d)": "eto_text"}
WEATHER_NUMBERS = [c for c in WEATHER_HEADERS.values() if c not in ("obs_date", "entity", "soil")]


def land_csv(rows: DataFrame, name: str) -> DataFrame:
    """Write the good records of a scan as Parquet, so that the text is parsed once; bad records are left out."""
    path = scratch_path(rows.sparkSession, f"csv-{name}")
    rows.where(F.col(BAD_RECORD).isNull()).drop(BAD_RECORD).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def season_panel_from_csv(spark: SparkSession, csv_dir: str, sites: DataFrame) -> DataFrame:
    """The season panel with last year's water reserve and rain, from CSV exports alone.

    `csv_dir` holds weather.csv, ndvi.csv and harvest.csv, separated by commas, and
    water.csv, separated by semicolons with decimal commas; each is a file or a
    folder of files. A missing column is named in the error. Records whose fields
    don't match the header are left out; `scan_csv` shows them.
    """
    weather = scan_csv(spark, f"{csv_dir}/weather.csv", WEATHER_HEADERS, WEATHER_NUMBERS)
    ndvi = scan_csv(spark, f"{csv_dir}/ndvi.csv", NDVI_HEADERS, ["ndvi"])
    harvest = scan_csv(spark, f"{csv_dir}/harvest.csv", HARVEST_HEADERS, ["area_ha"])
    # Water records keep their text; cleaning reads its decimal commas.
    water = scan_csv(spark, f"{csv_dir}/water.csv", WATER_HEADERS, sep=";")
    daily = daily_from(land_csv(weather, "weather"), land_csv(ndvi, "ndvi"), land_csv(harvest, "harvest"), sites)
    balance = yearly_water_balance(parse_water(land_csv(water, "water")))
    return attach_water(rollup_season(daily), balance)
