"""CSV scans, and panels of tables in which a whole column is missing."""

import pytest
from pyspark.sql import functions as F

from cropcast.operators.cleaning import MissingColumnsError
from cropcast.operators.panel import rollup_season_by_site
from cropcast.plans import panels, reports
from cropcast.sources import read_raw, scan_csv, scan_csv_locale
from cropcast.sources.files import BAD_RECORD

COLUMNS = {"Município": "entity", "Valor (mm)": "value", "Nota": "note"}


def write(folder, name: str, text: str) -> str:
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(text.encode())
    return str(folder)


def test_scan_keeps_quotes_separators_and_line_breaks(spark, tmp_path):
    path = write(tmp_path / "a", "1.csv", 'Nota,Extra,Valor (mm),Município\n'
                 '"one, ""two""\nthree",x,1.5, São João \n,,NaN,""\n"a\r\nb",x,abc,"É;í"\n')
    rows = scan_csv(spark, path, COLUMNS, ["value"])
    assert rows.columns == ["entity", "value", "note", BAD_RECORD]
    assert [tuple(r) for r in rows.collect()] == [
        (" São João ", 1.5, 'one, "two"\nthree', None), (None, None, None, None), ("É;í", None, "a\r\nb", None)]


def test_scan_shows_records_that_do_not_match_the_header(spark, tmp_path):
    path = write(tmp_path / "b", "1.csv", "Município;Valor (mm);Nota\na;1,5;x\nb;2\nc;3;y;z\nd;-;w\n")
    rows = scan_csv_locale(spark, path, COLUMNS, ["value"]).collect()
    assert [(r.entity, r.value) for r in rows if r[BAD_RECORD] is None] == [("a", 1.5), ("d", None)]
    assert [r[BAD_RECORD] for r in rows if r[BAD_RECORD] is not None] == ["b;2", "c;3;y;z"]


def test_scan_names_missing_columns(spark, tmp_path):
    path = write(tmp_path / "c", "1.csv", "Município,Nota\na,b\n")
    with pytest.raises(MissingColumnsError, match=r"Valor \(mm\)"):
        scan_csv(spark, path, COLUMNS)


@pytest.mark.parametrize("column", ["soil", "tmax", "rain"])
def test_panels_keep_a_column_that_no_row_has(spark, data_root, tmp_path, column):
    """Every value of the column is taken out for the test."""
    for name in ("weather_daily", "ndvi_readings", "harvest_reports", "study_sites"):
        table = read_raw(spark, f"{data_root}/sf0.001", name)
        if column in table.columns and name == "weather_daily":
            table = table.withColumn(column, F.lit(None).cast(table.schema[column].dataType))
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    daily = panels.build_daily(spark, str(tmp_path))
    assert daily.count() > 0 and daily.where(F.col(column).isNotNull()).count() == 0
    assert rollup_season_by_site(daily).count() > 0
    assert reports.approx_weather_quantiles(spark, str(tmp_path)).count() > 0
