"""Round trips through the writers and readers, in a fresh folder per run."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from comunalytics.sources.metrics import scan_metrics, write_metrics
from comunalytics.sources.readings import scan_readings, scan_readings_tolerant
from comunalytics.sources.tables import scan_table, write_table
from comunalytics.sources.workbooks import read_workbook, scan_workbooks


def test_csv_table_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([(1, "Ñuble", 0.25), (2, None, None)], "id int, name string, x double")
    write_table(df, f"{scratch_dir}/t", fmt="csv")
    back = scan_table(spark, f"{scratch_dir}/t", schema="id int, name string, x double")
    assert sorted(back.collect()) == sorted(df.collect())


def test_metrics_report_round_trip(spark, scratch_dir):
    folds = spark.createDataFrame(
        [(1, [2019], [2020], 10, 5, 0.1, 0.05, 0.9), (2, [2019, 2020], [2021], 15, 5, 0.2, 0.1, 0.8)],
        "fold int, train_years array<int>, test_years array<int>, n_train bigint, n_test bigint, "
        "rmse double, mae double, r2 double")
    write_metrics(folds, f"{scratch_dir}/m")
    assert sorted(scan_metrics(spark, f"{scratch_dir}/m").collect()) == sorted(folds.collect())


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_tolerant_scan_skips_whole_files(spark, scratch_dir):
    root = f"{scratch_dir}/files"
    header = "codigo,fecha_hora,p1,p2,calidad\n"
    # Made-up gauge files; the second has a value that is not a number.
    _write(f"{root}/Villa Sur/Estacion_pluviometrica_7_20200101_20200102.csv",
           header + "7,2020-01-01 00:00:00,0.254,,1\n7,2020-01-01 00:01:00,0.0,0.0,1\n")
    _write(f"{root}/Villa Sur/Estacion_pluviometrica_8_20200101_20200102.csv",
           header + "8,2020-01-01 00:00:00,abc,,1\n8,2020-01-01 00:01:00,0.0,0.0,1\n")
    _write(f"{root}/Villa Sur/notas.txt", "not a gauge file\n")
    loaded, report = scan_readings_tolerant(spark, root)
    status = {r.station_id: r.status for r in report.collect()}
    assert status == {7: "loaded", 8: "rejected"}
    rows = loaded.collect()
    assert len(rows) == 2 and {r.station_id for r in rows} == {7}
    assert rows[0].source_path == "Villa Sur/Estacion_pluviometrica_7_20200101_20200102.csv"
    assert scan_readings(spark, root).count() == 4


def test_workbook_round_trip(spark, scratch_dir):
    from _workbook import minimal_workbook
    # Made-up sheet content with a trailing-space sheet name, blanks and a null cell.
    sheets = [("Hoja 1 ", [(0, ["Tabla 1", "", "x"]), (2, ["1. Centro", "3,5", None])]),
              ("Resumen", [(0, ["Comuna - Corregimiento", "2019.0"])])]
    os.makedirs(f"{scratch_dir}/wb")
    with open(f"{scratch_dir}/wb/ecv_villa_2019_1.xlsx", "wb") as f:
        f.write(minimal_workbook(sheets))
    rows = sorted((r.sheet, r.row_idx, list(r.cells)) for r in scan_workbooks(spark, f"{scratch_dir}/wb").collect())
    assert rows == [("Hoja 1 ", 0, ["Tabla 1", "", "x"]), ("Hoja 1 ", 2, ["1. Centro", "3,5", None]),
                    ("Resumen", 0, ["Comuna - Corregimiento", "2019.0"])]
    only = scan_workbooks(spark, f"{scratch_dir}/wb", sheets=["Resumen"])
    assert only.select(F.countDistinct("sheet")).first()[0] == 1
    assert list(read_workbook("a.xlsx", minimal_workbook([("S", [])]))) == []
