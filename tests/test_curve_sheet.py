"""A revised calibration sheet returns from its file exactly as it was written."""

from __future__ import annotations

from plumeline.operators.calibration import revised_curves, revision_impact
from plumeline.plans.calibration import fit_o3_curves, fit_pm25_curves, revise_curve_sheet
from plumeline.schemas import CURVE_SCHEMA
from plumeline.sources.tables import read_curve_sheet, write_curve_sheet

NAMES = CURVE_SCHEMA.fieldNames()


def _sheet(spark, lines):
    return spark.createDataFrame([tuple(line.get(c) for c in NAMES) for line in lines], CURVE_SCHEMA)


def test_every_field_returns_exactly(spark, tmp_path):
    texts = ["NA", "\\NA", "\\\\NA", "", None, " outer ", "two\nlines", "a\r\nb", 'say "x", y', "\\", '\\"', '"', "é,ü", "'", "#", "\t", "null", "N/A"]
    lines = [{"line_no": i + 1, "sensor_id": t, "pollutant": "O3", "b_intercept": -0.1 * i if i % 3 else None, "n_coloc_hours": i, "notes": t} for i, t in enumerate(texts)]
    df = _sheet(spark, lines)
    write_curve_sheet(df.repartition(4), str(tmp_path / "sheet.csv"))
    assert len(list(tmp_path.glob("sheet.csv/*.csv"))) == 1
    assert sorted(map(tuple, read_curve_sheet(spark, str(tmp_path / "sheet.csv")).collect())) == sorted(map(tuple, df.collect()))


def test_first_lines_take_the_fits_and_new_pairs_come_last(spark):
    line = lambda n, sn, pollutant, **more: {"line_no": n, "sensor_id": sn, "pollutant": pollutant, "b_intercept": 1.0, "b_met_rh": 7.0, "notes": "n", **more}
    df = _sheet(spark, [line(1, "A", "O3"), line(2, "a", "O3"), line(3, "A", "O3"), line(4, None, "O3"), line(5, "B", "PM2.5")])
    fits = spark.createDataFrame([("Z", "O3", 9.0, 2.0, 30, 0.5), ("A", "O3", 8.0, None, 20, 0.25), ("C", "O3", 6.0, 3.0, 10, None)],
                                 "sensor_id string, pollutant string, b_intercept double, b_o3_ppm double, n_hours long, r2 double")
    got = [(r.line_no, r.sensor_id, r.b_intercept, r.b_o3_ppm, r.b_met_rh, r.n_coloc_hours, r.insample_r2, r.notes) for r in revised_curves(df, fits).orderBy("line_no").collect()]
    assert got == [
        (1, "A", 8.0, None, 7.0, 20, 0.25, "n"), (2, "a", 1.0, None, 7.0, None, None, "n"), (3, "A", 1.0, None, 7.0, None, None, "n"),
        (4, None, 1.0, None, 7.0, None, None, "n"), (5, "B", 1.0, None, 7.0, None, None, "n"),
        (6, "C", 6.0, 3.0, None, 10, None, None), (7, "Z", 9.0, 2.0, None, 30, 0.5, None)]


def test_refitted_sheet_holds_all_fits(spark, sf001):
    sheet = revise_curve_sheet(spark, sf001)
    assert sheet.columns == NAMES
    lines = {}
    for r in sheet.orderBy("line_no").collect():
        lines.setdefault((r.sensor_id, r.pollutant), r)
    for fit in [*fit_pm25_curves(spark, sf001).collect(), *fit_o3_curves(spark, sf001).collect()]:
        line = lines[fit.sn, fit.pollutant]
        assert abs(line.b_intercept - fit.b_intercept) < 1e-6 and line.n_coloc_hours == fit.n_hours


def test_impact_of_a_revision(spark):
    hours = [("A", 10.0), ("A", 30.0), ("A", None), ("B", 10.0), ("C", 10.0)]
    columns = ("pm25", "pm1", "pm10", "rh", "temp")
    hourly = spark.createDataFrame([(sn, o3, *[None] * 5) for sn, o3 in hours], "sn string, o3 double, " + ", ".join(f"{c} double" for c in columns))
    line = lambda sn, slope: {"line_no": 1, "sensor_id": sn, "pollutant": "O3", "b_intercept": 0.0, "b_o3_ppm": slope}
    old, new = _sheet(spark, [line("A", 1000.0), line("B", 1000.0)]), _sheet(spark, [line("A", 500.0), line("C", 1000.0)])
    got = {r.sn: tuple(r)[2:] for r in revision_impact(hourly, old, new).where("pollutant = 'O3'").collect()}
    assert got == {"A": (2, 0, 0, 20.0, 10.0, 15.0), "B": (0, 1, 0, None, None, None), "C": (0, 0, 1, None, None, None)}
