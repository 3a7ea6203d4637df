"""CSV exports against the same rows as tables.  All values are made up for the test."""

import pytest

from effortlens.sources import csv_exports
from effortlens.sources.ad_spend import ad_spend_load
from effortlens.sources.responses import RAW_TYPES, read_responses

ODD_NAMES = [' two, "quoted" \\ names ', "line\nbreak\r\nand Zürich\t", "", "plain.example"]


def test_ad_reports_with_titles_and_any_column_order(spark, tmp_path):
    headings = list(csv_exports.AD_HEADINGS)
    rows = [[name, "Jan-24", "$1,234.50", "12", "12,400", "2.51%", "$3.00", "4.0", "--", "1%", "< 10%", "> 90%"]
            for name in ODD_NAMES]

    def line(values):
        return ",".join('"' + v.replace('"', '""') + '"' for v in values)

    def write(name, titles, order, records):
        picked = [[r[i] for i in order] for r in [headings, *records]]
        (tmp_path / name).write_bytes("\n".join([*titles, *map(line, picked), ""]).encode())

    write("a.csv", ["Report, January", "All accounts"], range(12), rows[:2])
    write("b.csv", [], list(reversed(range(12))), rows[2:])
    got = csv_exports.read_ad_csv(spark, str(tmp_path)).collect()
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in csv_exports.AD_HEADINGS.values()))
    assert sorted(got, key=str) == sorted(ad_spend_load(raw).collect(), key=str)
    write("c.csv", ["Report"], range(11), rows)
    with pytest.raises(ValueError, match="c.csv lacks"):
        csv_exports.read_ad_csv(spark, str(tmp_path))


def test_answers_of_the_wrong_type_are_refused(spark, tmp_path):
    blank = spark.range(1).selectExpr(*[f"cast({1 if n == 'response_id' else 'null'} as {t}) {n}" for n, t in RAW_TYPES.items()])
    assert read_responses(blank).count() == 1
    with pytest.raises(ValueError, match="seats has type string"):
        read_responses(blank.withColumn("seats", blank["site_id"]))
    with pytest.raises(ValueError, match="score is missing"):
        read_responses(blank.drop("score"))
    values = {n: "" for n in RAW_TYPES} | {"response_id": "7", "seats": "many"}
    (tmp_path / "answers.csv").write_text(",".join(values) + "\n" + ",".join(values.values()) + "\n")
    with pytest.raises(Exception, match="column seats holds no bigint: many"):
        csv_exports.read_response_csv(spark, str(tmp_path))


def test_records_are_read_as_wide_as_their_headings(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Report\n"x","a","b"\n1,2,3\n')
    (tmp_path / "b.csv").write_text("b,a\n4,5\n")
    path = str(tmp_path)
    assert csv_exports.record_width(spark, path, ["a", "b"], 100) == 3
    assert csv_exports.record_width(spark, path, ["a", "b"], 2) == 2
    assert sorted(map(tuple, csv_exports.read_headed_files(spark, path, ["a", "b"]).collect())) == [("2", "3"), ("5", "4")]
    # A line break inside another heading parts the headings of this file.
    (tmp_path / "c.csv").write_text('a,"y\nz",b\n6,7,8\n')
    assert csv_exports.record_width(spark, path, ["a", "b"], 100) == 100
    assert csv_exports.read_headed_files(spark, path, ["a", "b"]).count() == 3
