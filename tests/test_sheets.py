"""Sheet export and read-back round trip with awkward cells."""

import tempfile

import pytest

from tidewater.schemas import CALL_SHEET
from tidewater.sources import sheets


def test_export_round_trip(spark):
    awkward = [" edge ", "line\nbreak", 'quote "x"', "comma, here", "", None, "ünï😀", "back\\slash", "\ttab", "\r\nwin"]
    rows = []
    for i, cell in enumerate(awkward):
        row = [f"r{i}"] * 17
        row[0] = cell
        row[16] = cell
        rows.append(tuple(row))
    df = sheets.sheet_scan(spark.createDataFrame(rows, CALL_SHEET))
    path = tempfile.mkdtemp(prefix="sheet-") + "/export"
    sheets.export_sheet(df, path)
    back = sheets.read_sheet(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    with pytest.raises(ValueError):
        sheets.export_sheet(back, path)
    sheets.export_sheet(back, path + "_again")
    again = sheets.read_sheet(spark, path + "_again")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in df.collect())
