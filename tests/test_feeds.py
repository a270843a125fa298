"""Recorded feeds and the access sheet against plain Python."""

from __future__ import annotations

import json
import os
from collections import Counter

import pandas as pd
import pytest

from lakeshore.plans import reports
from lakeshore.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sheet_cleanup_matches_pandas(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    sheet = read_table(spark, root, "access_sheet").toPandas().sort_values("sheet_row")[["area", "db", "role"]]
    sheet = sheet.dropna(how="all").ffill()
    for column in sheet.columns:
        sheet[column] = sheet[column].str.strip()
    sheet["db"] = sheet["db"].str.lower()
    want = Counter(tuple(None if pd.isna(v) else v for v in row) for row in sheet.itertuples(index=False))
    assert Counter(map(tuple, reports.access_sheet_cleanup(spark, root).collect())) == want
