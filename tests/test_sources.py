"""Raw-zone readers keep day columns on sub-folders; the catalog finds nested files."""

import os
import tempfile

from tickline.sources import files, tables


def test_sub_folder_scan_keeps_day_columns(spark, data_root):
    zone = f"{tempfile.mkdtemp(prefix='tickline-test-')}/stock-data"
    raw = tables.read_raw_zone(spark, tables.table_path(f"{data_root}/sf0.01", "raw_quotes"), "quotes")
    raw.write.partitionBy("year", "month", "day").parquet(zone)
    day = tables.read_raw_zone(spark, f"{zone}/year=2026/month=3/day=16", "quotes", base_path=zone)
    assert {(r.year, r.month, r.day) for r in day.select("year", "month", "day").distinct().collect()} \
        == {(2026, 3, 16)}
    assert day.count() == raw.where("year = 2026 AND month = 3 AND day = 16").count()


def test_catalog_lists_nested_parquet_files_only(spark, data_root):
    root = tempfile.mkdtemp(prefix="tickline-test-")
    raw = tables.read_raw_zone(spark, tables.table_path(f"{data_root}/sf0.001", "raw_quotes"), "quotes")
    raw.write.partitionBy("year").parquet(f"{root}/raw/stock-data")
    with open(f"{root}/raw/notes.txt", "w") as handle:
        handle.write("not a table")
    listed = {r.path.split(":", 1)[-1]: r.length for r in files.raw_file_catalog(spark, root).collect()}
    expected = {}
    for folder, _, names in os.walk(root):
        for name in names:
            if name.endswith(".parquet"):
                expected[os.path.join(folder, name)] = os.path.getsize(os.path.join(folder, name))
    assert {p.replace("///", "/").lstrip("/"): n for p, n in listed.items()} == \
        {p.lstrip("/"): n for p, n in expected.items()}
