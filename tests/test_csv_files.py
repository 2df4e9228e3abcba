"""Delivered CSV files read by Spark's CSV reader equal the record parser's rows."""

import os
import tempfile

from starmart.schema import RAW_COLUMNS
from starmart.sources.csv_files import loaded_rows, rejected_rows, stage_delivered_csv

from conftest import sample


def write_files(spark, records, folder):
    """Write each delivery of the records table back out as a CSV file (test input)."""
    rows = records.orderBy("file_name", "record_no").collect()
    files = {}
    for r in rows:
        files.setdefault(r.file_name, []).append(r.record)
    paths = []
    for i, (name, lines) in enumerate(sorted(files.items())):
        path = os.path.join(folder, f"MOCK_DATA ({i}).csv")
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(lines) + "\n")
        paths.append(path)
    return paths


def test_quoted_empty_is_not_null(spark):
    folder = tempfile.mkdtemp(prefix="csv-empty-")
    header = ",".join(RAW_COLUMNS)
    # A made-up record: first field empty and unquoted, second quoted empty.
    fields = ["", '""'] + ['"a,b"'] + ["x"] * 47
    path = os.path.join(folder, "MOCK_DATA.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write(header + "\n" + ",".join(fields) + "\n" + "too,few\n")
    files = stage_delivered_csv(spark, [path], os.path.join(folder, "_staged"))
    row = loaded_rows(files).first()
    assert row.id is None and row.customer_first_name == "" and row.customer_last_name == "a,b"
    assert rejected_rows(files).count() == 1
