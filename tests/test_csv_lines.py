"""Files read by many tasks give the records of a reader that goes through them character by character."""

import random
from urllib.parse import unquote, urlparse

import pytest

from starmart.sources.csv_lines import read_csv_records


def plain_records(text):
    """Records of a CSV text, found one character at a time; of one that never closes, its first line."""
    records, start, i, field = [], 0, 0, True
    while i < len(text):
        if field and text[i] == '"':
            i += 1
            while i < len(text) and not (text[i] == '"' and text[i + 1 : i + 2] != '"'):
                i += 2 if text[i] == '"' else 1
            if i >= len(text):
                return [*records, text[start:].split("\n")[0]]
            i += 1
            if text[i : i + 1] not in (",", "\n") and text[i : i + 2] != "\r\n":
                i = text.find("\n", i)  # malformed: it ends with the line
        field = text[i] == ","
        if text[i] == "\n":
            records.append(text[start:i])
            start, field = i + 1, True
        i += 1
    return records


@pytest.mark.parametrize("block", [64, 300, 1 << 27])
def test_records_equal_a_plain_reader(spark, tmp_path, block):
    rng = random.Random(block)
    texts = {}
    (tmp_path / "in").mkdir()
    for i in range(12):
        # Made-up records with quotes in all places, right and wrong.
        pieces = ["a", "b,", '"', '""', ",", "\n", "\r\n", '"x\ny",', '"q"', ',"', '",', "é "]
        text = "".join(rng.choices(pieces, [9, 9, i % 3, 1, 5, 4, 1, 2, 1, i % 2, i % 2, 2], k=400)) + "\n"
        texts[f"f {i}.csv"] = text
        (tmp_path / "in" / f"f {i}.csv").write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        rows = read_csv_records(spark, [str(tmp_path / "in")], str(tmp_path / "staged")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = {name: {} for name in texts}
    for r in rows:
        found[unquote(urlparse(r.file_name).path).rsplit("/", 1)[1]][r.record_no] = r.record
    for name, text in texts.items():
        assert [found[name][n] for n in range(len(found[name]))] == plain_records(text), name
    blocks = spark.read.parquet(str(tmp_path / "staged")).select("file_name", "block").distinct().count()
    assert blocks > len(texts) or block > 300
