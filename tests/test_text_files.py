"""Raw text sources: line numbering against plain Python, and the report from files
against the report from line tables."""

import os
import re

import pyarrow.parquet as pq

from tripstack.plans import posts
from tripstack.sources.text_files import read_language_file, read_text_lines

BOM = "\ufeff"


def python_lines(text: str) -> list[str]:
    """Lines split the way the text scan splits them: at \\r\\n, \\n or \\r; no empty last line."""
    parts = re.split(r"\r\n|\n|\r", text)
    if parts and parts[-1] == "":
        parts.pop()
    return parts


def write_files(folder: str, files: dict[str, str]) -> None:
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)


def test_lines_are_numbered_per_file_and_over_the_dump(spark, scratch):
    long_lines = "".join(f"<row Id=\"{i}\" Body=\"{'x' * (i % 37)}\" />\n" for i in range(3000))
    files = {
        "a.xml": BOM + "<?xml version=\"1.0\"?>\r\n<posts>\r\n" + long_lines + "</posts>",
        "b.xml": "\n\nfirst after two empty lines\rcarriage return only\n  \n",
        "c.xml": "",
        "d.xml": "no newline at the end",
    }
    write_files(scratch, files)
    # Small byte ranges, so every line of a.xml after the first few comes from a later range.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, scratch).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = []
    for name in sorted(files):
        text = files[name].removeprefix(BOM)
        expected += [(name, n, line) for n, line in enumerate(python_lines(text))]
    rows = sorted(got, key=lambda r: r["line_id"])
    assert [r["line_id"] for r in rows] == list(range(len(expected)))
    assert [(os.path.basename(r["file_name"]), r["line_no"], r["line"]) for r in rows] == expected


def test_language_file_lines_count_from_zero(spark, scratch):
    write_files(scratch, {"languages.csv": "name,link\nPython,https://example.org/py\n,\nname,link\n"})
    rows = sorted(read_language_file(spark, scratch).collect())
    assert [tuple(r) for r in rows] == [
        (0, "name,link"), (1, "Python,https://example.org/py"), (2, ","), (3, "name,link")
    ]


def _table_to_files(table: str, folder: str, by_file: bool) -> None:
    t = pq.read_table(table).to_pandas()
    if by_file:
        for name, part in t.sort_values("line_no").groupby("file_name"):
            write_files(folder, {name: "".join(f"{line}\n" for line in part["line"])})
    else:
        write_files(folder, {"languages.csv": "".join(f"{line}\n" for line in t.sort_values("line_no")["line"])})


def test_report_from_files_equals_report_from_tables(spark, sf001, scratch):
    dump, langs = os.path.join(scratch, "dump"), os.path.join(scratch, "langs")
    os.makedirs(dump)
    os.makedirs(langs)
    _table_to_files(f"{sf001}/post_lines.parquet", dump, True)
    _table_to_files(f"{sf001}/language_lines.parquet", langs, False)
    from_files = posts.language_report_from_files(spark, dump, langs, os.path.join(scratch, "r1"))
    from_tables = posts.language_report(spark, sf001, os.path.join(scratch, "r2"))
    assert from_files.collect() == from_tables.collect()
    assert from_files.count() > 0
    broken_files = spark.read.parquet(os.path.join(scratch, "r1_broken")).collect()
    broken_tables = spark.read.parquet(os.path.join(scratch, "r2_broken")).collect()
    assert sorted((os.path.basename(r[0]), r[1]) for r in broken_files) == sorted(tuple(r) for r in broken_tables)
