"""Extract files on storage read back exactly as the delivered lines they were written from."""

import os

import pyarrow.parquet as pq

from strata.sources.extract import parse_extract, read_text_lines


def test_text_files_round_trip(spark, sf001, tmp_path):
    lines = pq.read_table(f"{sf001}/extract_lines.parquet").to_pylist()
    by_file = {}
    for r in sorted(lines, key=lambda r: (r["file_name"], r["line_no"])):
        by_file.setdefault(r["file_name"], []).append(r["line"])
    for name, texts in by_file.items():
        target = tmp_path / name
        os.makedirs(target.parent, exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(texts) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        back = read_text_lines(spark, f"{tmp_path}/*/*.csv")
        got = sorted((r.file_name, r.line_no, r.line) for r in back.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == sorted((r["file_name"], r["line_no"], r["line"]) for r in lines)
    assert parse_extract(back, "crm_sales_details").count() > 0


def test_ingest_csv_equals_parsing_the_lines(spark, sf001, tmp_path):
    from strata.sources.extract import extract_rejects, ingest_csv, read_extract_lines

    lines = pq.read_table(f"{sf001}/extract_lines.parquet").to_pylist()
    rows = sorted((r for r in lines if r["file_name"].startswith("source_crm/cust_info")), key=lambda r: r["line_no"])
    target = tmp_path / rows[0]["file_name"]
    os.makedirs(target.parent, exist_ok=True)
    with open(target, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(r["line"] for r in rows) + "\n")
    parsed, rejected = ingest_csv(spark, f"{tmp_path}/*/*.csv", "crm_cust_info")
    delivered = read_extract_lines(spark, sf001)
    want = parse_extract(delivered, "crm_cust_info").drop("source_file", "source_line")
    assert sorted(map(tuple, parsed.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    want_rejects = extract_rejects(delivered).where("file_name LIKE 'source_crm/cust_info%'")
    assert sorted(map(tuple, rejected.collect())) == sorted(map(tuple, want_rejects.collect()))


def test_file_names_are_not_worked_out_per_line(spark, tmp_path):
    """A filter on the file name compares stored names; it doesn't search every line's path."""
    (tmp_path / "source_crm").mkdir()
    (tmp_path / "source_crm" / "cust_info.csv").write_text("cst_id\n1\n")
    lines = read_text_lines(spark, str(tmp_path)).where("startswith(file_name, 'source_crm/')")
    assert "regexp_extract" not in lines._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in lines.orderBy("line_no").collect()] == [
        ("source_crm/cust_info.csv", 1, "cst_id"), ("source_crm/cust_info.csv", 2, "1")]
