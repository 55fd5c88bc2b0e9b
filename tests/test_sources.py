"""Source readers and the raw zone on small files written by the tests."""

from __future__ import annotations

import io
import json
import os
import zipfile

from pyspark.sql import types as T

from shopwright.sources import csv as csv_source
from shopwright.sources import documents, staging, workbooks
from shopwright.sources.raw import AD_CLICKS_SCHEMA


def test_documents_union_fields_and_unwrap(spark, scratch_dir):
    # made-up export documents for the test
    docs = [
        {"_id": {"$oid": "65a1b2c3d4e5f60718293a4b"}, "click_id": {"$numberLong": "9007199254740993"},
         "customer_id": {"$numberLong": "5"}, "campaign_id": 7, "click_time": {"$numberLong": "1704067207179575000"},
         "ad_platform": "Search"},
        {"_id": {"$oid": "65a1b2c3d4e5f60718293a4c"}, "click_id": {"$numberLong": "2"}, "ad_platform": "Vidéo \"x\""},
    ]
    path = os.path.join(scratch_dir, "export")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.json"), "w") as fh:
        fh.write("\n".join(json.dumps(d) for d in docs) + "\n\n")
    typed = sorted(documents.read_documents(spark, path, AD_CLICKS_SCHEMA).collect(), key=lambda r: r.click_id)
    assert [tuple(r) for r in typed] == [
        (2, None, None, None, 'Vidéo "x"'),
        (9007199254740993, 5, 7, 1704067207179575000, "Search"),
    ]
    inferred = documents.read_documents(spark, path)
    assert "_id" not in inferred.columns
    assert dict(inferred.dtypes)["click_id"] == "bigint" and dict(inferred.dtypes)["ad_platform"] == "string"


def test_documents_keep_text_as_text(spark, scratch_dir):
    # made-up documents whose text looks like other types, in files that differ in fields
    docs = [
        {"code": "00123", "day": "2024-01-01", "at": {"$date": "2024-01-02T03:04:05.678Z"}, "n": 1, "price": 2, "note": '{"$oid": "x"}'},
        {"code": "7", "at": {"$date": {"$numberLong": "1704164645678"}}, "n": {"$numberLong": "2"}, "price": 2.5, "flag": True, "none": None},
    ]
    for i, doc in enumerate(docs):
        with open(os.path.join(scratch_dir, f"{i}.json"), "w") as fh:
            fh.write(json.dumps(doc))
    found = documents.read_documents(spark, scratch_dir)
    types = {"at": "timestamp", "code": "string", "day": "string", "flag": "boolean", "n": "bigint", "none": "string", "note": "string", "price": "double"}
    assert dict(found.dtypes) == types
    rows = sorted(found.withColumn("at", found["at"].cast("string")).collect(), key=lambda r: r.n)
    assert [tuple(r) for r in rows] == [
        ("2024-01-02 03:04:05.678", "00123", "2024-01-01", None, 1, None, '{"$oid": "x"}', 2.0),
        ("2024-01-02 03:04:05.678", "7", None, True, 2, None, None, 2.5),
    ]


def test_csv_quotes_and_empty_fields(spark, scratch_dir):
    path = os.path.join(scratch_dir, "c.csv")
    with open(path, "w") as fh:
        fh.write('campaign_id,product_id,campaign_start_date,campaign_end_date,discount_percent\n')
        fh.write('1,5,"2024-01-01","2024, late",10\n')
        fh.write('2,6,"TBD",,\n')
        fh.write('3,7,"",ongoing,"5"\n')
    rows = sorted(csv_source.read_csv(spark, path, csv_source.CAMPAIGNS_CSV_SCHEMA).collect(), key=lambda r: r.campaign_id)
    assert [tuple(r) for r in rows] == [
        (1, 5, "2024-01-01", "2024, late", 10),
        (2, 6, "TBD", None, None),
        (3, 7, None, "ongoing", 5),
    ]


def test_csv_records_do_not_depend_on_how_files_are_divided(spark, scratch_dir):
    # made-up texts with line breaks, commas and quotes; some records are longer than a block
    texts = ["a\nb", 'say "x", y', "\n\n", "plain", None, "00123", " é \r\n end", "long\n" * 60, '"', "🙂,\r", "x" * 300] * 7
    quoted = lambda t: "" if t is None else '"' + t.replace('"', '""') + '"'
    for name, end in [("unix", "\n"), ("windows", "\r\n")]:
        os.makedirs(os.path.join(scratch_dir, name))
        for part in range(2):
            with open(os.path.join(scratch_dir, name, f"{part}.csv"), "w", newline="", encoding="utf-8") as fh:
                fh.write(end.join(["id,text,extra", *(f"{2 * i + part},{quoted(t)},z" for i, t in enumerate(texts))]) + end * part)
    schema = T.StructType([T.StructField("text", T.StringType()), T.StructField("id", T.LongType()), T.StructField("absent", T.LongType())])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("97b", "1000b", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            for name in ("unix", "windows"):
                found = csv_source.read_csv(spark, os.path.join(scratch_dir, name), schema).collect()
                assert sorted(found, key=lambda r: r.id) == [(t, 2 * i + part, None) for i, t in enumerate(texts) for part in range(2)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def _workbook(rows_xml: str, shared: list[str]) -> bytes:
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(
            "xl/workbook.xml",
            f'<workbook {ns} {rns}><sheets><sheet name="a" sheetId="1" r:id="rId7"/>'
            '<sheet name="b" sheetId="2" r:id="rId8"/></sheets></workbook>',
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId8" Target="worksheets/other.xml"/>'
            '<Relationship Id="rId7" Target="/xl/worksheets/first.xml"/></Relationships>',
        )
        zf.writestr("xl/worksheets/first.xml", f"<worksheet {ns}><sheetData>{rows_xml}</sheetData></worksheet>")
        zf.writestr("xl/worksheets/other.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1"><v>1</v></c></row></sheetData></worksheet>')
        sst = "".join(f"<si><r><t>{s[:2]}</t></r><r><t>{s[2:]}</t></r></si>" for s in shared)
        zf.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
    return buf.getvalue()


def test_workbooks_first_sheet_shared_inline_and_skipped_cells(spark, scratch_dir):
    header = '<row r="1">' + "".join(
        f'<c r="{c}1" t="inlineStr"><is><t>{n}</t></is></c>'
        for c, n in zip("ABCDE", ["activity_id", "customer_id", "product_id", "activity_type", "activity_time"])
    ) + "</row>"
    body = (
        '<row r="2"><c r="A2"><v>70000000001</v></c><c r="C2"><v>12</v></c><c r="D2" t="s"><v>0</v></c>'
        '<c r="E2"><v>1704067207179575000</v></c></row>'
        '<row r="3"><c r="A3"><v>70000000002</v></c><c r="B3"><v>8</v></c>'
        '<c r="D3" t="inlineStr"><is><t>Add </t></is></c><c r="E3"><v>1.7040672E+18</v></c></row>'
    )
    folder = os.path.join(scratch_dir, "books")
    os.makedirs(folder)
    for i in range(2):
        with open(os.path.join(folder, f"b{i}.xlsx"), "wb") as fh:
            fh.write(_workbook(header + body, ["checkout"]))
    schema = T.StructType(
        [
            T.StructField("activity_id", T.LongType()),
            T.StructField("customer_id", T.LongType()),
            T.StructField("product_id", T.LongType()),
            T.StructField("activity_type", T.StringType()),
            T.StructField("activity_time", T.LongType()),
        ]
    )
    rows = sorted(tuple(r) for r in workbooks.read_workbooks(spark, folder, schema).collect())
    assert rows == [
        (70000000001, None, 12, "checkout", 1704067207179575000),
        (70000000001, None, 12, "checkout", 1704067207179575000),
        (70000000002, 8, None, "Add ", 1704067200000000000),
        (70000000002, 8, None, "Add ", 1704067200000000000),
    ]


def test_stage_discover_and_query_in_place(spark, sf0001, scratch_dir):
    zone = os.path.join(scratch_dir, "raw")
    sources = staging.read_sources(spark, sf0001)
    report = {r.dataset: (r.rows, r.columns) for r in staging.stage_raw(sources, zone).collect()}
    assert report["ad_clicks"][1] == 5 and report["shop_orders"][0] == sources["shop_orders"].count()
    again = {r.dataset: (r.rows, r.columns) for r in staging.stage_raw(sources, zone).collect()}
    assert again == report
    schema = staging.discover_schemas(spark, zone, database="raw_test")
    cols = {(r.dataset, r.column): (r.position, r.type) for r in schema.collect()}
    assert cols[("ad_clicks", "click_time")] == (4, "bigint") and ("ad_clicks", "_id") not in cols
    got = staging.query_raw(spark, "SELECT COUNT(*) AS n FROM shop_orders", database="raw_test").collect()[0].n
    assert got == sources["shop_orders"].count()
