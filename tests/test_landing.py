import json
import os
import re
from datetime import datetime

from pyspark.sql import functions as F

from orderflow.operators.csv_lines import parse_csv_rows
from orderflow.plans.landing import file_report, inferred_schema, malformed_lines, rescued_values, stored_types, typed_rows
from orderflow.sources.landing import data_lines, ingest_landing, landed_rows, parse_landed, read_ingested, read_landing_text, with_headers
from orderflow.sources.store import TableStore
from orderflow.sources.tables import LANDED_COLUMNS, LANDING_LINES_SCHEMA, read_landing_lines

HEADER = ",".join(LANDED_COLUMNS)
# A made-up, well-formed order line in the usual column order.
GOOD = '500,ABC,"MUG, RED",2,5/13/2026 0:00,1.5,101,Serbia,Normal,web,batch-1,2026-05-13 10:00:00,SAVE10'


def lines_df(spark, files):
    rows = []
    for name, (landed, lines) in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((name, datetime.fromisoformat(landed), i, line))
    return spark.createDataFrame(rows, LANDING_LINES_SCHEMA)


def parsed_rows(spark, files):
    df = parse_landed(with_headers(lines_df(spark, files)), keep=("file_name", "line_no"))
    return {(r.file_name, r.line_no): r for r in df.collect()}


def test_landing_file_variants(spark):
    reordered = "StockCode,InvoiceNo," + ",".join(c for c in LANDED_COLUMNS if c not in ("InvoiceNo", "StockCode"))
    no_promo = ",".join(c for c in LANDED_COLUMNS if c != "promo_code")
    files = {
        "a.csv": ("2026-05-13 10:00:00", [HEADER, GOOD, "", GOOD.replace(",2,", ",many,"), "1,2,3", GOOD + ",extra"]),
        "b.csv": ("2026-05-13 11:00:00", [reordered, 'ABC,500,"MUG, RED",2,5/13/2026 0:00,1.5,101,Serbia,Normal,web,batch-1,2026-05-13 10:00:00,SAVE10']),
        "c.csv": ("2026-05-13 12:00:00", [no_promo, "500,007,Mug,2,5/13/2026 0:00,1.5,101.0,Serbia,Normal,web,batch-1,2026-05-13 10:00:00"]),
        "d.csv": ("2026-05-13 13:00:00", [HEADER + ",coupon", GOOD + ",X"]),
        "e.csv": ("2026-05-13 14:00:00", [HEADER]),
        "f.csv": ("2026-05-13 15:00:00", [HEADER, '500,"A ""B"" C",x,2,5/13/2026 0:00,"1,25",101,Serbia,Normal,web,batch-1,2026-05-13 10:00:00,']),
    }
    rows = parsed_rows(spark, files)
    assert len(rows) == 8
    good = rows[("a.csv", 2)]
    assert good.Description == "MUG, RED" and good.Quantity == 2 and good.UnitPrice == 1.5
    assert good.ingest_ts == datetime(2026, 5, 13, 10, 0) and good._rescued_data is None
    many = rows[("a.csv", 4)]
    assert many.Quantity is None and json.loads(many._rescued_data) == {"Quantity": "many"}
    for key in [("a.csv", 5), ("a.csv", 6)]:
        r = rows[key]
        assert all(r[c] is None for c in LANDED_COLUMNS)
        assert json.loads(r._rescued_data) == {"_corrupt_record": files["a.csv"][1][key[1] - 1]}
    b = rows[("b.csv", 2)]
    assert (b.InvoiceNo, b.StockCode) == ("500", "ABC") and b._rescued_data is None
    c = rows[("c.csv", 2)]
    assert c.StockCode == "007" and c.CustomerID == 101 and c.promo_code is None and c._rescued_data is None
    assert json.loads(rows[("d.csv", 2)]._rescued_data) == {"coupon": "X"}
    f = rows[("f.csv", 2)]
    assert f.StockCode == 'A "B" C' and f.UnitPrice is None and f.promo_code is None
    assert json.loads(f._rescued_data) == {"UnitPrice": "1,25"}


def _split(line):
    """Character scan: commas outside double-quoted sections separate fields."""
    fields, current, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1].replace('""', '"')
        out.append(f if f != "" else None)
    return out


def _typed(name, text):
    if text is None:
        return None, False
    if name in ("Quantity", "CustomerID"):
        limit = 2**31 if name == "Quantity" else 2**63
        if re.fullmatch(r"-?[0-9]+(\.0+)?", text) and -limit <= int(text.split(".")[0]) < limit:
            return int(text.split(".")[0]), False
        return None, True
    if name == "UnitPrice":
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
            return float(text), False
        return None, True
    if name == "ingest_ts":
        try:
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
                return datetime.strptime(text, "%Y-%m-%d %H:%M:%S"), False
        except ValueError:
            pass
        return None, True
    return text, False


def brute_force(header, line):
    names, values = _split(header), _split(line)
    if len(names) != len(values):
        return {c: None for c in LANDED_COLUMNS}, {"_corrupt_record": line}
    first = {}
    for n, v in zip(names, values):
        first.setdefault(n, v)
    row, rescued = {}, {}
    for c in LANDED_COLUMNS:
        value, misfit = _typed(c, first.get(c))
        row[c] = value
        if misfit:
            rescued[c] = first[c]
    for n, v in first.items():
        if n not in LANDED_COLUMNS and v is not None:
            rescued[n] = v
    return row, (rescued or None)


def test_parser_matches_a_character_scan_on_the_landing_table(spark, small):
    lines = read_landing_lines(spark, small)
    parsed = parse_csv_rows(data_lines(with_headers(lines)), keep=["file_name", "line_no", "header", "line"]).collect()
    assert parsed
    for r in parsed:
        row, rescued = brute_force(r.header, r.line)
        for c in LANDED_COLUMNS:
            assert r[c] == row[c], (r.file_name, r.line_no, c)
        assert (json.loads(r._rescued_data) if r._rescued_data else None) == rescued, (r.file_name, r.line_no)


def test_landing_reports(spark):
    files = {
        "a.csv": ("2026-05-13 10:00:00", [HEADER, GOOD, "", "1,2"]),
        "b.csv": ("2026-05-14 10:00:00", [HEADER, GOOD, "", "1,2"]),
        "c.csv": ("2026-05-13 10:00:00", [HEADER + ",coupon", GOOD + ",X"]),
    }
    lines = lines_df(spark, files)
    report = {r.file_name: r for r in file_report(lines).collect()}
    assert report["a.csv"].repeat_of is None and report["b.csv"].repeat_of == "a.csv"
    assert (report["a.csv"].data_lines, report["a.csv"].empty_lines, report["a.csv"].malformed_lines) == (2, 1, 1)
    assert (report["c.csv"].column_count, report["c.csv"].missing_columns, report["c.csv"].extra_columns) == (14, 0, 1)
    bad = malformed_lines(lines).collect()
    assert sorted((r.file_name, r.line_no, r.fields, r.expected_fields) for r in bad) == [("a.csv", 4, 2, 13), ("b.csv", 4, 2, 13)]
    types = {r.column_name: (r.inferred_type, r.files_count, r.value_count) for r in inferred_schema(lines).collect()}
    assert types["Quantity"] == ("int", 3, 3)
    assert types["CustomerID"] == ("int", 3, 3)
    assert types["UnitPrice"][0] == "double" and types["ingest_ts"][0] == "timestamp"
    assert types["coupon"] == ("string", 1, 1) and types["promo_code"][0] == "string"
    rescued = {(r.file_name, r.field_name): (r.rescued_rows, r.example_value) for r in rescued_values(lines).collect()}
    assert rescued[("c.csv", "coupon")] == (1, "X")
    assert rescued[("a.csv", "_corrupt_record")] == (1, "1,2")


def test_incremental_ingestion_reads_each_file_once(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    work = str(tmp_path)

    def land(name, lines):
        (landing / name).write_text("\n".join(lines) + "\n", encoding="utf-8")

    land("one.csv", [HEADER, GOOD, GOOD])
    ingest_landing(spark, str(landing), f"{work}/raw", f"{work}/cp")
    assert read_ingested(spark, f"{work}/raw").count() == 2
    ingest_landing(spark, str(landing), f"{work}/raw", f"{work}/cp")
    assert read_ingested(spark, f"{work}/raw").count() == 2
    land("two.csv", [HEADER, GOOD.replace("500", "501")])
    land("one_again.csv", [HEADER, GOOD, GOOD])
    land("ignored.txt", [HEADER, GOOD])
    ingest_landing(spark, str(landing), f"{work}/raw", f"{work}/cp")
    raw = read_ingested(spark, f"{work}/raw")
    assert raw.count() == 5
    assert raw.filter(F.col("InvoiceNo") == "501").count() == 1
    assert sorted(os.listdir(landing)) == ["ignored.txt", "one.csv", "one_again.csv", "two.csv"]


def test_large_files_are_read_by_several_tasks(spark, tmp_path):
    header = HEADER.encode()
    good = [GOOD.replace("500", str(n)).encode() for n in range(3000)]
    # Made-up damage: a byte that is no UTF-8, and a data line equal to the header.
    damaged = good[:1500] + [b"\xff" + GOOD.encode(), header] + good[1500:]
    (tmp_path / "large.csv").write_bytes(b"\n".join([header, *damaged]))
    (tmp_path / "windows.csv").write_bytes(b"\r\n".join([b"InvoiceNo,StockCode", b"7,A", b"", b"8,B", b""]))
    (tmp_path / "empty.csv").write_bytes(b"")
    block = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        text = read_landing_text(spark, str(tmp_path))
        assert text.filter(F.col("path").endswith("large.csv")).select("block_start").distinct().count() > 10
        rows = landed_rows(text).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    corrupt = [json.loads(r._rescued_data)["_corrupt_record"] for r in rows if r._rescued_data and "_corrupt" in r._rescued_data]
    assert corrupt == ["\ufffd" + GOOD]
    invoices = sorted(r.InvoiceNo for r in rows if r.InvoiceNo)
    assert invoices == sorted([*map(str, range(3000)), "InvoiceNo", "7", "8"])


def test_repeated_micro_batch_adds_nothing(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "one.csv").write_text(f"{HEADER}\n{GOOD}\n")
    for _ in range(2):
        ingest_landing(spark, f"{tmp_path}/landing", f"{tmp_path}/raw", f"{tmp_path}/checkpoint")
        # Without its commit, the micro-batch runs again.
        for name in ("0", ".0.crc"):
            (tmp_path / "checkpoint" / "commits" / name).unlink(missing_ok=True)
    assert read_ingested(spark, f"{tmp_path}/raw").count() == 1


def test_inferred_types_are_kept_by_later_runs(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = lines_df(spark, {"a.csv": ("2026-05-13 10:00:00", ["id,unit.price,note,ID", "1,2.5,x,", "2,3,,y"])})
    types = stored_types(first, store)
    assert {name: t.simpleString() for name, t in types.items()} == {"ID": "string", "unit.price": "double", "note": "string"}
    later = lines_df(spark, {"b.csv": ("2026-05-14 10:00:00", ["note,ID,unit.price,colour", "z,7,cheap,red", "1,8,4,"])})
    assert stored_types(later, store) == types
    rows = [tuple(r) for r in typed_rows(later, types).orderBy("line_no").select("ID", "`unit.price`", "note", "_rescued_data").collect()]
    assert rows == [("7", None, "z", '{"unit.price":"cheap","colour":"red"}'), ("8", 4.0, "1", None)]
    texts = {name: types["note"] for name in types}
    assert typed_rows(later, texts).select("`unit.price`").collect()[0][0] == "cheap"
