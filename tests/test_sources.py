"""CSV reading, landing folders, loaders and catalog tables on small files the tests write."""

from __future__ import annotations

import io
import os
import zipfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradelake.functions.files import table_name_from_file_py
from tradelake.schemas import CUSTOMERS, ORDER_REVIEWS, SELLERS
from tradelake.sources import archives, catalog, csv, landing, loaders
from tradelake.sources.archives import ingest_archives
from tradelake.sources.csv import csv_scan
from tradelake.sources.csv_ranges import read_in_ranges, whole_records
from tradelake.sources.storage import stored_files

PREFIX = "src"

# Made-up review export: a quoted field with a comma, doubled quotes and a CR LF,
# an NA, a blank and an empty quoted field, trailing spaces and a blank timestamp.
REVIEWS_CSV = (
    "\ufeffreview_id,order_id,review_score,review_comment_title,review_comment_message,"
    "review_creation_date,review_answer_timestamp\r\n"
    'r1,o1,5,NA,"good, ""really""\r\nsecond line  ",2018-01-06 00:00:00,2018-01-06 12:00:00.123456\r\n'
    'r2,o2,3,,"",2018-01-07 00:00:00,\r\n'
    "r2,o2,3,,,2018-01-07 00:00:00,\r\n"
).encode("utf-8")


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_csv_scan_keeps_text_exactly(spark, tmp_path):
    path = _write(str(tmp_path / "reviews.csv"), REVIEWS_CSV)
    rows = csv_scan(spark, path, ORDER_REVIEWS).orderBy("review_id").collect()
    assert len(rows) == 3
    first = rows[0]
    assert first["review_id"] == "r1"
    assert first["review_comment_title"] == "NA"
    assert first["review_comment_message"] == 'good, "really"\r\nsecond line  '
    assert first["review_score"] == 5
    assert str(first["review_answer_timestamp"]) == "2018-01-06 12:00:00.123456"
    assert rows[1]["review_comment_title"] == "" and rows[1]["review_comment_message"] == ""
    assert rows[1]["review_answer_timestamp"] is None


def test_csv_scan_keeps_postal_zeros(spark, tmp_path):
    # Made-up buyer rows.
    data = b"customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\r\n" \
           b"c1,u1,01310,sao paulo ,SP\r\nc2,u2,1310,Sa\xcc\x83o Paulo,SP\r\n"
    path = _write(str(tmp_path / "customers.csv"), data)
    rows = {r["customer_id"]: r for r in csv_scan(spark, path, CUSTOMERS).collect()}
    assert rows["c1"]["customer_zip_code_prefix"] == "01310"
    assert rows["c2"]["customer_zip_code_prefix"] == "1310"
    assert rows["c1"]["customer_city"] == "sao paulo "
    assert rows["c2"]["customer_city"] == "São Paulo"


@pytest.mark.parametrize("line", [b"r9,o9,4\r\n", b"r9,o9,4,a,b,2018-01-01 00:00:00,,extra\r\n"])
def test_csv_scan_fails_on_ragged_rows(spark, tmp_path, line):
    path = _write(str(tmp_path / "ragged.csv"), REVIEWS_CSV + line)
    with pytest.raises(Exception):
        csv_scan(spark, path, ORDER_REVIEWS).collect()


@pytest.mark.parametrize("multi_line", [True, False])
def test_csv_scan_refuses_what_it_would_misread(spark, tmp_path, multi_line):
    head = b"seller_id,seller_zip_code_prefix,seller_city,seller_state\r\n"
    ragged = _write(str(tmp_path / "ragged.csv"), head + b"s1,01001,one,AA\r\ns2,02002\r\n")
    with pytest.raises(Exception):
        csv_scan(spark, ragged, SELLERS, multi_line=multi_line).count()
    with pytest.raises(Exception):
        csv_scan(spark, ragged, SELLERS, multi_line=multi_line).select("seller_id").collect()
    plain = _write(str(tmp_path / "a.csv"), head + b"s1,01001,one,AA\r\n")
    swapped = _write(str(tmp_path / "b.csv"), b"seller_id,seller_city,seller_zip_code_prefix,seller_state\r\ns2,two,02002,BB\r\n")
    with pytest.raises(Exception):
        csv_scan(spark, [plain, swapped], SELLERS, multi_line=multi_line).collect()


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize("end", ["\r\n", "\n"])
def test_csv_scan_takes_both_line_ends(spark, tmp_path, end, multi_line):
    head = "seller_id,seller_zip_code_prefix,seller_city,seller_state"
    marked = _write(str(tmp_path / "a.csv"), end.join(["\ufeff" + head, "s1,01001,one,AA", ""]).encode())
    plain = _write(str(tmp_path / "b.csv"), end.join([head, 's2,02002,"two, too",', ""]).encode())
    rows = csv_scan(spark, [marked, plain], SELLERS, multi_line=multi_line).collect()
    assert sorted(tuple(r) for r in rows) == [("s1", "01001", "one", "AA"), ("s2", "02002", "two, too", "")]


def test_table_names_and_routes(spark):
    names = [
        "src_customers_dataset.csv", "src_sellers_dataset.csv", "src_order_reviews_dataset.csv",
        "src_order_items_dataset.csv", "src_products_dataset.csv", "src_geolocation_dataset.csv",
        "product_category_name_translation.csv", "src_orders_dataset.csv", "src_order_payments_dataset.csv",
        "A.CSV", "notes.txt",
    ]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    from tradelake.functions.files import route_order_files, route_other_files, table_name_from_file

    routed = df.select(
        "file_name",
        route_order_files("file_name").alias("order"),
        route_other_files("file_name").alias("other"),
        table_name_from_file("file_name", PREFIX).alias("table"),
    ).collect()
    order = sorted(r["table"] for r in routed if r["order"])
    other = sorted(r["table"] for r in routed if r["other"])
    assert order == ["order_items", "order_payments", "order_reviews", "orders"]
    assert other == ["customers", "sellers"]
    assert table_name_from_file_py("src_order_items_dataset.csv", PREFIX) == "order_items"


def test_manifest_and_landed_checks(spark, tmp_path):
    folder = tmp_path / "landing"
    _write(str(folder / "src_sellers_dataset.csv"), b"seller_id\r\ns1\r\n")
    _write(str(folder / "x.csv"), b"")
    _write(str(folder / "A.CSV"), b"a\r\n1\r\n")
    _write(str(folder / "a.txt"), b"text")
    _write(str(folder / "src_customers_dataset.csv.txt"), b"x")
    _write(str(folder / "nested" / "src_orders_dataset.csv"), b"order_id\r\no1\r\n")
    manifest = sorted(tuple(r) for r in landing.landing_manifest(spark, str(folder)).collect())
    assert manifest == [("src_sellers_dataset.csv", 15), ("x.csv", 0)]
    landed = dict(
        tuple(r) for r in landing.expect_files_landed(spark, str(folder), ["sellers", "orders", "x"], PREFIX).collect()
    )
    assert landed == {"sellers": True, "orders": False, "x": False}
    missing = landing.expect_files_landed(spark, str(tmp_path / "missing"), ["sellers"], PREFIX).collect()
    assert [tuple(r) for r in missing] == [("sellers", False)]
    assert landing.landing_manifest(spark, str(tmp_path / "missing")).count() == 0


def test_loaders_replace_tables(spark, tmp_path):
    folder = tmp_path / "landing"
    _write(str(folder / "src_sellers_dataset.csv"),
           b"seller_id,seller_zip_code_prefix,seller_city,seller_state\r\ns1,01001,one,AA\r\ns1,01001,one,AA\r\n")
    _write(str(folder / "src_orders_dataset.csv"), b"order_id,customer_id,order_status,order_purchase_timestamp,"
           b"order_approved_at,order_delivered_carrier_date,order_delivered_customer_date,"
           b"order_estimated_delivery_date\r\no1,c1,delivered,2018-01-01 09:00:00,,,,2018-01-10 00:00:00\r\n")
    _write(str(folder / "src_products_dataset.csv"),
           b"product_id,product_category_name,product_name_lenght,product_description_lenght,product_photos_qty,"
           b"product_weight_g,product_length_cm,product_height_cm,product_width_cm\r\n"
           b"p1,,12, 12 ,1e3,n/a,\"1,5\",NaN,1d\r\n")
    lake = "lake_loaders"
    catalog.ensure_database(spark, lake, str(tmp_path / "lake"))
    other = dict(tuple(r) for r in loaders.load_other_tables(spark, str(folder), lake, PREFIX).collect())
    assert other == {"sellers": 2}
    order = dict(tuple(r) for r in loaders.load_order_tables(spark, str(folder), lake, PREFIX).collect())
    assert order == {"orders": 1}
    orders = catalog.read_table(spark, lake, "orders").collect()[0]
    assert orders["order_approved_at"] is None and orders["order_status"] == "delivered"
    loaders.load_products(spark, str(folder), lake, PREFIX)
    p = catalog.read_table(spark, lake, "products").collect()[0]
    assert p["product_category_name"] == ""
    assert [p[c] for c in catalog.read_table(spark, lake, "products").columns[2:]] == [12, 12, 1000, 0, 0, 0, 0]
    # A second load with other rows replaces the table.
    _write(str(folder / "src_sellers_dataset.csv"),
           b"seller_id,seller_zip_code_prefix,seller_city,seller_state\r\ns2,02002,two,BB\r\n")
    loaders.load_other_tables(spark, str(folder), lake, PREFIX)
    assert [r["seller_id"] for r in catalog.read_table(spark, lake, "sellers").collect()] == ["s2"]


def test_replace_create_and_populated(spark, tmp_path):
    lake = "lake_tables"
    catalog.ensure_database(spark, lake, str(tmp_path / "lake"))
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    second = spark.createDataFrame([(3,)], "other int")
    catalog.replace_table(first, lake, "t")
    assert catalog.replace_table(second, lake, "t").columns == ["other"]
    catalog.create_if_absent(first, lake, "c")
    assert catalog.create_if_absent(second, lake, "c").count() == 2
    catalog.replace_table(first.limit(0), lake, "empty")
    assert catalog.read_table(spark, lake, "empty").columns == ["id", "v"]
    populated = dict(tuple(r) for r in catalog.tables_populated(spark, lake, ["t", "empty", "missing"]).collect())
    assert populated == {"t": True, "empty": False, "missing": False}


def test_publish_reports_each_table(spark, tmp_path):
    lake, warehouse = "lake_pub", "wh_pub"
    catalog.ensure_database(spark, lake, str(tmp_path / "lake"))
    catalog.ensure_database(spark, warehouse, str(tmp_path / "wh"))
    catalog.replace_table(spark.createDataFrame([(1, "a"), (1, "a")], "id int, v string"), lake, "full")
    catalog.replace_table(spark.createDataFrame([], "id int, v string"), lake, "empty")
    report = {r["table_name"]: r for r in catalog.publish_tables(spark, lake, ["full", "missing", "empty"],
                                                                 warehouse=warehouse).collect()}
    assert (report["full"]["status"], report["full"]["row_count"], report["full"]["error"]) == ("ok", 2, None)
    assert report["missing"]["status"] == "failed" and report["missing"]["row_count"] is None
    assert report["missing"]["error"]
    assert report["empty"]["row_count"] == 0
    assert catalog.read_table(spark, warehouse, "empty").columns == ["id", "v"]


def _zip(path, members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    _write(path, buf.getvalue())


def test_archives_match_plain_csv(spark, tmp_path):
    header = b"seller_id,seller_zip_code_prefix,seller_city,seller_state\r\n"
    part1 = header + b"s1,01001,\"one, city\",AA\r\ns2,02002,two,BB\r\n"
    part2 = header + b"s2,02002,two,BB\r\ns3,,three ,CC\r\n"
    folder = tmp_path / "zips"
    _zip(str(folder / "a.zip"), {"x/src_sellers_dataset.csv": part1, "readme.txt": b"hi"})
    _zip(str(folder / "b.zip"), {"y/src_sellers_dataset.csv": part2})
    lake = "lake_zip"
    catalog.ensure_database(spark, lake, str(tmp_path / "lake"))
    report = sorted(tuple(r) for r in ingest_archives(spark, str(folder), lake, PREFIX).collect())
    assert report == [("a.zip", "x/src_sellers_dataset.csv", "sellers", 2), ("b.zip", "y/src_sellers_dataset.csv", "sellers", 2)]
    unzipped = csv_scan(spark, [_write(str(tmp_path / "p1.csv"), part1), _write(str(tmp_path / "p2.csv"), part2)],
                        catalog.read_table(spark, lake, "sellers").schema)
    got = catalog.read_table(spark, lake, "sellers")
    assert got.exceptAll(unzipped).count() == 0 and unzipped.exceptAll(got).count() == 0
    assert os.path.exists(folder / "a.zip") and os.path.exists(folder / "b.zip")


def test_archive_records_are_staged_without_sorting(spark, tmp_path, monkeypatch):
    """Each member's records go to a file of their own as they are read, not through a sort by table."""
    header = b"seller_id,seller_zip_code_prefix,seller_city,seller_state\r\n"
    _zip(str(tmp_path / "zips" / "a.zip"), {"src_sellers_dataset.csv": header + b"s1,01001,one,AA\r\n", "src_more_dataset.csv": b"a,b\r\n1,2\r\n"})
    staged = []
    monkeypatch.setattr(archives, "_remove", lambda spark, path: staged.append(path))
    catalog.ensure_database(spark, "lake_staged", str(tmp_path / "lake"))
    ingest_archives(spark, str(tmp_path / "zips"), "lake_staged", PREFIX)
    folder = staged[0].removeprefix("file:")
    files = [name for name in os.listdir(folder) if name.startswith("part-")]
    tables = [{r["table_name"] for r in spark.read.parquet(f"{folder}/{name}").select("table_name").collect()} for name in files]
    assert sorted(t for found in tables for t in found) == ["more", "sellers"]


def test_archives_load_like_the_loaders(spark, tmp_path):
    """A member with only a header, product measures, a column of its own and a very long text."""
    measures = ["name_lenght", "description_lenght", "photos_qty", "weight_g", "length_cm", "height_cm", "width_cm"]
    head = ",".join(["product_id", "product_category_name", *[f"product_{m}" for m in measures]])
    files = {
        "src_products_dataset.csv": f'{head}\r\np1,,12, 12 ,1e3,n/a,"1,5",NaN,40\r\n',
        "src_sellers_dataset.csv": "seller_id,seller_zip_code_prefix,seller_city,seller_state\r\n",
        "src_customers_dataset.csv": "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,"
                                     f"customer_state,note\r\nc1,u1,01001,{'x' * 200_000},AA,kept\r\n",
    }
    data = {name: text.encode() for name, text in files.items()}
    _zip(str(tmp_path / "zips" / "a.zip"), data)
    for name, content in data.items():
        _write(str(tmp_path / "plain" / name), content)
    for lake in ("lake_zipped", "lake_plain"):
        catalog.ensure_database(spark, lake, str(tmp_path / lake))
    report = {r["table_name"]: r["row_count"] for r in ingest_archives(spark, str(tmp_path / "zips"), "lake_zipped", PREFIX).collect()}
    assert report == {"products": 1, "sellers": 0, "customers": 1}
    loaders.load_other_tables(spark, str(tmp_path / "plain"), "lake_plain", PREFIX)
    loaders.load_products(spark, str(tmp_path / "plain"), "lake_plain", PREFIX)
    for table in report:
        zipped, plain = (catalog.read_table(spark, lake, table) for lake in ("lake_zipped", "lake_plain"))
        assert zipped.schema == plain.schema and zipped.collect() == plain.collect()


def test_corrupt_archive_fails(spark, tmp_path):
    folder = tmp_path / "bad"
    _write(str(folder / "broken.zip"), b"PK\x03\x04 not really a zip archive")
    lake = "lake_bad_zip"
    catalog.ensure_database(spark, lake, str(tmp_path / "lake"))
    with pytest.raises(Exception):
        ingest_archives(spark, str(folder), lake, PREFIX)
    assert os.path.exists(folder / "broken.zip")


def test_table_scan_reads_every_row_once(spark, tmp_path):
    lake = "lake_scan"
    catalog.ensure_database(spark, lake, str(tmp_path / "lake"))
    rows = [(i, None if i % 7 == 0 else i % 9) for i in range(200)] + [(5, 5)]
    catalog.replace_table(spark.createDataFrame(rows, "id int, slot int"), lake, "t")
    scanned = catalog.table_scan(spark, "t", database=lake)
    assert scanned.count() == 201
    assert scanned.agg(F.sum("id")).first()[0] == sum(r[0] for r in rows)


TEXT = st.text(
    alphabet=st.sampled_from(list('ab ,"\r\n\tçã😀;\'x1')), min_size=0, max_size=25
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=12))
def test_csv_round_trip_of_awkward_text(spark, tmp_path_factory, rows):
    """Text with quotes, separators, CR LF, lone CR or LF, tabs and emoji comes back byte for byte."""
    import csv as pycsv

    from pyspark.sql import types as T

    folder = tmp_path_factory.mktemp("awkward")
    path = str(folder / "t.csv")
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = pycsv.writer(f, lineterminator="\r\n")
        w.writerow(["id", "a", "b"])
        for i, (a, b) in enumerate(rows):
            w.writerow([i, a, b])
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("a", T.StringType()),
                           T.StructField("b", T.StringType())])
    got = sorted((r["id"], r["a"], r["b"]) for r in csv_scan(spark, path, schema).collect())
    assert got == [(i, a, b) for i, (a, b) in enumerate(rows)]


def test_ranges_are_read_in_small_pieces_of_whole_records():
    records = [f'{i},"line\n{"x" * (i % 7)} ""quoted""\r\n"\r\n'.encode() for i in range(200)]
    data, longest = b"".join(records), max(map(len, records))
    ends = {sum(map(len, records[:i])) for i in range(201)}
    for size in (1, 13, 64, 500):
        pieces = list(whole_records(io.BytesIO(data), 0, len(data), size))
        assert b"".join(pieces) == data
        assert max(map(len, pieces)) <= size + longest
        assert {sum(map(len, pieces[:i])) for i in range(len(pieces))} <= ends


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(TEXT, TEXT), max_size=8), range_bytes=st.integers(5, 60), end=st.sampled_from(["\r\n", "\n"]))
def test_records_cut_by_ranges_come_back_whole(spark, tmp_path_factory, rows, range_bytes, end):
    """Ranges that end anywhere, also inside quoted line breaks, headers and characters, lose and repeat nothing."""
    import csv as pycsv

    folder, files = tmp_path_factory.mktemp("ranges"), []
    for part in range(2):
        path = folder / f"{part}.csv"
        with open(path, "w", newline="", encoding="utf-8-sig" if part else "utf-8") as f:
            w = pycsv.writer(f, lineterminator=end)
            w.writerow(["id", "a", "b\nc"])
            w.writerows([i, a, b] for i, (a, b) in enumerate(rows) if i % 2 == part)
        files.append((f"file:{path}", path.stat().st_size))
    found = read_in_ranges(spark, files, ["id", "a", "b"], range_bytes)
    assert sorted(map(tuple, found.collect())) == [(str(i), a, b) for i, (a, b) in enumerate(rows)]


def test_large_exports_are_read_by_several_tasks(spark, tmp_path, monkeypatch):
    path = _write(str(tmp_path / "reviews.csv"), REVIEWS_CSV)
    whole = csv_scan(spark, path, ORDER_REVIEWS)
    monkeypatch.setattr(csv, "RANGE_BYTES", 100)
    cut = csv_scan(spark, path, ORDER_REVIEWS)
    assert cut.schema == whole.schema and sorted(cut.collect()) == sorted(whole.collect())
    assert cut.select(F.spark_partition_id()).distinct().count() > 1
    other = _write(str(tmp_path / "other.csv"), b"a,b\r\n1,2\r\n")
    with pytest.raises(ValueError, match="different headers"):
        csv_scan(spark, [path, other])
    for broken in (b'a,b\n"x\n' + b"y\n" * 100, b"a,b\n" + b"1,2\n" * 60 + b"1,2,3\n"):
        with pytest.raises(Exception, match="does not end|Expected 2 columns"):
            csv_scan(spark, _write(str(tmp_path / "broken.csv"), broken)).collect()


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=10))
def test_archive_matches_csv_on_awkward_text(spark, tmp_path_factory, rows):
    import csv as pycsv
    import io as pyio
    import uuid

    buf = pyio.StringIO()
    w = pycsv.writer(buf, lineterminator="\r\n")
    w.writerow(["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"])
    for i, (a, b) in enumerate(rows):
        w.writerow([f"s{i}", "01001", a, b])
    data = buf.getvalue().encode("utf-8")
    folder = tmp_path_factory.mktemp("zips")
    _zip(str(folder / "in" / "a.zip"), {f"{PREFIX}_sellers_dataset.csv": data})
    plain = _write(str(folder / "plain.csv"), data)
    lake = f"lake_{uuid.uuid4().hex[:8]}"
    catalog.ensure_database(spark, lake, str(folder / "lake"))
    ingest_archives(spark, str(folder / "in"), lake, PREFIX)
    got = sorted(tuple(r) for r in catalog.read_table(spark, lake, "sellers").collect())
    expected = sorted(tuple(r) for r in csv_scan(spark, plain, catalog.read_table(spark, lake, "sellers").schema).collect())
    assert got == expected == sorted((f"s{i}", "01001", a, b) for i, (a, b) in enumerate(rows))


def test_route_landing_files(spark, tmp_path):
    folder = tmp_path / "landing"
    for name in ["src_orders_dataset.csv", "src_order_items_dataset.csv", "src_customers_dataset.csv",
                 "src_products_dataset.csv", "src_geolocation_dataset.csv", "A.CSV", "notes.txt"]:
        _write(str(folder / name), b"x\r\n1\r\n")
    got = {
        r["file_name"]: (r["table_name"], r["route"])
        for r in landing.route_landing_files(spark, str(folder), PREFIX, loaders.products_file_name(PREFIX)).collect()
    }
    assert got == {
        "src_orders_dataset.csv": ("orders", "order"),
        "src_order_items_dataset.csv": ("order_items", "order"),
        "src_customers_dataset.csv": ("customers", "other"),
        "src_products_dataset.csv": ("products", "products"),
        "src_geolocation_dataset.csv": ("geolocation", None),
        "A.CSV": (None, None),
        "notes.txt": (None, None),
    }


def test_lake_tables_pack_hexadecimal_ids(spark):
    ids = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("id"))
    stored = catalog.replace_table(ids, "packed_lake", "ids")
    assert sum(size for _, size in stored_files(spark, stored.inputFiles())) < 0.7 * 32 * 20_000
