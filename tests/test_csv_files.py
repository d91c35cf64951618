"""Reading CSV files with declared schemas, Spark's dialect options and inference."""

import os
import tempfile

from tillwise.sources import csv_files
from tillwise.sources.stored import read_table


def write_text(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_declared_schema_by_position_is_permissive(spark):
    # Made-up export lines: an extra field, a short row, a bad integer and a time in a date column.
    folder = tempfile.mkdtemp(prefix="tillwise-csv-")
    write_text(folder, "p.csv", ["1,2,nm,,9.5,u", "3,2", "x,2,nm,1.0,u"])
    rows = csv_files.read_declared_csv(
        spark, folder, "product_id bigint, category_id bigint, description string, price double, image_url string"
    ).collect()
    got = sorted([tuple(r) for r in rows], key=lambda r: (r[0] is None, r[0] or 0))
    assert got == [(1, 2, "nm", None, "9.5"), (3, 2, None, None, None), (None, 2, "nm", 1.0, "u")]


def test_quoting_on_and_off(spark):
    folder = tempfile.mkdtemp(prefix="tillwise-csv-")
    write_text(folder, "q.csv", ['2,"A,B"'])
    on = csv_files.read_declared_csv(spark, folder, "id int, s string").first()
    off = csv_files.read_declared_csv(spark, folder, "id int, s string", quote="").first()
    assert tuple(on) == (2, "A,B")
    assert tuple(off) == (2, '"A')


def test_dates_accept_a_time_part_unless_a_format_is_given(spark):
    folder = tempfile.mkdtemp(prefix="tillwise-csv-")
    write_text(folder, "d.csv", ["2,2020-03-05 17:30:00", "4,junk"])
    lenient = {r[0]: r[1] for r in csv_files.read_declared_csv(spark, folder, "id int, d date").collect()}
    strict = {r[0]: r[1] for r in csv_files.read_declared_csv(spark, folder, "id int, d date",
                                                            dateFormat="yyyy-MM-dd").collect()}
    assert str(lenient[2]) == "2020-03-05" and lenient[4] is None
    assert strict[2] is None


def test_inferred_header_types(spark):
    folder = tempfile.mkdtemp(prefix="tillwise-csv-")
    write_text(folder, "i.csv", ["a,b,c,d,e,f,g", "1,9999999999,1.5,2020-01-02,2020-01-02 03:04:05,true,x"])
    df = csv_files.read_inferred_csv(spark, folder)
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "int", "bigint", "double", "date", "timestamp", "boolean", "string"]


def test_export_and_land_round_trip(spark, shop_dir):
    root = tempfile.mkdtemp(prefix="tillwise-csv-")
    for name, layout in csv_files.DECLARED_LAYOUTS.items():
        cols = [c.strip().split(" ")[0] for c in layout.schema.split(",")]
        csv_files.write_csv_export(read_table(spark, shop_dir, name).select(*cols), f"{root}/csv/{name}",
                                   quote=layout.options.get("quote", '"'))
    counts = {r.table_name: r.rows for r in csv_files.land_csv_tables(spark, f"{root}/csv", f"{root}/out").collect()}
    assert counts == {"order_headers": 8, "order_items": 16, "products": 7, "categories": 5}
    landed = spark.read.parquet(f"{root}/out/order_headers.parquet")
    stored = read_table(spark, shop_dir, "order_headers").drop("loaded_at")
    assert landed.exceptAll(stored).count() == 0 and stored.exceptAll(landed).count() == 0
    products = spark.read.parquet(f"{root}/out/products.parquet")
    assert products.where("product_id = 2").first().description == 'Cap, "pro"'
