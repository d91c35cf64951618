"""Reading the shop's CSV files directly with Spark's CSV source, and landing
them as typed Parquet tables.

The export files are headerless, so columns are bound by position to a
declared schema; the declared schema always wins over inference.  Reads are
permissive: a field that does not parse becomes NULL, a missing field is NULL
and an extra field is dropped, so one bad line never fails a load (use
:mod:`tillwise.sources.landing` on the raw lines to quarantine such lines with
a reason instead).  The order export is written without quoting, so quoting is
switched off for it and a double quote stays part of the value.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CsvLayout:
    """A headerless CSV file's declared schema and dialect."""

    schema: str
    options: dict = field(default_factory=dict)


# The shop's export layouts, in file column order.
DECLARED_LAYOUTS = {
    "order_headers": CsvLayout("order_id bigint, order_ts timestamp_ntz, customer_id bigint, order_status string",
                               {"quote": ""}),
    "order_items": CsvLayout("order_item_id bigint, order_id bigint, product_id bigint, quantity double, "
                             "subtotal double, product_price double"),
    "products": CsvLayout("product_id bigint, category_id bigint, description string, price double, "
                          "image_url string", {"quote": '"', "escape": '"'}),
    "categories": CsvLayout("category_id bigint, department_id bigint, category_name string"),
}


def read_declared_csv(spark: SparkSession, path: str, schema: str, sep: str = ",", quote: str | None = '"',
                      mode: str = "PERMISSIVE", **options: str) -> DataFrame:
    """Headerless CSV bound by position to ``schema`` (``quote=""`` turns quoting off)."""
    reader = (spark.read.schema(schema).option("header", "false").option("sep", sep).option("mode", mode)
              .option("inferSchema", "false"))
    if quote is not None:
        reader = reader.option("quote", quote)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_layout(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    opts = dict(layout.options)
    quote = opts.pop("quote", '"')
    return read_declared_csv(spark, path, layout.schema, quote=quote, **opts)


def read_inferred_csv(spark: SparkSession, path: str, names: list[str] | None = None) -> DataFrame:
    """CSV with types inferred by Spark and names from the header row, or from ``names`` if the files have none."""
    rows = (spark.read.option("header", "true" if names is None else "false").option("inferSchema", "true")
            .option("escape", '"').csv(path))
    if names is None:
        return rows
    if not rows.columns:  # files without any line
        return spark.createDataFrame([], ", ".join(f"`{name}` string" for name in names))
    return rows.toDF(*names)


def land_csv_tables(spark: SparkSession, csv_root: str, out_root: str,
                    layouts: dict[str, CsvLayout] = DECLARED_LAYOUTS) -> DataFrame:
    """Read ``<csv_root>/<table>/`` for each layout and write ``<out_root>/<table>.parquet``.

    Returns one row per table with the number of rows landed.  Landing is a
    plain overwrite of each table folder, so re-running it gives the same tables.
    """
    counts = []
    for name, layout in layouts.items():
        df = read_layout(spark, f"{csv_root.rstrip('/')}/{name}", layout)
        target = f"{out_root.rstrip('/')}/{name}.parquet"
        df.write.mode("overwrite").parquet(target)
        counts.append(spark.read.parquet(target).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def write_csv_export(df: DataFrame, path: str, quote: str | None = '"') -> None:
    """Write ``df`` as headerless CSV the way the order systems export it."""
    writer = (df.write.mode("overwrite").option("header", "false")
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if quote == "":
        writer = writer.option("quote", "\u0000").option("escapeQuotes", "false")
    else:
        writer = writer.option("quote", quote or '"').option("escape", '"')
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)
