"""The second product catalogue: a CSV with a header row whose column types are
inferred from the data.

Column names come from the header line (the file's first line).  Lines with
another number of fields are put in quarantine first, so that shifted values
can't spoil a column's type.  The rest is written as text to a shared folder and
read by Spark's CSV reader, which infers the types from all lines.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import shared_dir
from tillwise.sources.csv_files import read_inferred_csv
from tillwise.sources.landing import LINE_COLUMNS, MALFORMED, csv_fields, feed_lines


def catalog_header(catalog_lines: DataFrame) -> str | None:
    """The catalogue's header: the first line of its first file."""
    first = catalog_lines.orderBy("line_no", "file_name").select("line").first()
    return first and first["line"]


def load_product_catalog(landed_lines: DataFrame, feed: str = "catalog") -> tuple[DataFrame, DataFrame]:
    """The typed catalogue rows and the quarantined lines (wrong field count).

    A header that is repeated, as in a second file, is left out.  Without any
    line there are no columns.
    """
    spark = landed_lines.sparkSession
    lines = feed_lines(landed_lines, feed)
    header = catalog_header(lines)
    if header is None:
        return spark.createDataFrame([], ""), lines.select(*LINE_COLUMNS, F.lit("field_count").alias("reason"))
    names = [name.strip() for name in next(csv.reader([header]))]
    places = [f"field{i}" for i in range(len(names))]
    malformed = csv_fields(F.col("line"), places)[MALFORMED].isNotNull()
    body = lines.where(F.col("line") != header)
    folder = shared_dir(spark, "catalog-lines")
    body.where(~malformed).select("line").write.text(folder)
    bad = body.where(malformed).select(*LINE_COLUMNS, F.lit("field_count").alias("reason"))
    return read_inferred_csv(spark, folder, names), bad
