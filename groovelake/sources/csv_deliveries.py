"""CSV delivery files: write landed records back out as the sender's CSV
files, and read delivered CSV files by header name.

Written files follow RFC 4180: fields holding the delimiter, a quote or a
line break are quoted with quotes doubled, spaces are kept, and NULL is an
empty field. Each delivered file keeps its own column order, taken from the
header recorded in the delivery manifest.

Both directions are single Spark jobs whatever the number of distinct
headers: the writer formats every record as a CSV line in its own file's
column order with built-in expressions and writes text partitioned by file;
the reader parses all files positionally and maps positions to names with
each file's own header, as the manifest records it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.operators.joins import join_dimension
from groovelake.sources.feeds import read_csv, string_schema

# Reader options of the delivery dialect.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def csv_field(value: Column) -> Column:
    """One CSV field: empty for NULL, quoted with doubled quotes when the text
    holds a comma, a quote or a line break."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = value.rlike('[,"\\r\\n]')
    return F.when(value.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(value)


def write_deliveries(records: DataFrame, files: DataFrame, entity: str, columns: list[str],
                     out_dir: str) -> None:
    """Write one CSV file per delivered file under `out_dir/file_id=<id>/`:
    its header line, then each (file_id, line_no) once in line order."""
    headers = (files.where(F.col("entity") == entity)
               .select("file_id", F.split("header", ",").alias("cols")))
    # Where each of the file's columns stands among `columns`; unknown ones have no field.
    order = F.transform("cols", lambda c: F.array_position(F.array(*[F.lit(n) for n in columns]), c).cast("int") - 1)
    # Both steps go over arrays: spelled out for each column, the generated code is too long for the JVM to compile.
    fields = records.select("file_id", "line_no", F.transform(F.array(*columns), csv_field).alias("fields"))
    line = F.array_join(F.transform("order", lambda i: F.coalesce(F.get("fields", i), F.lit(""))), ",")
    body = (join_dimension(fields, headers.select("file_id", order.alias("order")), "file_id")
            .select("file_id", F.lit(1).alias("is_record"), "line_no", line.alias("value")))
    head = headers.select("file_id", F.lit(0).alias("is_record"), F.lit(0).cast("bigint").alias("line_no"),
                          F.array_join(F.transform("cols", csv_field), ",").alias("value"))
    # Finished lines are shuffled once, by file, for the removal of copies, the order and the writing.
    (body.unionByName(head)
     .repartition("file_id")
     .dropDuplicates(["file_id", "is_record", "line_no"])
     .sortWithinPartitions("file_id", "is_record", "line_no")
     .select("file_id", "value")
     .write.mode("overwrite").partitionBy("file_id").text(out_dir))


def read_deliveries(spark: SparkSession, path: str, files: DataFrame, columns: list[str]) -> DataFrame:
    """Read delivered CSV files, matching columns by each file's header.

    Spark skips every file's header line and parses the rest by position, once,
    as wide as the widest header in the manifest `files`. The file's own header
    there then names the positions, so moved, missing and additional columns do
    no harm. `file_id` comes from the folder name; files that the manifest
    doesn't list are left out. Empty fields and NULL both read as NULL.
    """
    headers = files.select("file_id", F.split("header", ",").alias("_names"))
    width = headers.agg(F.max(F.size("_names"))).first()[0] or len(columns)
    positional = [f"_c{i}" for i in range(width)]
    rows = (spark.read.schema(string_schema(positional)).options(**CSV_READ_OPTIONS).csv(path)
            .withColumn("file_id", F.col("file_id").cast("bigint")))
    places = headers.select("file_id", F.array(*[F.array_position("_names", c).cast("int") - 1 for c in columns]).alias("_places"))
    named = join_dimension(rows.select("file_id", F.array(*positional).alias("_row")), places, "file_id")
    found = F.transform(F.transform("_places", lambda i: F.get("_row", i)), lambda v: F.when(v != "", v))
    return (named.select(found.alias("_found"), "file_id")
            .select(*[F.get("_found", F.lit(i)).alias(c) for i, c in enumerate(columns)], "file_id"))


def scan_inferred(records: DataFrame, path: str) -> DataFrame:
    """Write records as CSV files that share one column order to `path` and
    scan them with the column types that Spark infers from the values."""
    spaces = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    records.write.mode("overwrite").options(header="true", escape='"', **spaces).csv(path)
    return read_csv(records.sparkSession, path, infer=True, multiLine="true", escape='"', **spaces)


# ------------------------------------------------------- reference SQL ----
# Round-tripped records equal the distinct (file_id, line_no) records of the
# tracks files in the manifest, with empty text read as NULL.

CSV_ROUNDTRIP_SQL = """
SELECT nullif(id, '') AS id, nullif(name, '') AS name, nullif(popularity, '') AS popularity,
       nullif(duration_ms, '') AS duration_ms, nullif(explicit, '') AS explicit,
       nullif(artists, '') AS artists, nullif(id_artists, '') AS id_artists,
       nullif(release_date, '') AS release_date, nullif(danceability, '') AS danceability,
       nullif(energy, '') AS energy, nullif(key, '') AS key, nullif(loudness, '') AS loudness,
       nullif(mode, '') AS mode, nullif(speechiness, '') AS speechiness,
       nullif(acousticness, '') AS acousticness, nullif(instrumentalness, '') AS instrumentalness,
       nullif(liveness, '') AS liveness, nullif(valence, '') AS valence, nullif(tempo, '') AS tempo,
       nullif(time_signature, '') AS time_signature, file_id
FROM (SELECT DISTINCT ON (file_id, line_no) * FROM track_feed
      WHERE file_id IN (SELECT file_id FROM feed_files WHERE entity = 'tracks')) t
"""
