"""Hourly observation exports: tag rows with their city and type the history.

The city of a row comes from the file manifest (``city_files``), never from the file
name.  The manifest has one row per export file, so it is joined as a broadcast after
a row-count check; a manifest too large for that is shuffle-joined instead.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nowcast import schemas
from nowcast.functions.weather import nan_to_null
from nowcast.operators.ordering import join_small


def tag_city(observations: DataFrame, city_files: DataFrame) -> DataFrame:
    """Inner join on the exact ``source_file``: rows of unlisted files are dropped."""
    manifest = city_files.select("source_file", "city").dropDuplicates(["source_file"])
    return join_small(observations, manifest, on="source_file", how="inner")


def ingest_history(observations: DataFrame, city_files: DataFrame) -> DataFrame:
    """Typed history: city tagged, sparse columns dropped, NaN turned into NULL.

    Nothing is deduplicated or recomputed: repeats, overlapping yearly files and
    conflicting readings all pass through.
    """
    tagged = tag_city(observations, city_files)
    typed = {c: nan_to_null(F.col(c)) for c in schemas.MEASURES}
    return tagged.withColumns(typed).select(*schemas.HISTORY_COLUMNS)


def raw_tagged(observations: DataFrame, city_files: DataFrame) -> DataFrame:
    """All raw columns plus city, NaN turned into NULL (for profiling, before cleaning)."""
    tagged = tag_city(observations, city_files)
    return tagged.withColumns({c: nan_to_null(F.col(c)) for c in schemas.RAW_MEASURES})


# Columns of an exported observation CSV (the file path is not a column of the file).
CSV_SCHEMA = T.StructType([f for f in schemas.OBSERVATIONS.fields if f.name != "source_file"])


def union_frames(frames: list[DataFrame]) -> DataFrame:
    """Concatenate by column name, keeping duplicates; absent columns become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def file_path() -> Column:
    """The path of the file that a row comes from, as the file system names it."""
    # The metadata column encodes the path like a URL, where a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(path, "^file:/+", "/")


def files_by_header(spark: SparkSession, folder: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files below ``folder`` by their header; reads one line of each file."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    found: dict[tuple[str, ...], list[str]] = {}
    files = fs.listFiles(root, True)
    while files.hasNext():
        path = files.next().getPath()
        if path.getName().startswith(("_", ".")):
            continue
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(path), "UTF-8"))
        header = reader.readLine()
        reader.close()
        if header:
            names = tuple(name.strip().strip('"') for name in header.lstrip("\ufeff").split(","))
            found.setdefault(names, []).append(path.toString())
    return found


def read_observation_csvs(spark: SparkSession, files: dict[tuple[str, ...], list[str]], source_file: Column | None = None) -> DataFrame:
    """Observations from headed CSV exports, with declared types and columns matched by name.

    ``files`` maps a header (column names in file order) to the files that have it; each
    header is read in one distributed scan.  A column that a file lacks is NULL, and columns
    that observations do not have are left out.  ``source_file`` tells the manifest's name of
    a row's file, by default its path.
    """
    fields = {f.name: f for f in CSV_SCHEMA.fields}
    frames = [spark.createDataFrame([], schemas.OBSERVATIONS)]
    for header, paths in files.items():
        schema = T.StructType([fields.get(c, T.StructField(c, T.StringType())) for c in header])
        frames.append(
            spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .csv([re.sub(r"([\[\]{}*?\\])", r"\\\1", path) for path in paths])
            .select(*[c for c in header if c in fields], (file_path() if source_file is None else source_file).alias("source_file"))
        )
    return union_frames(frames).select(*schemas.OBSERVATIONS.names)


def load_exports(spark: SparkSession, folder: str, city_files: DataFrame, sink: str, source_file: Column | None = None) -> DataFrame:
    """Write the typed, city-tagged history of all CSV exports below ``folder`` to ``sink`` and return it read back."""
    history = ingest_history(read_observation_csvs(spark, files_by_header(spark, folder), source_file), city_files)
    history.write.mode("overwrite").parquet(sink)
    return spark.read.schema(history.schema).parquet(sink)
