"""Landing export files into Bronze.

Export files arrive as lines: ``(file_name, line_number, line)``.  Online
order files hold one JSON document per line and are landed verbatim.  CRM
and ERP files are CSV whose header differs from day to day.  Every line is
split into an array of cells, which is paired with the cells of its file's own
header, so one plan reads all headers and files never mix columns.  A row
becomes a JSON object of its non-empty cells.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.sources.bronze import stream_table
from tillstream.sources.tables import Lakehouse

BOM = "﻿"
# A cell after its comma: in double quotes, with quotes inside doubled, or up to the next comma.
CELL = r',(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'
LINE_SCHEMA = "file_name string, line_number int, line string"


def _clean(line: Column) -> Column:
    """The line without a leading byte-order mark or a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, f"^{BOM}", ""), "\r$", "")


def _file_date(file_name: Column) -> Column:
    return F.to_date(F.regexp_extract(file_name, r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1))


def export_lines(lines: DataFrame, prefix: str) -> DataFrame:
    """The lines of files under ``prefix``, each (file, line number) once."""
    return lines.where(F.col("file_name").startswith(prefix)).dropDuplicates(["file_name", "line_number"])


def land_json_lines(lines: DataFrame, source_system: str, ingested_at: datetime | str, prefix: str) -> DataFrame:
    """One raw row per non-empty line, payload unchanged (bad JSON is landed too)."""
    return (
        export_lines(lines, prefix)
        .where(F.length("line") > 0)
        .select(
            F.lit(source_system).alias("source_system"),
            F.col("line").alias("payload"),
            F.lit(ingested_at).cast("timestamp").alias("ingestion_timestamp"),
        )
    )


def split_cells(line: Column) -> Column:
    """The cells of a CSV line; an empty cell without quotes is NULL."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CELL), F.lit(0))

    def unquoted(cell: Column) -> Column:
        quoted = F.regexp_extract(cell, r'(?s)^,"(.*)"[^"]*$', 1)
        return F.when(cell.startswith(',"'), F.replace(quoted, F.lit('""'), F.lit('"'))).when(cell != ",", F.substr(cell, F.lit(2)))

    return F.transform(cells, unquoted)


def land_csv_lines(lines: DataFrame, source_system: str, ingested_at: datetime | str, prefix: str) -> DataFrame:
    """One raw row per non-empty CSV data line, its payload a JSON object keyed by its file's header."""
    files = export_lines(lines, prefix).select("file_name", "line_number", _clean(F.col("line")).alias("text"))
    headers = files.where("line_number = 1").select("file_name", split_cells(F.col("text")).alias("names"))
    rows = files.where("line_number > 1 and length(text) > 0").join(headers, "file_name")
    pairs = F.arrays_zip("names", split_cells(F.col("text")).alias("cells"))
    # Of columns with the same name, the first counts.
    named = F.filter(pairs, lambda pair, i: pair["cells"].isNotNull() & (F.array_position("names", pair["names"]) == i + 1))
    return rows.select(
        F.lit(source_system).alias("source_system"),
        F.to_json(F.map_from_entries(named)).alias("payload"),
        _file_date(F.col("file_name")).alias("file_date"),
        F.lit(ingested_at).cast("timestamp").alias("ingestion_timestamp"),
    )


def land_ecom_files(lines: DataFrame, ingested_at: datetime | str) -> DataFrame:
    return land_json_lines(lines, "ECOM", ingested_at, "ecom/")


def land_crm_csv(lines: DataFrame, ingested_at: datetime | str) -> DataFrame:
    return land_csv_lines(lines, "CRM", ingested_at, "crm/")


def land_inventory_csv(lines: DataFrame, ingested_at: datetime | str) -> DataFrame:
    return land_csv_lines(lines, "ERP", ingested_at, "erp/")


def land_new_files(lake: Lakehouse, folder: str, checkpoint: str, ingested_at: datetime | str, name: str = "landing_files.parquet") -> None:
    """Land the export files that have arrived in ``folder`` since the last call into the lakehouse's Bronze tables.

    A file stream keeps track of what has been read.  Each micro-batch is a
    delivery of its own, so one that is repeated after a stop replaces what
    it had landed.
    """

    def land(batch: DataFrame, number: int) -> None:
        for table, landed in (("ecom_raw", land_ecom_files), ("crm_raw", land_crm_csv), ("inventory_raw", land_inventory_csv)):
            lake.land(table, landed(batch, ingested_at), f"files-{number}")

    lines = stream_table(lake.spark, folder, name, LINE_SCHEMA)
    lines.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(land).start().awaitTermination()
