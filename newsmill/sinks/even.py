"""WRC text files of about equal size, however uneven the archives are.

All records form one sequence.  A record goes whole to the file that its place
in that sequence falls into, so a file exceeds the wanted size by less than its
last record, and one large archive is spread over as many files as it needs.
"""

from __future__ import annotations

import gzip

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmill.operators.running import running_total
from newsmill.sources import files


def export_even_files(pages: DataFrame, order: list[str], folder: str, file_bytes: int = 1_000_000) -> DataFrame:
    """Write ``pages`` (url, html and the columns of ``order``, which leaves no ties) as gzip WRC files below ``folder``/files.

    Each record is url, LF, byte length of html, LF, html and two LF.  Files are
    named by their number; a number that no record falls to has no file, and
    the files are the same byte for byte however the job is run.  Returns the
    columns of ``order`` with file_no, start (in the unpacked file) and bytes.
    """
    record = F.concat_ws("\n", F.coalesce("url", F.lit("")), F.octet_length("html").cast("string"), "html", F.lit(""), F.lit(""))
    sized = pages.select(*order, record.alias("record")).withColumn("bytes", F.octet_length("record").cast("long"))
    placed = running_total(sized, order, "bytes", folder).withColumn("file_no", F.floor(F.col("before") / file_bytes))

    def write(batches):
        number, out, sink, path = None, None, None, None

        def close():
            out.close()
            sink.close()
            files.move(f"{path}.part", path)

        for rows in batches:
            for file_no, text in zip(rows["file_no"], rows["record"]):
                if file_no != number:
                    if out is not None:
                        close()
                    number, path = file_no, files.join(folder, "files", f"{file_no:08d}.wrc.gz")
                    sink = files.open_output(f"{path}.part")
                    out = gzip.GzipFile("", "wb", 6, sink, mtime=0)
                out.write(text.encode())
            yield pd.DataFrame({"file_no": rows["file_no"].unique()})
        if out is not None:
            close()

    placed.select("file_no", "before", "record").repartition("file_no").sortWithinPartitions("file_no", "before") \
        .mapInPandas(write, "file_no long").write.parquet(f"{folder}/written")
    begins = placed.groupBy("file_no").agg(F.min("before").alias("begin"))
    return placed.drop("record").join(begins, "file_no").select(*order, "file_no", (F.col("before") - F.col("begin")).alias("start"), "bytes")
