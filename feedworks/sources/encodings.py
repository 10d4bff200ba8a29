"""Text of raw files whose encoding is not declared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UTF_8, LATIN_1 = "UTF-8", "ISO-8859-1"


def decode_files(lines: DataFrame) -> DataFrame:
    """``file_path, line_no, encoding, text`` of raw lines (``file_path, line_no, data``).

    A file is UTF-8 if the bytes of all its lines are; otherwise all of it is Latin-1, which has a character for every
    byte.  Nothing is replaced or removed, so encoding the text again gives the same bytes.  The verdict per file is
    a small aggregate that is joined back, so the lines of one file need not meet in one task.
    """
    valid = F.is_valid_utf8(F.col("data").cast("string"))
    files = lines.groupBy("file_path").agg(F.min(F.coalesce(valid, F.lit(True))).alias("is_utf8"))
    text = F.when(F.col("is_utf8"), F.col("data").cast("string")).otherwise(F.decode("data", LATIN_1))
    encoding = F.when(F.col("is_utf8"), UTF_8).otherwise(LATIN_1)
    return lines.join(files, "file_path").select("file_path", "line_no", encoding.alias("encoding"), text.alias("text"))
