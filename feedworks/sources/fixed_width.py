"""Legacy fixed-width records held as lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.functions.text import WHITE_SPACE, base_name, is_blank
from feedworks.specs import FIXED_WIDTH_LAYOUT


def read_fixed_width(lines: DataFrame, layout=FIXED_WIDTH_LAYOUT,
                     replace_commas: bool = False, notes_field: str = "notes") -> DataFrame:
    """Slice each non-blank line into trimmed fields by 1-based start and length (code points).

    A field beyond the end of the line or blank after trimming is NULL.  With
    ``replace_commas`` every ',' of the notes field becomes ';'.
    """
    def field(start: int, length: int):
        raw = F.substring("line", start, length)
        trimmed = F.regexp_replace(raw, "^[" + WHITE_SPACE + "]+|[" + WHITE_SPACE + r"]+\z", "")
        return F.nullif(trimmed, F.lit(""))

    cols = []
    for name, start, length in layout:
        c = field(start, length)
        if replace_commas and name == notes_field:
            c = F.replace(c, F.lit(","), F.lit(";"))
        cols.append(c.alias(name))
    line = F.regexp_replace("line", r"\r\z", "")
    return (lines.withColumn("line", line).filter(~is_blank("line"))
                 .select("file_path", base_name("file_path").alias("_source_file"), "line_no",
                         *cols))
