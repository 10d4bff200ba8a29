"""License scan: which documents are the whole text of a known license.

Texts are brought to one canonical form and looked up by its digest.  The form ignores case,
punctuation, white space, title lines, copyright lines, the publisher's changing address and spellings that mean
the same, so a license is found however it was wrapped, quoted or signed, and with or without the advice on its
use that follows the terms.  Everything is Spark's own column functions.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.inputs import table

# Lines that do not belong to a license's wording: who holds the copyright, and titles, which begin a paragraph.
NOTICE_LINES = (r"(?m)^[^\p{L}\n(©]*+(?:copyright:? +(?:\(c\)|©|<|\d|by )|\(c\) +\d|© ?|all +rights +reserved)[^\n]*"
                r"|^(?<!\S[ \t\r]{0,9}\n)[^\p{L}\n]*+(?:the +)?(?:[\p{L}\d.\-]+ +){1,4}licen[sc]e"
                r"(?: +\([\p{L}\d.\-]+\))?[ \t\r]*$")
# Notices that license texts hold themselves.  They end before their line may: other words can follow when it is wrapped anew.
OWN_NOTICES = r"copyright\s+\(c\)\s+(?:[\d,\s-]+free\s+software\s+foundation,?\s+inc\.?|year\s+your\s+name\.?)"
# Spellings that mean the same.  They are replaced wherever they stand, in documents and licenses alike.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "behaviour": "behavior",
    "cancelled": "canceled", "catalogue": "catalog", "centre": "center",
    "copyright owner": "copyright holder", "defence": "defense", "favour": "favor", "fulfill": "fulfil",
    "honour": "honor", "https": "http", "isation": "ization", "ise": "ize", "ising": "izing",
    "judgement": "judgment", "labour": "labor", "licence": "license", "non commercial": "noncommercial",
    "per cent": "percent", "programme": "program", "sub license": "sublicense", "whilst": "while",
    "willful": "wilful",
}
# Where the Free Software Foundation has had its office; its licenses name the address of their year.
ADDRESS = (r"\b(?:51 franklin st(?:reet)?|59 temple place|675 mass ave) (?:fifth floor |suite 330 )?"
           r"(?:boston|cambridge) ma \d{5}(?: \d{4})?(?: usa)?\b ?")
AFTER_TERMS = r"(?s)(END OF TERMS AND CONDITIONS).*"


def canonical(text: Column) -> Column:
    """The wording of a text in canonical form; null counts as empty."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), OWN_NOTICES, " ")
    plain = F.regexp_replace(plain, NOTICE_LINES, " ")
    words = F.trim(F.regexp_replace(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "), ADDRESS, ""))
    for spelling, same in SPELLINGS.items():
        words = F.replace(words, F.lit(spelling), F.lit(same))
    return words


def known_licenses(spark: SparkSession) -> DataFrame:
    """The license texts that come with the library: ``license_id`` (SPDX) and ``text``.

    The GNU licenses have ids without "only" or "or-later", which their texts do not tell apart.
    """
    files = sorted(resources.files("feedworks.llm").joinpath("licenses").iterdir(),
                   key=lambda f: f.name)
    rows = [F.struct(F.lit(f.name.removesuffix(".txt")).alias("license_id"),
                     F.lit(f.read_text(encoding="utf-8")).alias("text"))
            for f in files if f.name.endswith(".txt")]
    return spark.range(1).select(F.inline(F.array(*rows)))


def find_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """``doc_id``, canonical digest and ``license_id`` (null if unknown) of every document.

    ``licenses`` has ``license_id`` and ``text``; of licenses with one canonical form the first id counts,
    and one without wording is never found.  Null and empty documents have the digest of nothing and no
    license; repeated rows and null ids are kept.
    """
    forms = F.explode(F.array("text", F.regexp_replace("text", AFTER_TERMS, "$1")))
    known = (licenses.select("license_id", forms.alias("text"))
             .select("license_id", canonical(F.col("text")).alias("wording"))
             .filter("wording <> ''").groupBy(F.sha2("wording", 256).alias("text_digest"))
             .agg(F.min("license_id").alias("license_id")))
    rows = docs.select("doc_id", F.sha2(canonical(F.col("text")), 256).alias("text_digest"))
    return rows.join(known, "text_digest", "left").select("doc_id", "text_digest", "license_id")


def license_documents(spark: SparkSession, root: str) -> DataFrame:
    """License of every document of a data folder."""
    return find_licenses(table(spark, root, "documents"), known_licenses(spark))
