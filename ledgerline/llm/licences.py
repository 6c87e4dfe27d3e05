"""Find known licence texts by the digest of their canonical form.

Texts that say the same with other case, punctuation, copyright lines or spellings have
one canonical form. Its digest is hash-joined with the digests of known licences. Full
texts and file headers inside longer documents are found by their canonical words. Only
column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.licence_texts import KNOWN_TEXTS, PASSAGES, SPELLINGS, TITLES
from ledgerline.tables import read_table

# A line that names the copyright holder, or only reserves rights. Sentences of a licence may
# be wrapped before the word "copyright", and its list items may be marked (c).
COPYRIGHT_LINE = (
    r"(?im)^[^\p{L}\p{N}\n]*(?:\(c\)(?!\s+(?:you must|under patent|representations|(?-i:the))\b)|©"
    r"|(?!(?-i:copyright)(?:ed\b|[,;.]|\s+(?!by\b)\p{L}))copyright(?![\"”]|\s+(?:notice|holder|owner|licen[cs]e|law)))[^\n]*$"
    r"|^[^\p{L}\p{N}\n]*all rights reserved[^\p{L}\p{N}\n]*$"
)
VARIANTS = r"\b(?:" + "|".join(SPELLINGS) + r")\b"
# Words of which every known text holds at least one; other parts of a document need no digest.
NOTICE_WORDS = r"(?i)licen[cs]e|permi(?:ssion|tted)|warranty"


def canonical(text: Column) -> Column:
    """The lower-case words of a text, one space apart, in one spelling and without copyright lines."""
    unsigned = F.regexp_replace(text, COPYRIGHT_LINE, " ")
    words = F.trim(F.regexp_replace(F.lower(unsigned), r"[^\p{L}\p{N}]+", " "))
    spelled = words
    for variant, kept in SPELLINGS.items():
        spelled = F.regexp_replace(spelled, rf"\b{variant}\b", kept)
    return F.when(words.rlike(VARIANTS), spelled).otherwise(words)


def known_digests(spark: SparkSession, texts: dict[str, list[str]] = KNOWN_TEXTS) -> DataFrame:
    """Digest and name of every known text, with and without its title line."""
    rows = [(name, title + text) for name, forms in texts.items() for text in forms
            for title in ("", *(f"{t}\n\n" for t in TITLES.get(name, [])))]
    known = spark.createDataFrame(rows, "licence string, text string")
    return known.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "licence").dropDuplicates(["digest"])


def between_spaces(words: Column) -> Column:
    return F.concat(F.lit(" "), words, F.lit(" "))


def known_passages(spark: SparkSession, passages: dict[str, list[str]] = PASSAGES) -> DataFrame:
    """Canonical words and licence of every passage that shows a licence."""
    known = spark.createDataFrame([(name, text) for name, found in passages.items() for text in found], "licence string, text string")
    return known.select(between_spaces(canonical(F.col("text"))).alias("passage"), "licence").dropDuplicates(["passage"])


def scan(documents: DataFrame, texts: dict[str, list[str]] = KNOWN_TEXTS, passages: dict[str, list[str]] = PASSAGES) -> DataFrame:
    """Known licences that documents consist of, or carry as a paragraph, line or passage.

    Returns one row per input row: doc_id, digest (of the canonical whole text), licence
    (what the whole text is, else null) and notices (sorted names of the licences whose notice
    is one of its paragraphs or lines, or whose terms or file header stand anywhere in it, for
    all rows of this doc_id; empty without any). A null text counts as empty, which is no
    licence. Other columns are ignored.
    """
    # The tables of known texts and passages are fixed and have at most a few hundred rows.
    known = F.broadcast(known_digests(documents.sparkSession, texts))
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.select("doc_id", F.sha2(canonical(F.col("text")), 256).alias("digest")).join(known, "digest", "left")
    noticed = rows.where(F.col("text").rlike(NOTICE_WORDS))
    words = noticed.select("doc_id", between_spaces(canonical(F.col("text"))).alias("words"))
    inside = words.join(F.broadcast(known_passages(documents.sparkSession, passages)), F.expr("contains(words, passage)")).select("doc_id", "licence")
    parts = noticed.select(
        "doc_id", F.explode(F.array_distinct(F.concat(F.split("text", r"\n\s*\n"), F.split("text", r"\n")))).alias("part"))
    found = (
        parts.where(F.col("part").rlike(NOTICE_WORDS))
        .select("doc_id", F.sha2(canonical(F.col("part")), 256).alias("digest")).join(known, "digest")
        .select("doc_id", "licence").union(inside)
        .groupBy("doc_id").agg(F.sort_array(F.collect_set("licence")).alias("notices"))
        .withColumnRenamed("doc_id", "noticed_id")
    )
    return whole.join(found, F.col("doc_id").eqNullSafe(F.col("noticed_id")), "left").select(
        "doc_id", "digest", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def run_licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Known licences in all documents."""
    return scan(read_table(spark, root, "documents"))
