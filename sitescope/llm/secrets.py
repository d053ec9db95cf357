"""Find secrets in every version of every document, reading each distinct text only once per rule set.

A ledger remembers which contents, named by their SHA-256, were searched with which version of the
rules, and what was found. A run searches only new pairs, adds them to the ledger and joins the
findings back to every document that has the content.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, quick test for texts worth searching, pattern, and a test that a match must pass to be kept.
#: The first three are base rules, in the order in which ties are listed.
RULES = [
    ("assign", r"(?i)password|passwd|secret|token|api_?key", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}"""),
    ("access", "AKIA", "AKIA[A-Z0-9]{16,}", "^."),
    ("hex", "[0-9a-f]{24}", "[0-9a-f]{24,}", "^."),
    ("private", "-----BEGIN ", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----", "^."),
    ("github", "gh[pousr]_", r"gh[pousr]_[A-Za-z0-9]{36,}", "^."),
    ("jwt", "eyJ", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", "^."),
]
BASE = ("assign", "access", "hex")
RULE_VERSION = "1"

LEDGER = "digest string, rule_version string, spans array<struct<start:int,rank:int,kind:string,end:int>>"


def _matches(text: str, rank: int, kind: str, quick: str, pattern: str, keep: str) -> Column:
    """Places of a pattern's leftmost non-overlapping matches, in characters.

    The pieces between the matches and the matches themselves alternate, so their lengths add up to places;
    the last piece has no match after it.
    """
    q = lambda s: "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"
    step = f"""aggregate(zip_with(regexp_extract_all({text}, {q(pattern)}, 0), split({text}, {q(pattern)}, -1), (hit, gap) -> struct(hit, gap)),
        named_struct('at', 0, 'spans', cast(array() as array<struct<start:int,rank:int,kind:string,end:int>>)),
        (s, m) -> named_struct('at', s.at + length(m.gap) + length(m.hit), 'spans', if(m.hit rlike {q(keep)},
            concat(s.spans, array(named_struct('start', s.at + length(m.gap), 'rank', {rank}, 'kind', '{kind}', 'end', s.at + length(m.gap) + length(m.hit)))), s.spans)),
        s -> s.spans)"""
    return F.expr(f"if({text} rlike {q(quick)}, {step}, cast(array() as array<struct<start:int,rank:int,kind:string,end:int>>))")


def find_spans(text: str) -> Column:
    """All secrets in a text column as (start, rank of its rule, kind, end), in that order; the end is exclusive."""
    return F.sort_array(F.concat(*[_matches(text, i, *rule) for i, rule in enumerate(RULES)]))


def digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def scan_secrets(documents: DataFrame, ledger: str) -> DataFrame:
    """All columns and rows of documents plus ``secrets``, the spans found; it replaces a column of that name.

    ledger: folder on shared storage, made by the first run and extended by later ones; a run adds a
    content only with all its findings. Null and empty texts have no secrets, and repeated rows and
    copies share one search.
    """
    spark = documents.sparkSession
    try:
        known = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rule_version") == RULE_VERSION).select("digest")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        known = None
    contents = documents.where("text != ''").select(digest(F.col("text")).alias("digest"), "text")
    unseen = contents if known is None else contents.join(known, "digest", "left_anti")
    found = unseen.dropDuplicates(["digest"]).select("digest", F.lit(RULE_VERSION).alias("rule_version"), find_spans("text").alias("spans"))
    found.write.mode("append").parquet(ledger)
    findings = spark.read.schema(LEDGER).parquet(ledger).where((F.col("rule_version") == RULE_VERSION) & (F.size("spans") > 0))
    # Two runs at once may both add a content; their findings are the same.
    findings = findings.groupBy(F.col("digest").alias("_digest")).agg(F.first("spans").alias("_spans"))
    rows = documents.drop("secrets", "_digest", "_spans")
    rows = rows.withColumn("_digest", digest(F.col("text"))).join(findings, "_digest", "left")
    return rows.withColumn("secrets", F.coalesce("_spans", F.expr("cast(array() as array<struct<start:int,rank:int,kind:string,end:int>>)"))).drop("_digest", "_spans")


def spans_text(spans: str) -> Column:
    return F.expr(f"array_join(transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')")


def redact(text: str, spans: str, placeholder: str = "[secret]") -> Column:
    """The text with each run of overlapping spans replaced by a placeholder."""
    return F.expr(
        f"""if(size({spans}) = 0, {text}, aggregate({spans}, named_struct('out', '', 'at', 0),
        (s, x) -> named_struct('out', if(x.start >= s.at, concat(s.out, substring({text}, s.at + 1, x.start - s.at), '{placeholder}'), s.out), 'at', greatest(s.at, x.end)),
        s -> concat(s.out, substring({text}, s.at + 1))))"""
    )
