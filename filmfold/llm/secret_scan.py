"""Secrets in versioned content, each distinct content scanned once per rule version.

The ledger is a Parquet table with a row for every scan of a blob (a distinct content, addressed by its
SHA-256): which rules in which version were applied, and what they found.  A scan takes the blobs of all
given versions, leaves out the rule versions that the ledger already holds for them, scans the rest and
appends the findings.  The findings then go back to every path that has, or once had, the content.

Null content counts as empty.  Copies of a row and repeated paths each keep a row of their own.  Texts of
any length are scanned whole.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FINDINGS = "array<struct<start:bigint,place:int,end:bigint,rule:string,version:int>>"
LEDGER = f"blob_id string, scanned array<string>, findings {FINDINGS}"


@dataclass(frozen=True)
class Rule:
    """Leftmost matches of ``pattern`` that do not overlap; ``least`` code points are needed in ``group``."""

    name: str
    pattern: str
    version: int = 1
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


_BREAK = r"(?:\r?\n|\r|(?:\\+r)?\\+n)"
#: A private key from its header to its END line, however far that is.  Without one before the next such line, the key ends with its
#: lines of base64.  Line breaks may be escaped, as in JSON, or turned into spaces.  Possessive groups keep long keys off the stack.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:(?!-----)[\s\S])*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_BREAK}[ \t]*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+(?:{_BREAK}[ \t]*+(?={_BREAK}))?+"
    rf"(?:(?:\s|\\+[rn])++[A-Za-z0-9+/=]{{32,}}+|{_BREAK}[ \t]*+[A-Za-z0-9+/=]++(?=[ \t]*+(?:{_BREAK}|\z)))*+"
    r"(?:(?:\s|\\+[rn])*+-----END [A-Z ]*PRIVATE KEY-----)?+)"
)

RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    # It starts only where a word does: else a long run of letters would be read again from every place in it.
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+", version=2),
    Rule("private_key", PRIVATE_KEY, version=3),
)


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), then).getItem(0)


def _found(text: Column, rule: Rule, place: int) -> Column:
    """Spans of a rule's matches in code points: what lies between the matches gives their places."""
    none = F.array().cast(FINDINGS)
    pattern = F.lit(rule.pattern)

    def enough(match: Column) -> Column:
        part = F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        return F.length(part) >= rule.least

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + part["size"]
        span = F.struct(
            start.alias("start"),
            F.lit(place).alias("place"),
            end.alias("end"),
            F.lit(rule.name).alias("rule"),
            F.lit(rule.version).alias("version"),
        )
        out = F.when(part["enough"], F.concat(state["out"], F.array(span).cast(FINDINGS))).otherwise(state["out"])
        return F.struct(end.alias("at"), out.alias("out"))

    def spans(gaps: Column) -> Column:
        # The text after the last match has no match beside it and is left out.
        matches = F.regexp_extract_all(text, pattern, F.lit(0))
        parts = F.zip_with(
            F.slice(gaps, F.lit(1), F.size(gaps) - 1),
            matches,
            lambda gap, match: F.struct(
                F.length(gap).cast("bigint").alias("gap"),
                F.length(match).cast("bigint").alias("size"),
                enough(match).alias("enough"),
            ),
        )
        start = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("out"))
        return F.aggregate(parts, start, step, lambda state: state["out"])

    return _let(F.split(text, rule.pattern, -1), lambda gaps: F.when(F.size(gaps) > 1, spans(gaps)).otherwise(none))


def blob_id(content: Column) -> Column:
    """The address of a content; null counts as empty."""
    return F.sha2(F.coalesce(content, F.lit("")), 256)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_new(content: DataFrame, column: str, ledger: str, rules: Sequence[Rule] = RULES) -> None:
    """Scan every blob of ``column`` with the rule versions that the ledger lacks for it, and append what is found."""
    keys = F.array(*[F.lit(r.key) for r in rules])
    blobs = content.select(
        blob_id(F.col(column)).alias("blob_id"), F.coalesce(F.col(column), F.lit("")).alias("text")
    ).dropDuplicates(["blob_id"])
    seen = (
        read_ledger(content.sparkSession, ledger)
        .groupBy("blob_id")
        .agg(F.flatten(F.collect_set("scanned")).alias("seen"))  # as many as rule versions at most
    )
    open_ = (
        blobs.join(seen, "blob_id", "left")
        .withColumn("scanned", F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>"))))
        .filter(F.size("scanned") > 0)
    )
    found = [
        F.when(F.array_contains("scanned", r.key), _found(F.col("text"), r, i)).otherwise(F.array().cast(FINDINGS))
        for i, r in enumerate(rules)
    ]
    open_.select("blob_id", "scanned", F.array_sort(F.concat(*found)).alias("findings")).write.mode("append").parquet(
        ledger
    )


def findings(spark: SparkSession, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``blob_id`` and the ``findings`` of these rule versions, by start, for every blob with any."""
    keys = [r.key for r in rules]
    return (
        read_ledger(spark, ledger)
        .filter(F.size("findings") > 0)
        .groupBy("blob_id")
        .agg(F.flatten(F.collect_list("findings")).alias("findings"))
        .withColumn(
            "findings",
            F.array_sort(
                F.filter("findings", lambda x: F.concat_ws("@", x["rule"], x["version"].cast("string")).isin(keys))
            ),
        )
    )


def scan(versions: DataFrame, column: str, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``versions`` with ``blob_id`` and the ``findings`` in ``column``; columns of these names are replaced.

    One blob may belong to any share of the rows: the ledger has one row for it, and the join can split the rest.
    """
    scan_new(versions, column, ledger, rules)
    known = findings(versions.sparkSession, ledger, rules)
    return (
        versions.drop("findings")
        .withColumn("blob_id", blob_id(F.col(column)))
        .join(known, "blob_id", "left")
        .withColumn("findings", F.coalesce("findings", F.array().cast(FINDINGS)))
    )


def described(spans: Column) -> Column:
    """Spans as ``rule:start:end``, comma-joined."""
    return F.array_join(
        F.transform(
            spans, lambda x: F.concat_ws(":", x["rule"], x["start"].cast("string"), x["end"].cast("string"))
        ),
        ",",
    )


def redacted(text: Column, spans: Column, mask: str = "[removed]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mask``."""

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        kept = text.substr(state["at"].cast("int") + 1, (span["start"] - state["at"]).cast("int"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["out"], F.array(kept, F.lit(mask)))).otherwise(state["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("out"))
    rest = lambda s: F.concat(F.array_join(s["out"], ""), text.substr(s["at"].cast("int") + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)
