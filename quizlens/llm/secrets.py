"""Find secrets in versioned texts, scanning each content once per rule.

Contents are addressed by their SHA-256.  A ledger in shared storage records which contents
have been scanned by which rule versions and what was found.  A run scans only the pairs of
content and rule version that the ledger lacks, appends them, and then joins the findings to
every path and version that holds the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.llm.common import let, stored, whole
from quizlens.sinks.storage import list_names


@dataclass(frozen=True)
class Rule:
    """A pattern of two groups, what leads to the secret and the secret itself.

    Matches are taken from the left without overlap; those whose second group is shorter
    than ``least`` are dropped.  Raise ``version`` with every change to the pattern.
    """

    kind: str
    pattern: str
    least: int
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}:{self.version}"


#: Named assignments, access key ids and long hex runs; then tokens with a fixed public prefix.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 8),
    Rule("access", r"()(AKIA[A-Z0-9]+)", 16),
    Rule("hex", r"()([0-9a-f]{32,})", 32),
    Rule("github", r"()(gh[opsur]_[A-Za-z0-9]+)", 40),
    Rule("jwt", r"()(eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+)", 40),
    Rule("pem", r"()(-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+)", 64),
)

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
#: In the ledger each span names the rule version that found it.
KEYED_SPANS = "array<struct<rule:string,start:bigint,end:bigint>>"
LEDGER = f"blob string, rules array<string>, spans {KEYED_SPANS}"
_MARK, _BLOCK = "\x01", 64


def _offsets(lengths: Column) -> Column:
    """Sum of all lengths before each one, by way of the sums of blocks."""
    def total(a: Column) -> Column:
        return F.aggregate(a, F.lit(0).cast("long"), lambda x, y: x + y)

    def before(sums: Column) -> Column:
        return F.transform(sums, lambda _, b: total(F.slice(sums, F.lit(1), b)))

    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / _BLOCK).cast("int")),
                         lambda b: total(F.slice(lengths, b * _BLOCK + 1, F.lit(_BLOCK))))
    return let(let(blocks, before), lambda sums: F.transform(lengths, lambda _, i: F.get(
        sums, F.floor(i / _BLOCK).cast("int")) + total(F.slice(lengths, i - i % _BLOCK + 1, i % _BLOCK))))


def spans(text: Column, rule: Rule) -> Column:
    """Where a rule matches: the rule's key, start and end in code points, end exclusive.

    Marks are set around both groups of each match and the text is cut at them, so every
    third piece is a secret and the lengths of the pieces give its place.
    """
    marked = F.regexp_replace(text, F.lit(rule.pattern), F.lit(f"{_MARK}$1{_MARK}$2{_MARK}"))

    def found(lengths: Column) -> Column:
        def cut(starts: Column) -> Column:
            leads = F.sequence(F.lit(1), F.size(lengths) - 2, F.lit(3))
            kept = F.filter(leads, lambda i: F.get(lengths, i + 1) >= rule.least)
            return F.transform(kept, lambda i: F.struct(
                F.lit(rule.key).alias("rule"), F.get(starts, i).alias("start"), F.get(starts, i + 2).alias("end")))

        return F.when(F.size(lengths) > 1, let(_offsets(lengths), cut)).otherwise(F.array().cast(KEYED_SPANS))

    return let(F.transform(F.split(marked, _MARK), lambda p: F.char_length(p).cast("long")), found)


def _seen(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger's events; none before its first run."""
    if not list_names(spark, f"{ledger}/_SUCCESS"):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(ledger)


def scan_versions(versions: DataFrame, ledger: str, *, path_column: str = "path", text_column: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets of every version of every path, from the ledger at ``ledger`` after bringing it up to date.

    Returns ``path``, ``blob`` (SHA-256 of the text) and ``spans`` (kind, start, end) by
    start, then by the order of ``rules``, for each row of ``versions``; rows may repeat.
    What only earlier versions of a rule found is left out.  An empty table gives an empty one.
    A null text counts as empty, a null path is kept, and other columns are ignored.  The
    ledger only grows: a run that fails before its append leaves it as it was, and one that
    runs beside another may scan a text twice, which changes no result.
    """
    spark = versions.sparkSession
    keys = [r.key for r in rules]
    texts = versions.select(F.col(path_column).alias("path"), whole(F.col(text_column)).alias("text"))
    blob = F.sha2("text", 256)
    paths = stored(texts.select("path", blob.alias("blob")), "secret-paths")

    done = _seen(spark, ledger).groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("done"))
    todo = (paths.groupBy("blob").agg(F.min("path").alias("path")).join(done, "blob", "left")
            .select("blob", F.col("path").alias("held_by"), F.array_except(
                F.array(*map(F.lit, keys)), F.coalesce("done", F.array().cast("array<string>"))).alias("rules"))
            .where(F.size("rules") > 0))
    clean = F.translate("text", _MARK, "\x02")
    parts = [F.when(F.array_contains("rules", r.key), spans(F.col("clean"), r)).otherwise(F.array().cast(KEYED_SPANS))
             for r in rules]
    (texts.select("path", clean.alias("clean"), blob.alias("blob"))
     .join(todo.withColumnRenamed("blob", "own_blob"),
           (F.col("blob") == F.col("own_blob")) & F.col("path").eqNullSafe(F.col("held_by")))
     .select("blob", "rules", F.concat(*parts).alias("spans"))
     .write.mode("append").parquet(ledger))

    order, kinds = F.array(*map(F.lit, keys)), F.array(*[F.lit(r.kind) for r in rules])
    sortable = F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["rule"]).alias("turn"), s["end"].alias("end")))
    found = (_seen(spark, ledger).where(F.size("spans") > 0).where(F.arrays_overlap("rules", F.array(*map(F.lit, keys))))
             .select("blob", F.explode(F.arrays_zip(sortable.alias("span"))).alias("s"))
             .select("blob", "s.span").where("span.turn > 0")
             .groupBy("blob").agg(F.array_sort(F.collect_set("span")).alias("spans")))
    named = F.transform("spans", lambda s: F.struct(
        F.get(kinds, (s["turn"] - 1).cast("int")).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return (paths.join(stored(found, "secret-findings"), "blob", "left")
            .select("path", "blob", F.coalesce(named, F.array().cast(SPANS)).alias("spans")))
