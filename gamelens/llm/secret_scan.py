"""Finding secrets with a trigram index in front of the patterns.

Every match of most patterns holds one of a few fixed strings, so a text
without the three-letter pieces of any of them needs no search.  The pieces
are indexed as postings (piece, document); a pattern's candidates are the
documents on all postings of one of its strings.  Patterns without such
strings read every text.  All steps are DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _parser as patterns

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.llm import documents

MASK = "[secret]"
SPAN = "array<struct<start:int,rule:int,end:int,kind:string>>"


@dataclass(frozen=True)
class Rule:
    """A pattern; matches whose ``group`` has fewer than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: What stands between the lines of a key: line breaks, also written as escapes, and signs of quotes, comments and diffs.
KEY_GAP = r"""(?:\\[nrt]|-(?!----)|[\s"'`,;>#*|\\+])*+"""
KEY_HEADER = r"(?:(?:Proc-Type|DEK-Info):\x20?[^\s\\]*+|(?:Version|Comment|Charset):[^\r\n\\]*+)"
#: A private key up to its END line; without one, up to its last line of base64, which may be short or cut off.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]++|-(?!----))*+-{5,}+END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    rf"|(?:{KEY_GAP}(?:{KEY_HEADER}|[A-Za-z0-9+/]{{16,}}+={{0,2}}+))++(?:(?!\s*\n\s*\n){KEY_GAP}=?[A-Za-z0-9+/]++={{0,2}}+)?+"
    rf"|{KEY_GAP}[A-Za-z0-9+/]++={{0,2}}+(?!\s*+\S))?+")

RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
BASE_RULES = 3


def _strings(parsed, most: int = 32) -> tuple[list[set[str]], bool]:
    """Runs of fixed strings that every match holds one of, and whether the one run is the whole match."""
    runs, at, whole = [], {""}, True
    for kind, value in parsed:
        name, options = str(kind), None
        if name == "LITERAL":
            options = {chr(value)}
        elif name == "IN" and len(value) <= 8 and all(str(k) == "LITERAL" for k, _ in value):
            options = {chr(c) for _, c in value}
        elif name == "SUBPATTERN":
            inner, closed = _strings(value[3])
            options = inner[0] if closed else None
        elif name == "BRANCH":
            inner = [_strings(branch) for branch in value[1]]
            options = set().union(*(r[0] for r, _ in inner)) if all(closed for _, closed in inner) else None
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            inner, closed = _strings(value[2])
            options = inner[0] | {""} if closed else None
        if options is None or len(at) * len(options) > most:
            runs.append(at)
            at, whole = {""} if options is None else options, False
        else:
            at = {a + b for a, b in product(at, options)}
    return [*runs, at], whole


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every match holds in full; none if the pattern has no such set."""
    runs, _ = _strings(patterns.parse(pattern))
    best = max(runs, key=lambda run: min(map(len, run)))
    sets = {frozenset(s.lower()[i:i + 3] for i in range(len(s) - 2)) for s in best}
    return [] if frozenset() in sets else sorted((s for s in sets if not any(o < s for o in sets)), key=sorted)


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Rows (``trigram``, ``doc_id``): which texts hold which of ``trigrams``, in any case."""
    held = F.array_compact(F.array(*(F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams)))
    return docs.select("doc_id", F.lower("text").alias("lower")).select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Per ``doc_id`` the numbers of the rules whose trigram query its postings satisfy."""
    queries = [(r, k, t, len(s)) for r, rule in enumerate(rules) for k, s in enumerate(trigram_query(rule.pattern)) for t in sorted(s)]
    terms = docs.sparkSession.createDataFrame(queries, "rule int, choice int, trigram string, size int")
    postings = trigram_postings(docs, sorted({t for _, _, t, _ in queries}))
    return (postings.join(F.broadcast(terms), "trigram").groupBy("doc_id", "rule", "choice", "size")
            .agg(F.count_distinct("trigram").alias("held")).where("held = size")
            .groupBy("doc_id").agg(F.collect_set("rule").alias("rules")))


def _located(parts: Column, number: int, rule: Rule) -> Column:
    """Spans of a rule's matches, each given with the text before it and the value that must be long enough."""
    start = lambda seen, part: seen["at"] + F.length(part["between"])
    end = lambda seen, part: start(seen, part) + F.length(part["match"])
    span = lambda seen, part: F.struct(start(seen, part).alias("start"), F.lit(number).alias("rule"),
                                       end(seen, part).alias("end"), F.lit(rule.kind).alias("kind"))
    step = lambda seen, part: F.struct(end(seen, part).alias("at"), F.when(
        F.length(part["value"]) >= rule.least, F.concat(seen["spans"], F.array(span(seen, part)))).otherwise(seen["spans"]).alias("spans"))
    return F.aggregate(F.filter(parts, lambda part: part["match"].isNotNull()),
                       F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")), step, lambda seen: seen["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``secrets``: start, rule, end and kind of every match, in that order.

    Positions count characters, the end is exclusive.  Matches of one rule
    don't overlap; those of different rules may.  Null and empty texts have
    none.  Rows that share a ``doc_id``, or have none, are searched for what
    any of them may hold, each in its own text.  Other columns stay; a column
    named ``secrets`` is replaced.  An empty table gives no rows.
    """
    docs = docs.drop("secrets")
    found = candidates(docs, rules).select(F.col("doc_id").alias("_doc"), F.col("rules").alias("_rules"))
    rows = docs.join(found, docs["doc_id"].eqNullSafe(found["_doc"]), "left")
    text, matches = F.coalesce("text", F.lit("")), []
    for k, rule in enumerate(rules):
        asked = F.array_contains("_rules", k) if trigram_query(rule.pattern) else F.lit(True)
        matches.append(F.when(asked, F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))).alias(f"_match{k}"))
    rows = rows.select(*docs.columns, *matches)
    per_rule = []
    for k, rule in enumerate(rules):
        match = F.col(f"_match{k}")
        value = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else match
        parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("between"), match.alias("match"), value.alias("value"))
        per_rule.append(F.when(F.size(match) > 0, _located(parts, k, rule)).otherwise(F.array().cast(SPAN)))
    return rows.select(*docs.columns, F.array_sort(F.flatten(F.array(*per_rule))).alias("secrets"))


def mask_secrets(found: DataFrame, mask: str = MASK) -> DataFrame:
    """Rows of :func:`find_secrets` with every found span of ``text`` replaced by ``mask``, without ``secrets``."""
    step = lambda seen, span: F.when(span["start"] >= seen["at"], F.struct(
        span["end"].alias("at"),
        F.concat(seen["kept"], F.substring("text", seen["at"] + 1, span["start"] - seen["at"]), F.lit(mask)).alias("kept"),
    )).otherwise(F.struct(F.greatest(seen["at"], span["end"]).alias("at"), seen["kept"].alias("kept")))
    masked = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("kept")), step,
                         lambda seen: F.concat(seen["kept"], F.substring("text", seen["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("secrets") > 0, masked).otherwise(F.col("text"))).drop("secrets")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of secrets of the three main kinds, and where all of them are."""
    count = lambda k: F.size(F.filter("secrets", lambda s: s["rule"] == k)).cast("long").alias(f"n_{RULES[k].kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return find_secrets(documents.read(spark, folder).select("doc_id", "text")).select(
        "doc_id", *(count(k) for k in range(BASE_RULES)),
        F.sha2(listed(F.filter("secrets", lambda s: s["rule"] < BASE_RULES)), 256).alias("base_sha256"),
        listed("secrets").alias("spans"))
