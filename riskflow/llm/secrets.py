"""Credentials in documents, found through a trigram index.

Every rule is a regular expression. The text that it must contain gives a Boolean query over
trigrams: "token" needs tok, oke and ken. An inverted index maps the trigrams of all rules to documents,
intersecting postings leaves few candidates per rule, and the expression itself decides on these.
A rule without mandatory trigrams, like a run of hexadecimal digits, is tried on every text. All work
on texts is Spark SQL; Python only derives the queries from the rules.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions.stages import store
from riskflow.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """``pattern`` is matched from left to right without overlaps; shorter finds of ``group`` are then dropped."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abps]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
#: Kinds of the base report, in order.
BASE = ("assign", "access", "hex")
#: A part of a pattern with more variants than this counts as unknown text.
_MOST_VARIANTS = 64


def mandatory_texts(pattern: str) -> list[frozenset[str]]:
    """Lower-cased texts of three and more characters that a match contains: one of each set."""
    found: list[frozenset[str]] = []
    current = _collect(_parser.parse(pattern), {""}, found)
    _close(current, found)
    return found


def _close(texts: set[str], found: list[frozenset[str]]) -> None:
    least = frozenset(t for t in texts if not any(o != t and o in t for o in texts))
    if all(len(t) >= 3 for t in least):
        found.append(least)


def _collect(nodes, current: set[str], found: list[frozenset[str]]) -> set[str]:
    """Follow ``nodes``, extending the possible texts so far; text that can't be listed ends them."""
    for node in nodes:
        variants = _variants([node])
        if variants is not None and len(current) * len(variants) <= _MOST_VARIANTS:
            current = {a + b for a, b in product(current, variants)}
            continue
        _close(current, found)
        current = {""}
    return current


def _variants(nodes) -> set[str] | None:
    """All lower-cased texts that ``nodes`` match, or None if they are many."""
    out = {""}
    for name, value in ((str(op), value) for op, value in nodes):
        if name == "LITERAL":
            own = {chr(value).lower()}
        elif name == "IN" and all(str(op) == "LITERAL" for op, _ in value):
            own = {chr(c).lower() for _, c in value}
        elif name == "SUBPATTERN":
            own = _variants(value[-1])
        elif name == "BRANCH":
            parts = [_variants(branch) for branch in value[1]]
            own = None if None in parts else set().union(*parts)
        elif name == "MAX_REPEAT" and value[1] == 1:
            own = _variants(value[2])
            own = own and own | {""} if value[0] == 0 else own
        else:
            own = None
        if own is None or len(out) * len(own) > _MOST_VARIANTS:
            return None
        out = {a + b for a, b in product(out, own)}
    return out


def _trigrams(text: str) -> set[str]:
    return {text[i:i + 3] for i in range(len(text) - 2)}


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``trigram``, ``doc_id``: which lower-cased texts contain which of ``trigrams``."""
    lowered = docs.select("doc_id", F.lower("text").alias("lowered"))
    present = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select("doc_id", F.explode(present).alias("trigram")).distinct()


def rule_candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> tuple[DataFrame, set[str]]:
    """``doc_id`` and the ``rules`` whose trigram query it meets, and the kinds that have a query."""
    wanted = [(r.kind, i, text, t) for r in rules for i, texts in enumerate(mandatory_texts(r.pattern))
              for text in sorted(texts) for t in sorted(_trigrams(text))]
    queries = docs.sparkSession.createDataFrame(wanted, "kind string, part int, text string, trigram string")
    postings = store(trigram_index(docs, sorted({w[-1] for w in wanted})), "trigram-postings")
    # A text needs all its trigrams, a rule one text of each part. The queries are as large as the rules.
    all_of_text = queries.groupBy("kind", "part", "text").agg(F.count("*").alias("n"))
    all_of_rule = queries.groupBy("kind").agg(F.countDistinct("part").alias("n"))
    texts = (postings.join(F.broadcast(queries), "trigram").groupBy("doc_id", "kind", "part", "text")
             .agg(F.count("*").alias("n")).join(F.broadcast(all_of_text), ["kind", "part", "text", "n"]))
    found = (texts.groupBy("doc_id", "kind").agg(F.countDistinct("part").alias("n"))
             .join(F.broadcast(all_of_rule), ["kind", "n"]))
    return found.groupBy("doc_id").agg(F.collect_set("kind").alias("candidate_for")), {w[0] for w in wanted}


def _spans(rule: Rule, order: int) -> Column:
    """Spans of a rule in ``text``: the pieces between matches give the places."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(F.split("text", pattern, -1).alias("before"), F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("part"))
    none = F.array().cast("array<struct<start: int, rank: int, end: int, kind: string, long: boolean>>")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.char_length(x["before"])
        end = start + F.char_length(x["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"),
                        (F.char_length(x["part"]) >= rule.least).alias("long"))
        return F.struct(end.alias("at"), F.when(x["match"].isNull(), state["spans"])
                        .otherwise(F.concat(state["spans"], F.array(span))).alias("spans"))

    spans = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(F.regexp_like("text", pattern), F.filter(spans, lambda s: s["long"])).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` (``start``, ``rank``, ``end``, ``kind``) of all rules, by start and then by rule.

    Places count characters, the end is exclusive. Null texts count as empty and have no spans. Every
    row of ``docs`` gives one row, also where doc_id is null or repeated; other columns are not read.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    candidates, indexed = rule_candidates(docs, rules)
    candidates = candidates.withColumnRenamed("doc_id", "candidate")
    searched = docs.join(candidates, F.expr("doc_id <=> candidate"), "left")
    each = []
    for order, rule in enumerate(rules):
        spans = _spans(rule, order)
        each.append(F.when(F.array_contains("candidate_for", rule.kind), spans) if rule.kind in indexed else spans)
    return searched.select("doc_id", F.array_sort(F.flatten(F.array_compact(F.array(*each)))).alias("spans"))


def _number_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document under ``root``: counts and a digest of the base kinds, and all spans."""
    found = find_secrets(read_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *(_number_of(kind).alias(f"n_{kind}") for kind in BASE), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
