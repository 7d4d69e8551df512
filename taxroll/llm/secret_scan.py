"""Secrets in texts, found through a trigram index.

From each rule's regular expression follows which runs of three characters a match must contain,
as alternatives of sets.  An index lists, for each such trigram, the texts that hold it; meeting a
rule's alternatives by intersecting these lists gives its candidates, and only they are searched
with the expression.  A rule whose matches need no fixed trigram searches all texts.

Texts are indexed and compared in lower case, which can only add candidates.  Matching, positions
and redaction are DataFrame expressions throughout.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as kind_of
from re import _parser as expressions

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll.llm.common import read_raw, stored, unused_name


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]+", least=24),
)
#: A private key from its first line to its last.  Where the last line is missing, it ends with the
#: headers and base64 lines that follow the first, which may be quoted or have written-out line feeds.
#: Possessive groups keep long keys from using up the stack.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"(?:[^-]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    r"""|(?:(?:[\s"'>#*]|\\[nr])*+(?:(?:Proc-Type|DEK-Info):[^\n\\]*+"""
    r"""|[A-Za-z0-9+/]{40,}+=*+|[A-Za-z0-9+/]++(?:=++|(?![^\S\n]*[^\s\\"']))))*+)""")
#: Keys with a format of their own.
FORMAT_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", least=20),
)
RULES = BASE_RULES + FORMAT_RULES

SPAN = "struct<start:int,place:int,end:int,kind:string>"
GAP = "\0"
#: Matches handled together.  Each step copies what its block has so far, never the whole result.
BLOCK = 256


def fixed_texts(parsed) -> set[str]:
    """What matches of a parsed expression look like: fixed characters, and gaps for all else."""
    found = {""}
    for op, value in parsed:
        if op is kind_of.LITERAL:
            following = {chr(value)}
        elif op is kind_of.SUBPATTERN:
            following = fixed_texts(value[-1])
        elif op is kind_of.BRANCH:
            following = set().union(*map(fixed_texts, value[1]))
        elif op is kind_of.MAX_REPEAT and value[:2] == (0, 1):
            following = fixed_texts(value[2]) | {""}
        else:
            following = {GAP}
        found = {a + b for a in found for b in following}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams, in lower case, one of which every match contains in full.

    Empty if some match may have no fixed trigram, so that the rule has to search everything.
    """
    sets = {frozenset(run[i:i + 3] for run in text.lower().split(GAP) for i in range(len(run) - 2))
            for text in fixed_texts(expressions.parse(pattern))}
    if frozenset() in sets:
        return []
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def candidates(docs: DataFrame, id_col: str, text_col: str, rules) -> DataFrame:
    """``(id, kinds)``: the indexed rules that may match a text, from the index of their trigrams."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted(set().union(*(s for sets in queries.values() for s in sets)))
    texts = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text"))
    holds = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(t)), t) for t in trigrams)))
    postings = stored(texts.select(F.explode(holds if trigrams else F.array().cast("array<string>"))
                                   .alias("trigram"), "id"), "trigram-index")
    met = [F.when(reduce(Column.__or__, (F.size(F.array_except(F.array(*map(F.lit, sorted(s))), "held")) == 0
                                         for s in sets)), kind)
           for kind, sets in queries.items() if sets]
    return stored(postings.groupBy("id").agg(F.collect_set("trigram").alias("held"))
                  .select("id", F.array_compact(F.array(*met)).alias("kinds") if met
                          else F.array().cast("array<string>").alias("kinds"))
                  .where(F.size("kinds") > 0), "secret-candidates")


def in_blocks(items: Column) -> Column:
    """An array, cut into arrays of at most ``BLOCK`` items."""
    cut = F.transform(F.array(items), lambda whole: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(BLOCK)),
        lambda at: F.slice(whole, at, BLOCK)))
    return cut[0]


def spans_of(text: Column, rule: Rule, place: int) -> Column:
    """Spans of one rule's matches, from left to right, without overlap.

    The text is taken apart into matches and what lies between them; their lengths give the places.
    """
    # Of one character class repeated, only the runs that are long enough need to be taken apart.
    simple = rule.group == 0 and rule.pattern.endswith("]+") and rule.pattern.startswith("[")
    pattern = f"{rule.pattern[:-1]}{{{rule.least},}}" if simple else rule.pattern
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(rule.group)).alias("value"))

    def add(state, part):
        start = state["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"),
                        F.when(F.length(part["value"]) >= rule.least,
                               F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")

    def add_block(state, block):
        return F.aggregate(block, F.struct(state["at"].alias("at"), none.alias("spans")), add, lambda own: F.struct(
            own["at"].alias("at"), F.concat(state["blocks"], F.array(own["spans"])).alias("blocks")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("blocks"))
    return F.when(F.regexp_like(text, F.lit(pattern)),
                  F.aggregate(in_blocks(parts), start, add_block, lambda state: F.flatten(state["blocks"]))
                  ).otherwise(none)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", name: str = "secrets",
                 rules=RULES) -> DataFrame:
    """``docs`` with an array column ``name`` of spans ``(start, place, end, kind)``.

    Places are in characters, the end exclusive; spans are in order of start and then of the rules
    (``place`` is the rule's number).  Matches of one rule do not overlap, those of different rules
    may.  NULL and empty texts have no spans.  Rows with equal ids, or without one, share their
    candidates and are each searched on their own.
    """
    of, kinds = unused_name(docs, "candidate_id"), unused_name(docs, "candidate_kinds")
    found = candidates(docs, id_col, text_col, rules).toDF(of, kinds)
    text, none = F.coalesce(F.col(text_col), F.lit("")), F.array().cast(f"array<{SPAN}>")
    spans = [F.when(F.coalesce(F.array_contains(kinds, rule.kind), F.lit(False)), spans_of(text, rule, place))
             .otherwise(none) if trigram_query(rule.pattern) else spans_of(text, rule, place)
             for place, rule in enumerate(rules)]
    return (docs.join(found, F.col(id_col).eqNullSafe(F.col(of)), "left")
            .select(*docs.columns, F.array_sort(F.concat(*spans)).alias(name)))


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   mark: str = "[REDACTED]") -> DataFrame:
    """``docs`` with ``mark`` in place of each secret, and ``n_chars``, if there, counted anew."""
    name = unused_name(docs, "secret_spans")

    text = F.col(text_col)

    def cut(state, span):
        kept = F.substr(state["passage"], state["at"] - state["base"] + 1,
                        F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["base"].alias("base"),
                        state["passage"].alias("passage"),
                        F.concat(state["text"], kept, F.when((span["end"] > state["at"])
                                                             & (span["start"] >= state["at"]), mark).otherwise(""))
                        .alias("text"))

    def cut_block(state, block):
        passage = F.substr(text, state["at"] + 1, F.greatest(block[F.size(block) - 1]["start"] - state["at"], F.lit(0)))
        return F.aggregate(block, F.struct(state["at"].alias("at"), state["at"].alias("base"), passage.alias("passage"),
                                           F.lit("").alias("text")), cut, lambda own: F.struct(
            own["at"].alias("at"), F.concat(state["texts"], F.array(own["text"])).alias("texts")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("texts"))
    redacted = F.aggregate(in_blocks(F.col(name)), start, cut_block, lambda state: F.concat(
        F.array_join(state["texts"], ""), F.substr(text, state["at"] + 1)))
    clean = (find_secrets(docs, id_col, text_col, name)
             .withColumn(text_col, F.when(F.size(name) > 0, redacted).otherwise(text)).drop(name))
    return clean.withColumn("n_chars", F.length(text_col).cast("long")) if "n_chars" in docs.columns else clean


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Kinds and places of the secrets in every document."""
    docs = read_raw(spark, root, "documents").select("doc_id", "text")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}")
              for rule in BASE_RULES]
    base = F.filter("secrets", lambda s: s["place"] < len(BASE_RULES))
    return find_secrets(docs).select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                                     joined(F.col("secrets")).alias("spans"))
