"""Secret scanning through an inverted index of trigrams.

Each rule's regular expression yields a Boolean trigram query: alternatives, of
which one must have all its trigrams in the text. The index lists, for every
such trigram, the documents that hold it; intersecting its postings leaves the
candidates, and only those are matched against the expression. A rule without
mandatory trigrams is matched against every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as code
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret; ``group`` of the match must have at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


#: Assigned values, access keys and long hexadecimal strings.
GENERAL_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Secrets with a form of their own: key blocks, signed web tokens, providers' tokens, and passwords within addresses.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(?:[^-]+-){0,5}?[^-]*-----END [A-Z ]{0,30}PRIVATE KEY-----", 0, 0),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 0),
    Rule("provider", r"(xox[abprs]-|AIza|sk_live_|github_pat_|glpat-)[A-Za-z0-9_-]{16,}", 0, 0),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}", 0, 0),
    Rule("address", r"://[^\s/:@]{1,200}:([^\s/:@]{1,200})@", 1, 1),
)
#: What counts as a secret, in the order in which equal starts are listed.
RULES = GENERAL_RULES + FORMAT_RULES


def literal_runs(nodes) -> list[list[str]]:
    """The alternatives of a parsed expression, each a list of literal runs that a match must hold."""
    found = [[""]]
    for op, arg in nodes:
        if op is code.LITERAL:
            found = [[*runs[:-1], runs[-1] + chr(arg).lower()] for runs in found]
            continue
        if op is code.SUBPATTERN:
            inner = literal_runs(arg[3])
        elif op is code.BRANCH:
            inner = [runs for branch in arg[1] for runs in literal_runs(branch)]
        elif op is code.MAX_REPEAT and arg[:2] == (0, 1):
            inner = [[""], *literal_runs(arg[2])]
        else:
            inner = [["", ""]]
        found = [[*a[:-1], a[-1] + b[0], *b[1:]] for a in found for b in inner]
    return found


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternative sets of lower-case trigrams, one of which any match contains; empty if there is no such demand."""
    sets = {tuple(sorted({run[i : i + 3] for run in runs for i in range(len(run) - 2)})) for runs in literal_runs(parser.parse(pattern))}
    return [] if () in sets else [list(s) for s in sorted(sets)]


def build_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``(trigram, key)`` of the given trigrams over ``_text``, in lower case."""
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("_lower"), t))
    return docs.select("_key", F.lower("_text").alias("_lower")).select("_key", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``(_key, _rules)``: the kinds whose trigram query the document's postings satisfy."""
    queries = [(rule.kind, n, t, 1 << i) for rule in rules for n, s in enumerate(trigram_query(rule.pattern)) for i, t in enumerate(s)]
    wanted = docs.sparkSession.createDataFrame(
        [(kind, n, t, bit, sum(b for k, m, _, b in queries if (k, m) == (kind, n))) for kind, n, t, bit in queries],
        "kind string, option int, trigram string, bit long, all_bits long",
    )
    postings = build_index(docs, sorted({t for _, _, t, _ in queries}))
    return (
        postings.join(F.broadcast(wanted), "trigram")
        .groupBy("_key", "kind", "option", "all_bits").agg(F.bit_or("bit").alias("bits")).where("bits = all_bits")
        .groupBy("_key").agg(F.collect_set("kind").alias("_rules"))
    )


def match_spans(text: Column, rule: Rule) -> Column:
    """``array<struct<start, order, kind, end>>`` of the rule's matches, in code points.

    The pieces between the matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("held"),
    )
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, end: int, held: int>>)").alias("found"))

    def add(so_far: Column, m: Column) -> Column:
        a = so_far["at"] + m["gap"]
        b = a + F.coalesce(m["size"], F.lit(0))
        return F.struct(b.alias("at"), F.concat(so_far["found"], F.array(F.struct(a.alias("start"), b.alias("end"), F.coalesce(m["held"], F.lit(-1)).alias("held")))).alias("found"))

    return F.filter(F.aggregate(matches, start, add)["found"], lambda m: m["held"] >= rule.least)


def scan_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All columns plus ``secrets``: the matches of all rules as ``array<struct<start, rank, kind, end>>``.

    Positions are code points, ends exclusive. Matches of one rule don't overlap;
    those of different rules may. They are ordered by start, then by the rules'
    order. A null or empty text has none. Every input row is returned once.
    """
    whole = F.coalesce(F.col(text_col), F.lit(""))
    # The key only leads candidates back to their rows. Rows that share one are all verified.
    key = F.xxhash64(whole, *(c for c, kind in docs.dtypes if kind in ("bigint", "int", "string") and c != text_col))
    keyed = docs.withColumns({"_text": whole, "_key": key})
    indexed = tuple(rule for rule in rules if trigram_query(rule.pattern))
    found = keyed.join(candidates(keyed, indexed), "_key", "left")
    nothing = F.expr("cast(array() as array<struct<start: int, rank: int, kind: string, end: int>>)")

    def matches(n: int, rule: Rule) -> Column:
        suspect = F.array_contains("_rules", rule.kind) if rule in indexed else F.rlike("_text", F.lit(rule.pattern))
        named = F.transform(
            match_spans(F.col("_text"), rule),
            lambda m: F.struct(m["start"].alias("start"), F.lit(n).alias("rank"), F.lit(rule.kind).alias("kind"), m["end"].alias("end")),
        )
        return F.when(suspect, named).otherwise(nothing)

    secrets = [matches(n, rule) for n, rule in enumerate(rules)]
    return found.withColumn("secrets", F.array_sort(F.concat(*secrets))).select(*docs.columns, "secrets")


def redact(text: Column, secrets: Column) -> Column:
    """The text with each secret replaced by its kind in angle brackets; of overlapping ones, the first."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(so_far: Column, s: Column) -> Column:
        free = s["start"] >= so_far["at"]
        gap = F.substring(text, so_far["at"] + 1, s["start"] - so_far["at"])
        return F.struct(
            F.greatest(so_far["at"], s["end"]).alias("at"),
            F.when(free, F.concat(so_far["out"], gap, F.lit("<"), s["kind"], F.lit(">"))).otherwise(so_far["out"]).alias("out"),
        )

    done = F.aggregate(secrets, start, step)
    return F.when(F.size(secrets) == 0, text).otherwise(F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
