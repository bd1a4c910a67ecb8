"""Secret scan over a trigram inverted index.

Every rule is a regular expression. The trigrams that any match must contain
are derived from the expression as a Boolean query: all segments, each one of
several alternatives, each all of its trigrams. The corpus is indexed by just
these trigrams; intersecting the postings leaves the texts that can match, and
only those are searched with the expression. A rule without mandatory trigrams
searches every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret; a match counts if its ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int
    group: int = 0


# Patterns must be written so that Java and Python read them alike.
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abps]-[A-Za-z0-9-]+", 20),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 27),
)

_MOST_STRINGS = 32
PIECE_CHARACTERS = 1024


def _literals(parts: list) -> list[set[str] | None]:
    """The possible strings of each consecutive piece of a parsed pattern; None where they are open."""
    out: list[set[str] | None] = []
    for kind, value in parts:
        name = str(kind)
        if name == "LITERAL":
            out.append({chr(value).lower()})
        elif name == "SUBPATTERN":
            out += _literals(value[3])
        elif name == "BRANCH":
            branches = [_joined(_literals(b)) for b in value[1]]
            out.append(set().union(*(b[0] for b in branches)) if all(len(b) == 1 and b[0] for b in branches) else None)
        elif name == "MAX_REPEAT" and value[:2] == (0, 1) and all(_literals(value[2])):
            out.append({"", *_joined(_literals(value[2]))[0]})
        elif name == "IN" and len(value) <= 4 and all(str(k) == "LITERAL" for k, _ in value):
            out.append({chr(v).lower() for _, v in value})
        else:
            out.append(None)
    return out


def _joined(pieces: list[set[str] | None]) -> list[set[str]]:
    """Runs of known pieces as sets of whole strings; open pieces part the runs."""
    runs: list[set[str]] = [{""}]
    for piece in pieces:
        if piece is None:
            runs.append({""})
        elif len(piece) * len(runs[-1]) > _MOST_STRINGS:
            runs.append(piece)
        else:
            runs[-1] = {a + b for a, b in product(runs[-1], piece)}
    return runs


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """Segments that all must hold; each holds if all trigrams of one of its alternatives occur.

    An empty list means that the pattern has no mandatory trigram. Trigrams are in lower case.
    """
    query = []
    for run in _joined(_literals(list(re._parser.parse(pattern)))):
        alternatives = {frozenset(s[k : k + 3] for k in range(len(s) - 2)) for s in run}
        if all(alternatives):
            weakest = [a for a in alternatives if not any(b < a for b in alternatives)]
            query.append(sorted(sorted(a) for a in weakest))
    return query


def _text_key(text: Column) -> Column:
    return F.xxhash64(text)


def postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: (trigram, key of a text that has it), without repeats."""
    folded = texts.select(_text_key(F.col("text")).alias("key"), F.lower("text").alias("folded"))
    present = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams]))
    return folded.select("key", F.explode(present).alias("trigram")).groupBy("trigram", "key").agg(F.count(F.lit(1)).alias("rows"))


def candidates(index: DataFrame, queries: dict[str, list[list[list[str]]]]) -> DataFrame:
    """Keys of the texts that can match, with the kinds of the rules they can match."""
    def holds(query: list[list[list[str]]]) -> Column:
        every = lambda trigrams: reduce(lambda a, b: a & b, [F.array_contains("trigrams", t) for t in trigrams])
        some = lambda alternatives: reduce(lambda a, b: a | b, [every(x) for x in alternatives])
        return reduce(lambda a, b: a & b, [some(x) for x in query])

    kinds = F.array_compact(F.array(*[F.when(holds(q), F.lit(kind)) for kind, q in queries.items()]))
    gathered = index.groupBy("key").agg(F.collect_set("trigram").alias("trigrams"))
    return gathered.select("key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _running(values: Column, combine) -> Column:
    """What ``combine`` makes of each element and all before it, in as many passes as the length has binary digits.

    The second argument of ``combine`` is null where nothing is before.
    """
    steps = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda step: step < F.size(values))
    return F.aggregate(steps, values, lambda done, step: F.transform(done, lambda x, k: combine(x, F.get(done, k - step))))


def matches(text: Column, rule: Rule, order: int) -> Column:
    """Leftmost non-overlapping matches as structs (start, order, end, kind, secret), in code points."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    parts = F.struct(
        F.split(text, rule.pattern, -1).alias("gaps"), whole.alias("whole"), values.alias("values")
    )
    # Arrays of one element, so that what stands in them is computed once and not for every match.
    placed = F.transform(F.array(parts), lambda p: F.struct(
        p["whole"].alias("whole"), p["values"].alias("values"),
        F.transform(p["whole"], lambda match, k: F.length(F.get(p["gaps"], k)) + F.length(match)).alias("sizes"),
    ))
    ended = F.transform(placed, lambda p: F.struct(
        p["whole"].alias("whole"), p["values"].alias("values"),
        _running(p["sizes"], lambda x, before: x + F.coalesce(before, F.lit(0))).alias("ends"),
    ))
    rows = F.transform(ended, lambda p: F.transform(
        p["whole"],
        lambda match, k: F.struct(
            (F.get(p["ends"], k) - F.length(match)).alias("start"),
            F.lit(order).alias("order"),
            F.get(p["ends"], k).alias("end"),
            F.lit(rule.kind).alias("kind"),
            match.alias("secret"),
            F.length(F.get(p["values"], k)).alias("size"),
        ),
    ))[0]
    long_enough = F.filter(rows, lambda m: m["size"] >= rule.least)
    return F.transform(long_enough, lambda m: F.struct(*[m[c].alias(c) for c in ("start", "order", "end", "kind", "secret")]))


def find_secrets(docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES, name: str = "secrets") -> DataFrame:
    """The input rows with ``secrets``, or another ``name``: an array of (start, order, end, kind, secret) by start and rule order.

    Offsets count code points, ``end`` is exclusive. Kinds are searched one by
    one, so spans of different kinds may overlap. A null or empty text has an
    empty array. A column of that name in the input is replaced; all other
    columns come back unchanged, repeated rows included.
    """
    docs = docs.drop(name)
    text = F.coalesce(F.col("row")[text_column], F.lit(""))
    rows = docs.select(F.struct("*").alias("row")).withColumn("text", text).withColumn("key", _text_key(F.col("text")))
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: q for kind, q in queries.items() if q}
    trigrams = sorted({t for q in indexed.values() for segment in q for a in segment for t in a})
    if trigrams:
        possible = candidates(postings(rows, trigrams), indexed)
        rows = rows.join(possible.hint("shuffle_hash"), "key", "left")
    else:
        rows = rows.withColumn("kinds", F.lit(None).cast("array<string>"))
    found = []
    for order, rule in enumerate(rules):
        check = F.array_contains("kinds", rule.kind) if rule.kind in indexed else F.lit(True)
        check = check & F.col("text").rlike(rule.pattern)
        spans = matches(F.col("text"), rule, order)
        found.append(F.when(F.coalesce(check, F.lit(False)), spans).otherwise(F.array().cast(_SPANS)))
    return rows.select("row.*", F.array_sort(F.concat(*found)).alias(name))


_SPANS = "array<struct<start:int,order:int,end:int,kind:string,secret:string>>"


def redact(docs: DataFrame, text_column: str = "text", length_column: str = "n_chars", name: str = "secrets") -> DataFrame:
    """Replace every secret in the text by ``[kind]`` and drop the column ``name``; overlapping secrets become one.

    The length of a changed text is put into ``length_column`` where there is one.
    """
    text, size = F.col(text_column), PIECE_CHARACTERS
    held = F.array(F.struct(
        F.col(name).alias("found"),
        _running(F.transform(name, lambda s: s["end"]), lambda x, before: F.greatest(x, before)).alias("ends"),
        # A long text is read in pieces, so that a place in it is found without counting from its start.
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0)).alias("pieces"),
    ))

    def between(pieces: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / size).cast("int")
        whole = F.array_join(F.slice(pieces, first + 1, F.floor(end / size).cast("int") - first + 1), "")
        return F.substring(whole, start - first * size + 1, end - start)

    def cleaned(p: Column) -> Column:
        def replaced(s: Column, k: Column) -> Column:
            before = F.coalesce(F.get(p["ends"], k - 1), F.lit(0))
            return F.when(s["start"] >= before, F.concat(between(p["pieces"], before, s["start"]), F.lit("["), s["kind"], F.lit("]"))).otherwise("")

        rest = between(p["pieces"], F.element_at(p["ends"], -1), F.length(text))
        return F.concat(F.array_join(F.transform(p["found"], replaced), ""), rest)

    some = F.size(name) > 0
    changed = docs.withColumn(text_column, F.when(some, F.transform(held, cleaned)[0]).otherwise(text))
    if length_column in docs.columns:
        length = F.when(some, F.length(text_column)).otherwise(F.col(length_column))
        changed = changed.withColumn(length_column, length.cast(docs.schema[length_column].dataType))
    return changed.drop(name)
