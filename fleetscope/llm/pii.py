"""Personal data in documents: fixed patterns, and further spans found by weak supervision.

E-mail addresses, IP addresses, payment cards and international phone numbers have exact
patterns and checks.  Looser candidates (national phone numbers, names, bank accounts,
social security numbers) are voted on by three labelers: their shape, word lists, and the
words before them.  Expectation-maximisation over the vote patterns estimates how far each
labeler can be trusted; a logistic regression trained on the resulting probabilities
decides.  All work on texts is done by built-in column expressions; what reaches the
session is one count for each combination of kind and votes.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.session import materialize, read_table

# Patterns of the exact kinds.  The guards in front only keep a search from starting
# again inside the same run of characters, and "++" from trying shorter runs.
LOCAL = "[A-Za-z0-9._%+-]"
EXACT = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without a match of this one has none of the kind.
HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+"}

# Common first names; a vote in favour, not a condition.
NAMES = """James John Robert Michael William David Richard Thomas Mary Patricia Jennifer Linda
Elizabeth Barbara Susan Jessica Sarah Karen Daniel Matthew Anthony Mark Paul Steven Andrew
Emma Olivia Anna Maria Laura Julia Sophie Marie Pierre Jean Hans Peter Klaus Juan Carlos Luis""".split()
# Last words of places and organisations, and words that start sentences and titles.
PLACES = """Street Road Avenue Lane Square Park River Lake County City Island Mountain Bridge Station
Airport University College School Church Hospital Museum Company Group Bank Inc Ltd Act License""".split()
STARTERS = "The This That These Those In On At For From With And But Or If When While As By To Of New Our Your".split()
TITLES = "Mr Mrs Ms Dr Dear Signed Contact Regards Hello Hi".split()  # stand before a name
WORD = rf"(?!(?:{'|'.join(TITLES)})(?!\p{{L}}))\p{{Lu}}\p{{Ll}}+"
LOOSE = {
    "phone": r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?\b",
    # Two or three different capitalised words.
    "name": rf"(?<![\p{{L}}\p{{M}}])({WORD})\x20(?!\1(?!\p{{L}})){WORD}(?:\x20(?!\1(?!\p{{L}})){WORD})?(?![\p{{L}}\p{{M}}])",
}
# What speaks against and in favour of a candidate: its form, known values, and the text before it.
SHAPES = {
    "phone": (r"^[0-9]{3}([^0-9])[0-9]{3}(?!\1)[^0-9]", r"^\([0-9]{3}\) [0-9]{3}-[0-9]{4}$|^[0-9]{3}([-.])[0-9]{3}\1[0-9]{4}$"),
    "ssn": (r"^([0-9])\1\1-\1\1-\1{4}$", r"^(?!.*([0-9])\1\1)"),
    "iban": (r"^[A-Z]{2}[0-9]{2}.*[A-Z]{5}", r"^[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4})+(?: [A-Z0-9]{1,3})?$|^[A-Z]{2}[0-9]+$"),
    "name": (r"\p{L}{13}|^\p{L}{1,2} | \p{L}{1,2}$", r"^\p{L}{3,9} \p{L}{3,12}$"),
}
LISTS = {
    "phone": (r"^\(?(?:[01]|999)|^\(?[0-9]{3}\)?[^0-9][01]", r"^\(?[2-9][0-8][0-9]"),
    "ssn": (r"^(?:000|666|9)|-00-|-0000$", r"^[0-7]"),
    "iban": (r"^(?!DE|FR|ES|GB|IT|NL|BE|AT|CH|PT|IE|LU|DK|SE|NO|FI|PL)", r"^(?:DE|FR|ES|GB|IT|NL|BE|AT|CH|PT|IE|LU|DK|SE|NO|FI|PL)"),
    "name": (rf"^(?:{'|'.join(STARTERS)}) | (?:{'|'.join(PLACES)})$", rf"^(?:{'|'.join(NAMES)}) "),
}
CUES = {
    "phone": (r"(?i)\b(?:order|invoice|part|item|serial|version|ref)\b[^.\n]{0,12}$", r"(?i)\b(?:phone|tel|telephone|call|mobile|fax|contact)\b"),
    "ssn": (r"(?i)\b(?:order|invoice|part|item|serial|version|ref)\b[^.\n]{0,12}$", r"(?i)\b(?:ssn|social security|tax id)\b"),
    "iban": (r"(?i)\b(?:key|token|hash|serial)\b[^.\n]{0,12}$", r"(?i)\b(?:iban|account|bank|transfer)\b"),
    "name": (r"(?i)\b(?:the|in|at|near|of|to)\x20$", r"(?i)\b(?:mr|mrs|ms|dr|name is|named|dear|regards|contact|signed|by)\b[.,:]?\s{1,2}$"),
}
LABELERS = ["shape", "listed", "context"]
CONTEXT = 40  # characters before a candidate
KINDS = ["email", "ip", "card", "phone", "name", "iban", "ssn"]
SPAN = "struct<kind:string,start:int,end:int>"


def spans(text: Column, pattern: str, kind: str, valid) -> Column:
    """Spans of the leftmost matches of ``pattern`` that are ``valid``, in code points.

    The pieces between the matches give their positions.
    """
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.arrays_zip(found.alias("value"), between.alias("before"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["before"])
        end = start + F.length(pair["value"])
        one = F.array(F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end")))
        kept = F.when(pair["value"].isNotNull() & valid(pair["value"]), F.concat(state["out"], one)).otherwise(state["out"])
        return F.struct(F.coalesce(end, state["at"]).alias("at"), kept.alias("out"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("out"))
    return F.aggregate(pairs, empty, add, lambda state: state["out"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(r"^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?){3}$"),
    "card": lambda v: F.length(_digits(v)).between(13, 19) & F.call_function("luhn_check", _digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def exact_spans(text: Column) -> Column:
    """All spans of the exact kinds, by kind as listed and then by start."""
    none = F.array().cast(f"array<{SPAN}>")
    found = []
    for kind, pattern in EXACT.items():
        some = text.contains(HINTS[kind]) if HINTS[kind] else text.rlike("[0-9][0-9 -]{11}")
        found.append(F.when(some, spans(text, pattern, kind, VALID[kind])).otherwise(none))
    return F.concat(*found)


def candidates(text: Column, exact: Column) -> Column:
    """Looser spans outside the exact ones, with each labeler's vote: 1, 0 (none) or -1."""
    found = []
    for kind, pattern in LOOSE.items():
        apart = F.filter(
            spans(text, pattern, kind, lambda v: F.lit(True)),
            lambda c: ~F.exists(exact, lambda e: (e["start"] < c["end"]) & (c["start"] < e["end"])),
        )

        def vote(c: Column) -> Column:
            value = F.substring(text, c["start"] + 1, c["end"] - c["start"])
            low = F.greatest(c["start"] - CONTEXT, F.lit(0))
            before = F.substring(text, low + 1, c["start"] - low)
            judged = lambda part, rules: F.when(part.rlike(rules[0]), -1).when(part.rlike(rules[1]), 1).otherwise(0)
            return F.struct(
                c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"),
                judged(value, SHAPES[kind]).alias("shape"), judged(value, LISTS[kind]).alias("listed"), judged(before, CUES[kind]).alias("context"),
            )

        voted = F.transform(apart, vote)
        found.append(F.when(text.rlike(pattern), voted))
    empty = F.array().cast(f"array<{SPAN[:-1]},shape:int,listed:int,context:int>>")
    return F.concat(*(F.coalesce(f, empty) for f in found))


# How often a labeler votes against, not at all and in favour of false and of true candidates, before any are seen.
EXPECTED = {0: (0.45, 0.45, 0.1), 1: (0.05, 0.4, 0.55)}
CERTAINTY = 20  # candidates that these shares weigh as much as


def reliabilities(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that candidates with each vote pattern are personal data.

    Expectation-maximisation over two kinds of candidates, true and false ones: how each
    labeler votes on either, and how many there are of each, are refined in turn.
    """
    habits = [dict(EXPECTED) for _ in LABELERS]
    share, total, belief = 0.3, sum(counts.values()), {}
    for _ in range(rounds):
        for votes in counts:
            chance = [w * math.prod(h[y][v + 1] for h, v in zip(habits, votes)) for y, w in ((0, 1 - share), (1, share))]
            belief[votes] = chance[1] / sum(chance)
        share = (sum(n * belief[v] for v, n in counts.items()) + 0.3 * CERTAINTY) / (total + CERTAINTY)
        for i, habit in enumerate(habits):
            for y in (0, 1):
                cast = [CERTAINTY * e for e in EXPECTED[y]]
                for votes, n in counts.items():
                    cast[votes[i] + 1] += n * (belief[votes] if y else 1 - belief[votes])
                habit[y] = tuple(c / sum(cast) for c in cast)
    return belief


def train(votes: DataFrame) -> dict[str, float]:
    """Weights of the final classifier from counted votes (kind, shape, listed, context, count).

    There are at most 4 kinds times 27 vote patterns.  Without candidates all weights
    are 0 but the intercept, which rejects.
    """
    counts: dict[str, dict[tuple[int, ...], int]] = {}
    for r in votes.collect():
        counts.setdefault(r["kind"], {})[tuple(r[n] for n in LABELERS)] = r["count"]
    if not counts:
        return {"intercept": -1.0}
    rows = []
    for kind, patterns in counts.items():
        belief, total = reliabilities(patterns), sum(patterns.values())
        for pattern, n in patterns.items():
            for label in (0, 1):  # every kind weighs the same, however many candidates it has
                weight = n / total * (belief[pattern] if label else 1 - belief[pattern])
                rows.append((*map(float, pattern), *(float(kind == k) for k in LOOSE), float(label), weight))
    names = [*LABELERS, *(f"is_{k}" for k in LOOSE)]
    table = votes.sparkSession.createDataFrame(rows, ", ".join(f"{n} double" for n in [*names, "label", "weight"]))
    features = VectorAssembler(inputCols=names, outputCol="features").transform(table)
    model = LogisticRegression(weightCol="weight", regParam=0.001, standardization=False).fit(features)
    return dict(zip(names, map(float, model.coefficients))) | {"intercept": model.intercept}


def accepted(found: Column, weights: dict[str, float]) -> Column:
    """The candidates that the classifier takes for personal data, as plain spans."""

    def score(c: Column) -> Column:
        total = F.lit(weights["intercept"])
        for name in LABELERS:
            total += c[name] * weights.get(name, 0.0)
        for kind in LOOSE:
            total += F.when(c["kind"] == kind, weights.get(f"is_{kind}", 0.0)).otherwise(0.0)
        return total

    plain = lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"))
    return F.transform(F.filter(found, lambda c: score(c) > 0), plain)


def listed(found: Column) -> Column:
    """``kind:start:end`` of each span, by kind as listed and then by start, comma-joined."""
    order = F.array(*map(F.lit, KINDS))
    keyed = F.array_sort(F.transform(found, lambda s: F.struct(F.array_position(order, s["kind"]).alias("k"), s["start"].alias("s"), s["end"].alias("e"))))
    return F.array_join(F.transform(keyed, lambda x: F.concat_ws(":", F.element_at(order, x["k"].cast("int")), x["s"], x["e"])), ",")


def _found(docs: DataFrame, *keep: str) -> DataFrame:
    text = docs.select(*keep, F.coalesce("text", F.lit("")).alias("body")).withColumn("exact", exact_spans(F.col("body")))
    return text.withColumn("loose", candidates(F.col("body"), F.col("exact")))


def _votes(found: DataFrame) -> DataFrame:
    return found.select(F.explode("loose").alias("c")).groupBy("c.kind", *(f"c.{n}" for n in LABELERS)).count()


def find(docs: DataFrame) -> DataFrame:
    """Personal data in ``docs`` (doc_id, text): one row per row, with counts and spans.

    A null or empty text has none.  Repeated rows and rows without a doc_id are judged
    like others; other columns are ignored; an empty table gives no rows.
    """
    found = materialize(_found(docs, "doc_id").drop("body"))
    every = F.concat("exact", accepted(F.col("loose"), train(_votes(found))))
    many = lambda kind: F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(many(kind).alias(f"n_{kind}") for kind in EXACT),
        F.sha2(listed(F.col("exact")), 256).alias("base_sha256"), listed(every).alias("spans"),
    )


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets.

    Keeps the columns of ``docs``; ``n_chars`` follows the new text where it exists.  A
    null text stays null.  Of overlapping spans the first is replaced, with what reaches
    beyond it.
    """
    found = _found(docs.select(F.struct("*").alias("document"), "text"), "document")
    weights = train(_votes(found))
    every = F.array_sort(F.transform(
        F.concat("exact", accepted(F.col("loose"), weights)),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")),
    ))

    def replace(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        kept = F.substring("body", state["at"] + 1, s["start"] - state["at"])
        parts = F.concat(state["parts"], F.array(F.concat(kept, F.lit("["), F.upper(s["kind"]), F.lit("]"))))
        return F.struct(F.greatest(s["end"], state["at"]).alias("at"), F.when(fresh, parts).otherwise(state["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring("body", state["at"] + 1, F.length("body")))
    clean = F.when(F.size(every) > 0, F.aggregate(every, start, replace, rest)).otherwise(F.col("body"))
    text = F.when(F.col("document.text").isNotNull(), F.col("clean"))
    columns = [F.col(f"document.`{c}`") for c in docs.columns]
    for i, name in enumerate(docs.columns):
        if name in ("text", "n_chars"):
            columns[i] = (text if name == "text" else F.length(text).cast("long")).alias(name)
    return found.withColumn("clean", clean).select(*columns)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return find(read_table(spark, root, "documents"))
