"""Personal data in text: checkable formats, and a boosted-tree judge for the rest.

Four formats are found by pattern and arithmetic check: e-mail addresses,
IPv4 addresses, payment cards (Luhn) and international phone numbers.
People also write phone, account and identity numbers in ways that no
single format covers.  For these, high-recall generators propose every
number-like and address-like span, and gradient-boosted trees judge each
one by its format and the words around it:

- The trees learn from the corpus itself.  Positive examples are the spans
  that the four checks accept, as they stand and rewritten into the forms
  that no check covers: numbers without their ``+`` or with other
  separators, addresses with spelled-out signs.  Negative examples are
  proposals apart from all checked spans and from words such as ``phone``;
  what follows such a word may well be personal, so it teaches nothing.
- ``calibrated_threshold`` picks the lowest score that keeps the wanted
  precision on examples held out from training.
- The fitted trees are compiled into a column expression.  Detection is
  then one projection over the documents: no shuffle, no user functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.text_columns import MATCH, bind, matches_of, running

KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("number", "address")
_LOCAL = "A-Za-z0-9._%+-"

# Possessive quantifiers and the start anchors keep matching linear on very
# long runs; they find the same matches as the plain patterns.
EMAIL = (rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Proposals: anything with seven or more digits in a row of groups, and
#: addresses whose signs are spelled out.
NUMBER_LIKE = r"(?<![A-Za-z0-9])[+(]?[0-9](?:[\x20().+/-]{0,3}[0-9]){6,24}+(?![A-Za-z0-9])"
_OPEN, _CLOSE = r"\x20?[\[({<]?", r"[\])}>]?\x20?"
_SPELLED = r"(?<=[\x20\[({{<]){}(?=[\x20\])}}>])"
ADDRESS_LIKE = (rf"(?<![{_LOCAL}])[{_LOCAL}]{{1,64}}+{_OPEN}(?:@|{_SPELLED.format('at')}){_CLOSE}"
                rf"[A-Za-z0-9-]{{1,63}}+{_OPEN}(?:\.|{_SPELLED.format('dot')}){_CLOSE}[A-Za-z0-9-]{{2,63}}+")
HINTS = (r"(?i)(?:phone|tel|call|mobile|fax|card|visa|iban|account|ssn|passport|e-?mail|contact"
         r"|address|telefon|konto|tarjeta|carte)")
FAR = 2**31 - 1     # beyond every position in a text

PRECISION = 0.98


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def weighed(d: Column, i: Column) -> Column:
        value = d.cast("int") * (1 + i % 2)
        return F.when(value > 9, value - 9).otherwise(value)
    total = F.aggregate(F.transform(F.split(F.reverse(digits), "(?<=.)(?=.)"), weighed),
                        F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def checked_spans(text: Column) -> Column:
    """Spans of the four checked formats, by kind as in ``KINDS``, then start."""
    ips = F.filter(matches_of(text, IP, "ip"), lambda m: F.forall(
        F.split(m["value"], r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3)
        & F.forall(F.split(m["value"], r"\."),
                   lambda part: F.substring(F.concat(F.lit("000"), part), -3, 3).cast("int") <= 255))
    cards = F.filter(matches_of(text, CARD, "card"), lambda m: _luhn(_digits(m["value"])))
    phones = F.filter(matches_of(text, PHONE, "phone"),
                      lambda m: F.length(_digits(m["value"])).between(9, 15))
    return F.concat(matches_of(text, EMAIL, "email"), ips, cards, phones)


def spans_apart(spans: Column, others: Column) -> Column:
    """The ``spans`` that share no position with any of ``others``.

    Both are walked once in order of their start: a span is apart if every
    other that starts before it has ended, and the next one starts after it.
    """
    def sweep(events: Column) -> Column:
        ended = running(F.transform(events, lambda e: F.when(e["i"] < 0, e["end"]).otherwise(0)),
                        F.lit(0), F.greatest)
        following = F.reverse(running(
            F.transform(F.reverse(events), lambda e: F.when(e["i"] < 0, e["start"]).otherwise(FAR)),
            F.lit(FAR), F.least))
        return bind(ended, lambda before: bind(following, lambda after: F.filter(
            events, lambda e, at: (e["i"] >= 0) & (F.get(before, at) <= e["start"]) & (F.get(after, at) >= e["end"]))))

    def event(span: Column, i: Column) -> Column:
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), i.alias("i"))

    def apart(own: Column) -> Column:
        events = F.sort_array(F.concat(F.transform(own, event),
                                       F.transform(others, lambda o: event(o, F.lit(-1)))))
        kept = F.sort_array(F.transform(bind(events, sweep), lambda e: e["i"]))
        return F.when((F.size(own) == 0) | (F.size(others) == 0), own).otherwise(
            F.transform(kept, lambda i: F.get(own, i)))

    return bind(spans, apart)


def proposed_spans(text: Column) -> Column:
    """High-recall proposals, which may overlap the checked spans."""
    return F.concat(matches_of(text, NUMBER_LIKE, "number"),
                    matches_of(text, ADDRESS_LIKE, "address"))


def rewritten(span: Column) -> Column:
    """A checked span in the forms that people also use, as proposals in its place.

    The first form is the span as it stands.  Network addresses have no other form.
    """
    value = span["value"]
    bare = F.regexp_replace(value, r"^\+", "")
    user, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    numbers = [value, bare, F.concat(F.lit("00"), bare), F.regexp_replace(bare, r"[\x20().-]+", "."),
               F.regexp_replace(bare, r"[\x20().-]+", "-"), F.regexp_replace(bare, r"[\x20().-]+", " "), _digits(value)]
    addresses = [F.concat(user, F.lit(at), F.replace(host, F.lit("."), F.lit(dot))) for at, dot in (
        (" at ", " dot "), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" at ", "."), ("@", " dot "))]

    def proposals(forms: list[Column], pattern: str, kind: str) -> Column:
        found = F.transform(F.array(*forms), lambda form: F.regexp_extract(form, pattern, 0))
        return F.transform(F.array_distinct(F.array_remove(found, "")), lambda form: F.struct(
            F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
            form.alias("value"), span["before"].alias("before"), span["after"].alias("after")))

    return F.when(span["kind"].isin("card", "phone"), proposals(numbers, NUMBER_LIKE, "number")).when(
        span["kind"] == "email", proposals(addresses, ADDRESS_LIKE, "address")).otherwise(
        F.array().cast(f"array<{MATCH}>"))


def span_features(span: Column) -> list[Column]:
    """Format and context of a span, as doubles."""
    value, before, after = span["value"], span["before"], span["after"]
    digits = _digits(value)

    def count(others: str) -> Column:
        return F.length(F.regexp_replace(value, others, ""))

    flags = [
        value.startswith("+"), value.contains("("), value.contains("@"), value.contains("/"),
        value.rlike(r"^[+(]?[0-9]{1,4}[\x20().-]+[0-9]{2,4}[\x20().-]+[0-9]"),
        before.rlike(HINTS), after.rlike(HINTS), before.rlike(r"[$#=:/.,-]\s?$"),
        digits.rlike("^[0-9]{13,19}$") & _luhn(digits),
        value.rlike(r"[\x20\[({<]dot[\x20\])}>]"), value.rlike(r"[\[({<]at[\])}>]"), value.rlike(r"\.\x20"),
    ]
    counts = [F.length(value), count("[^0-9]"), count(r"[^\x20]"), count("[^.]"), count("[^-]"),
              count("[^A-Za-z]"), F.length(F.regexp_extract(value, "^[+(]?([0-9]*)", 1)),
              F.length(F.regexp_extract(value, "([0-9]*)$", 1))]
    return [c.cast("double") for c in flags + counts]


class SpanJudge(NamedTuple):
    """Fitted trees as nested splits, and the score from which a span counts."""

    trees: tuple
    weights: tuple[float, ...]
    threshold: float

    def score(self, features: Column) -> Column:
        """Margin of the boosted trees, from an array of features."""
        def walk(node: tuple | float) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            index, cut, left, right = node
            return F.when(F.get(features, F.lit(index)) <= cut, walk(left)).otherwise(walk(right))
        total = F.lit(0.0)
        for tree, weight in zip(self.trees, self.weights, strict=True):
            total += walk(tree) * weight
        return total


def _nested(node) -> tuple | float:
    """A fitted JVM tree node as (feature, threshold, left, right) or a leaf value."""
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    return (node.split().featureIndex(), node.split().threshold(),
            _nested(node.leftChild()), _nested(node.rightChild()))


def calibrated_threshold(scored: DataFrame, precision: float = PRECISION) -> float | None:
    """Lowest margin whose spans reach the wanted precision; None if none does.

    ``scored`` has ``margin`` and ``label``.  Margins are rounded down to
    hundredths, which bounds the table that is summed up.
    """
    bins = {r["m"]: (r["n"], r["p"]) for r in scored.groupBy(
        (F.floor(F.col("margin") * 100) / 100).alias("m")).agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("p")
                                             ).collect()}
    best, n, p = None, 0, 0.0
    for margin in sorted(bins, reverse=True):
        n, p = n + bins[margin][0], p + bins[margin][1]
        if p >= precision * n and margin > 0:
            best = margin
    return best


def fit_span_judge(documents: DataFrame, precision: float = PRECISION) -> SpanJudge | None:
    """Boosted trees over the proposals in all ``documents``.

    Documents whose hashed id is divisible by four are held out to set the
    threshold.  Returns None if there are no positive or no negative
    examples, or if no threshold reaches the wanted precision; detection
    then keeps to the checked formats.
    """
    text = F.col("text")
    apart = F.filter(spans_apart(proposed_spans(text), F.col("checked")), lambda s: ~s["before"].rlike(HINTS))
    examples = (
        documents.select("doc_id", "text").filter(text.rlike("[0-9@]"))
        .withColumn("checked", checked_spans(text))
        .select("doc_id", F.explode(F.concat(
            F.transform(F.flatten(F.transform("checked", rewritten)),
                        lambda s: F.struct(F.lit(1.0).alias("label"), s.alias("span"))),
            F.transform(apart, lambda s: F.struct(F.lit(0.0).alias("label"), s.alias("span"))))).alias("example"))
        .select("doc_id", "example.label", F.array(*span_features(F.col("example.span"))).alias("f"))
    )
    table = examples.select("label", "f", array_to_vector("f").alias("features"),
                            (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("held_out")).checkpoint()
    counts = {(r["held_out"], r["label"]) for r in table.select("held_out", "label").distinct().collect()}
    if not {(False, 0.0), (False, 1.0)} <= counts:
        return None
    model: GBTClassificationModel = GBTClassifier(
        maxIter=10, maxDepth=4, seed=1, minInstancesPerNode=5).fit(table.filter("NOT held_out"))
    judge = SpanJudge(tuple(_nested(t._java_obj.rootNode()) for t in model.trees),
                      tuple(model.treeWeights), 0.0)
    threshold = calibrated_threshold(table.filter("held_out").select(
        "label", judge.score(F.col("f")).alias("margin")), precision)
    return None if threshold is None else judge._replace(threshold=threshold)


def find_pii(documents: DataFrame, judge: SpanJudge | None) -> DataFrame:
    """Spans of personal data in every whole text.

    Returns ``doc_id``, ``checked`` (spans of the four formats) and ``added``
    (proposals that overlap none of these and that the judge accepts), each
    an array of ``MATCH`` structs with positions in code points.

    A NULL text counts as empty and has no spans.  Repeated rows and rows
    with a NULL ``doc_id`` are searched like any other; other columns are
    ignored.
    """
    text = F.col("text")
    base = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = base.withColumn("checked", checked_spans(text))
    if judge is None:
        added = F.array().cast(f"array<{MATCH}>")
    else:
        added = F.filter(spans_apart(proposed_spans(text), F.col("checked")), lambda span: bind(
            F.array(*span_features(span)), judge.score) >= judge.threshold)
    return found.select("doc_id", "checked", added.alias("added"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        begin, end = F.greatest(s["start"], state["at"]), F.greatest(s["end"], state["at"])
        kept = F.substring(text, state["at"] + 1, begin - state["at"])
        mark = F.when(s["start"] >= state["at"], F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise("")
        return F.struct(end.alias("at"), F.concat(state["out"], kept, mark).alias("out"))

    return F.aggregate(ordered, start, step, lambda state: F.concat(
        state["out"], F.substring(text, state["at"] + 1, F.length(text))))
