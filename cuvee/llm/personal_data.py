"""Personal data and the words that give it away.

Addresses and numbers are found by pattern.  A corpus also reveals them
indirectly: a rare name that stands beside one e-mail address, again and again,
tells who it belongs to.  So the words around every found value are counted.  A
word discloses a value when their pointwise mutual information reaches a share
of the value's own information content; such words are removed as well, wherever
they stand in a text that holds the value.

Everything here is built from DataFrame functions.  Positions count code points
from 0, end exclusive.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.session import stage_table

# Each pattern starts only where a run of its characters starts or the last
# match ended, and never gives characters back, so that long runs cost linear time.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?+[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
WORD = r"(?<![^\s])\p{L}++(?![^\s.,;:!?])"

IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Code points on each side of a value whose words count as its context.
CONTEXT = 60

# Different contexts in which a word must stand beside a value to disclose it,
# and the share of the value's information content it must give away.
MIN_CONTEXTS = 2
DISCLOSURE = 0.9

SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """The body's value, with its argument computed once."""
    return F.transform(F.array(value), body)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(F.reverse(digits), at, F.lit(1)).cast("int")
        doubled = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(at % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


KINDS: list[tuple[str, str, Callable[[Column], Column]]] = [
    ("email", EMAIL, lambda v: F.lit(True)),
    ("ip", IP, lambda v: v.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")),
    ("card", CARD, lambda v: F.when(F.length(_digits(v)).between(16, 19), _passes_luhn(_digits(v))).otherwise(False)),
    ("phone", PHONE, lambda v: F.length(_digits(v)).between(8, 15)),
]


def pattern_spans(text: Column, pattern: str | Column, kind: str) -> Column:
    """Leftmost non-overlapping matches of a pattern, with their positions.

    Splitting at the pattern gives what lies between the matches, and the
    lengths of both give the positions.
    """
    pattern = F.lit(pattern)

    def place(matches: Column) -> Column:
        steps = F.zip_with(F.split(text, pattern, -1), matches,
                           lambda gap, m: F.length(gap) + F.coalesce(F.length(m), F.lit(0)))
        ends = bind(steps, lambda s: F.transform(matches, lambda m, i: F.struct(
            m.alias("value"), F.aggregate(F.slice(s, 1, i + 1), F.lit(0), lambda a, b: a + b).alias("end"))))
        return F.transform(ends, lambda e: F.struct(
            F.lit(kind).alias("kind"), (e["end"] - F.length(e["value"])).alias("start"),
            e["end"].alias("end"), e["value"].alias("value")))

    return bind(F.regexp_extract_all(text, pattern, F.lit(0)),
                 lambda m: F.when(F.size(m) > 0, place(m)).otherwise(F.array().cast(SPAN)))


def value_spans(text: Column) -> Column:
    """E-mail addresses, IP addresses, card and phone numbers, in this order, then by position."""
    def found(kind: str, pattern: str, valid: Callable[[Column], Column]) -> Column:
        spans = pattern_spans(F.coalesce(text, F.lit("")), pattern, kind)
        return F.filter(spans, lambda s: valid(s["value"]))

    return F.concat(*[found(*kind) for kind in KINDS])


def _context_words(text: Column, span: Column) -> Column:
    """Whole words beside a value, with their positions in the text."""
    before = F.greatest(span["start"] - CONTEXT, F.lit(0))
    left = F.substring(text, before + 1, span["start"] - before)
    right = F.substring(text, span["end"] + 1, F.lit(CONTEXT))

    def shifted(part: Column, by: Column, whole: Callable[[Column], Column]) -> Column:
        return F.transform(F.filter(pattern_spans(part, WORD, "term"), whole), lambda w: F.struct(
            w["kind"].alias("kind"), (w["start"] + by).alias("start"), (w["end"] + by).alias("end"),
            w["value"].alias("value")))

    return F.concat(shifted(left, before, lambda w: (w["start"] > 0) | (before == 0)),
                    shifted(right, span["end"], lambda w: w["end"] < CONTEXT))


def disclosing_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(text_key, terms): the words, as found, that disclose a value which the text holds.

    Copies of a context count once.  A word counts once for each different text of
    the whole corpus that holds it.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(content.alias("text")).withColumn("text_key", F.xxhash64("text"))
    values = (texts.select("text_key", "text", F.explode(value_spans(F.col("text"))).alias("v"))
              .select("text_key", F.col("v.value").alias("value"),
                      _context_words(F.col("text"), F.col("v"))["value"].alias("words")))
    held = stage_table(values.select("text_key", "value", F.xxhash64("words").alias("context"),
                                     F.explode_outer("words").alias("word"))
                       .withColumn("term", F.lower("word")).distinct(), "contexts")
    beside = held.where(F.col("term").isNotNull())
    together = (beside.groupBy("value", "term")
                .agg(F.count_distinct("context").alias("n_contexts"), F.count_distinct("text_key").alias("n_texts"))
                .where(F.col("n_contexts") >= MIN_CONTEXTS)
                .select("value", "term", F.least("n_contexts", "n_texts").alias("n_both")))
    of_value = beside.select("value", "context").distinct().groupBy("value").agg(F.count(F.lit(1)).alias("n_value"))
    of_term = stage_table(texts.dropDuplicates(["text_key"])
                          .select(F.explode(F.array_distinct(F.regexp_extract_all(
                              F.lower("text"), F.lit(WORD), F.lit(0)))).alias("term"))
                          .groupBy("term").agg(F.count(F.lit(1)).alias("n_term")), "words")
    total = of_term.agg(F.sum("n_term")).first()[0] or 1
    information = -F.log(F.col("n_value") / total)
    mutual = F.log(F.col("n_both") * F.lit(float(total)) / (F.col("n_value") * F.col("n_term")))
    disclosing = (together.join(of_value, "value").join(of_term, "term")
                  .where(mutual >= DISCLOSURE * information).select("value", "term"))
    of_value = beside.join(disclosing, ["value", "term"]).groupBy("value").agg(F.collect_set("word").alias("words"))
    return (held.select("text_key", "value").distinct().join(of_value, "value").groupBy("text_key")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("words")))).alias("terms")))


def find_personal_data(docs: DataFrame, text: str = "text", result: str = "personal") -> DataFrame:
    """Add an array of spans: values by kind and position, then the words that disclose them.

    All rows and columns stay; a column named like ``result`` is replaced.
    Equal texts get equal spans.
    """
    terms = stage_table(disclosing_words(docs, text), "terms").withColumnRenamed("text_key", "_text_key")
    # The terms are letters only; (?iu) finds them in any case.
    any_term = F.concat(F.lit(r"(?iu)(?<![^\s])(?:"), F.array_join("terms", "|"), F.lit(r")(?![^\s.,;:!?])"))
    return (docs.withColumn("_text_key", F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
            .join(terms, "_text_key", "left")
            .withColumn(result, F.concat(value_spans(F.col(text)), F.when(
                F.col("terms").isNotNull(), pattern_spans(F.col(text), any_term, "term"))
                .otherwise(F.array().cast(SPAN))))
            .select(*[F.col(c) for c in dict.fromkeys([*docs.columns, result])]))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    def cut(ordered: Column) -> Column:
        ends = F.transform(ordered, lambda s: s["end"])
        parts = F.transform(ordered, lambda s, i: bind(
            F.coalesce(F.array_max(F.slice(ends, 1, i)), F.lit(0)),
            lambda at: F.when(s["start"] >= at, F.concat(F.substring(text, at + 1, s["start"] - at),
                                                         F.lit("<"), s["kind"], F.lit(">"))).otherwise("")))
        return F.concat(F.array_join(parts, ""), F.substring(text, F.array_max(ends) + 1, F.length(text)))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                 s["kind"].alias("kind"))))
    return F.when(F.size(spans) > 0, bind(ordered, cut)).otherwise(text)


def remove_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data, and words that disclose it, in every text; all rows and columns stay."""
    spans = "_personal"
    return find_personal_data(docs, text, spans).withColumn(text, redact(F.col(text), F.col(spans))).drop(spans)
