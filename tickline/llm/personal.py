"""Finding and removing personal data, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. Removing them is
not enough if a word in the same paragraph, such as a name, occurs in the corpus almost only together
with one of them. The information that a term carries about a protected value is measured from their
co-occurrence: with ``ic = -log2 p(value)`` and ``pmi = log2(p(term, value) / (p(term) p(value)))``,
the term discloses the share ``pmi / ic`` of the value. Terms at or above ``DISCLOSURE`` are
removed wherever they stand, also in documents without the value. If the two only ever met in copies of
one paragraph, any rare word of it looks like a disclosing one; then the term is removed only in
documents that hold the value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.llm.common import save
from tickline.llm.words import lower_ascii
from tickline.plans.sizing import broadcast_if_small

_LOCAL = r"[A-Za-z0-9._%+-]"
#: A match can only begin where its first run of characters begins, or right after another match.
#: Saying so, and never giving characters back, keeps long runs from being tried at every place.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A character that every match has, so that texts without it are passed over.
_SIGNS = {"email": "@", "ip": ".", "phone": "+"}
_IP = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}"
TERM, TERM_WORD = "term", r"[\p{L}\p{M}]{2,}+"
_LETTER = r"[\p{L}\p{M}]"
#: The share of a value's information from which a term is removed, and the number of documents in
#: which the two must have met for an estimate.
DISCLOSURE, LEAST = 0.8, 3
SPAN = "struct<kind:string,start:int,end:int,value:string>"


def located(text: Column, pattern: str | Column, kind: str) -> Column:
    """All matches as an array of ``SPAN``: code points from 0, the end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, F.lit(pattern), -1)

    def add(state: Column, i: Column) -> Column:
        start = state["at"] + F.length(F.get(between, i))
        end = start + F.length(F.get(found, i))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), F.get(found, i).alias("value"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

    none = F.array().cast(f"array<{SPAN}>")
    spans = F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), F.struct(F.lit(0).alias("at"), none.alias("out")),
                        add, lambda state: state["out"])
    return F.when(F.size(found) > 0, spans).otherwise(none)


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (i % 2 + 1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: _is_valid(kind, s["value"]))


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(_IP)
    if kind == "card":
        return _passes_luhn(F.regexp_replace(value, "[^0-9]", ""))
    if kind == "phone":
        return F.length(F.regexp_replace(value, "[^0-9]", "")).between(9, 15)
    return F.lit(True)


def pattern_spans(text: Column) -> Column:
    """The valid matches of all patterns, by kind and then by place; none for null."""
    text = F.coalesce(text, F.lit(""))
    parts = []
    for kind, pattern in PATTERNS.items():
        spans = _valid(located(text, pattern, kind), kind)
        sign = text.contains(_SIGNS[kind]) if kind in _SIGNS else F.lit(True)
        parts.append(F.when(sign, spans).otherwise(F.array().cast(f"array<{SPAN}>")))
    return F.concat(*parts)


def _words(text: Column) -> Column:
    """The distinct words of a text outside e-mail addresses, the only values with letters."""
    text = F.coalesce(text, F.lit(""))
    rest = F.when(text.contains("@"), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return F.array_distinct(F.regexp_extract_all(rest, F.lit(TERM_WORD), F.lit(0)))


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """Each ``term`` (lower case) with a ``value`` that it discloses and in whose paragraphs it stands.

    ``docs`` has ``doc``, ``text`` and ``spans``. Copies count like other documents. ``varied`` tells
    whether the two met in different paragraphs.
    """
    # No value goes beyond a line.
    lines = docs.filter(F.size("spans") > 0).select("doc", F.explode(F.split("text", "\n")).alias("line"))
    values = F.array_distinct(F.transform(pattern_spans(F.col("line")), lambda s: F.lower(s["value"])))
    near = save(lines.select("doc", "line", F.explode(values).alias("value")), "paragraphs")
    total = docs.count()
    often = save(near.select("doc", "value").distinct().groupBy("value").agg(F.count("*").alias("value_docs"))
                 .filter((F.col("value_docs") >= LEAST) & (F.col("value_docs") < total)), "values")
    met = near.join(broadcast_if_small(often.select("value")), "value", "left_semi") \
        .select("doc", "value", F.xxhash64("line").alias("line"), F.explode(_words(F.lower("line"))).alias("term")) \
        .groupBy("doc", "term", "value").agg(F.min("line").alias("least"), F.max("line").alias("most")) \
        .groupBy("term", "value").agg(F.count("*").alias("met_docs"), (F.min("least") < F.max("most")).alias("varied")) \
        .filter(F.col("met_docs") >= LEAST)
    used = docs.select(F.explode(_words(F.lower("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("docs"))
    share = F.log2(F.col("met_docs") * total / (F.col("docs") * F.col("value_docs"))) / F.log2(total / F.col("value_docs"))
    return met.join(used, "term").join(often, "value").filter(share >= DISCLOSURE).select("term", "value", "varied")


def disclosing_spans(docs: DataFrame) -> DataFrame:
    """``doc`` and ``terms``: all places of disclosing terms outside the ``spans`` of ``docs``."""
    telling = save(disclosing_terms(docs), "telling")
    everywhere = broadcast_if_small(telling.filter("varied").select("term").distinct())
    # Terms of one repeated paragraph, for the documents that hold its value.
    values = F.array_distinct(F.transform("spans", lambda s: F.lower(s["value"])))
    own = docs.filter(F.size("spans") > 0).select("doc", F.explode(values).alias("value")) \
        .join(broadcast_if_small(telling.filter(~F.col("varied"))), "value").groupBy("doc").agg(F.collect_set("term").alias("own"))
    own = broadcast_if_small(save(own, "own-terms"))
    held = docs.select("doc", F.explode(_words(F.col("text"))).alias("word")).withColumn("term", F.lower("word")) \
        .join(everywhere, "term", "left_semi").select("doc", "word") \
        .unionByName(docs.join(own, "doc").select("doc", F.explode(F.filter(
            _words(F.col("text")), lambda w: F.array_contains("own", F.lower(w)))).alias("word"))) \
        .groupBy("doc").agg(F.array_join(F.collect_set("word"), "|").alias("words"))
    held = broadcast_if_small(save(held, "held"))
    found = located(F.col("text"), F.concat(F.lit(f"(?<!{_LETTER})(?:"), "words", F.lit(f")(?!{_LETTER})")), TERM)
    apart = F.filter(found, lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    lower = F.transform(apart, lambda t: t.withField("value", F.lower(t["value"])))
    # Rows that repeat a document have the same terms.
    return docs.join(held, "doc").select("doc", lower.alias("terms")).dropDuplicates(["doc"])


def find(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with ``personal``, an array of ``SPAN``.

    Pattern matches come first, by kind and place, then disclosing terms by place. A null text has
    none. An existing column of that name is replaced.
    """
    keyed = docs.drop("personal").select(F.struct("*").alias("kept"), F.struct("doc_id", F.xxhash64("text").alias("text")).alias("doc"),
                                         pattern_spans(F.col("text")).alias("base"))
    terms = disclosing_spans(keyed.select("doc", "kept.text", F.col("base").alias("spans")))
    # Only documents with disclosing terms are on this side.
    return keyed.join(broadcast_if_small(save(terms, "terms")), "doc", "left") \
        .select("kept.*", F.concat("base", F.coalesce("terms", F.array().cast(f"array<{SPAN}>"))).alias("personal"))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping ones once."""
    def add(state: Column, s: Column) -> Column:
        part = F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit("<"), F.upper(s["kind"]), F.lit(">"))
        return F.when(s["start"] >= state["at"], F.struct(s["end"].alias("at"), F.concat(state["out"], F.array(part)).alias("out"))) \
            .otherwise(F.struct(F.greatest(s["end"], state["at"]).alias("at"), state["out"].alias("out")))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    cut = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")), add,
                      lambda state: F.concat(F.array_join(state["out"], ""), F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)
