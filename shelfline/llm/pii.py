"""Personal data: patterns, and terms that reveal whom a text is about.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
A term can give the same person away without matching any pattern: a name that
stands by one address in many places tells a reader the address. How strongly a
term reveals a protected value is its pointwise mutual information with the
value over the corpus; when a reader who sees the term lacks at most
``HIDDEN_BITS`` of the information in the value, the term is replaced too.

Terms are runs of letters and digits in the sentence or line of a protected
value, or within ``CONTEXT`` characters of it. All counts are of distinct texts,
so copies of a text are no evidence for or against a term; near copies count as
texts of their own. Everything runs as DataFrame operations in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.text import let, text_of
from shelfline.runtime import materialize

KINDS = ("email", "ip", "card", "phone", "term")
CONTEXT = 40
MIN_TEXTS = 3
HIDDEN_BITS = 1.0

# Each pattern starts only where a run of its first characters does, or where
# the last match ended, and never gives characters back: linear on any text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without this can't match the pattern; most texts have none of these.
NEEDS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]",
    "card": r"[0-9](?:[\x20-]?[0-9]){13}",
    "phone": r"\+[0-9]",
}
TERM = r"[\p{L}\p{N}]+"
SENTENCE_END = r"(?<=[.!?。！？])\s+|[\r\n]+"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Checksum of payment card numbers: every second digit from the right doubled."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(values, lambda v, i: F.when(i % 2 == 1, v * 2 - F.when(v > 4, 9).otherwise(0)).otherwise(v))
    return F.aggregate(doubled, F.lit(0), lambda a, v: a + v) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        part = lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "")
        return F.forall(F.split(match, r"\."), lambda p: (F.length(part(p)) <= 3) & (F.substring(part(p), 1, 3).cast("int") <= 255))
    if kind == "card":
        return F.length(_digits(match)).between(14, 19) & _luhn(F.substring(_digits(match), 1, 19))
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    return F.lit(True)


def _keep(kind: str) -> Callable[[Column], Column]:
    return lambda span: _valid(kind, span["value"])


def _spans(text: Column, pattern: str | Column, kind: str) -> Column:
    """Spans of all matches: what stands between matches gives their places."""
    regex = F.lit(pattern) if isinstance(pattern, str) else pattern

    def place(matches: Column) -> Column:
        def walk(gaps: Column) -> Column:
            start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
            steps = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("match"))
            found = F.aggregate(
                steps,
                start,
                lambda acc, s: F.struct(
                    (acc["at"] + F.length(s["gap"]) + F.length(s["match"])).alias("at"),
                    F.array_append(acc["starts"], acc["at"] + F.length(s["gap"])).alias("starts"),
                ),
                lambda acc: acc["starts"],
            )
            return F.zip_with(
                found,
                matches,
                lambda at, m: F.struct(
                    at.alias("start"),
                    F.lit(KINDS.index(kind)).alias("kind"),
                    (at + F.length(m)).alias("end"),
                    m.alias("value"),
                ),
            )

        return F.when(F.size(matches) > 0, let(F.split(text, regex, -1), walk))

    return let(F.regexp_extract_all(text, regex, F.lit(0)), place)


SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


def base_spans(text: Column) -> Column:
    """Array of (start, kind, end, value), by start; ends are exclusive.

    ``kind`` is the place in ``KINDS``. Matches that fail their check are
    dropped and not tried again from a later character.
    """
    none = F.array().cast(SPAN)
    found = []
    for kind, pattern in PATTERNS.items():
        spans = F.coalesce(_spans(text, pattern, kind), none)
        spans = F.filter(spans, _keep(kind))
        found.append(F.when(F.rlike(text, F.lit(NEEDS[kind])), spans).otherwise(none))
    return F.array_sort(F.concat(*found))


def _terms_by_value(found: DataFrame) -> DataFrame:
    """(copy, value, terms) for each protected value and what stands by it."""
    terms = lambda text: F.array_distinct(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)))
    # Words cut by the edge of the context are left out.
    left = F.regexp_replace(F.expr(f"substring(text, greatest(s.start - {CONTEXT}, 0) + 1, least(s.start, {CONTEXT}))"), r"^[\p{L}\p{N}]+", "")
    right = F.regexp_replace(F.expr(f"substring(text, s.end + 1, {CONTEXT})"), r"[\p{L}\p{N}]+$", "")
    near = found.select("copy", "text", F.explode("spans").alias("s")).select(
        "copy", F.col("s.value").alias("value"), terms(F.concat_ws(" ", left, right)).alias("terms")
    )
    sentences = found.select("copy", F.explode(F.split("text", SENTENCE_END)).alias("text"))
    sentences = sentences.withColumn("spans", base_spans(F.col("text"))).where(F.size("spans") > 0)
    kinds = "|".join(KINDS).upper()
    others = F.regexp_replace(redact(F.col("text"), F.col("spans")), rf"\[(?:{kinds})\]", " ")
    same = sentences.select("copy", F.explode(F.array_distinct("spans.value")).alias("value"), terms(others).alias("terms"))
    return near.unionByName(same)


def revealing_terms(found: DataFrame, texts: DataFrame) -> DataFrame:
    """(copy, terms): revealing terms that occur in each text with any.

    ``copy`` is equal for equal texts. ``found`` has copy, text and spans of the
    documents with protected values, ``texts`` copy and text of all.
    Probabilities are shares of distinct texts: those with the term by the
    value, against all with the term.
    """
    pairs = (
        _terms_by_value(found.dropDuplicates(["copy"]))
        .select("copy", "value", F.explode("terms").alias("term"))
        .groupBy("value", "term")
        .agg(F.count_distinct("copy").alias("together"))
        .where(F.col("together") >= MIN_TEXTS)
    )
    # -log2 p(value | term): the information in the value that the term leaves hidden.
    hidden = -F.log2(F.col("together") / F.col("everywhere"))
    split_terms = F.explode(F.array_distinct(F.split("text", r"[^\p{L}\p{N}]+"))).alias("term")
    # A term too common in the documents with protected values is so in the whole corpus.
    common = found.dropDuplicates(["copy"]).select(split_terms).groupBy("term").agg(F.count("*").alias("everywhere"))
    candidates = materialize(
        pairs.groupBy("term").agg(F.max("together").alias("together"))
        .join(common, "term").where(hidden <= HIDDEN_BITS).select("term", "together")
    )
    if candidates.isEmpty():
        return candidates.select(F.lit(None).cast("long").alias("copy"), F.array("term").alias("terms"))
    words = texts.select("copy", split_terms)
    places = materialize(words.join(candidates, "term", "left_semi").distinct())
    telling = (
        places.groupBy("term").agg(F.count("*").alias("everywhere")).join(candidates, "term").where(hidden <= HIDDEN_BITS)
    )
    return materialize(
        places.join(telling.select("term"), "term").groupBy("copy").agg(F.sort_array(F.collect_set("term")).alias("terms"))
    )


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` as ``row``, with ``id``, ``text`` and ``spans``.

    Spans are those of the patterns, and revealing terms outside them. Null
    texts count as empty.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    texts = docs.select(row.alias("row"), F.col(id_col).alias("doc_id"), text_of(text_col).alias("text"))
    texts = texts.withColumn("copy", F.xxhash64("text"))
    found = texts.select("copy", "text", base_spans(F.col("text")).alias("spans")).where(F.size("spans") > 0)
    terms = revealing_terms(found, texts.select("copy", "text"))
    # By text and not by id: ids can be null or repeated.
    marked = texts.join(terms, "copy", "left").withColumn("base", base_spans(F.col("text")))
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    extra = F.filter(
        F.coalesce(_spans(F.col("text"), pattern, "term"), F.array().cast(SPAN)),
        lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])),
    )
    spans = F.when(F.col("terms").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", extra)))
    return marked.select("row", F.col("doc_id").alias("id"), "text", spans.alias("spans"))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def report_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and places of personal data in each document.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the listed
    pattern spans), spans (all, as kind:start:end) and n_term. Null and empty
    texts have none. Repeated rows are each returned; an empty table gives no
    rows; other columns are ignored.
    """
    found = find_personal_data(docs, id_col, text_col)
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(k))).cast("long")
    base = F.filter("spans", lambda s: s["kind"] != KINDS.index("term"))
    return found.select(
        F.col("id").alias("doc_id"),
        *[count(k).alias("n_" + k) for k in KINDS[:4]],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        count("term").alias("n_term"),
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with each span generalised to its kind, such as ``[EMAIL]``.

    Overlapping spans become one, named after the first.
    """
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    step = lambda acc, s: F.struct(
        F.greatest(acc["at"], s["end"]).alias("at"),
        F.when(s["start"] < acc["at"], acc["parts"]).otherwise(
            F.concat(
                acc["parts"],
                F.array(F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.get(names, s["kind"])),
            )
        ).alias("parts"),
    )
    rest = lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, rest))


def remove_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in the text column generalised; null texts stay null."""
    found = find_personal_data(docs, id_col, text_col)
    cleaned = F.when(F.col(f"row.`{text_col}`").isNotNull(), redact(F.col("text"), F.col("spans")))
    return found.select(*[cleaned.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])
