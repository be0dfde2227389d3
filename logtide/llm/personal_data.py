"""Personal data: fixed patterns, and further spans that weak labelers agree on.

E-mail and IP addresses, card and phone numbers in their usual forms are found
by pattern and always count. Less usual forms (addresses spelt with "at" and
"dot", national phone numbers) are candidates. On every span three labelers
vote: its shape, a gazetteer of known parts, and the words before it.
Expectation-maximisation estimates from the votes alone how reliable each
labeler is, and with it how likely each pattern of votes means personal data.
These soft labels train a logistic regression, which decides on the candidates.

All work on texts is done by built-in functions. The votes of a whole corpus
shrink to at most 32 rows, so each round of estimation is a tiny job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.spans import SPANS, find_spans
from logtide.session import materialize
from logtide.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
VOTES = ("shape", "gazetteer", "context")

_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
_PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A cheap test that every text with a match passes.
_HINTS = {"email": "@", "ip": r"\.[0-9]++\.[0-9]++\.[0-9]", "card": "[0-9](?:[ -]?[0-9]){12}", "phone": r"\+[0-9]"}
_UNUSUAL = {
    "email": (r"[(\[]at[)\]]", rf"(?<!{_LOCAL}){_LOCAL}++ ?[(\[]at[)\]] ?{_HOST}++(?: ?(?:\.|[(\[]dot[)\]]) ?{_HOST}++)++"),
    "phone": (r"[0-9]{3}[ .-][0-9]{4}", r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])"),
}
#: Parts that values of each kind usually have: top-level domains, public networks, card issuers, area codes.
_GAZETTEER = {"email": r"(?i)(com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu)$", "ip": r"^(?!0|10\.|127\.|255\.)",
              "card": "^[3-6]", "phone": r"^(\+(1|33|34|39|44|49)[ (.-]|\(?[2-9][0-9]{2}\)?[ .-][2-9])"}
_CONTEXT = {"email": r"(?i)\b(e-?mail|mail|write|contact|reach)\b", "ip": r"(?i)\b(ip|server|host|address)\b",
            "card": r"(?i)\b(card|visa|credit|payment)\b", "phone": r"(?i)\b(call|phone|tel|mobile|fax|contact|reach)\b"}


def _passes_luhn(digits: Column) -> Column:
    places = F.sequence(F.lit(1), F.length(digits))
    doubled = lambda i: (F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * (2 - i % 2)).cast("int")
    return F.aggregate(places, F.lit(0), lambda total, i: total + doubled(i) - F.when(doubled(i) > 9, 9).otherwise(0)) % 10 == 0


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def _valid(kind: str) -> Callable[[Column], Column]:
    return lambda span: _is_valid(kind, span["value"])


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return {"email": F.lit(True), "ip": value.rlike(rf"^{part}(?:\.{part}){{3}}$"),
            "card": F.when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(False),
            "phone": F.length(digits).between(9, 15)}[kind]


def _voted(text: Column, kind: str, spans: Column, usual: bool) -> Column:
    """The spans of a kind with the vote of each labeler."""
    def votes(s: Column) -> Column:
        before = F.substring(text, F.greatest(s["start"] - 29, F.lit(1)), F.least(s["start"], F.lit(30)))
        return F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                        F.lit(float(usual)).alias("shape"), s["value"].rlike(_GAZETTEER[kind]).cast("double").alias("gazetteer"),
                        before.rlike(_CONTEXT[kind]).cast("double").alias("context"))
    return F.transform(spans, votes)


def estimate_votes(votes: DataFrame, rounds: int = 15) -> DataFrame:
    """How likely each pattern of votes (``n`` spans) means personal data, as ``p``, by expectation-maximisation."""
    share, hit, false = 0.5, dict.fromkeys(VOTES, 0.7), dict.fromkeys(VOTES, 0.2)
    for _ in range(rounds):
        yes, no = F.lit(share), F.lit(1 - share)
        for v in VOTES:
            yes *= F.when(F.col(v) == 1, hit[v]).otherwise(1 - hit[v])
            no *= F.when(F.col(v) == 1, false[v]).otherwise(1 - false[v])
        scored = votes.withColumn("p", yes / (yes + no))
        weigh = lambda w: [F.sum(w * F.col("n")), *(F.sum(w * F.col("n") * F.col(v)) for v in VOTES)]
        a, b = (scored.agg(*weigh(w)).first() for w in (F.col("p"), 1 - F.col("p")))
        if a[0] is None:
            break
        share = (a[0] + 1) / (a[0] + b[0] + 2)
        hit = {v: (a[i + 1] + 7) / (a[0] + 10) for i, v in enumerate(VOTES)}
        false = {v: (b[i + 1] + 2) / (b[0] + 10) for i, v in enumerate(VOTES)}
    return scored


def find_personal_data(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document with ``base``, the spans of the usual forms, and ``added`` ones.

    Both are arrays of structs with ``kind``, ``start`` and ``end`` (in code
    points, end exclusive), by kind and place. Added spans overlap no others.
    Null and empty texts have none. Repeated rows have equal spans.
    """
    body = F.col(text)
    none = F.array().cast(SPANS)
    base = [_voted(body, kind, F.filter(F.when(body.rlike(_HINTS[kind]), find_spans(body, pattern)).otherwise(none),
                                        _valid(kind)), True)
            for kind, pattern in _PATTERNS.items()]
    unusual = [_voted(body, kind, F.when(body.rlike(hint), find_spans(body, pattern)).otherwise(none), False)
               for kind, (hint, pattern) in _UNUSUAL.items()]
    found = materialize(docs.select(*keep, F.concat(*base).alias("base"), F.concat(*unusual).alias("candidates")),
                        "personal-data")
    apart = lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
    found = found.withColumn("candidates", F.filter("candidates", apart))

    votes = materialize(found.select(F.inline(F.concat("base", "candidates"))).groupBy(*VOTES)
                        .agg(F.count("*").alias("n")), "votes")
    if votes.isEmpty():
        return found.withColumnRenamed("candidates", "added")
    soft = estimate_votes(votes)
    labelled = soft.select(*VOTES, F.inline(F.array(
        F.struct(F.lit(1.0).alias("label"), (F.col("n") * F.col("p")).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("n") * (1 - F.col("p"))).alias("weight")))))
    model = LogisticRegression(weightCol="weight", regParam=0.001).fit(
        VectorAssembler(inputCols=list(VOTES), outputCol="features").transform(labelled))
    score = lambda c: sum((F.lit(float(w)) * c[v] for v, w in zip(VOTES, model.coefficients, strict=True)),
                          F.lit(float(model.intercept)))
    return found.withColumn("added", F.filter("candidates", lambda c: score(c) > 0)).drop("candidates")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: how many of each kind, and where."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    place = lambda s: F.struct(F.array_position(F.lit(list(KINDS)), s["kind"]).alias("order"), s["start"].alias("start"),
                               s["end"].alias("end"), s["kind"].alias("kind"))
    every = F.array_sort(F.transform(F.concat("base", "added"), place))
    counts = [F.size(F.filter("base", _of_kind(kind))).cast("bigint").alias(f"n_{kind}")
              for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
                        joined(every).alias("spans"))
