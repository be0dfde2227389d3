"""Find leaked secrets: tokens and assigned values in texts, with false positives removed by a random forest.

Every long run of letters and digits is a candidate, and so is whatever is
assigned to the name of a credential or stands for the password in an address,
of any length and characters. The forest judges it by
its length, how often it changes between kinds of characters, how many
different ones it has, how much of it is made of words that the corpus uses,
whether it lies in a path, and the words before it. It is trained on labelled
findings, of which ``max_training`` are used; every candidate is judged.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.keys import key_table
from logtide.llm.spans import SPANS, find_spans
from logtide.session import materialize
from logtide.sources.tables import read_table

FEATURES = ("length", "transitions", "distinct_share", "digit_share", "word_share", "in_path", "after_name")

_TOKEN = r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+"
#: Names that credentials are assigned to, and formats that issuers give their keys.
_NAME = "(?:password|passwd|pwd|secret|token|api_?key|credential)s?"
_NAMES = rf"(?i){_NAME}\W{{0,4}}$"
#: What leads to a value: a name and a sign of assignment, or the user in an address.
_ASSIGN = rf"""(?i:{_NAME})["'\]]{{0,2}}[ \t]{{0,4}}(?:=>|:=|={{1,3}}|:)[ \t]{{0,4}}"""
_USER = r"://[^\s:/@]{0,60}+:"
#: A quoted value ends with its quote, another one at a blank, at the next setting, or before closing punctuation.
_BARE = r"""[^\s"'](?:(?![;&,]\w{1,40}+[ ]?=|[.,;)\]}>"']{0,9}+(?:\s|$))\S)*+"""
_VALUE = rf"""(?:"(?=[^"\n]*+\S)(?:\\.|[^"\\\n])++(?=")|'(?=[^'\n]*+\S)(?:\\.|[^'\\\n])++(?=')|{_BARE})"""
_ASSIGNED = rf"(?:{_ASSIGN}{_VALUE}|{_USER}[^\s/@]++(?=@))"
_LEAD = rf"""(?:{_ASSIGN}["']?|{_USER})"""
_ISSUED = "^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abp]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})$"


def _assigned_values(body: Column) -> Column:
    """The spans of the values alone, which end where the whole assignments end."""
    def value_of(s: Column) -> Column:
        value = F.regexp_replace(s["value"], f"^{_LEAD}", "")
        return F.struct((s["end"] - F.length(value)).alias("start"), s["end"].alias("end"), value.alias("value"))
    return F.transform(F.when(body.rlike(_LEAD), find_spans(body, _ASSIGNED)).otherwise(F.array().cast(SPANS)), value_of)


def find_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``start``, ``end``, ``value``, ``before`` and the features of every candidate.

    Candidates are long tokens with a digit, and assigned values, whole.

    Null and empty texts have none; repeated rows give repeated findings.
    """
    body = F.col(text)
    tokens = F.filter(F.when(body.rlike(_TOKEN), find_spans(body, _TOKEN)).otherwise(F.array().cast(SPANS)),
                      lambda s: s["value"].rlike("[0-9]"))
    docs = docs.select("doc_id", body, _assigned_values(body).alias("assigned"), tokens.alias("tokens"))
    apart = lambda s: ~F.exists("assigned", lambda a: (a["start"] < s["end"]) & (s["start"] < a["end"]))
    spans = F.concat("assigned", F.filter("tokens", apart))
    before = F.substring(body, F.greatest(F.col("start") - 29, F.lit(1)), F.least("start", F.lit(30)))
    found = (docs.select("doc_id", body, F.inline(spans)).withColumn("before", before).drop(text)
             .withColumn("finding", F.monotonically_increasing_id()))
    found = materialize(found, "candidates")

    runs = found.select("finding", F.explode(F.regexp_extract_all("value", F.lit("[A-Za-z]{3,}"), F.lit(0))).alias("run"))
    runs = runs.withColumn("run", F.lower("run"))
    words = docs.select(F.explode(F.split(F.lower(body), r"[\s.,;:!?]+")).alias("run"))
    known = key_table(words.join(key_table(runs.select("run").distinct()), "run").groupBy("run").count()
                      .where("count >= 20").select("run"))
    covered = runs.join(known, "run").groupBy("finding").agg(F.sum(F.length("run")).alias("covered"))
    length = F.length("value")
    groups = F.size(F.regexp_extract_all("value", F.lit("[A-Z]+|[a-z]+|[0-9]+|[^A-Za-z0-9]+"), F.lit(0)))
    return found.join(covered, "finding", "left").withColumns({
        "length": length.cast("double"), "transitions": (groups - 1) / length,
        "distinct_share": F.size(F.array_distinct(F.split("value", ""))) / length,
        "digit_share": F.length(F.regexp_replace("value", "[^0-9]", "")) / length,
        "word_share": F.coalesce("covered", F.lit(0)) / length,
        "in_path": (F.col("value").contains("/") | F.col("before").rlike(r"[/\\.]$")).cast("double"),
        "after_name": F.col("before").rlike(f"{_NAMES}|{_LEAD}$").cast("double")}).drop("covered")


def label_known(candidates: DataFrame) -> DataFrame:
    """The candidates whose nature is plain: issued keys and assigned tokens (1), numbers, file names and words (0).

    Assigned values that mix three kinds of characters and hold no common word
    are passwords (1). Others have no label, as what follows a name may be prose.
    """
    named = F.col("after_name") == 1
    token = F.col("value").rlike(f"^{_TOKEN}$") & F.col("value").rlike("[0-9]")
    kinds = sum(F.col("value").rlike(kind).cast("int") for kind in ("[a-z]", "[A-Z]", "[0-9]", r"[^A-Za-z0-9\s]"))
    password = (kinds >= 3) & (F.col("word_share") == 0)
    plain = (F.when(F.col("value").rlike(_ISSUED) | (named & (token | password)), 1.0)
             .when((~named & F.col("value").rlike("^[0-9+/_-]+$")) | (F.col("word_share") > 0.5), 0.0))
    return candidates.withColumn("label", plain).where("label is not null")


def remove_false_positives(candidates: DataFrame, labelled: DataFrame, max_training: int = 20_000) -> DataFrame:
    """The candidates that the forest takes for secrets, with their ``probability``.

    ``labelled`` has the features and a ``label`` of 1 or 0; up to half of
    ``max_training`` are drawn from each, so that rare ones take part. Without labels of
    both kinds there is nothing to learn, and all candidates stay, at 0.5.
    """
    drawn = [labelled.select(*FEATURES, "label").where(F.col("label") == label).orderBy(F.xxhash64(*FEATURES))
             .limit(max_training // 2) for label in (0, 1)]
    training = materialize(drawn[0].union(drawn[1]), "labelled-findings")
    if training.select("label").distinct().count() < 2:
        return candidates.withColumn("probability", F.lit(0.5))
    gather = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=11, probabilityCol="chances").fit(gather.transform(training))
    judged = forest.transform(gather.transform(candidates))
    return (judged.withColumn("probability", vector_to_array("chances")[1]).where("probability >= 0.5")
            .select(*candidates.columns, "probability"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold secrets, and how sure that is; the secrets themselves are not repeated."""
    candidates = materialize(find_candidates(read_table(spark, folder, "documents")), "findings")
    return remove_false_positives(candidates, label_known(candidates)).select("doc_id", "start", "end", "probability")
