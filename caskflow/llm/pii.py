"""Personal data: exact rules for known formats, and boosted trees for what they miss.

Generators with high recall propose spans, which may overlap. E-mail addresses, IP
addresses, card numbers and phone numbers that pass their checks are always taken.
All other candidates (long keys, numbers in other layouts) are judged by gradient
boosted trees from their format and from the signs around them. There are no labelled
spans to learn from, so labels come from what is certain: candidates that cover a
checked span, or that follow a word such as "password", are positive. The words
themselves are no features. The score from which on a span is taken is the lowest at
which ``PRECISION`` holds when each half of the candidates is judged by trees fitted to the other.
Where a half lacks one of the labels, the exact rules stand alone.

Positions are code points, with the end exclusive. Null texts are empty. Rows are
judged one by one, so repeated rows are kept. The trees learn from every candidate; those with
equal features and label are one example that weighs as much as all of them.
Everything runs as Spark expressions and Spark's own trees.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskflow.session import checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.95

# A match never starts inside a run of its first characters, except where the match before
# it ended. Saying so, and giving back nothing once matched, keeps long runs linear.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "key": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+",
    "number": r"[0-9](?:[ ().-]{0,2}[0-9]){6,}+",
}
# Texts without this character have no match.
_NEEDED = {"email": "@", "ip": ".", "phone": "+"}
_NAMED = r"(?i)(?:password|passwd|secret|token|api[_-]?key|bearer|authorization)\W{0,6}$"
_CONTEXT = 24
_FEATURES = ("size", "digits", "capitals", "small", "switches", "marks", "assigned", "quoted", "is_key")


def _matches(text: str, kind: str) -> Column:
    """Leftmost non-overlapping matches of a kind in the column ``text``: kind, start, end, found."""
    pattern = F.lit(_PATTERNS[kind])
    parts = F.arrays_zip(
        F.regexp_extract_all(F.col(text), pattern, F.lit(0)).alias("found"), F.split(F.col(text), pattern, -1).alias("gap")
    )
    none = F.array().cast("array<struct<kind:string,start:int,end:int,found:string>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    found = F.aggregate(F.filter(parts, lambda p: p["found"].isNotNull()), start, add)["spans"]
    return F.when(F.contains(F.col(text), F.lit(_NEEDED[kind])), found).otherwise(none) if kind in _NEEDED else found


def _passes(span: Column) -> Column:
    """Whether a match of one of ``KINDS`` is valid."""
    digits = F.regexp_replace(span["found"], "[^0-9]", "")
    small = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (
        F.when(span["kind"] == "email", True)
        .when(span["kind"] == "ip", span["found"].rlike(rf"^{small}(?:\.{small}){{3}}$"))
        .when(span["kind"] == "card", F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
        .otherwise(F.length(digits).between(9, 15))
    )


def _overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _candidates(docs: DataFrame) -> DataFrame:
    """Per row: ``row``, ``doc_id``, the valid spans as ``base``, and other candidates with what surrounds them."""
    matched = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).select(
        "doc_id",
        "text",
        F.filter(F.concat(*[_matches("text", kind) for kind in KINDS]), _passes).alias("base"),
        F.concat(_matches("text", "key"), _matches("text", "number")).alias("others"),
    )

    def in_context(span: Column) -> Column:
        first = F.greatest(span["start"] - _CONTEXT, F.lit(0))
        return F.struct(
            span["kind"].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            span["found"].alias("found"),
            F.substring(F.col("text"), first + 1, span["start"] - first).alias("before"),
            F.substring(F.col("text"), span["end"] + 1, F.lit(1)).alias("after"),
        )

    return matched.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.transform("base", lambda s: s.dropFields("found")).alias("base"),
        F.transform("others", in_context).alias("others"),
    )


def _with_features(found: DataFrame) -> DataFrame:
    """A row per candidate with its features and the label that certain evidence gives it."""
    span = found.select("row", "base", F.explode("others").alias("span"))
    text, before = F.col("span.found"), F.col("span.before")
    size = F.length(text)

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / size

    return span.select(
        "row",
        "span",
        F.exists("base", lambda b: _overlaps(b, F.col("span"))).alias("covered"),
        before.rlike(_NAMED).alias("named"),
        size.cast("double").alias("size"),
        share("[0-9]").alias("digits"),
        share("[A-Z]").alias("capitals"),
        share("[a-z]").alias("small"),
        share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])").alias("switches"),
        share("[^A-Za-z0-9]").alias("marks"),
        before.rlike(r"[=:]\W*$").cast("double").alias("assigned"),
        F.col("span.after").isin('"', "'").cast("double").alias("quoted"),
        (F.col("span.kind") == "key").cast("double").alias("is_key"),
    ).withColumn("label", (F.col("covered") | F.col("named")).cast("double"))


def _selected(candidates: DataFrame) -> DataFrame | None:
    """Candidates (row, span) that the trees take; None if all have the same label."""
    columns = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    equal = candidates.groupBy(*_FEATURES, "label", F.pmod(F.hash("row"), F.lit(2)).alias("half"))
    examples = equal.agg(F.count(F.lit(1)).cast("double").alias("weight")).checkpoint(eager=True)
    if examples.select("half", "label").distinct().count() < 4:
        return None
    examples = columns.transform(examples)
    trees = GBTClassifier(maxIter=15, maxDepth=4, seed=7, weightCol="weight")
    score = F.round(vector_to_array("probability")[1], 2)
    # Each half is scored by trees that have not seen it, so that precision is measured on all candidates.
    first, second = (examples.filter(F.col("half") == k) for k in (0, 1))
    bins = trees.fit(first).transform(second).unionByName(trees.fit(second).transform(first)).groupBy(score.alias("score"))
    counts = bins.agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n")).collect()
    least, right, taken = None, 0.0, 0.0
    for row in sorted(counts, reverse=True):
        right, taken = right + row["right"], taken + row["n"]
        if right >= PRECISION * taken:
            least = row["score"]
    if least is None:
        return None
    judged = trees.fit(examples).transform(columns.transform(candidates.filter(~F.col("covered"))))
    return judged.filter(score >= least).select("row", "span.kind", "span.start", "span.end")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``base`` (spans by exact rules) and ``more`` (spans by the trees), as kind, start, end."""
    checkpoint_dir(docs.sparkSession)
    found = _candidates(docs).checkpoint(eager=True)
    selected = _selected(_with_features(found))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    if selected is None:
        return found.select("doc_id", "base", none.alias("more"))
    more = selected.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("more"))
    return found.select("row", "doc_id", "base").join(more, "row", "left").select(
        "doc_id", "base", F.coalesce("more", none).alias("more")
    )


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def written_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span, or run of overlapping spans, replaced by its kind in angle brackets."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        new = F.concat(state["out"], kept, F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], new).otherwise(state["out"]).alias("out"),
        )

    return F.aggregate(ordered, begin, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
