"""Personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Two generators per kind propose spans, which may overlap: the standard notation, and others in use (masked
``at`` signs and dots, other separators, no country code). Standard spans that pass their kind's check
are always kept. Others must pass it too, and gradient-boosted trees rate them by format and context. The trees
learn which standard spans pass, from features that don't tell the outcome: a phone number and any other number
look alike to them but for the words and marks around. Since every standard e-mail address passes, the words around the
ends of sentences show the trees what no address looks like. All standard spans and sentence ends count: the features take
few values, so equal examples are counted and the trees learn from weighted rows. Each format's threshold is the least one
that reaches the wanted precision on the quarter of them that was not trained on. Everything runs as DataFrame operations: a text is read
once, and only its spans travel on.

Defined results for odd input: null and empty texts have no spans; rows that repeat identifier and text get
the same spans; a null identifier is an ordinary one; without both good and bad standard spans to learn from,
only the checked standard spans are kept.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import payload, read_documents, stored, unpacked

KINDS = ["email", "ip", "card", "phone"]
PRECISION = 0.98


class Generator(NamedTuple):
    kind: str
    standard: bool
    needs: str  # a cheap test that texts with a match pass
    pattern: str


# Possessive repeats and the look-behinds keep the search linear; they find the same spans.
GENERATORS = [
    Generator("email", True, "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Generator("ip", True, r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    Generator("card", True, r"[0-9][ -]?[0-9]", r"[0-9](?:[ -]?+[0-9])++"),
    Generator("phone", True, r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
    Generator("email", False, r"(?i)[(\[]at[)\]]", r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++ ?+[(\[]at[)\]] ?+[a-z0-9-]++"
              r"(?: ?+(?:\.|[(\[]dot[)\]]) ?+[a-z0-9-]++)++"),
    Generator("ip", False, r"[(\[]\.[)\]]", r"(?<![0-9])[0-9]{1,3}+(?:[(\[]?+\.[)\]]?+[0-9]{1,3}+){3}(?![0-9])"),
    Generator("card", False, r"[0-9]{4}[._/][0-9]{4}", r"(?<![0-9])[0-9]{4}(?:[._/][0-9]{4}){3}(?![0-9])"),
    Generator("phone", False, r"[0-9]{3}[ ./-][0-9]{4}", r"(?<![0-9+])\(?[0-9]{3}\)?[ ./-]?[0-9]{3}[ ./-][0-9]{4}(?![0-9])"),
]
# Words around the end of a sentence, which serve as failed addresses.
_SENTENCE_END = r"(?<!\p{L})\p{L}++ \p{L}++\. \p{L}++"
_LOCAL_PHONE = next(g.pattern for g in GENERATORS if g.kind == "phone" and not g.standard)
_CONTEXT_WORDS = r"(?i)\b(?:e-?mail|mail|contact|tel|telephone|phone|call|fax|mobile|card|visa|ip|address|host)\b"


def _finds(text: Column, number: int, generator: Generator) -> Column:
    """The text between the matches of one generator (its length and its ends), each with the match behind
    it; the last has none. Positions follow from the lengths."""
    pattern = F.lit(generator.pattern)
    parts = F.zip_with(
        F.split(text, generator.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda gap, match: F.struct(F.lit(number).alias("generator"), F.length(gap).alias("gap"),
                                    F.left(gap, F.lit(4)).alias("head"), F.right(gap, F.lit(16)).alias("tail"),
                                    match.alias("match")))
    return F.when(text.rlike(generator.needs), F.when(F.size(parts) > 1, parts))


def _context(before: Column, after: Column) -> list[Column]:
    """Features of the text around a span."""
    return [before.rlike(_CONTEXT_WORDS).cast("double").alias("named"),
            before.rlike(r"[\w=\"/]$").cast("double").alias("joined_before"),
            after.rlike(r"^[\w\"/]").cast("double").alias("joined_after")]


def _sentence_ends(gaps: Column) -> Column:
    """The features of all sentence ends, from the text between them."""
    ends = F.size(gaps) - 1
    return F.zip_with(F.slice(gaps, F.lit(1), ends), F.slice(gaps, F.lit(2), ends), lambda before, after: F.struct(
        F.lit(0.0).alias("format"), F.lit(1.0).alias("loose"), *_context(F.right(before, F.lit(16)), F.left(after, F.lit(4)))))


def _per_generator(values: list) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), F.col("generator") + 1)


def proposed(docs: DataFrame, text: str, doc_id: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All documents as (id, same), the spans that the generators propose in them, with the verdict of the
    standard checks and the features for the trees, and the features of all sentence ends."""
    whole = F.coalesce(F.col(text), F.lit(""))
    finds = [F.coalesce(_finds(whole, n, g), F.array()) for n, g in enumerate(GENERATORS)]
    found = stored(docs.select(F.col(doc_id).alias("id"), F.xxhash64(whole).alias("same"), F.concat(*finds).alias("finds"),
                               F.split(whole, _SENTENCE_END, -1).alias("gaps"))
                   .select("id", "same", "finds", _sentence_ends(F.col("gaps")).alias("ends")), "personal-data")
    inside = Window.partitionBy("id", "same", "generator").orderBy("at")
    length = F.coalesce(F.length("match"), F.lit(0))
    digits = F.regexp_replace("match", "[^0-9]", "")
    size = F.length(digits)
    small = ~F.concat(F.lit("."), F.regexp_replace("match", r"[()\[\]]", "")).rlike(
        r"\.0*+(?:[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])")
    checked = (F.when(F.col("kind") == "ip", small)
               .when(F.col("kind") == "card", size.between(14, 19) & F.call_function("luhn_check", digits))
               .when(F.col("kind") == "phone", size.between(10, 15)).otherwise(True))
    spans = (found.where(F.size("finds") > 0).dropDuplicates(["id", "same"])
             .select("id", "same", F.posexplode("finds").alias("at", "find")).select("id", "same", "at", "find.*")
             .withColumn("end", F.sum(F.col("gap") + length).over(inside))
             .withColumn("after", F.lead("head").over(inside)).where("match IS NOT NULL")
             .withColumn("kind", _per_generator([g.kind for g in GENERATORS]))
             .withColumn("standard", _per_generator([g.standard for g in GENERATORS]))
             .select("id", "same", "kind", "standard", (F.col("end") - F.length("match")).alias("start"), "end",
                     checked.alias("passes"),
                     # No card, but perhaps a phone number: what it is can't be learned from.
                     ((F.col("kind") == "card") & ~checked & F.col("match").rlike(f"^(?:{_LOCAL_PHONE})$")).alias("unsure"),
                     F.struct(
                         # Cards and phones are one format, since their digits alone decide the check.
                         F.when(F.col("kind") == "email", 0.0).when(F.col("kind") == "ip", 1.0).otherwise(2.0).alias("format"),
                         F.col("match").rlike(r"\. | \.").cast("double").alias("loose"),
                         *_context(F.col("tail"), F.col("after"))).alias("features")))
    ends = found.select("same", F.posexplode("ends").alias("start", "features"))
    return found.select("id", "same"), spans, ends


def examples(spans: DataFrame, ends: DataFrame) -> DataFrame:
    """What the trees learn from: all standard spans that show what passes, and all sentence ends, as counts (weight) per
    features, label and whether they are held out."""
    certain = F.col("standard") & F.col("passes")
    # Parts of a certain span, such as the groups of a phone number, are no numbers of their own.
    covered = F.max(F.when(certain, F.col("end"))).over(Window.partitionBy("id", "same").orderBy("start")) >= F.col("end")
    clear = (spans.withColumn("part", ~F.col("passes") & F.coalesce(covered, F.lit(False)))
             .where("standard AND NOT unsure AND NOT part"))
    held_out = (F.pmod(F.xxhash64("same", F.col("start").cast("long")), F.lit(4)) == 0).alias("held_out")
    return (clear.select("features.*", F.col("passes").cast("double").alias("label"), held_out)
            .unionByName(ends.select("features.*", F.lit(0.0).alias("label"), held_out))
            .groupBy(*spans.select("features.*").columns, "label", "held_out").agg(F.count("*").cast("double").alias("weight")))


def rated(spans: DataFrame, ends: DataFrame, precision: float = PRECISION) -> DataFrame:
    """``spans`` with ``selected``: standard spans that pass, and others that pass and that the trees accept."""
    learned = stored(examples(spans, ends), "span-examples")
    if learned.where("NOT held_out").select("label").distinct().count() < 2:
        return spans.withColumn("selected", F.col("standard") & F.col("passes"))
    model = Pipeline(stages=[VectorAssembler(inputCols=spans.select("features.*").columns, outputCol="vector"),
                             GBTClassifier(featuresCol="vector", weightCol="weight", maxIter=10, maxDepth=4, seed=1)]
                     ).fit(learned.where("NOT held_out"))
    rating = F.round(vector_to_array("probability")[1], 3)
    # Precision of accepting everything of a format from a rating up; ratings are rounded, so there are 1001 at most.
    upwards = Window.partitionBy("format").orderBy(F.desc("rating"))
    thresholds = (model.transform(learned.where("held_out")).groupBy("format", rating.alias("rating"))
                  .agg(F.sum(F.col("label") * F.col("weight")).alias("good"), F.sum("weight").alias("n"))
                  .select("format", "rating", (F.sum("good").over(upwards) / F.sum("n").over(upwards)).alias("precision"))
                  .where(F.col("precision") >= precision).groupBy("format").agg(F.min("rating")).collect())
    accepted = F.lit(False)
    for kind, threshold in thresholds:
        accepted |= (F.col("format") == kind) & (rating >= max(0.5, threshold))
    return model.transform(spans.select("*", "features.*")).select(*spans.columns, (F.col("passes") & (F.col("standard") | accepted)).alias("selected"))


def find_personal_data(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(id, same, spans) for every row: the kept spans as structs (start, no, kind, end, standard), sorted. ``no``
    is the kind's place in KINDS, ``same`` a hash of the text; positions count code points, the end is exclusive."""
    rows, spans, ends = proposed(docs, text, doc_id)
    kept = rated(stored(spans, "spans"), ends).where("selected")
    # An added span yields to a standard one, and to an earlier added one, of its kind.
    kind = Window.partitionBy("id", "same", "kind").orderBy("start", F.desc("standard"), "end")
    before, after = (kind.rowsBetween(Window.unboundedPreceding, -1), kind.rowsBetween(1, Window.unboundedFollowing))
    free = ((F.coalesce(F.max("end").over(before), F.lit(0)) <= F.col("start"))
            & (F.coalesce(F.min(F.when(F.col("standard"), F.col("start"))).over(after), F.col("end")) >= F.col("end")))
    span = F.struct("start", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("no"), "kind", "end", "standard")
    grouped = (kept.withColumn("free", free).where("standard OR free").groupBy("id", "same")
               .agg(F.sort_array(F.collect_list(span)).alias("spans")))
    return (rows.alias("r").join(grouped.alias("g"), F.col("r.same").eqNullSafe(F.col("g.same"))
                                 & F.col("r.id").eqNullSafe(F.col("g.id")), "left")
            .select("r.id", "r.same", F.coalesce("spans", F.array().cast(grouped.schema["spans"].dataType)).alias("spans")))


def redact(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with each kept span replaced by its kind in brackets; of overlapping spans the first is replaced."""
    found = find_personal_data(docs, text, doc_id).dropDuplicates(["id", "same"])
    rows = docs.select(F.col(doc_id).alias("own"), F.col(text).alias("text"),
                       F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("hash"), payload(docs))
    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at"))
    joined = F.aggregate(
        "spans", start,
        lambda done, span: F.when(span["start"] < done["at"], done).otherwise(F.struct(
            F.concat(done["parts"], F.array(F.substring(F.col("text"), done["at"] + 1, (span["start"] - done["at"]).cast("int")),
                                            F.concat(F.lit("["), span["kind"], F.lit("]")))).alias("parts"),
            span["end"].cast("int").alias("at"))),
        lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    replaced = (rows.join(found, (F.col("hash") == F.col("same")) & F.col("own").eqNullSafe(F.col("id")))
                .withColumn("row", F.col("row").withField(f"`{text}`", joined)))
    return unpacked(replaced, docs.columns)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every row of ``documents``: counts per kind, a digest of the checked standard spans,
    and all spans."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    standard = F.filter("spans", lambda s: s["standard"])
    kinds = F.transform(standard, lambda s: s["kind"])
    counts = [(F.size(standard) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return find_personal_data(read_documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), *counts, F.sha2(listed(standard), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
