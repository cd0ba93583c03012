"""Find personal data and secrets: exact patterns, plus candidates that boosted trees accept."""

from __future__ import annotations

from collections import Counter

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.shared import stored

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
_DIGITS = "length(regexp_replace(x.found, '[^0-9]', ''))"
#: The doubled digits of a card number count from the right; a doubled digit over 4 loses 9.
_LUHN = """aggregate(
    transform(split(reverse(regexp_replace(x.found, '[^0-9]', '')), '(?!^|$)'), (d, i) -> if(i % 2 = 0, int(d), 2 * int(d) - if(int(d) > 4, 9, 0))),
    0, (n, d) -> n + d) % 10 = 0"""
#: Kind, a string that every match needs, pattern, and what a match must satisfy.  The patterns start where a
#: run of their characters starts and take single characters in a row, so long runs cost linear time and no stack.
EXACT = [
    ("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.(?=[A-Za-z0-9-])(?:[A-Za-z0-9.-](?<!\.(?![A-Za-z0-9-])))++", "true"),
    ("ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", f"x.found rlike '^{_OCTET}([.]{_OCTET}){{3}}$'"),
    ("card", "", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}(?![\x20-]?[0-9])", _LUHN),
    ("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", f"{_DIGITS} between 9 and 15"),
]
#: Generators of candidates; they overlap each other and the exact kinds.
CANDIDATES = [
    ("email", "", r"(?i)(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+(?:@| ?[\[(](?:at|@)[\])] ?)[A-Za-z0-9-]{1,63}+(?:(?:\.| ?[\[(](?:dot|\.)[\])] ?)[A-Za-z0-9-]{1,63}+){1,8}"),
    ("card", "", r"(?<![0-9A-Za-z])[0-9](?:[\x20-]?[0-9]){12,18}(?![0-9A-Za-z])"),
    ("phone", "", r"(?<![0-9A-Za-z.])(?:\(?[0-9]{2,5}\)?[\x20./-]){1,4}[0-9]{3,8}(?![0-9A-Za-z])"),
    ("secret", "", r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{16,}+"),
]
KINDS = ["email", "ip", "card", "phone", "secret"]
_CONTEXT = 24
FEATURES = {
    "length": "length(found)",
    "digits": "regexp_count(found, '[0-9]') / length(found)",
    "lower_case": "regexp_count(found, '[a-z]') / length(found)",
    "capitals": "regexp_count(found, '[A-Z]') / length(found)",
    "hex_digits": "regexp_count(found, '[0-9a-fA-F]') / length(found)",
    "separators": "regexp_count(found, '[^0-9A-Za-z]')",
    "changes": "regexp_count(found, '[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])') / length(found)",
    "distinct": "size(array_distinct(split(left(found, 512), ''))) / least(length(found), 512)",
    "luhn": _LUHN.replace("x.found", "found").join(("int(if(length(found) < 64 and found rlike '[0-9]', ", ", false))")),
    "assigned": r"int(before rlike '[=:]\\s*[\"\']?$')",
    "quoted": r"int(before rlike '[\"\']$' and after rlike '^[\"\']')",
    "numbers_around": "int(before rlike '[0-9][^A-Za-z]*$' or after rlike '^[^A-Za-z]*[0-9]')",
} | {f"is_{kind}": f"int(kind = '{kind}')" for kind, *_ in CANDIDATES}
#: Words before a candidate that name its kind, and words that name something else.
_NAMES = {
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "phone|telephone|tel|mobile|cell|call|fax|telefon|handy|téléphone|teléfono|móvil",
    "secret": "[a-z]*(?:token|key|secret|password|passwd|pwd)",
}
_OTHER_NAMES = "order|invoice|isbn|issn|version|date|page|reference|ref|article|serial|tracking|sku|commit|checksum|digest|rechnung|bestellung|facture|commande|factura|pedido"
_DATE = r"^(?:[0-9]{1,2}[./-][0-9]{1,2}|(?:19|20)[0-9]{2})[\x20./-](?:19|20)[0-9]{2}$"


def spans(text: Column | str, needed: str, pattern: str) -> Column:
    """Matches of ``pattern`` as an array of (start, end, found, before, after), in code points, end exclusive."""
    text = F.col(text) if isinstance(text, str) else text
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,found:string,before:string,after:string>>").alias("spans"))

    def step(acc: Column, x: Column) -> Column:
        begin = acc["at"] + F.length(x["part"])
        end = begin + F.length(x["found"])
        one = F.struct(begin.alias("start"), end.alias("end"), x["found"].alias("found"), F.right(x["part"], F.lit(_CONTEXT)).alias("before"), F.left(x["next"], F.lit(_CONTEXT)).alias("after"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(one)).alias("spans"))

    zipped = F.arrays_zip(F.slice(parts, F.lit(1), F.size(found)).alias("part"), found.alias("found"), F.slice(parts, F.lit(2), F.size(found)).alias("next"))
    matched = F.aggregate(zipped, start, step, lambda acc: acc["spans"])
    return F.when(text.contains(needed) & text.rlike(pattern), matched)


def _named(words: str) -> Column:
    return F.col("before").rlike(rf"(?i)(?<![A-Za-z])(?:{words})(?: ?(?:number|no|nr))?[0-9]?[^A-Za-z0-9]*$")


def evidence() -> Column:
    """1 for candidates that are what their kind says, 0 for those that are not, null where nothing tells.

    An exact span of the same kind confirms a candidate, one of another kind refutes it.  Otherwise the words
    before it and its normalised form decide; the detector sees neither, so it learns the rest of the format.
    """
    address = F.regexp_replace(F.regexp_replace("found", r"(?i) ?[\[(](?:at|@)[\])] ?", "@"), r"(?i) ?[\[(](?:dot|\.)[\])] ?", ".")
    is_address = address.rlike(r"^[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$")
    digits = F.length(F.regexp_replace("found", "[^0-9]", ""))
    mixed = F.col("found").rlike("[0-9][A-Za-z]|[A-Za-z][0-9]")
    named = {kind: _named(words) for kind, words in _NAMES.items()}
    other = {kind: _named("|".join([_OTHER_NAMES, *[words for k, words in _NAMES.items() if k != kind]])) for kind in _NAMES}
    rules = {
        "email": (is_address, ~is_address),
        "card": (named["card"], other["card"]),
        "phone": (named["phone"], other["phone"] | ~digits.between(7, 15) | F.col("found").rlike(_DATE)),
        "secret": (named["secret"], ~named["secret"] & (other["secret"] | ~mixed)),
    }
    label = F.when(F.col("confirmed"), 1.0).when(F.col("exact"), 0.0)
    for kind, (yes, no) in rules.items():
        label = label.when((F.col("kind") == kind) & yes & ~no, 1.0).when((F.col("kind") == kind) & no & ~yes, 0.0)
    return label


def learn_detector(candidates: DataFrame, sample: int = 20_000, min_precision: float = 0.98, seed: int = 7) -> tuple[PipelineModel | None, dict[str, float]]:
    """Boosted trees over format and context of candidates, and the probability that each kind must reach.

    Candidates are labelled by :func:`evidence`; those without any are left out.  A fifth of them, by a hash of
    their text, is held out; of the others the trees learn from about ``sample`` of each kind.  A kind's
    threshold is the lowest, in thousandths, with a precision of ``min_precision`` over all its held-out
    candidates.  Kinds with too few above any threshold to tell that precision (50 for 0.98) get none.
    """
    labelled = candidates.where("label is not null").withColumn("dealt", F.pmod(F.xxhash64("found", F.lit(seed)), F.lit(5_000_000)))
    held_out, others = labelled.where("dealt % 5 = 0"), labelled.where("dealt % 5 > 0")
    counts = others.groupBy("kind").count().collect()
    if not counts:
        return None, {}
    share = F.create_map(*[x for row in counts for x in (F.lit(row.kind), F.lit(min(1.0, sample / row["count"])))])
    some = stored(others.where(F.col("dealt") < share[F.col("kind")] * 5_000_000), "sample")
    if some.agg(F.count_distinct("label")).first()[0] < 2:
        return None, {}
    trees = GBTClassifier(labelCol="label", maxIter=10, maxDepth=4, seed=seed, featuresCol="features")
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), trees]).fit(some)
    step = F.floor(vector_to_array("probability")[1] * 1000).alias("step")
    steps = model.transform(held_out).groupBy("kind", step).agg(F.count("*").alias("n"), F.sum("label").alias("right")).collect()
    thresholds: dict[str, float] = {}
    total, right = Counter(), Counter()
    for row in sorted(steps, key=lambda row: -row.step):
        total[row.kind] += row.n
        right[row.kind] += row.right
        if total[row.kind] >= round(1 / (1 - min_precision)) and right[row.kind] >= min_precision * total[row.kind]:
            thresholds[row.kind] = max(row.step / 1000, 0.5)
    return model, thresholds


def private_spans(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """Add ``base_spans`` and ``spans`` to ``docs`` without its text: arrays of (order, start, end, kind), sorted.

    ``base_spans`` holds what the exact patterns find, ``spans`` also the candidates that no exact span
    overlaps and that evidence confirms or, where there is none, the detector accepts.  Null texts have none.  Places count code points.
    """
    columns = [c for c in docs.columns if c not in (text_col, "base_spans", "spans")]
    text = F.coalesce(F.col(text_col), F.lit(""))
    kind_order = {kind: k for k, kind in enumerate(KINDS)}

    def sorted_spans(kind: str, found: Column) -> Column:
        return F.transform(F.coalesce(found, F.array()), lambda x: F.struct(F.lit(kind_order[kind]).alias("order"), x["start"].alias("start"), x["end"].alias("end"), F.lit(kind).alias("kind")))

    raw = docs.select(*columns, F.monotonically_increasing_id().alias("_row"), *[spans(text, *x[1:3]).alias(f"_exact_{x[0]}") for x in EXACT], *[spans(text, *x[1:3]).alias(f"_maybe_{x[0]}") for x in CANDIDATES])
    raw = stored(raw, "spans")
    exact = F.flatten(F.array(*[sorted_spans(kind, F.expr(f"filter(_exact_{kind}, x -> {test})")) for kind, _, _, test in EXACT]))
    base = raw.withColumn("base_spans", exact)
    maybe = F.flatten(F.array(*[F.expr(f"transform(coalesce(_maybe_{kind}, array()), x -> named_struct('kind', '{kind}', 'x', x))") for kind, _, _ in CANDIDATES]))
    candidates = base.select("_row", "base_spans", F.explode(maybe).alias("c")).select("_row", "base_spans", "c.kind", "c.x.*")
    overlaps = "exists(base_spans, b -> b.start < end and b.end > start{})"
    candidates = candidates.withColumn("exact", F.expr(overlaps.format(""))).withColumn("confirmed", F.expr(overlaps.format(" and b.kind = kind"))).drop("base_spans")
    candidates = stored(candidates.select("*", evidence().alias("label"), *[F.expr(e).cast("double").alias(name) for name, e in FEATURES.items()]), "candidates")
    model, thresholds = learn_detector(candidates, **options)
    base = base.select(*columns, "_row", "base_spans")
    accepted = candidates.where("not exact and label = 1")
    if thresholds:
        needed = F.create_map(*[x for kind, p in thresholds.items() for x in (F.lit(kind), F.lit(p))])
        judged = model.transform(candidates.where("not exact and label is null")).where(vector_to_array("probability")[1] >= needed[F.col("kind")])
        accepted = accepted.unionByName(judged.select(accepted.columns))
    order = F.create_map(*[x for kind, k in kind_order.items() for x in (F.lit(kind), F.lit(k))])
    more = accepted.groupBy("_row").agg(F.collect_list(F.struct(order[F.col("kind")].alias("order"), "start", "end", "kind")).alias("_more"))
    return base.join(more, "_row", "left").withColumn("spans", F.array_sort(F.concat("base_spans", F.coalesce("_more", F.array())))).drop("_row", "_more")


def private_data_report(spark: SparkSession, location: str) -> DataFrame:
    """Personal data of every document: counts by exact kind, a digest of the exact spans, and all spans."""
    found = private_spans(spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text"))

    def written(name: str) -> Column:
        return F.array_join(F.transform(name, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    counts = [F.expr(f"size(filter(base_spans, x -> x.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind, *_ in EXACT]
    return found.select("doc_id", *counts, F.sha2(written("base_spans"), 256).alias("base_sha256"), written("spans").alias("spans"))
