"""Personal data in texts: validated formats plus learned look-alikes.

Fixed patterns find emails, IP addresses, payment cards and phone numbers that
pass their format's own test. Wider generators propose further spans, such as
phone numbers without a country prefix or spelled-out email addresses. Boosted
trees, trained on how the validated spans look and what stands around them,
score these; per kind, a threshold calibrated on all candidate spans decides which
are added. Of those that overlap, the one with the best score stays.

Results for odd rows: a NULL or empty text has no spans; repeated rows are
treated alike; an empty table, or one without both validated and other
candidates, trains no model and keeps the validated spans only. Columns of the
input named like a result column are replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapforge.llm.common import bind, stored, table, without

KINDS = ["email", "ip", "card", "phone"]

# Possessive quantifiers and look-behinds keep the search linear on long runs
# of letters or digits; they match what the plain forms match.
LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_VALUE = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$"

SPELLED_EMAIL = (
    rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++\x20?[\[(](?:at|AT)[\])]\x20?[A-Za-z0-9-]++"
    r"(?:\x20?(?:\.|[\[(](?:dot|DOT)[\])])\x20?[A-Za-z0-9-]++)++"
)
NUMBER_GROUPS = r"(?<![0-9+])(?<![0-9][\x20.-])(?:\([0-9]{2,4}\)[\x20.-]?)?[0-9](?:[\x20.-]?[0-9]){6,}+"
CARD_DIGITS = (13, 19)
CUE = r"(?i)\b(?:tel|phone|call|fax|mobile|mail|contact|card|visa|ip|host|address)\b\W*$"

# Most distinct kinds of span, each weighted by its number, that the trees are fitted on.
SAMPLE_SPANS = 20_000
# Share of the spans above a threshold that must be validated ones.
PRECISION = 0.95

RUN = 512


def running(values: Column, merge: Callable[[Column, Column], Column], zero: int) -> Column:
    """Running fold over an array of LONG, in blocks so that long arrays stay cheap."""

    def fold(part: Column) -> Column:
        last = lambda acc: F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(zero).cast("long"))
        return F.aggregate(
            part,
            F.array().cast("array<bigint>"),
            lambda acc, x: F.concat(acc, F.array(merge(last(acc), x))),
        )

    def joined(blocks: Column) -> Column:
        ends = fold(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return bind(
            ends,
            lambda heads: F.flatten(
                F.transform(
                    blocks,
                    lambda b, i: F.transform(
                        b, lambda x: merge(F.coalesce(F.get(heads, i - 1), F.lit(zero).cast("long")), x)
                    ),
                )
            ),
        )

    starts = F.sequence(F.lit(1), F.size(values), F.lit(RUN))
    blocks = F.transform(starts, lambda s: fold(F.slice(values, s, F.lit(RUN))))
    return F.when(F.size(values) > 0, bind(blocks, joined)).otherwise(F.array().cast("array<bigint>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits is as long as a card number and passes the Luhn check."""

    def total(digits: Column) -> Column:
        def add(total: Column, i: Column) -> Column:
            d = F.ascii(F.substring(digits, -i, F.lit(1))) - 48
            twice = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
            return total + F.when(i % 2 == 0, twice).otherwise(d)

        return F.when(
            F.length(digits).between(*CARD_DIGITS), F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
        )

    return F.coalesce(bind(digits, total) % 10 == 0, F.lit(False))


def _matches(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` with code-point offsets and the text around them."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def place(hits: Column) -> Column:
        def located(gaps: Column) -> Column:
            steps = F.transform(
                hits, lambda h, i: (F.length(F.get(gaps, i)) + F.length(h)).cast("long")
            )
            return bind(
                running(steps, lambda a, b: a + b, 0),
                lambda ends: F.transform(
                    hits,
                    lambda h, i: F.struct(
                        (F.get(ends, i) - F.length(h)).alias("start"),
                        F.get(ends, i).alias("end"),
                        h.alias("value"),
                        F.substring(F.get(gaps, i), -24, 24).alias("before"),
                        F.substring(F.get(gaps, i + 1), 1, 1).alias("after"),
                    ),
                ),
            )

        return F.when(F.size(hits) > 0, bind(F.split(text, pattern, -1), located)).otherwise(
            F.expr(
                "cast(array() as array<struct<start:bigint,end:bigint,value:string,before:string,after:string>>)"
            )
        )

    return bind(hits, place)


def _typed(spans: Column, kind: Column | Callable[[Column], Column], base: bool) -> Column:
    return F.transform(
        spans,
        lambda s: F.struct(
            (kind(s["value"]) if callable(kind) else kind).alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            F.lit(base).alias("base"),
            _features(s).alias("features"),
        ),
    )


FEATURES = [
    "digits", "length", "letters", "dots", "gaps", "brackets", "luhn", "address", "at", "cue", "joined_left",
    "joined_right",
]


def _features(s: Column) -> Column:
    """Format and context of a span as numbers, without the marks that define validated ones."""
    value = F.ltrim(s["value"], F.lit("+"))
    count = lambda keep: F.length(F.regexp_replace(value, f"[^{keep}]", ""))
    found = [
        count("0-9"),
        F.length(value),
        count("A-Za-z"),
        count("."),
        count(r"\x20-"),
        count("()"),
        luhn(_digits(value)).cast("int"),
        value.rlike(IP_VALUE).cast("int"),
        value.rlike(r"@|[\[(](?:at|AT)[\])]").cast("int"),
        s["before"].rlike(CUE).cast("int"),
        s["before"].rlike(r"\w$").cast("int"),
        s["after"].rlike(r"\w").cast("int"),
    ]
    return F.array(*[x.cast("double") for x in found])


def base_spans(text: Column) -> Column:
    """Validated spans of a text, by kind in the order of ``KINDS``, then by position."""

    def n_digits(s: Column) -> Column:
        return F.length(_digits(s["value"]))

    passing = {
        "email": _matches(text, EMAIL),
        "ip": F.filter(_matches(text, IP), lambda s: s["value"].rlike(IP_VALUE)),
        "card": F.filter(_matches(text, CARD), lambda s: luhn(_digits(s["value"]))),
        "phone": F.filter(_matches(text, PHONE), lambda s: n_digits(s).between(9, 15)),
    }
    return F.concat(*[_typed(passing[k], F.lit(k), True) for k in KINDS])


def proposed_spans(text: Column) -> Column:
    """Further spans that look like personal data to the wide generators."""

    def number_kind(value: Column) -> Column:
        return (
            F.when(value.rlike(IP_VALUE), "ip")
            .when(F.length(_digits(value)).between(*CARD_DIGITS), "card")
            .otherwise("phone")
        )

    return F.concat(
        _typed(_matches(text, SPELLED_EMAIL), F.lit("email"), False),
        _typed(_matches(text, NUMBER_GROUPS), number_kind, False),
    )


def _apart(spans: Column) -> Column:
    """``spans`` less the proposed ones that overlap a validated one."""

    def keep(ordered: Column) -> Column:
        base_ends = F.transform(ordered, lambda s: F.when(s["base"], s["end"]).otherwise(F.lit(0).cast("long")))
        ends = running(base_ends, F.greatest, 0)
        far = 1 << 62
        backwards = F.transform(
            F.reverse(ordered), lambda s: F.when(s["base"], s["start"]).otherwise(F.lit(far).cast("long"))
        )
        n = F.size(ordered)
        return bind(
            ends,
            lambda ends: bind(
                running(backwards, F.least, far),
                lambda starts: F.filter(
                    ordered,
                    lambda s, i: s["base"]
                    | (
                        (F.coalesce(F.get(ends, i - 1), F.lit(0).cast("long")) <= s["start"])
                        & (F.coalesce(F.get(starts, n - 2 - i), F.lit(far).cast("long")) >= s["end"])
                    ),
                ),
            ),
        )

    by_start = F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), (~s["base"]).alias("proposed"), s["end"].alias("end"),
            s["kind"].alias("kind"), s["base"].alias("base"), s["features"].alias("features"),
        ),
    )
    only_base = F.forall(spans, lambda s: s["base"])
    return F.when(only_base, by_start).otherwise(bind(F.array_sort(by_start), keep))


def candidate_spans(text: Column) -> Column:
    """Validated spans and the proposed ones that overlap none of them."""
    return bind(
        F.coalesce(text, F.lit("")),
        lambda t: bind(F.concat(base_spans(t), proposed_spans(t)), _apart),
    )


def _best_apart(spans: Column) -> Column:
    """``spans`` less the proposed ones that overlap one with a better score, longer ones first on ties.

    Proposed spans overlap no validated one, so a stretch of overlapping spans is all of one sort.
    """

    def best_first(rivals: Column) -> Column:
        ranked = F.array_sort(
            F.transform(
                rivals,
                lambda s: F.struct(
                    (-s["score"]).alias("rank"), (s["start"] - s["end"]).alias("shortness"), s.alias("span")
                ),
            )
        )
        none = F.filter(rivals, lambda s: F.lit(False))
        return F.aggregate(
            ranked,
            none,
            lambda kept, x: F.when(
                F.exists(kept, lambda k: (k["start"] < x["span"]["end"]) & (x["span"]["start"] < k["end"])), kept
            ).otherwise(F.concat(kept, F.array(x["span"]))),
        )

    def resolve(ordered: Column) -> Column:
        ends = running(F.transform(ordered, lambda s: s["end"]), F.greatest, 0)
        # Stretches begin where no earlier span reaches over.
        starts = bind(
            ends,
            lambda ends: F.filter(
                F.sequence(F.lit(0), F.size(ordered) - 1),
                lambda i: (i == 0) | (F.get(ends, i - 1) <= F.get(ordered, i)["start"]),
            ),
        )
        stretches = bind(
            starts,
            lambda starts: F.transform(
                starts, lambda s, i: F.slice(ordered, s + 1, F.coalesce(F.get(starts, i + 1), F.size(ordered)) - s)
            ),
        )
        alone = lambda part: (F.size(part) == 1) | part[0]["base"]
        return F.flatten(F.transform(stretches, lambda part: F.when(alone(part), part).otherwise(best_first(part))))

    only_base = F.forall(spans, lambda s: s["base"])
    return F.when(only_base, spans).otherwise(bind(F.array_sort(spans), resolve))


def _tree(node, features: Column) -> Column:
    """A trained tree as nested conditions."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(
        F.get(features, F.lit(split.featureIndex())) <= split.threshold(), _tree(node.leftChild(), features)
    ).otherwise(_tree(node.rightChild(), features))


class SpanModel:
    """Boosted trees over span features and the calibrated threshold of each kind."""

    def __init__(self, trees: list, weights: list[float], thresholds: dict[str, float]):
        self.trees, self.weights, self.thresholds = trees, weights, thresholds

    def score(self, features: Column) -> Column:
        margin = F.lit(0.0)
        for tree, weight in zip(self.trees, self.weights, strict=True):
            margin = margin + weight * _tree(tree, features)
        return 1 / (1 + F.exp(-2 * margin))

    def accepted(self, spans: Column) -> Column:
        """Validated spans and those scored above their kind's threshold, with their ``score``."""
        scored = F.transform(
            spans,
            lambda s: F.struct(
                s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["base"].alias("base"),
                F.when(s["base"], 1.0).otherwise(self.score(s["features"])).alias("score"),
            ),
        )

        def enough(s: Column) -> Column:
            found = s["base"]
            for kind, threshold in self.thresholds.items():
                found = found | ((s["kind"] == kind) & (s["score"] >= threshold))
            return found

        return F.filter(scored, enough)


def train(docs: DataFrame, precision: float = PRECISION, sample_spans: int = SAMPLE_SPANS) -> SpanModel:
    """Fit the span model on the candidates of ``docs``.

    Spans that look the same are counted together. The trees are fitted on a
    bounded sample of these looks, weighted by their counts; all spans set for
    each kind the lowest threshold above which at least ``precision`` of them
    are validated ones. A kind without such a threshold gets no additions.
    """
    spans = docs.select(F.explode(candidate_spans(F.col("text"))).alias("s"))
    looks = stored(
        spans.groupBy("s.kind", F.col("s.base").cast("double").alias("label"), "s.features")
        .agg(F.count("*").cast("double").alias("n")),
        "span-looks",
    )
    sample = stored(looks.orderBy(F.xxhash64("features", "kind"), "features", "kind", "label").limit(sample_spans), "span-sample")
    if sample.select("label").distinct().count() < 2:
        return SpanModel([], [], {})
    named = sample.select("*", *[F.get("features", F.lit(i)).alias(f) for i, f in enumerate(FEATURES)])
    fitting = VectorAssembler(inputCols=FEATURES, outputCol="vector").transform(named)
    trees = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="n", maxIter=10, maxDepth=3, seed=7)
    fitted = trees.fit(fitting)
    model = SpanModel(
        [t._call_java("rootNode") for t in fitted.trees], list(fitted.treeWeights), {}
    )
    steps = (
        looks.groupBy("kind", F.floor(model.score(F.col("features")) * 20).alias("step"))
        .agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n"))
        .collect()
    )
    for kind in KINDS:
        right = n = 0
        for r in sorted((r for r in steps if r["kind"] == kind), key=lambda r: -r["step"]):
            right, n = right + r["right"], n + r["n"]
            if r["step"] >= 10 and right >= precision * n:
                model.thresholds[kind] = r["step"] / 20
    return model


def with_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` plus ``spans``: kind, start, end (code points) and whether the span is validated."""
    order = F.array(*map(F.lit, KINDS))
    # Step by step: Spark resolves lambdas within lambdas only to a certain depth.
    found = docs.withColumn("spans", candidate_spans(F.col("text")))
    found = found.withColumn("spans", model.accepted(F.col("spans")))
    found = found.withColumn("spans", _best_apart(F.col("spans")))
    return found.withColumn(
        "spans",
        F.transform(
            F.array_sort(
                F.transform(
                    "spans",
                    lambda s: F.struct(
                        F.array_position(order, s["kind"]).alias("rank"), s["start"].alias("start"),
                        s["end"].alias("end"), s["kind"].alias("kind"), s["base"].alias("base"),
                    ),
                )
            ),
            lambda s: F.struct(
                s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base")
            ),
        ),
    )


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans merge."""

    def cut(ordered: Column) -> Column:
        return bind(
            running(F.transform(ordered, lambda s: s["end"]), F.greatest, 0),
            lambda ends: F.concat(
                F.array_join(
                    F.transform(
                        ordered,
                        lambda s, i: bind(
                            F.coalesce(F.get(ends, i - 1), F.lit(0).cast("long")),
                            lambda done: F.when(
                                s["start"] >= done,
                                F.concat(
                                    F.substring(text, (done + 1).cast("int"), (s["start"] - done).cast("int")),
                                    F.lit("["), F.upper(s["kind"]), F.lit("]"),
                                ),
                            ).otherwise(""),
                        ),
                    ),
                    "",
                ),
                F.substring(text, (F.element_at(ends, -1) + 1).cast("int"), F.length(text)),
            ),
        )

    by_start = F.array_sort(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    )
    return F.when(F.size(spans) > 0, bind(by_start, cut)).otherwise(text)


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced."""
    columns = docs.columns
    marked = with_spans(docs.select(F.struct("*").alias("doc"), F.col("text")), model)
    return marked.select(
        *[
            (redacted(F.col("text"), F.col("spans")) if c == "text" else F.col("doc")[c]).alias(c)
            for c in columns
        ]
    )


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of personal data of every document of a corpus folder."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = without(with_spans(docs, train(docs)), "text")
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["base"])

    def listed(spans: Column) -> Column:
        parts = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
        return F.array_join(F.transform(spans, parts), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[number(k) for k in KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )
