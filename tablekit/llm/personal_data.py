"""Finding and redacting personal data and secrets in texts.

E-mail and IP addresses, card and phone numbers in their usual form are found by
pattern and check. Wider patterns then propose spans, which may overlap: digits
in groups, long mixed tokens, spelled-out addresses. Boosted trees judge each
proposal by its form and by the words before it, and those above a threshold for
their kind are redacted too. The trees learn from examples that are generated
from a list of forms, since no labelled text is at hand; thresholds are set on
examples kept back. Everything runs as DataFrame expressions within a row, so
documents are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit import tables

#: Possessive quantifiers and the checks in front keep these linear in the text; they match what the plain forms do.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "address": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]++)++",
    "number": r"(?<![0-9A-Za-z+(])[(A-Z0-9]{1,2}[0-9](?:[\x20()./-]{0,2}[0-9]){5,17}+(?![0-9A-Za-z])",
    "secret": r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+",
}
#: What a text must hold for a pattern to be tried at all.
NEEDS = {"email": "@", "address": r"[\[(]at[\])]", "phone": r"\+[0-9]"}
KINDS = tuple(PATTERNS)
CHECKED, PROPOSED = KINDS[:4], KINDS[4:]

#: Words in front of a proposal that say what it is.
CUES = {
    "contact": r"(?i)\b(tel|phone|telephone|telefon|call|fax|mobile|cell|contact)\b[^0-9]{0,12}$",
    "identity": r"(?i)\b(ssn|social security|iban|passport|account|tax)\b[^0-9]{0,12}$",
    "secret": r"(?i)(token|secret|passw(or)?d|key|auth|bearer|credential)s?\W{0,6}$",
    "other": r"(?i)\b(order|version|isbn|pages?|item|no|invoice|commit|sha1?|sha256|md5|checksum|digest|rev|build|date|uuid|file|image|population)\b\W{0,6}$",
}

#: Forms of made-up examples: # is a digit, % a hexadecimal digit, ^ a capital. {n} repeats what stands before it.
PERSONAL = (
    "(###) ###-####", "call (###) ###-####", "phone ###-###-####", "tel. 0## #### ####", "fax: ### ### ####", "mobile 0### ######", "contact: ###.###.####",
    "SSN ###-##-####", "social security number ### ## ####", "IBAN ^^## #### #### #### ####", "account ^^#{18}", "passport no: ^########",
    'token = "%{40}"', 'api_key="%{32}"', "password: ^%{18}", "Bearer %{48}", "secret=%{24}", 'credentials: "^^%{16}"', "auth_token: %{64}",
    "jane.doe (at) mail.org", "j%% [at] mail [dot] com", "info%(at)host%.net",
)
OTHER = (
    "order #{12}", "order no. ###-#######-#######", "ISBN 978-#-##-######-#", "20##-##-##", "on 20##-##-## 0#.##", "version #.##.####", "pages #### - ####", "population ### ### ###",
    "#{16}", "of #{16}", "#{13}", "#### #### #### ####", "#{10}", "### ### ###", "#.###.###.###", "commit %{40}", "sha1 %{40}", "checksum: %{32}", "md5 = %{32}", "uuid %{8}-%{4}-%{4}-%{12}",
    "image_20##_#{8}", "item #{10}", "file /data/20##/##/##/part-####", "build 20##.##.##.####",
)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, merge: Callable[[Column, Column], Column], block: int = 256) -> Column:
    """For each element the result of merging all before it, from 0 on; in blocks, as arrays grow by copying."""
    zero = F.lit(0).cast("long")

    def fold(part: Column, start: Column) -> Column:
        results = F.aggregate(part, F.array(start), lambda done, v: F.array_append(done, merge(F.element_at(done, -1), v)))
        return F.slice(results, F.lit(1), F.size(part))

    def by_block(every: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(every) - 1) / block).cast("int")), lambda k: F.slice(every, k * block + 1, F.lit(block)))
        return let(blocks, lambda b: F.flatten(F.zip_with(b, fold(F.transform(b, lambda part: F.aggregate(part, zero, merge)), zero), fold)))

    return F.when(F.size(values) > 0, let(values, by_block)).otherwise(F.array().cast("array<bigint>"))


def matches(text: Column, kind: str) -> Column:
    """All matches of a kind's pattern: start, end (in code points, exclusive), value and the 24 characters before."""
    pattern = PATTERNS[kind]

    def placed(m: Column) -> Column:
        pairs = F.filter(
            F.zip_with(m["gaps"], m["values"], lambda gap, value: F.struct(F.length(gap).cast("long").alias("gap"), F.length(value).cast("long").alias("size"), value.alias("value"), F.right(gap, F.lit(24)).alias("before"))),
            lambda p: p["value"].isNotNull(),
        )

        def with_starts(every: Column) -> Column:
            ends = running(F.transform(every, lambda p: p["gap"] + p["size"]), lambda a, b: a + b)
            return F.zip_with(every, ends, lambda p, end: F.struct((end + p["gap"]).alias("start"), (end + p["gap"] + p["size"]).alias("end"), p["value"].alias("value"), p["before"].alias("before")))

        return let(pairs, with_starts)

    found = let(F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values")), placed)
    nothing = F.array().cast("array<struct<start: bigint, end: bigint, value: string, before: string>>")
    return F.when(text.rlike(NEEDS.get(kind, "[0-9]")), found).otherwise(nothing)


def found(text: Column, kinds: tuple[str, ...]) -> Column:
    """All matches of some kinds, with start, ``rank`` of the kind, end, value and before."""

    def ranked(kind: str) -> Column:
        return F.transform(matches(text, kind), lambda m: F.struct(m["start"], F.lit(KINDS.index(kind)).alias("rank"), m["end"], m["value"], m["before"]))

    return F.concat(*[ranked(k) for k in kinds])


def passes(kind: str, value: Column) -> Column:
    """The check of a kind: parts of an IP address up to 255, 10 to 15 digits of a phone, 14 to 19 of a card and their checksum."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), F.call_function("luhn_check", digits)).otherwise(False)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def features(proposal: Column) -> dict[str, Column]:
    """Form and context of a proposal, as numbers."""
    value, before = proposal["value"], proposal["before"]
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("double")
    return {
        "kind": proposal["rank"].cast("double"), "digits": count("[0-9]"), "letters": count("[A-Za-z]"), "not_hex": count("[G-Zg-z]"), "groups": count("[^A-Za-z0-9]+"),
        "bracket": value.startswith("(").cast("double"), "dots": count(r"\."), "slashes": count("/"),
        "quoted": before.rlike("[\"']$").cast("double"), "assigned": before.rlike("[=:]\\s*[\"']?$").cast("double"),
    } | {f"cue_{name}": before.rlike(cue).cast("double") for name, cue in CUES.items()}


#: A tree is a prediction or (feature, threshold, tree up to it, tree above it).
Tree = float | tuple[str, float, "Tree", "Tree"]


@dataclass(frozen=True)
class Judge:
    """Weighted boosted trees and the threshold of each proposed kind."""

    trees: tuple[tuple[float, Tree], ...]
    thresholds: dict[str, float]

    def score(self, values: Callable[[str], Column]) -> Column:
        """Probability that a proposal with these features is personal."""

        def compiled(tree: Tree) -> Column:
            if isinstance(tree, float):
                return F.lit(tree)
            name, cut, low, high = tree
            return F.when(values(name) <= cut, compiled(low)).otherwise(compiled(high))

        total = F.lit(0.0)
        for weight, tree in self.trees:
            total = total + weight * compiled(tree)
        return 1 / (1 + F.exp(-2 * total))


def read_tree(description: str, names: list[str]) -> Tree:
    """A tree from the form in which Spark prints it."""
    lines = [x.strip() for x in description.splitlines() if re.match(r"\s*(If|Else|Predict)", x)]

    def take() -> Tree:
        line = lines.pop(0)
        if found := re.match(r"Predict: (\S+)", line):
            return float(found[1])
        feature, cut = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = take()
        lines.pop(0)  # Else
        return names[int(feature)], float(cut), low, take()

    return take()


def examples(spark: SparkSession, per_form: int) -> DataFrame:
    """``per_form`` made-up texts for every form, with ``nth`` and ``label``."""
    spell = lambda form: re.sub(r"(.)\{(\d+)\}", lambda m: m[1] * int(m[2]), form)
    forms = spark.createDataFrame([(spell(f), label) for label, own in ((1.0, PERSONAL), (0.0, OTHER)) for f in own], "form string, label double")
    rows = forms.withColumn("nth", F.explode(F.sequence(F.lit(1), F.lit(per_form))))
    draw = lambda letters, i: F.substr(F.lit(letters), F.pmod(F.xxhash64("form", "nth", i), F.lit(len(letters))).cast("int") + 1, F.lit(1))
    filled = F.transform(
        F.split("form", ""),
        lambda c, i: F.when(c == "#", draw("0123456789", i)).when(c == "%", draw("0123456789abcdef", i)).when(c == "^", draw("ABCDEFGHIJKLMNOPQRSTUVWXYZ", i)).otherwise(c),
    )
    return rows.select("nth", "label", F.concat(F.lit("It said "), F.array_join(filled, ""), F.lit(" and more.")).alias("text"))


def train(spark: SparkSession, per_form: int = 60, precision: float = 0.98) -> Judge:
    """Fit the trees to made-up examples, a third of which are kept back to set the thresholds.

    A threshold is the lowest at which this share of a kind's proposals in the
    examples kept back is personal, and at least a half.
    """
    made = examples(spark, per_form).select("nth", "label", F.explode(found(F.col("text"), PROPOSED)).alias("m"))
    proposals = made.select("nth", "label", F.col("m.rank").alias("rank"), *[c.alias(n) for n, c in features(F.col("m")).items()])
    rows = spark.createDataFrame(proposals.collect(), proposals.schema)  # a fixed number, however large the corpus
    names = rows.columns[3:]
    data = VectorAssembler(inputCols=names, outputCol="features").transform(rows.where("nth % 3 <> 0"))
    model = GBTClassifier(maxDepth=3, maxIter=8, stepSize=0.5, seed=7).fit(data)
    judge = Judge(tuple((float(w), read_tree(t.toDebugString, names)) for w, t in zip(model.treeWeights, model.trees)), {})
    kept_back = rows.where("nth % 3 = 0").groupBy("rank", F.floor(judge.score(F.col) * 100).alias("bin")).agg(F.sum("label"), F.count("*")).collect()

    def threshold(kind: str) -> float:
        own = [r for r in kept_back if KINDS[r[0]] == kind]
        for cut in range(50, 101):
            personal, every = (sum(r[k] for r in own if r[1] >= cut) for k in (2, 3))
            if every and personal >= precision * every:
                return cut / 100
        return 1.01

    return Judge(judge.trees, {k: threshold(k) for k in PROPOSED})


def spans(text: Column, judge: Judge) -> Column:
    """All spans to redact in a text, in order: start, rank of the kind, end and ``checked``.

    Checked kinds always stay. A proposal that others cover adds nothing and is
    left out.
    """

    def valid(m: Column) -> Column:
        out = F.lit(False)
        for kind in CHECKED:
            out = F.when(m["rank"] == KINDS.index(kind), passes(kind, m["value"])).otherwise(out)
        return out

    def judged(m: Column) -> Column:
        least = F.get(F.array(*[F.lit(judge.thresholds.get(k, 0.0)) for k in KINDS]), m["rank"])
        return let(F.struct(*[c.alias(n) for n, c in features(m).items()]), lambda f: judge.score(lambda n: f[n])) >= least

    def marked(chosen: Column, checked: bool) -> Column:
        return F.transform(chosen, lambda m: F.struct(m["start"], m["rank"], m["end"], F.lit(checked).alias("checked")))

    every = F.concat(marked(F.filter(found(text, CHECKED), valid), True), marked(F.filter(found(text, PROPOSED), judged), False))

    def uncovered(every: Column) -> Column:
        reach = running(F.transform(every, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        return F.transform(F.filter(F.zip_with(every, reach, lambda s, r: F.struct(s.alias("s"), r.alias("r"))), lambda x: x["s"]["checked"] | (x["s"]["end"] > x["r"])), lambda x: x["s"])

    return let(F.array_sort(every), uncovered)


def named(found: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def with_spans(docs: DataFrame, *columns: str, judge: Judge | None = None) -> DataFrame:
    """``row`` (the given columns), ``text`` and ``spans`` of every row of ``docs``; a null text is empty."""
    judge = judge or train(docs.sparkSession)
    texts = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    some = F.col("text").rlike("[0-9@]|[\\[(]at[\\])]")
    return texts.withColumn("spans", F.when(some, spans(F.col("text"), judge)).otherwise(F.array().cast("array<struct<start: bigint, rank: int, end: bigint, checked: boolean>>")))


def redact(docs: DataFrame, judge: Judge | None = None) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets; overlapping spans give the first one's."""
    kinds = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    # Four bytes per code point, so that a part is found without counting from the start.
    wide = F.encode("text", "UTF-32")
    part = lambda whole, start, end: F.decode(F.substr(whole, (4 * start + 1).cast("int"), (4 * F.greatest(end - start, F.lit(0))).cast("int")), "UTF-32")

    def cut(both: Column) -> Column:
        reach = running(F.transform(both["spans"], lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        pieces = F.zip_with(both["spans"], reach, lambda s, r: F.when(s["start"] >= r, F.concat(part(both["wide"], r, s["start"]), F.get(kinds, s["rank"]))).otherwise(""))
        return F.concat(F.array_join(pieces, ""), part(both["wide"], F.array_max(F.transform(both["spans"], lambda s: s["end"])), F.octet_length(both["wide"]) / 4))

    found = with_spans(docs, *docs.columns, judge=judge)
    clean = F.when(F.size("spans") > 0, let(F.struct(wide.alias("wide"), F.col("spans")), cut)).otherwise(F.col("row.text"))
    return found.select(*[clean.alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def _is(rank: int) -> Callable[[Column], Column]:
    return lambda span: span["rank"] == rank


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document of a folder of tables."""
    found = with_spans(tables.load(spark, base_dir, "documents"), "doc_id")
    counts = [F.size(F.filter("spans", _is(k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(CHECKED)]
    return found.select("row.doc_id", *counts, F.sha2(named(F.filter("spans", lambda s: s["checked"])), 256).alias("base_sha256"), named(F.col("spans")).alias("spans"))
