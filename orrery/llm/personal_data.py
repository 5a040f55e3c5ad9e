"""Personal data in text: strict patterns, and boosted trees that judge what looser patterns propose.

The strict patterns with their checks (address parts, check digits, number of digits) always count. Besides them,
high-recall patterns propose spans that may overlap: masked or spelt-out addresses, and any longer number. Gradient
boosted trees score each proposal by its format and by the words around it. A proposal counts if its score reaches
the threshold of its kind, calibrated on examples that the trees haven't seen.

No text comes with marked personal data, so the trees learn from examples written into snippets of the corpus: made-up
numbers and addresses in loose notation on one side; dates, prices, order numbers and the like on the other.

Everything is built from DataFrame operations, so no text leaves the JVM.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orrery.llm.text import bounded_sample
from orrery.session import reliable_checkpoint

KINDS = ("email", "ip", "card", "phone")
#: Strict patterns. Possessive repeats and the look behind spare long runs of letters or digits a second reading.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Loose patterns, with the kinds that each proposes.
LOOSE = {
    r"(?<![\w.-])[\w.%+-]{1,64}+\x20?(?:@|[(\[]at[)\]])\x20?[\w-]{1,64}+(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[\w-]{1,64}+){1,8}":
        ("email",),
    r"(?<![\w.-])[\w.%+-]{1,64}+\x20at\x20[\w-]{1,64}+(?:\x20dot\x20[\w-]{1,64}+){1,8}": ("email",),
    r"(?<![0-9])[0-9]{1,3}(?:(?:\[\.\]|\(\.\)|\x20\.\x20)[0-9]{1,3}){3}(?![0-9])": ("ip",),
    r"(?<![0-9A-Za-z])[(]?[0-9](?:[\x20()./-]{0,3}[0-9]){7,24}(?![0-9A-Za-z])": ("phone", "card"),
}
#: A text without any of these holds neither strict nor loose matches.
HINT = r"[0-9@]|[\[(]at[\])]|\x20dot\x20"
CONTEXT = 24  # characters looked at on either side

PERSONAL_WORDS = r"(?i)\b(tel|phone|call|fax|mobil|mail|write|contact|kontakt|card|karte|carte|tarjeta|visa|host|server)"
OTHER_WORDS = r"(?i)(\b(date|order|isbn|no|nr|page|seite|version|price|total|id|item|ref)|[$€£#])\W*$"


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn_sum(digits: Column) -> Column:
    """Check sum of a short string of digits; a valid number's is a multiple of ten."""
    backwards = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d).otherwise(F.translate(d, "0123456789", "0246813579")).try_cast("int"))
    return F.aggregate(backwards, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0)))


def passes_check(kind: Column, match: Column) -> Column:
    """The strict patterns' further conditions."""
    digits = digits_of(match)
    count = F.length(digits)
    return (F.when(kind == "email", True)
            .when(kind == "ip", match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"))
            .when(kind == "card", F.when(count.between(13, 19), luhn_sum(digits) % 10 == 0).otherwise(False))
            .otherwise(count.between(9, 15)))


def _matches(text: Column, number: int, pattern: str) -> Column:
    """All matches of a pattern as an array: its number, the text before each match since the last, and the match.

    The last element has no match and holds the rest of the text. Gaps are reduced to their length and their ends.
    """
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.struct(
        F.char_length(gap).alias("size"), F.substring(gap, 1, CONTEXT).alias("head"), F.right(gap, F.lit(CONTEXT)).alias("tail")))
    return F.struct(F.lit(number).alias("pattern"), gaps.alias("gap"),
                    F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))


def propose_spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """_row, _id, kind, strict, start, end, match, before, after: all matches of all patterns, by code points.

    ``_row`` stands for the id with the text. A text without matches has one row without a kind.
    """
    patterns = [*STRICT.values(), *LOOSE]
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.when(text.rlike(HINT), F.filter(
        F.array(*(_matches(text, i, pattern) for i, pattern in enumerate(patterns))), lambda m: F.size(m["match"]) > 0))
    rows = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text")).alias("_row"),
                       F.explode_outer(found).alias("m"))
    rows = rows.select("_row", "m.pattern", F.posexplode_outer(F.arrays_zip(
        F.col("m.gap").alias("gap"), F.col("m.match").alias("match"),
        F.slice("m.gap", 2, F.greatest(F.size("m.gap"), F.lit(1))).alias("next"))).alias("place", "m"))
    rows = rows.select("_row", "pattern", "place", "m.*").where("match is not null or pattern is null")
    # Equal rows of a table are judged once.
    once = F.row_number().over(Window.partitionBy("_row", "pattern", "place").orderBy("place"))
    so_far = Window.partitionBy("_row", "pattern").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.repartition("_row").withColumn("_once", once).where("_once = 1").withColumn(
        "end", F.sum(F.col("gap.size") + F.char_length("match")).over(so_far))
    kinds = F.array(*(F.array(*map(F.lit, k)) for k in [*((kind,) for kind in STRICT), *LOOSE.values()]))
    return rows.select("_row", F.explode_outer(F.get(kinds, F.col("pattern"))).alias("kind"),
                       (F.col("pattern") < len(STRICT)).alias("strict"),
                       (F.col("end") - F.char_length("match")).alias("start"), "end", "match",
                       F.col("gap.tail").alias("before"), F.col("next.head").alias("after"))


def _features() -> dict[str, Column]:
    """Format and context of a proposed span, as numbers."""
    match, before, after = F.col("match"), F.col("before"), F.col("after")
    digits, groups = digits_of(match), F.filter(F.split(match, "[^0-9]+"), lambda g: g != "")
    sizes = F.transform(groups, F.length)
    tests = {
        **{f"is_{kind}": F.col("kind") == kind for kind in KINDS},
        "check_digit": F.when(F.length(digits).between(13, 19), luhn_sum(digits) % 10 == 0),
        "leading_zero": match.startswith("0"), "leading_bracket": match.startswith("("),
        "year_first": match.rlike(r"^(19|20)[0-9]{2}\b"), "date": match.rlike(r"\b[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{2,4}\b"),
        "masked": match.rlike(r"[\[(](at|dot|\.)[\])]"), "spelt_out": match.rlike(" at .* dot "), "at_sign": match.contains("@"),
        "ends_in_letters": match.rlike(r"[A-Za-z]{2,}$"), "address_parts": match.rlike(r"[\w-][.] ?[\w-]"),
        "personal_word": before.rlike(PERSONAL_WORDS), "other_word": before.rlike(OTHER_WORDS),
        "after_number": before.rlike(r"[0-9]\W{0,2}$"), "before_number": after.rlike(r"^\W{0,2}[0-9]"),
        "unit": after.rlike(r"^\s?(%|€|\$|[A-Za-z]{1,3}\b)"), "plus": before.endswith("+"),
    }
    counts = {
        "length": F.char_length(match), "digits": F.length(digits), "groups": F.size(groups),
        "longest": F.array_max(sizes), "shortest": F.array_min(sizes), "first": F.get(sizes, F.lit(0)),
        **{f"n_{name}": F.char_length(F.regexp_replace(match, f"[^{mark}]", "")) for name, mark in
           {"blank": " ", "dot": ".", "slash": "/", "hyphen": r"\-", "bracket": "()", "letter": "A-Za-z"}.items()},
    }
    return {name: F.coalesce(value.cast("double"), F.lit(0.0)) for name, value in {**tests, **counts}.items()}


def _with_features(spans: DataFrame) -> DataFrame:
    features = _features()
    numbered = spans.select("*", *(value.alias(f"_f_{name}") for name, value in features.items()))
    return VectorAssembler(inputCols=[f"_f_{name}" for name in features], outputCol="features").transform(numbered)


def written_examples(docs: DataFrame, id_col: str, text_col: str, snippets: int) -> DataFrame:
    """id, kind, text: made-up numbers and addresses between words of at most ``snippets`` texts; other kinds are ''."""
    def digits(count: int, salt: int = 0) -> Column:
        return F.lpad(F.pmod(F.xxhash64("_id", F.lit(salt)), F.lit(10 ** count)).cast("string"), count, "0")

    def cut(number: Column, sizes: str, mark: str) -> Column:
        starts = [1 + sum(map(int, sizes[:i])) for i in range(len(sizes))]
        return F.concat_ws(mark, *(F.substring(number, start, int(size)) for start, size in zip(starts, sizes)))

    def part(salt: int, size: int = 254) -> Column:
        return (F.pmod(F.xxhash64("_id", F.lit(salt)), F.lit(size)) + 1).cast("string")

    def say(cue: str, *pieces: Column | str) -> Column:
        return F.concat(F.lit(cue), *(F.lit(p) if isinstance(p, str) else p for p in pieces))

    unchecked = digits(15, 5)
    check = F.pmod(-luhn_sum(F.concat(unchecked, F.lit("0"))), F.lit(10))
    card = F.concat(unchecked, check.cast("string"))
    no_card = F.concat(unchecked, F.pmod(check + 1 + F.pmod(F.col("_id"), F.lit(9)), F.lit(10)).cast("string"))
    name, host = F.col("_word"), F.concat(F.lit("mail"), part(6, 99))
    ten = digits(10, 7)
    day = F.concat(F.lit("20"), digits(2, 8), F.lit("-0"), part(9, 9), F.lit("-1"), digits(1, 10))
    examples = [
        ("phone", say("tel ", "(", cut(ten, "3", ""), ") ", cut(F.substring(ten, 4, 7), "34", "-"))),
        ("phone", say("", "(", cut(ten, "3", ""), ") ", cut(F.substring(ten, 4, 7), "34", "-"))),
        ("phone", say("call ", cut(ten, "334", "-"))), ("phone", say("fax ", "0", cut(ten, "37", "/"))),
        ("phone", say("phone ", "00", cut(ten, "2332", " "))), ("phone", say("mobile ", "0", cut(ten, "3322", " "))),
        ("card", say("card ", cut(card, "4444", "."))), ("card", say("visa ", cut(card, "4444", "/"))),
        ("card", say("", cut(card, "4444", " - "))), ("card", say("card ", cut(card, "4444", "  "))),
        ("email", say("mail ", name, "(at)", host, ".com")), ("email", say("", name, " [at] ", host, " [dot] org")),
        ("email", say("write to ", name, " at ", host, " dot com")), ("email", say("contact ", name, " @ ", host, ".net")),
        ("ip", say("host ", part(1), "[.]", part(2), "[.]", part(3), "[.]", part(4))),
        ("ip", say("", part(1), "(.)", part(2), "(.)", part(3), "(.)", part(4))),
        ("", say("order ", no_card)), ("", say("", cut(no_card, "4444", "."))), ("", say("ref ", cut(no_card, "4444", "/"))),
        ("", say("", day, " ", part(11, 9), "0")), ("", say("date ", day, " - ", day)), ("", say("isbn 978-", cut(ten, "1351", "-"))),
        ("", say("total ", part(1), " ", cut(ten, "333", " "))), ("", say("", "3.", ten)), ("", say("id ", digits(12, 12))),
        ("", say("", digits(8, 13))), ("", say("page ", part(1), " - ", part(2), " / ", part(3), part(4))),
        ("", say("", "look at ", name, " dot ", name)), ("", say("", "3 @ 4.", part(5))),
        ("", say("version ", "300", " . ", part(2), " . ", part(3), " . ", part(4))),
    ]
    words = F.regexp_replace(F.substring(text_col, 1, 4 * CONTEXT), "[^A-Za-z]+", " ")
    chosen = bounded_sample(docs.where(F.col(text_col).rlike("[A-Za-z]{3}")).select(
        F.xxhash64(id_col).alias("_id"), words.alias("_words")), "_id", snippets)
    word = F.lower(F.regexp_extract("_words", "([A-Za-z]{3,12})", 1))
    rows = chosen.withColumn("_word", word).select("_id", "_words", F.posexplode(F.array(*(
        F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in examples))).alias("_n", "e"))
    return rows.select(F.struct("_id", "_n", "e.kind").alias("id"),
                       F.concat_ws(" ", "_words", "e.value", "_words").alias("text"))


def fit_judge(docs: DataFrame, id_col: str, text_col: str, snippets: int, precision: float):
    """The fitted trees, and per kind the score from which unseen proposals are right often enough."""
    spans = propose_spans(written_examples(docs, id_col, text_col, snippets), "id", "text").where("kind is not null")
    right = (F.col("_row.id.kind") == F.col("kind")).cast("double")
    spans = reliable_checkpoint(_with_features(spans.where("not strict")).select(
        "kind", "features", right.alias("label"), (F.pmod("_row.id._id", F.lit(4)) == 0).alias("unseen")))
    labels = {r[0] for r in spans.where("not unseen").select("label").distinct().collect()}
    if len(labels) < 2:
        return None, {}
    model = GBTClassifier(maxIter=12, maxDepth=4, seed=1).fit(spans.where("not unseen"))
    scored = _scored(model, spans.where("unseen"))
    above = Window.partitionBy("kind").orderBy(F.desc("score"))
    shares = scored.select("kind", "score", F.avg("label").over(above).alias("share"))
    # The threshold lies between the last score down to which too many proposals are wrong and the next better one.
    worst = F.max(F.when(F.col("share") < precision, F.col("score"))).over(Window.partitionBy("kind"))
    fine = shares.withColumn("worst", worst).where("worst is null or score > worst")
    middle = (F.min("score") + F.coalesce(F.max("worst"), F.lit(0.5))) / 2
    return model, {r["kind"]: r["threshold"] for r in fine.groupBy("kind").agg(middle.alias("threshold")).collect()}


def _scored(model, spans: DataFrame) -> DataFrame:
    return model.transform(spans).withColumn("score", vector_to_array("probability")[1])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", snippets: int = 400,
                       precision: float = 0.99) -> DataFrame:
    """id_col, spans: array of (kind, start, end, strict, score) per text, by kind and place, in code points.

    Strict spans stay even where they overlap. Of loose ones that overlap each other, the best stays, and none where they
    overlap a strict one. The trees learn from at most ``snippets`` texts; ``precision`` is the share of right proposals
    above the thresholds. Null and empty texts have no spans. Rows equal in id and text give one row, and an empty table
    gives none.
    """
    model, thresholds = fit_judge(docs, id_col, text_col, snippets, precision)
    spans = propose_spans(docs, id_col, text_col)
    spans = spans.withColumn("strict", F.col("strict") & passes_check(F.col("kind"), F.col("match")))
    spans = _scored(model, _with_features(spans)) if thresholds else spans.withColumn("score", F.lit(0.0))
    likely = [(F.col("kind") == kind) & (F.col("score") >= threshold) for kind, threshold in thresholds.items()]
    spans = spans.withColumn("chosen", F.coalesce(reduce(or_, likely, F.col("strict")), F.lit(False)))
    # Chosen spans that overlap, directly or through others, form a cluster.
    by_place = Window.partitionBy("_row", "chosen").orderBy("start", "end")
    reached = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") < reached, 0).otherwise(1)
    spans = spans.withColumn("_opens", opens).withColumn("_cluster", F.sum("_opens").over(by_place))
    best = F.row_number().over(Window.partitionBy("_row", "chosen", "_cluster").orderBy(
        F.desc("strict"), F.desc("score"), "start", F.desc("end"), "kind"))
    stays = F.col("chosen") & (F.col("strict") | (F.col("_best") == 1))
    span = F.struct(F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order"), "start", "end", "kind",
                    "strict", "score")
    found = spans.withColumn("_best", best).groupBy("_row").agg(F.array_sort(F.collect_list(F.when(stays, span))).alias("spans"))
    return found.select(F.col("_row.id").alias(id_col), F.transform("spans", lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["strict"].alias("strict"),
        s["score"].alias("score"))).alias("spans"))


def spans_text(spans: Column) -> Column:
    """kind:start:end of all spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
