"""Find personal data: fixed patterns, and identifiers learned from the words around them.

Addresses, numbers and cards that a pattern proves are the seeds. The words next to them
become contexts, and a graph links every context with every possible identifier seen in it:
strings of digits, words of letters and digits, handles and addresses that are spelled out.
Round by round, contexts that hold almost only known entities of one kind become trusted,
and strings that stand in trusted contexts become known entities of that kind, until a
round finds nothing new. Strings with letters can only become addresses, others only numbers.

Everything is built from Spark's own functions. Texts are read once; what is kept of them
is the matches with a few characters on either side.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railspark.session import materialize

KINDS = ("email", "ip", "card", "phone")
LEAST_SEEDS = 3
TRUSTED = 0.8
KNOWN = 0.9

# Possessive forms of the plain patterns: they match the same spans, but in one pass
# also over very long runs of matching characters.
_MAILBOX = "[A-Za-z0-9._%+-]"
_SPELLED = r"(?:\x20{0}\x20|\x20?[\[({{]\x20?{0}\x20?[\])}}]\x20?)"
_IDENTIFIERS = (
    rf"(?<!{_MAILBOX}){_MAILBOX}++{_SPELLED.format('at')}[A-Za-z0-9-]++(?:{_SPELLED.format('dot')}[A-Za-z0-9-]++){{1,8}}+",
    r"(?<![A-Za-z0-9])[0-9(][0-9().\x20/-]{4,38}[0-9](?![A-Za-z0-9])",
    r"(?<![A-Za-z0-9._@-])(?:[A-Za-z]++[._-]?+[0-9]|[0-9]++[A-Za-z])[A-Za-z0-9]*+(?![._-]?[A-Za-z0-9@])",
    r"(?<![A-Za-z0-9._%+@-])@[A-Za-z0-9_]++(?![.@])",
)
_PATTERNS = {
    "email": rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "other": "|".join(_IDENTIFIERS),
}
_NEEDED = {"email": "@", "phone": "+"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_BESIDE = 48


def _matches(kind: str) -> Column:
    """Every match of a kind with the length, start and end of the text between it and the last match."""
    pattern = F.lit(_PATTERNS[kind])
    parts = F.arrays_zip(
        F.split("text", _PATTERNS[kind], -1).alias("gap"), F.regexp_extract_all("text", pattern, F.lit(0)).alias("found")
    )
    described = F.transform(
        parts,
        lambda part: F.struct(
            F.lit(kind).alias("kind"),
            F.length(part["gap"]).alias("gap"),
            F.substring(part["gap"], 1, _BESIDE).alias("head"),
            F.right(part["gap"], F.lit(_BESIDE)).alias("tail"),
            part["found"].alias("found"),
        ),
    )
    needed = F.contains("text", F.lit(_NEEDED[kind])) if kind in _NEEDED else F.col("text").rlike("[0-9@]|dot")
    return F.when(needed, described)


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right doubled, digit sums added, divisible by ten."""
    back = F.reverse(digits)
    places = F.sequence(F.lit(1), F.length(digits))
    doubled = F.translate(back, "0123456789", "0246813579")


    def value(place: Column) -> Column:
        return F.substr(F.when(place % 2 == 0, doubled).otherwise(back), place, F.lit(1)).cast("int")

    return F.aggregate(places, F.lit(0), lambda total, place: total + value(place)) % 10 == 0


def _valid() -> Column:
    digits = F.regexp_replace("found", "[^0-9]", "")
    size = F.length(digits)
    return (
        F.when(F.col("kind") == "email", True)
        .when(F.col("kind") == "ip", F.col("found").rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
        .when(F.col("kind") == "card", F.when(size.between(13, 19), _passes_luhn(digits)).otherwise(False))
        .when(F.col("kind") == "phone", size.between(9, 15))
        .otherwise(False)
    )


def _word(text: Column, last: bool) -> Column:
    """The word next to a match, without digits so that a neighbour's value is no context."""
    return F.lower(F.regexp_extract(text, r"([^\s0-9]+)\s*$" if last else r"^\s*([^\s0-9]+)", 1))


def _candidates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The numbered documents, and every match with its place, validity and contexts."""
    parts = F.concat(*[F.coalesce(_matches(kind), F.array()) for kind in _PATTERNS])
    read = materialize(
        docs.select("doc_id", F.col("text")).select("doc_id", F.monotonically_increasing_id().alias("row"), parts.alias("parts"))
    )
    one = read.where(F.size("parts") > 0).select("row", F.posexplode("parts").alias("at", "part")).select("row", "at", "part.*")
    within = Window.partitionBy("row", "kind").orderBy("at")
    length = F.coalesce(F.length("found"), F.lit(0))
    end = F.sum(F.col("gap") + length).over(within.rowsBetween(Window.unboundedPreceding, 0))
    placed = one.withColumns({"end": end, "next": F.lead("head").over(within)}).where("found is not null")
    before = F.regexp_extract("tail", r"((?:[^\s0-9]+\s+)?[^\s0-9]+)\s*$", 1)
    contexts = F.array(
        F.concat(F.lit("before "), F.lower(before)),
        F.concat(F.lit("around "), _word(F.col("tail"), True), F.lit(" _ "), _word(F.col("next"), False)),
    )
    return read.select("row", "doc_id"), materialize(
        placed.select(
            "row", "kind", (F.col("end") - F.length("found")).alias("start"), "end", "found",
            _valid().alias("valid"), contexts.alias("contexts"),
        ).where("valid or kind = 'other'")
    )


def learn_entities(found: DataFrame) -> DataFrame:
    """Strings that contexts mark as personal data: ``found`` and its ``kind``.

    Contexts and strings are counted once each, so that copied documents add no weight.
    """
    seen = materialize(found.select("found", F.explode("contexts").alias("context")).distinct())
    known = materialize(found.where("valid").groupBy("found").agg(F.min("kind").alias("kind")).withColumn("round", F.lit(0)))
    for number in count(1):
        linked = seen.join(known, "found", "left")
        held = linked.groupBy("context", "kind").agg(F.count(F.lit(1)).alias("n"))
        total = held.groupBy("context").agg(F.sum("n").alias("all"), F.max_by("kind", F.when(F.col("kind").isNotNull(), F.col("n"))).alias("kind"),
                                            F.max(F.when(F.col("kind").isNotNull(), F.col("n"))).alias("n"))
        trust = (F.col("n") / (F.col("all") + 1)).alias("trust")
        trusted = total.where(F.col("n") >= LEAST_SEEDS).select("context", "kind", trust).where(F.col("trust") >= TRUSTED)
        unknown = linked.where("kind is null").select("found", "context").join(trusted, "context")
        unknown = unknown.where(F.col("found").rlike("[A-Za-z]") == (F.col("kind") == "email"))
        doubt = F.exp(F.sum(F.log(1 - F.col("trust"))))
        scored = unknown.groupBy("found", "kind").agg((1 - doubt).alias("score")).where(F.col("score") >= KNOWN)
        new = scored.groupBy("found").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind")).withColumn("round", F.lit(number))
        new = materialize(new)
        if new.isEmpty():
            break
        known = known.unionByName(new)
    return known.where("round > 0").select("found", "kind")


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every ``text`` of ``docs``, one row per input row.

    Returns ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, the proven
    entities; ``base_sha256``, a digest of their spans; ``spans``, all spans as
    ``kind:start:end`` in code points with the end excluded, by kind and start. Learned
    entities that touch a proven one are left out. A null text counts as empty, and repeated
    rows are each judged alike. Further columns are ignored.
    """
    rows, found = _candidates(docs)
    learned = found.where("kind = 'other'").drop("kind").join(learn_entities(found), "found")
    proven = found.where("valid").select("row", "kind", "start", "end", F.lit(True).alias("base"))
    touching = (F.col("l.row") == F.col("p.row")) & (F.col("l.start") < F.col("p.end")) & (F.col("p.start") < F.col("l.end"))
    learned = learned.alias("l").join(proven.alias("p"), touching, "left_anti")
    spans = proven.unionByName(learned.select("row", "kind", "start", "end", F.lit(False).alias("base")))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    listed = F.array_sort(F.collect_list(F.struct(rank.alias("rank"), "start", "end", "kind", "base")))
    by_row = spans.groupBy("row").agg(listed.alias("spans"))

    def text_of(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count_of(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["base"])
    joined = rows.join(by_row, "row", "left").withColumn("spans", F.coalesce("spans", F.array()))
    return joined.select("doc_id", *map(count_of, KINDS), F.sha2(text_of(base), 256).alias("base_sha256"), text_of(F.col("spans")).alias("spans"))
