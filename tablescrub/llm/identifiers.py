"""Find and mask personal identifiers: e-mail and IP addresses, payment cards, phone numbers.

Exact patterns give the seeds. The words around the seeds are lexical patterns; numbers
of no recognised form beside the same words are candidates. Patterns and strings make a
bipartite graph that Spark scores in rounds: a pattern is trusted by the share of known
identifiers among its strings, a string by its patterns, and trusted strings count as known
in the next round. Everything is native; only matches are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescrub.llm.tables import materialise
from tablescrub.sources.tables import read_table

#: Kinds in order of precedence at one place. Possessive repeats match the same strings as
#: plain ones here and stay linear on long texts; a match begins at the start of a run.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

#: A number of seven digits or more in any grouping, apart from letters: it may be an
#: identifier whose form is unknown.
NUMBER = r"(?<![\p{L}\p{N}])[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+(?![\p{L}\p{N}])"

#: Rounds of scoring, the trust from which patterns and strings count, the known strings that a
#: pattern needs, and the weight of an unknown string against a known one.
ROUNDS, TRUST, SUPPORT, DOUBT = 3, 0.6, 3, 0.2

#: Code points of text on each side of a match in which its contexts are sought.
NEARBY = 60


def _contexts(before: Column, after: Column) -> Column:
    """The lexical patterns that a match takes part in; a number nearby stands as ``#``.

    These are the two words before it, the two words after it, and a label right before it:
    one word that ends in a colon, an equals sign or a number sign, or with a full stop.
    """
    plain = lambda text: F.lower(F.regexp_replace(text, r"\+?[0-9][0-9\x20().-]*", "# "))
    two_before = F.regexp_extract(plain(before), r"(\S+\s+\S*[^\s#]\S*)\s*$", 1)
    label = F.regexp_extract(plain(before), r"(?:^|\s)([^\s#]*\p{L}[^\s#]*[:=#.])\s*$", 1)
    two_after = F.regexp_extract(plain(after), r"^\s*([^\s#]\S*\s+\S+)(?=\s)", 1)
    named = [F.when(c != "", F.concat(F.lit(name), c)) for name, c in (("< ", two_before), ("<: ", label), ("> ", two_after))]
    return F.array_compact(F.array(*named))


def _pieces(text: Column, kind: str, pattern: str, may_match: Column) -> Column:
    """For each match: its place in the list, the length of the text between it and the one before, itself, and the text on both sides."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # A short gap does not hide the words beyond it: the match before it counts as text too.
    rows = F.transform(
        F.arrays_zip(gaps.alias("gap"), found.alias("match"), F.slice(gaps, 2, F.size(gaps)).alias("next"), F.concat(F.array(F.lit("")), found).alias("last")),
        lambda x, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("i"), F.length(x["gap"]).alias("gap"), x["match"].alias("match"),
            F.right(F.concat(F.right(x["last"], F.lit(NEARBY)), F.right(x["gap"], F.lit(NEARBY))), F.lit(NEARBY)).alias("before"),
            F.left(x["next"], F.lit(NEARBY)).alias("after"),
        ),
    )
    none = F.array().cast("array<struct<kind:string,i:int,gap:int,match:string,before:string,after:string>>")
    return F.when(may_match, F.filter(rows, lambda r: r["match"].isNotNull())).otherwise(none)


def _luhn(digits: Column) -> Column:
    """True if the check digit of a digit string is right."""
    doubled = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)), lambda d, i: doubled(d.cast("int"), i))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: Column, match: Column) -> Column:
    """The tests beyond the pattern: parts of an address, digits of a card or phone number."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    byte = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (
        F.when(kind == "ip", match.rlike(rf"^{byte}(?:\.{byte}){{3}}$"))
        .when(kind == "card", F.length(digits).between(12, 19) & _luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(F.lit(True))
    )


def _row_key(docs: DataFrame) -> Column:
    """Tells rows apart; equal rows share a key and a result."""
    return F.struct(docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text"))


def _may_hold(text: Column) -> Column:
    """False for texts in which no pattern can match, true for few others."""
    return text.contains("@") | text.contains("+") | text.rlike(r"[0-9][\x20().-]{0,2}[0-9]")


def _matches(docs: DataFrame) -> DataFrame:
    """(key, kind, start, end, match, contexts) of every valid match and every other number."""
    text = docs["text"]
    digits = text.rlike(r"[0-9][\x20().-]{0,2}[0-9]")
    kinds = [
        _pieces(text, "email", EMAIL, text.contains("@")),
        _pieces(text, "ip", IP, text.rlike(r"[0-9]\.[0-9]")),
        _pieces(text, "card", CARD, digits),
        _pieces(text, "phone", PHONE, text.contains("+")),
        _pieces(text, "number", NUMBER, digits),
    ]
    rows = docs.where(_may_hold(text))
    pieces = rows.select(_row_key(docs).alias("key"), F.inline(F.concat(*kinds))).distinct()
    before = Window.partitionBy("key", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("match")).over(before)
    return (
        pieces.withColumn("end", end)
        .withColumn("start", F.col("end") - F.length("match"))
        .where(_valid(F.col("kind"), F.col("match")))
        .select("key", "kind", "start", "end", "match", _contexts(F.col("before"), F.col("after")).alias("contexts"))
    )


def score_graph(edges: DataFrame, rounds: int = ROUNDS, trust: float = TRUST, support: int = SUPPORT) -> DataFrame:
    """(context, kind) of the patterns to trust.

    ``edges``: distinct (context, match, known), known being the kind of a seed or null. A
    pattern's trust in a kind is the weight of its known strings of that kind, over this plus
    the other kinds' plus ``DOUBT`` for each unknown one; a string's trust joins its patterns'
    as independent evidence.
    """
    known = edges.where("known is not null").select("match", F.col("known").alias("kind"), F.lit(1.0).alias("weight")).distinct()
    seeds, patterns = known, None
    for k in range(rounds):
        totals = edges.groupBy("context").agg(F.count_distinct("match").alias("strings"))
        votes = edges.select("context", "match").distinct().join(known, "match").groupBy("context", "kind").agg(
            F.sum("weight").alias("weight"), F.count("*").alias("votes")
        )
        all_votes = votes.groupBy("context").agg(F.sum("weight").alias("known_weight"), F.sum("votes").alias("known_strings"))
        unknown = F.greatest(F.col("strings") - F.col("known_strings"), F.lit(0))
        patterns = materialise(
            votes.join(all_votes, "context").join(totals, "context")
            .withColumn("trust", F.col("weight") / (F.col("known_weight") + DOUBT * unknown))
            .where((F.col("trust") >= trust) & (F.col("votes") >= support)).select("context", "kind", "trust"),
            "identifier-patterns",
        )
        if k + 1 == rounds or patterns.isEmpty():
            break
        doubt = F.exp(F.sum(F.log1p(-F.least("trust", F.lit(0.99)))))
        learnt = edges.where("known is null").select("context", "match").distinct().join(patterns, "context").groupBy("match", "kind").agg((1 - doubt).alias("weight"))
        known = materialise(seeds.unionByName(learnt.where(F.col("weight") >= trust)), "identifier-strings")
    return patterns.select("context", "kind").distinct()


def find_identifiers(docs: DataFrame) -> DataFrame:
    """(key, kind, start, end, seed) of every identifier; spans count code points, ends excluded.

    ``docs`` has doc_id and text. Seeds are all matches of the exact patterns. Other spans are
    numbers beside which a trusted pattern stands and that no seed overlaps; their kind is
    that of the pattern, the first by name if several disagree. Null and empty texts have none; equal rows share their spans.
    """
    found = materialise(_matches(docs), "identifier-matches")
    row = Window.partitionBy("key")
    seed_end = F.max(F.when(F.col("kind") != "number", F.col("end"))).over(row.orderBy("start").rangeBetween(Window.unboundedPreceding, 0))
    seed_start = F.min(F.when(F.col("kind") != "number", F.col("start"))).over(row.orderBy("start").rangeBetween(0, Window.unboundedFollowing))
    free = found.withColumn("before", seed_end).withColumn("after", seed_start).where(
        (F.col("kind") != "number") | ((F.coalesce("before", F.lit(0)) <= F.col("start")) & (F.coalesce("after", F.col("end")) >= F.col("end")))
    ).drop("before", "after")
    free = materialise(free, "identifier-free")
    known = F.when(F.col("kind") != "number", F.col("kind"))
    edges = materialise(free.select(F.explode("contexts").alias("context"), "match", known.alias("known")).distinct(), "identifier-edges")
    patterns = score_graph(edges)
    one_kind = patterns.groupBy("context").agg(F.min("kind").alias("learnt"))
    numbers = (
        free.where("kind = 'number'").select("key", "start", "end", F.explode("contexts").alias("context")).join(one_kind, "context")
        .groupBy("key", "start", "end").agg(F.min("learnt").alias("kind")).select("key", "kind", "start", "end", F.lit(False).alias("seed"))
    )
    return free.where("kind <> 'number'").select("key", "kind", "start", "end", F.lit(True).alias("seed")).unionByName(numbers)


def _per_row(spans: DataFrame) -> DataFrame:
    """One row per key with its spans sorted by start, then kind as listed."""
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), "end", "kind", "seed")
    return spans.groupBy("key").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def mask_identifiers(docs: DataFrame) -> DataFrame:
    """``docs`` with every identifier replaced by its kind in angle brackets; overlapping ones become one.

    Only texts that may hold an identifier are joined with the spans; the others are not shuffled.
    """
    found = materialise(find_identifiers(docs), "identifiers")
    row = Window.partitionBy("key").orderBy("start", F.desc("end"))
    reached = F.max("end").over(row.rowsBetween(Window.unboundedPreceding, -1))
    group = F.sum("new").over(row.rowsBetween(Window.unboundedPreceding, 0))
    merged = (
        found.withColumn("new", F.when(F.coalesce(reached, F.lit(0)) > F.col("start"), 0).otherwise(1))
        .withColumn("group", group)
        .groupBy("key", "group")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("kind", "start").alias("kind"))
    )
    spans = merged.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("mask_spans")).withColumnRenamed("key", "mask_key")
    text, s = docs["text"], F.col("mask_spans")
    until = lambda i: F.when(i == 0, F.lit(0)).otherwise(F.get(s, i - 1)["end"])
    parts = F.transform(s, lambda x, i: F.concat(F.substring(text, until(i) + 1, x["start"] - until(i)), F.lit("<"), x["kind"], F.lit(">")))
    last = F.get(s, F.size(s) - 1)["end"]
    masked = F.concat(F.array_join(parts, ""), F.substring(text, last + 1, F.length(text) - last))
    may_hold = F.coalesce(_may_hold(text), F.lit(False))
    joined = docs.where(may_hold).join(spans, _row_key(docs).eqNullSafe(F.col("mask_key")), "left")
    joined = joined.select(*[F.when(s.isNull(), text).otherwise(masked).alias("text") if c == "text" else docs[c] for c in docs.columns])
    return joined.unionByName(docs.where(~may_hold))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how many identifiers of each kind its text holds, a digest of the seeds, and all spans."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    per_row = _per_row(find_identifiers(docs))
    seeds = F.filter("spans", lambda s: s["seed"])
    written = lambda spans: F.coalesce(F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","), F.lit(""))
    count = lambda kind: F.greatest(F.size(F.filter(seeds, lambda s: s["kind"] == kind)), F.lit(0)).cast("long")
    rows = docs.select("doc_id", _row_key(docs).alias("row_key"))
    return rows.join(per_row, F.col("row_key").eqNullSafe(F.col("key")), "left").select(
        "doc_id", *[F.when(F.col("key").isNull(), F.lit(0)).otherwise(count(k)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(written(seeds), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
    )
