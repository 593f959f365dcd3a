"""Remove lines that repeat an earlier line of any document, exactly or but for a few edits.

Lines may differ by one edit for every 20 characters, and by two at most.  Exact repeats have
the same hash.  For the others, a line within two edits of another has at least one of three
segments of the other unchanged: the first in its place, the last as far from the end, or the
middle one at most one character away.  Each line is therefore filed under its segments, together
with its rough length, and looked up under those of its substrings that could be a segment.

Many variants of one sentence can share a segment although no two of them are near.  Large groups
of lines that share one are therefore divided.  All lines of a group are compared with two leads,
those that begin and end like most others.  If two lines part from the first lead at different
places, their own first difference lies at the earlier one, and the lead tells which letter belongs
there; likewise from the end.  The edits that link such lines are known and need no search.  Only
lines that part from a lead at the same place stay together, in smaller groups.

In small groups, lines meet if they also agree in how often the letters of some classes
occur: two edits change four counts at most, which leaves two of six classes of letters alone.
Lines that meet are compared by edit distance with a limit, which fills only a band of the table.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame, Window as W
from pyspark.sql import functions as F

from transitlake.llm.columns import likely_in, written
from transitlake.llm.components import connected_components

#: Most edits between two lines.
EDITS = 2
#: Characters of a line for each edit: one edit gives a very short line a meaning of its own.
CHARS_PER_EDIT = 20
#: Classes of letters; each edit changes the counts of two of them at most.
CLASSES = 2 * EDITS + 2
#: Most entries of a group in which lines meet in pairs; larger groups are divided.
LARGE = 100
#: Lines with more than this share of all are filed once, not once for each copy.
FREQUENT = 1e-5


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no``, ``line`` and ``id``, a hash of the line, for lines that are not blank."""
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .filter(F.col("line").rlike(r"(?U)\S")).withColumn("id", F.xxhash64("line")))


def _edits(length: F.Column) -> F.Column:
    """How many edits may part a line of this length from a longer one."""
    return F.least(F.lit(EDITS), F.floor(length / CHARS_PER_EDIT))


def _filed(lines: DataFrame) -> DataFrame:
    """Rows (key, id, filed): each line under its segments, and under what it looks up."""
    own = F.floor(F.length("line") / CHARS_PER_EDIT)
    # A line that is shorter by the edits can belong to the class of length below.
    below = F.floor((F.length("line") - EDITS) / CHARS_PER_EDIT)
    entries = []
    for band, filed in ((own, True), (F.when(below < own, below), False)):
        for edits in range(1, EDITS + 1):
            size = F.floor(band * CHARS_PER_EDIT / (edits + 1)).cast("int")
            for number in range(edits + 1):
                # Some segment is unchanged with one edit for each segment before it, and the rest behind it.
                most = min(number, edits - number)
                for shift in range(-most, most + 1):
                    start = -size if number == edits else number * size + 1 + shift
                    entries.append(F.when(F.least(band, F.lit(EDITS)) == edits, F.struct(
                        F.xxhash64(F.lit(number), band, F.substring(F.col("line"), start, size)).alias("key"),
                        F.lit(filed and shift == 0).alias("filed"))))
    return (lines.select("id", F.explode(F.array(*entries)).alias("entry")).filter("entry is not null")
            .select("entry.key", "id", "entry.filed"))


def _letter_counts(texts: DataFrame) -> DataFrame:
    """``id``, ``length`` and ``counts``: a hash for each pair of letter classes and how often their letters occur."""
    letters = F.split("line", "")

    def own(number: int) -> F.Column:
        return F.xxhash64(F.array_sort(F.filter(letters, lambda letter: F.ascii(letter) % CLASSES == number)))

    # Written, so that each class is hashed once and not once for each pair.
    hashed = written(texts.select(
        "id", F.length("line").alias("length"), F.array(*[own(k) for k in range(CLASSES)]).alias("classes")), "line-letters")
    return hashed.select("id", "length", F.array(*[
        F.xxhash64(F.lit(f"{one} {two}"), F.col("classes")[one], F.col("classes")[two])
        for one, two in itertools.combinations(range(CLASSES), 2)]).alias("counts"))


def _near(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of lines that are within the edit distance."""
    one = texts.select(F.col("id").alias("a"), F.col("line").alias("line_a"))
    two = texts.select(F.col("id").alias("b"), F.col("line").alias("line_b"))
    return (pairs.join(one, "a").join(two, "b")
            .filter(F.levenshtein("line_a", "line_b", EDITS).between(
                0, _edits(F.least(F.length("line_a"), F.length("line_b"))))).select("a", "b"))


def _shared(one: F.Column, two: F.Column) -> F.Column:
    """How many characters two texts share at the front."""
    def longer(length: F.Column, step: F.Column) -> F.Column:
        more = length + step
        return F.when((more <= F.least(F.length(one), F.length(two)))
                      & (F.substring(one, F.lit(1), more) == F.substring(two, F.lit(1), more)), more).otherwise(length)

    return F.aggregate(F.array(*[F.lit(1 << bit) for bit in range(29, -1, -1)]), F.lit(0), longer)


def _towards(text: F.Column, lead: F.Column, shared: F.Column) -> F.Column:
    """The texts that one edit at the first difference makes more like the lead."""
    head, letter = F.substring(text, F.lit(1), shared), F.substring(lead, shared + 1, F.lit(1))
    rest, behind = F.substring(text, shared + 1, F.length(text)), F.substring(text, shared + 2, F.length(text))
    return F.array(F.concat(head, letter, behind), F.concat(head, letter, rest), F.concat(head, behind))


def _leads(members: DataFrame, texts: DataFrame) -> DataFrame:
    """For each ``key`` the lines that share the longest beginnings (``ahead``) and ends (``astern``) with the others."""
    step = F.greatest(F.lit(1), F.shiftright(F.pow(F.lit(2), F.floor(F.log2(F.length("line")))).cast("int"), 5))
    sizes = F.sequence(step, F.length("line"), step)

    def part(back: bool, text: F.Column) -> F.Column:
        return F.struct(F.lit(back).alias("back"), F.xxhash64(text).alias("hash"))

    parts = members.select("key", "id", F.explode(F.concat(
        F.transform(sizes, lambda size: part(False, F.substring(F.col("line"), F.lit(1), size))),
        F.transform(sizes, lambda size: part(True, F.substring(F.col("line"), -size, size))))).alias("part"))
    common = parts.groupBy("key", "part").agg(F.count("*").alias("sharing"))
    shared = parts.join(common, ["key", "part"]).groupBy("key", "id", "part.back").agg(F.sum("sharing").alias("sharing"))
    most = F.struct("sharing", "id")
    leads = shared.groupBy("key").agg(F.max_by("id", F.when(~F.col("back"), most)).alias("first"),
                                      F.max_by("id", F.when(F.col("back"), most)).alias("last"))
    return (leads.join(texts.select(F.col("id").alias("first"), F.col("line").alias("ahead")), "first")
            .join(texts.select(F.col("id").alias("last"), F.col("line").alias("astern")), "last")
            .select("key", "ahead", "astern"))


def _divided(groups: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Divide groups (key, id, filed, component) by where their lines part from the leads.

    Returns the smaller groups, and rows (id, edits, text_id): hashes of texts that a line becomes
    by so many edits.  Two lines of a group that are near are in one smaller group, or one
    becomes the other, or both become the same text by one edit.
    """
    members = groups.join(texts, "id")
    compared = (members.join(_leads(members, texts), "key")
                .withColumn("front", _shared(F.col("line"), F.col("ahead"))))
    edited = compared.withColumn("edited", F.explode(F.concat(
        F.array(F.struct(F.lit(0).alias("edits"), F.col("line").alias("text"))),
        F.transform(_towards(F.col("line"), F.col("ahead"), F.col("front")),
                    lambda text: F.struct(F.lit(1).alias("edits"), text.alias("text"))))))
    edited = edited.select(
        "key", "id", "filed", "component", "front", "edited.edits", F.xxhash64("edited.text").alias("text_id"),
        F.reverse("edited.text").alias("text"), F.reverse("astern").alias("astern"))
    edited = edited.withColumn("back", _shared(F.col("text"), F.col("astern")))
    edited = written(edited.select(
        "key", "id", "filed", "component", "front", "back", "edits", "text_id",
        F.transform(_towards(F.col("text"), F.col("astern"), F.col("back")),
                    lambda text: F.xxhash64(F.reverse(text))).alias("next_ids")), "line-edits")
    member = ["id", "filed", "component"]
    smaller = (edited.filter("edits = 0").select(F.xxhash64("key", F.lit("front"), "front").alias("key"), *member)
               .union(edited.select(F.xxhash64("key", F.lit("back"), "back").alias("key"), *member)).distinct())
    reached = (edited.filter("edits > 0").select("id", "edits", "text_id")
               .union(edited.select("id", F.col("edits") + 1, F.explode("next_ids")))).distinct()
    return smaller, reached


def _meeting(reached: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of lines of which one becomes the other, or that become the same text by one edit."""
    lines = texts.select(F.col("id").alias("b"))
    direct = reached.select(F.col("id").alias("a"), F.col("text_id").alias("b")).join(lines, "b", "left_semi")
    # One edit each makes two, so these lines are all near each other, and one of them can stand for all.
    able = texts.filter(_edits(F.length("line")) == EDITS).select("id")
    halfway = reached.filter("edits = 1").join(able, "id", "left_semi")
    first = halfway.groupBy("text_id").agg(F.min("id").alias("b"), F.max("id").alias("high")).filter("b < high")
    shared = halfway.join(first, "text_id").select(F.col("id").alias("a"), "b")
    return direct.select("a", "b").union(shared).filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _near_groups(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """``node`` and ``component`` of lines that are linked by small edits."""
    lines = _lines(docs).filter(_edits(F.length("line")) > 0)
    total = firsts.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    often = firsts.filter((F.col("copies") > 1) & (F.col("copies") > FREQUENT * total)).select(
        F.col("id").alias("often"), "first")
    once = lines.join(F.broadcast(often), F.col("id") == F.col("often"), "left").filter(
        F.col("often").isNull() | (F.col("first") == F.struct("doc_id", "line_no")))
    key = W.partitionBy("key")
    met = written(_filed(once).select(
        "key", "id", "filed", F.min(F.when(F.col("filed"), F.col("id"))).over(key).alias("lead"),
        F.min("id").over(key).alias("low"), F.max("id").over(key).alias("high"))
        .filter(F.col("lead").isNotNull() & (F.col("low") < F.col("high"))).drop("low", "high"), "line-keys")

    involved = written(met.select("id").distinct(), "line-ids")
    texts = written(likely_in(lines.select("id", "line"), "likely", "id", involved)
                    .filter("likely").join(involved, "id", "left_semi").groupBy("id")
                    .agg(F.min("line").alias("line")), "line-texts")
    # First each line meets one of those that share a key.  Then those left apart meet if they
    # agree in the counts of some letters, too.
    led = met.filter(F.col("id") != F.col("lead")).select(F.col("id").alias("a"), F.col("lead").alias("b")).distinct()
    links = written(_near(led, texts), "line-links")
    placed = met.join(connected_components(links), F.col("id") == F.col("node"), "left").select(
        "key", "id", "filed", F.coalesce("component", "id").alias("component")).distinct()
    small, reached, before = [], [], None
    while True:
        sizes = placed.groupBy("key").agg(
            F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
        groups = written(placed.join(sizes.filter("low < high").select("key", "size"), "key"), "line-groups")
        small.append(groups.filter(F.col("size") <= LARGE).drop("size"))
        large = groups.filter(F.col("size") > LARGE).drop("size")
        left = large.count()
        if not left or before is not None and left >= before:  # what cannot be divided further meets in pairs, too
            small.append(large)
            break
        before = left
        placed, edited = _divided(large, texts)
        reached.append(edited)
    small = reduce(DataFrame.union, small).distinct()
    apart = (small.join(_letter_counts(texts.join(small, "id", "left_semi")), "id")
             .select("id", "filed", "component", "length", F.explode("counts").alias("count"), "key")
             .withColumn("key", F.xxhash64("key", "count")).drop("count"))
    apart = written(apart, "line-keys")
    one, two = apart.filter("filed").alias("one"), apart.alias("two")
    rest = (one.join(two, (F.col("one.key") == F.col("two.key"))
                     & (F.col("one.component") != F.col("two.component"))
                     & (F.abs(F.col("one.length") - F.col("two.length")) <= EDITS))
            .select(F.greatest("one.id", "two.id").alias("a"), F.least("one.id", "two.id").alias("b")))
    if reached:
        rest = rest.union(_meeting(reduce(DataFrame.union, reached), texts))
    return connected_components(links.union(written(_near(rest.distinct(), texts), "line-links")))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Keep the first of each group of equal or nearly equal lines.

    ``docs`` needs ``doc_id`` and ``text``.  Lines are parted by a line feed.  One is removed if
    it equals an earlier one, by ``doc_id`` and line number, or if it is linked to an earlier one
    through lines that differ by few edits: one for every 20 characters, and two at most.  Blank lines part paragraphs and stay, as does all other text.

    Returns one row per row: ``doc_id``, ``text``, ``n_lines`` and ``n_removed``.  A null text
    stays null and has no lines.  Rows with the same ``doc_id`` count as copies of one
    document, and rows without one are left as they are.
    """
    named = docs.select("doc_id", "text")
    places = written(_lines(named.filter(F.col("doc_id").isNotNull())).select(
        "doc_id", "line_no", "id", (_edits(F.length("line")) > 0).alias("long")), "line-places")
    firsts = written(places.groupBy("id", "long").agg(
        F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("copies")), "line-firsts")
    groups = _near_groups(named.filter(F.col("doc_id").isNotNull()), firsts.filter("long"))
    grouped = firsts.join(groups, F.col("id") == F.col("node"), "left").select(
        "id", "first", "copies", F.coalesce("component", "id").alias("component"), F.col("node").isNotNull().alias("near"))
    heads = grouped.filter("near").groupBy("component").agg(F.min("first").alias("head"))
    repeated = (grouped.filter("near or copies > 1").join(heads, "component", "left")
                .select("id", F.coalesce("head", "first").alias("head")))
    # Both tables of repeats grow with the documents, so they are merged and never broadcast.
    removed = written(places.join(repeated.hint("merge"), "id").filter(F.struct("doc_id", "line_no") != F.col("head"))
                      .groupBy("doc_id").agg(F.collect_set("line_no").alias("gone")), "line-removed")

    marked = likely_in(named, "likely", "doc_id", removed.select("doc_id"))
    joined = marked.filter("likely").join(removed.hint("merge"), "doc_id", "left").select("doc_id", "text", "gone")
    same = marked.filter("not likely").select("doc_id", "text", F.lit(None).cast("array<int>").alias("gone"))
    rows = joined.union(same).withColumn("lines", F.split("text", "\n"))
    lines = F.col("lines")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
    kept = F.array_join(F.transform(left, lambda number: lines[number]), "\n")
    return rows.select(
        "doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_removed"))
