"""Find lines that repeat earlier lines, exactly or but for one edit.

An edit replaces, adds or removes one character, or one whole word in lines of ten words
and more, so that longer lines may differ by more characters.  All in Spark's own
functions.  One edit leaves two segments of a line as they were: what stands before the
stretch it lies in, and what stands after.  Lines are indexed by both segments together
with their length, once for each stretch, and probed as lines one unit longer as well.
An index entry links its lines to the smallest of them; a banded bit-parallel edit
distance confirms each link.  Lines of an entry that this leaves apart meet once more on
their text without one unit of the stretch, so that no two lines one edit apart are
missed, however many share an entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharelens.llm.expressions import let
from sharelens.llm.storage import stored
from sharelens.operators.components import connected
from sharelens.session import FEW_ROWS, gathered

EDITS = 1
#: What separates the units that an edit changes.
CHARACTERS, WORDS = "", " "
#: Lines with fewer units only repeat exactly.
LEAST = {CHARACTERS: 20, WORDS: 10}
#: Stretches that a line is cut into; one of fewer than SHORT characters gets more, lest its segments be too common.
PARTS, SHORT_PARTS, SHORT = 2, 4, 60
#: Index slots of a line: the unit, how many units less the lines have that it is compared with, and the stretch.
SLOTS = [(unit, less, part) for unit, parts in ((CHARACTERS, SHORT_PARTS), (WORDS, PARTS)) for less in range(EDITS + 1) for part in range(parts)]
#: Units that are left out one by one; a longer stretch is halved first.
FEW = 4


def stretch(unit: str, size: Column, part: Column | int) -> tuple[Column, Column]:
    """Where a stretch of a line of ``size`` units begins and ends; null for a stretch that such a line lacks."""
    parts = F.when(size < SHORT, SHORT_PARTS).otherwise(PARTS) if unit == CHARACTERS else F.lit(PARTS)
    there = (size >= LEAST[unit]) & (F.lit(part) < parts)
    return tuple(F.when(there, F.floor(size * at / parts).cast("int")) for at in (F.lit(part), F.lit(part) + 1))


def segment_keys(line: Column, lengths: dict[str, Column]) -> list[Column]:
    """Index key of a line for each slot; null where it has none."""
    keys = []
    for unit, less, part in SLOTS:
        size = lengths[unit] - less
        start, end = stretch(unit, size, part)
        if unit == CHARACTERS:
            kept = F.left(line, start), F.right(line, size - end)
        else:
            kept = F.call_function("substring_index", line, F.lit(unit), start), F.call_function("substring_index", line, F.lit(unit), end - size)
        keys.append(F.when(start.isNotNull(), F.xxhash64(F.lit(unit), size, F.lit(part), *kept)))
    return keys


def within_edits(a: Column, b: Column, edits: int = EDITS, unit: str = CHARACTERS) -> Column:
    """Whether two texts are at most ``edits`` insertions, deletions or replacements of units apart.

    Bit d of state e says that the units read of ``a`` can be matched with ``edits``
    fewer and d more of ``b``, at the cost of e edits.
    """
    inside = (1 << 2 * edits + 1) - 1
    start = F.struct(*[F.lit(sum(1 << edits + d for d in range(e + 1))).alias(f"s{e}") for e in range(edits + 1)])

    def compare(x: Column, y: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            same = sum((F.when(F.get(x, i) == F.get(y, i + d - edits), 1 << d).otherwise(0) for d in range(2 * edits + 1)), F.lit(0))
            new = [state["s0"].bitwiseAND(same)]
            for e in range(1, edits + 1):
                old = state[f"s{e - 1}"]
                new.append(state[f"s{e}"].bitwiseAND(same).bitwiseOR(old).bitwiseOR(F.shiftright(old, 1))
                           .bitwiseOR(F.shiftleft(new[-1], 1)).bitwiseAND(F.lit(inside)))
            return F.struct(*[s.alias(f"s{e}") for e, s in enumerate(new)])

        steps = F.when(F.size(x) > 0, F.sequence(F.lit(0), F.size(x) - 1)).otherwise(F.array().cast("array<int>"))
        ends = F.pow(F.lit(2), F.size(y) - F.size(x) + edits).cast("int")
        return F.aggregate(steps, start, step, lambda s: s[f"s{edits}"].bitwiseAND(ends) != 0)

    near = F.abs(count(a, unit) - count(b, unit)) <= edits
    return F.when(near, let(F.split(a, unit), lambda x: let(F.split(b, unit), lambda y: compare(x, y)))).otherwise(False)


def count(text: Column | str, unit: str) -> Column:
    return F.length(text) if unit == CHARACTERS else F.size(F.split(text, unit))


def alike(a: Column, b: Column) -> Column:
    """Whether two different lines are one edit apart."""
    wordy = F.least(count(a, WORDS), count(b, WORDS)) >= LEAST[WORDS]
    return (wordy & within_edits(a, b, unit=WORDS)) | within_edits(a, b)


def of_several_classes(rows: DataFrame, group: str) -> DataFrame:
    """Rows of the groups whose lines may link classes: they are of several, and one has no unit too many."""
    groups = rows.groupBy(group).agg(F.min("class").alias("low"), F.max("class").alias("high"), F.min("less").alias("least"))
    return rows.join(groups.where("low < high and least = 0").select(group), group)


def links_at_one_place(members: DataFrame, unit: str) -> DataFrame:
    """Links a, b that join the classes of an index entry's lines (key, slot, less, id, class, line) which are one edit apart.

    An edit lies in one half of the stretch and leaves the other as it was.  So lines meet
    again on each half, and those of several classes go on with the half that is left,
    until that has few units.  Replaced units leave lines that are equal without them, and
    at the same place; a line with one unit more is equal without it to the shorter one as
    it stands.  Lines are dealt out evenly before each step, since an entry may hold most
    of them.
    """
    def cut(units: Column, start: Column | int, n: Column | int) -> Column:
        start, n = F.lit(start) + 1, F.lit(n)
        return F.substring(units, start, n) if unit == CHARACTERS else F.slice(units, start, n)

    n, less, units = F.col("n"), F.col("less"), F.col("units")
    start, end = stretch(unit, count("line", unit) - less, F.get(F.array(*[F.lit(slot[2]) for slot in SLOTS]), F.col("slot")))
    lines = members.withColumns({"start": start, "n": end - start, "units": F.col("line") if unit == CHARACTERS else F.split("line", unit)}) \
        .select(F.col("key").alias("around"), "id", "class", "less", "n", cut(units, F.col("start"), n + less).alias("units"))

    def half(start: Column | int, size: Column, kept: Column) -> Column:
        return F.struct(F.xxhash64("around", F.lit(start) > 0, kept).alias("around"), size.alias("n"), cut(units, start, size + less).alias("units"))

    middle = F.floor(n / 2).cast("int")
    halves = F.array(half(0, middle, cut(units, middle + less, n - middle)), half(middle, n - middle, cut(units, 0, middle)))
    short, long = lines.where(n <= FEW), lines.where(n > FEW)
    while rows := long.count():
        long = gathered(long, rows) if rows <= FEW_ROWS else long.repartition("around", "id")
        met = stored(of_several_classes(long.select("id", "class", "less", F.inline(halves)), "around"), "line-halves")
        short, long = short.unionByName(met.where(n <= FEW)), met.where(n > FEW)

    def without(i: Column) -> Column:
        rest = F.concat(cut(units, 0, i), cut(units, i + 1, n + less - i - 1))
        return F.xxhash64("around", F.when(less == 0, i + 1).otherwise(0), rest)

    whole = F.when(less == 0, F.array(F.xxhash64("around", F.lit(0), "units"))).otherwise(F.array().cast("array<bigint>"))
    spots = F.array_distinct(F.concat(whole, F.transform(F.sequence(F.lit(0), n + less - 1), without)))
    met = short.select("id", "less", F.explode(spots).alias("spot"))
    hubs = met.groupBy("spot").agg(F.min(F.when(less == 0, F.col("id"))).alias("a"), F.count("*").alias("n")).where("a is not null and n > 1")
    return met.join(hubs.select("spot", "a"), "spot").where("id <> a").select("a", F.col("id").alias("b")).distinct()


def members_apart(entries: DataFrame, classes: DataFrame, unit: str) -> DataFrame:
    """Lines of the index entries for edits of ``unit`` that may still link classes."""
    slots = [i for i, slot in enumerate(SLOTS) if slot[0] == unit]
    crowded = entries.where((F.col("members") > 2) & F.col("slot").isin(slots)).join(classes, "id", "left") \
        .select("key", "slot", F.get(F.array(*[F.lit(slot[1]) for slot in SLOTS]), F.col("slot")).alias("less"), "id", F.coalesce("class", "id").alias("class"))
    return stored(of_several_classes(crowded, "key"), "lines-apart")


def repeated_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id, n_lines, repeated``: the numbers (from 0) of each text's lines that repeat an earlier line.

    Lines are parted by line feeds and compared without the blanks around them; of all
    lines alike, directly or through others, the first in the order of doc_id and place
    stays.  Blank lines repeat nothing.  Null texts have no lines.  doc_id must be a
    unique integer.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    line = F.trim("line")
    keys = [f"k{i}" for i in range(len(SLOTS))]
    lengths = {CHARACTERS: F.col("length"), WORDS: F.col("words")}
    lines = stored(docs.select("doc_id", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line"))
                   .select("doc_id", "line_no", F.when(line != "", F.xxhash64(line)).alias("id")), "lines")
    place = F.struct("doc_id", "line_no")

    # Keys are made from the texts once more, as they would take more room than the lines' numbers.
    kinds = docs.select(F.explode(F.split("text", "\n")).alias("line")).select(line.alias("line")) \
        .select("line", count("line", CHARACTERS).alias("length"), count("line", WORDS).alias("words")) \
        .where((F.col("length") >= LEAST[CHARACTERS]) | (F.col("words") >= LEAST[WORDS])) \
        .select(F.xxhash64("line").alias("id"), *[k.alias(n) for n, k in zip(keys, segment_keys(F.col("line"), lengths))]) \
        .groupBy("id").agg(*[F.first(k).alias(k) for k in keys])
    indexed = kinds.select("id", F.posexplode(F.array(*keys)).alias("slot", "key")).where("key is not null")
    centres = indexed.groupBy("key").agg(F.min("id").alias("a"), F.count("*").alias("members")).where("members > 1")
    entries = stored(indexed.join(centres, "key").select("key", "slot", "id", "a", "members"), "line-entries")
    pairs = entries.where("id <> a").select("a", F.col("id").alias("b")).distinct()

    # The texts of the lines in question, from one document that holds each.
    asked = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct() \
        .join(lines.groupBy("id").agg(F.min("doc_id").alias("doc_id")), "id") \
        .groupBy("doc_id").agg(F.collect_set("id").alias("ids"))
    texts = stored(docs.join(asked, "doc_id").select("ids", F.explode(F.split("text", "\n")).alias("line"))
                   .select("ids", line.alias("line")).where(F.array_contains("ids", F.xxhash64("line")))
                   .select(F.xxhash64("line").alias("id"), "line"), "line-texts").dropDuplicates(["id"])
    links = pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b") \
        .where(alike(F.col("line_a"), F.col("line_b"))).select("a", "b")

    classes = connected(links).toDF("id", "class")
    for unit in (WORDS, CHARACTERS):
        members = members_apart(entries, classes, unit)
        if not members.isEmpty():
            found = links_at_one_place(members.join(texts, "id"), unit)
            classes = connected(classes.toDF("a", "b").union(found)).toDF("id", "class")
    named = lines.where("id is not null").groupBy("id").agg(F.min(place).alias("first")) \
        .join(classes, "id", "left").select("id", F.coalesce("class", "id").alias("class"), "first")
    firsts = named.join(named.groupBy("class").agg(F.min("first").alias("kept")), "class").select("id", "kept")
    return lines.select("doc_id", "line_no", "id").join(firsts, "id", "left") \
        .groupBy("doc_id").agg(F.count("line_no").alias("n_lines"), F.sort_array(F.collect_list(F.when(place != F.col("kept"), F.col("line_no")))).alias("repeated"))


def drop_repeated_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents without their repeated lines; a text of which nothing is left goes."""
    found = repeated_lines(docs, text).where(F.size("repeated") > 0).select("doc_id", "repeated")
    left = let(F.split(text, "\n"), lambda lines: F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("repeated", i)), "\n"))
    return docs.join(found, "doc_id", "left").withColumn(text, F.when(F.col("repeated").isNull(), F.col(text)).otherwise(left)) \
        .where(F.col("repeated").isNull() | (F.trim(text) != "")).select(docs.columns)
