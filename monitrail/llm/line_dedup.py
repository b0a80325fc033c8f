"""Fuzzy duplicates of lines: MinHash over character shingles, exact Jaccard check, union-find.

A line's MinHash signature holds, for each of a few fixed masks, the smallest of its shingles' hashes under
that mask: two lines agree there with a probability equal to their Jaccard similarity. Three places of the
signature form a band. Lines with an equal band meet in a bucket; buckets of the same lines count as one.
Every line is first compared with one central line, the one it meets in most buckets. Lines that are still in
different groups are then compared with the hubs of their buckets, and at last with all other lines there, so a
line that is near any other one of its bucket is found. These comparisons use small sketches, which prove most
pairs too far apart; only the texts of the others are compared, those of the closest lines of two groups first.
Lines whose exact Jaccard similarity is high enough are linked, and one line of every connected group stays.

Sketches are compared in every pair of lines of a bucket that are in different groups, in parts of a bounded size.
This takes time in proportion to the square of a bucket, but only likely pairs are stored.

All of it runs as built-in DataFrame functions. Lines go by a 64-bit hash of their text, so most of them are never
shuffled or stored: only the texts of lines that meet another one are. Two different lines out of a hundred
million have the same hash with a probability of 0.0003. A task holds the shingle hashes of two lines at a
time, some 30 bytes for each byte of the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monitrail.llm.buckets import split_large_buckets
from monitrail.llm.components import connected_components
from monitrail.llm.exact_dedup import member_filter, with_possible_repeat
from monitrail.session import materialize

# A band begins at each place of the signature. Lines at the threshold of 0.8 share one with probability 0.999.
# Neighbouring masks find the same shingles in short lines, so that these share bands as often as long ones.
PLACES = 16
BAND = (0, 1, 3)
SHINGLE = 9
# Shingles that are hashed in one row.
STRIDE = 8
# 64-bit words of a line's sketch: one for each value of a hash's first four bits.
WORDS = 16
# Hubs of a large bucket: lines that meet most others.
HUBS = 64
# Lines of a bucket that are compared with each other in one place.
LINES_PER_PART = 2000


def _shingles(line: str, size: int) -> Column:
    """The hashes of a line's shingles, repeats included."""
    starts = F.sequence(F.lit(1), F.greatest(F.octet_length(line) - size + 1, F.lit(1)))
    # The line is put into an array of one, so that its bytes are copied once and not for each shingle.
    data = F.array(F.col(line).cast("binary"))
    return F.flatten(F.transform(data, lambda d: F.transform(starts, lambda i: F.xxhash64(F.substring(d, i, F.lit(size))))))


def numbered_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """All lines that aren't blank by document and position; equal lines have the same number."""
    lines = docs.select(F.col(id_col).alias("_id"), F.posexplode(F.split(text_col, "\n")).alias("position", "line")).where("trim(line) <> ''")
    return lines.select("_id", "position", F.xxhash64("line").alias("number"), "line")


def banded(lines: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``(number, bucket)``: the hash of each band of a line. Rows that repeat a number count once."""
    data = lines.select("number", F.col("line").cast("binary").alias("data"))
    data = data.withColumn("last", F.greatest(F.length("data") - size + 1, F.lit(1)))
    starts = data.select("number", "data", "last", F.explode(F.sequence(F.lit(1), F.col("last"), F.lit(STRIDE))).alias("start"))
    # Beyond the end of a line its last shingle is taken again, which changes no minimum.
    shingles = [F.substring("data", F.least(F.col("start") + i, F.col("last")), F.lit(size)) for i in range(STRIDE)]
    hashes = starts.select("number", *(F.xxhash64(x).alias(f"h{i}") for i, x in enumerate(shingles)))
    masks = [F.lit(-(2**63) + i * (2**64 // PLACES)) for i in range(PLACES)]
    least = [F.min(F.least(*(F.col(f"h{i}").bitwiseXOR(mask) for i in range(STRIDE)))).alias(f"m{k}") for k, mask in enumerate(masks)]
    bands = [F.xxhash64(*(f"m{(k + i) % PLACES}" for i in BAND)) for k in range(PLACES)]
    return hashes.groupBy("number").agg(*least).select("number", F.explode(F.array_distinct(F.array(*bands))).alias("bucket"))


def shared_buckets(bands: DataFrame) -> DataFrame:
    """``(bucket, number, met)`` of the buckets that hold ``met`` lines, two or more; those with the same lines are one bucket."""
    here = Window.partitionBy("bucket")
    # Taken from the numbers as they are: a column computed for the window would be shuffled with every band.
    members = {"met": F.count("*"), "_all": F.bit_xor("number"), "_least": F.min("number"), "_most": F.max("number")}
    found = bands.select("number", *(m.over(here).alias(n) for n, m in members.items())).where("met > 1")
    return found.select(F.xxhash64(*members).alias("bucket"), "number", "met").distinct()


def _members(lines: DataFrame, numbers: DataFrame) -> DataFrame:
    """The ``lines`` whose number is in ``numbers``. Most others are left behind before any text is shuffled."""
    marks, blocks = member_filter(numbers, "number")
    return with_possible_repeat(lines.select("number", "line"), marks, blocks, "number", name="_met").where("_met").drop("_met")


def sketched(lines: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``(number, size, w0, w1, ...)``: how many distinct shingles a line has, and which bits an odd number of them hit.

    A shingle that only one of two lines has changes one bit, so their sketches differ in no more bits than the
    lines do in shingles.
    """
    hashes = lines.select("number", F.explode(F.array_distinct(_shingles("line", size))).alias("h"))
    word = F.shiftrightunsigned("h", 60)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("h").bitwiseAND(F.lit(63)).cast("int"))
    words = [F.bit_xor(F.when(word == i, bit).otherwise(F.lit(0).cast("long"))).alias(f"w{i}") for i in range(WORDS)]
    return hashes.groupBy("number").agg(F.count("*").alias("size"), *words)


def _near_pairs(pairs: DataFrame, lines: DataFrame, least_similarity: float, size: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of lines whose exact similarity is high enough."""
    pairs = materialize(pairs.select("a", "b"), "pairs-to-compare")
    x = _members(lines, pairs.select(F.col("a").alias("number")).distinct()).select(F.col("number").alias("a"), F.col("line").alias("x"))
    y = _members(lines, pairs.select(F.col("b").alias("number")).distinct()).select(F.col("number").alias("b"), F.col("line").alias("y"))
    shingles = [_shingles(line, size).alias(line) for line in ("x", "y")]
    both = pairs.join(x, "a").join(y, "b").select("a", "b", *shingles)
    counted = both.select("a", "b", F.size(F.array_intersect("x", "y")).alias("common"), F.size(F.array_union("x", "y")).alias("all"))
    # Written before it is used: else Spark would build the shingles anew for each use.
    counted = materialize(counted, "compared-lines")
    return counted.where(F.col("common") >= F.lit(least_similarity) * F.col("all")).select("a", "b")


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``number``, ``group``) after more ``links``. The groups so far stand for all links that made them."""
    links = links.unionByName(groups.select(F.col("number").alias("a"), F.col("group").alias("b")))
    return connected_components(links).select(F.col("node").alias("number"), F.col("component").alias("group"))


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``pairs`` whose lines are in different groups."""
    ends = {end: groups.select(F.col("number").alias(end), F.col("group").alias(f"{end}_group")) for end in ("a", "b")}
    found = pairs.select("a", "b").join(ends["a"], "a", "left").join(ends["b"], "b", "left")
    return found.where(F.coalesce("a_group", "a") != F.coalesce("b_group", "b")).select("a", "b")


def _open_buckets(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``shared`` whose bucket holds lines of several groups, with their ``group``."""
    here = Window.partitionBy("bucket")
    grouped = shared.join(groups, "number", "left").withColumn("group", F.coalesce("group", "number"))
    spread = grouped.withColumn("_least", F.min("group").over(here)).withColumn("_most", F.max("group").over(here))
    return materialize(spread.where("_least < _most").drop("_least", "_most"), "open-buckets")


def _likely_pairs(left: DataFrame, sketches: DataFrame, least_similarity: float, hubs_only: bool) -> DataFrame:
    """Pairs of lines that share a bucket but no group, without those whose sketches prove that they aren't near.

    With ``hubs_only`` one line of each pair is a hub of the bucket. ``distance`` tells which pairs are likely to be closest.
    """
    # Columns that can't be null keep the code of the comparison short enough to be compiled.
    whole = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("number", "group", "size", *(f"w{i}" for i in range(WORDS)))]
    parts = left.join(sketches, "number").select("bucket", "hub", *whole)
    keys = ["bucket"]
    apart = F.col("one.group") != F.col("other.group")
    if not hubs_only:
        parts = split_large_buckets(parts, ["bucket"], "number", LINES_PER_PART)
        keys += ["_first", "_second"]
        once = (F.col("one._part") != F.col("other._part")) | (F.col("one._first") == F.col("one._second"))
        apart = apart & once & (F.col("one.number") < F.col("other.number"))
    one, other = parts.alias("one"), (parts.where("hub") if hubs_only else parts).alias("other")
    differing = sum((F.bit_count(F.col(f"one.w{i}").bitwiseXOR(F.col(f"other.w{i}"))) for i in range(WORDS)), F.lit(0))
    sizes = F.col("one.size") + F.col("other.size")
    most = sizes * F.lit((1 - least_similarity) / (1 + least_similarity) + 1e-9)
    near = apart & (F.abs(F.col("one.size") - F.col("other.size")) <= most) & (differing <= most)
    for key in keys:
        near = (F.col(f"one.{key}") == F.col(f"other.{key}")) & near
    ends = [f(F.col("one.number"), F.col("other.number")).alias(n) for f, n in ((F.least, "a"), (F.greatest, "b"))]
    groups = [f(F.col("one.group"), F.col("other.group")).alias(n) for f, n in ((F.least, "g"), (F.greatest, "h"))]
    return materialize(one.join(other, near).select(*ends, *groups, (differing / sizes).alias("distance")).distinct(), "line-pairs")


def near_lines(lines: DataFrame, least_similarity: float = 0.8, size: int = SHINGLE) -> DataFrame:
    """``(number, group)`` of the lines that are near another one; ``group`` is the smallest number of their group.

    ``lines`` has the columns ``number`` and ``line``; equal lines share a number and may be repeated.
    """
    # Most buckets hold one line; they and the lines that meet no other are left behind here.
    shared = materialize(shared_buckets(banded(lines, size)), "shared-buckets")
    meets = materialize(shared.groupBy("number").agg(F.sum("met").alias("meets")), "met-numbers")
    texts = materialize(_members(lines, meets).groupBy("number").agg(F.first("line").alias("line")), "met-lines")

    # Each line is compared with one central line: the one it meets in most buckets.
    central = F.struct("meets", "number")
    turn = F.pmod(F.xxhash64("number"), F.lit(HUBS))
    shared = shared.join(meets, "number").select(
        "bucket", "number", F.max(central).over(Window.partitionBy("bucket"))["number"].alias("first"),
        (F.max(central).over(Window.partitionBy("bucket", turn))["number"] == F.col("number")).alias("hub"),
    )
    shared = materialize(shared, "line-hubs")
    met = shared.where("number <> first").groupBy("number", "first").count()
    nearest = met.groupBy(F.col("number").alias("a")).agg(F.max(F.struct("count", "first"))["first"].alias("b"))
    near = _near_pairs(nearest, texts, least_similarity, size)
    groups = _joined(near.select(F.col("a").alias("number"), F.col("a").alias("group")).limit(0), near)

    # Then lines of different groups are compared, first with the hubs of their buckets and at last with all others.
    left = _open_buckets(shared.select("bucket", "number", "hub"), groups)
    sketches = materialize(sketched(texts.join(left, "number", "left_semi"), size), "line-sketches")
    for hubs_only in (True, False):
        pairs = _likely_pairs(left, sketches, least_similarity, hubs_only)
        # The closest lines of two groups come first: once they are linked, the others needn't be compared.
        closest = pairs.groupBy("g", "h").agg(F.min(F.struct("distance", "a", "b")).alias("pair")).select("pair.a", "pair.b")
        groups = _joined(groups, _near_pairs(closest, texts, least_similarity, size))
        if hubs_only:
            left = _open_buckets(left.drop("group"), groups)
    rest = _apart(pairs, groups).join(closest, ["a", "b"], "left_anti")
    return _joined(groups, _near_pairs(rest, texts, least_similarity, size))


def repeated_lines(
    docs: DataFrame, least_similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each line that isn't blank: the id, ``position`` in its text and ``kept``.

    Of each group of equal or nearly equal lines the first by id and position is kept; null ids come
    last. Lines shorter than a shingle are duplicates only when they are equal. Rows that repeat an
    id are documents of their own, and keep their line together. Null and empty texts have no rows.
    """
    lines = numbered_lines(docs, id_col, text_col)
    near = near_lines(lines.select("number", "line"), least_similarity)
    grouped = materialize(
        lines.select("_id", "position", "number").join(near, "number", "left").select("_id", "position", F.coalesce("group", "number").alias("group")),
        "line-groups",
    )
    place = F.struct(F.col("_id").isNull().alias("no_id"), "_id", "position")
    firsts = materialize(grouped.groupBy("group").agg(F.min(place).alias("first")), "first-lines")
    return grouped.join(firsts, "group").select(F.col("_id").alias(id_col), "position", (place == F.col("first")).alias("kept"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the lines that are not kept taken out of the text; blank lines stay."""
    gone = repeated_lines(docs, id_col=id_col, text_col=text_col, **options).where("NOT kept")
    removed = gone.groupBy(F.col(id_col).alias("id")).agg(F.collect_set("position").alias("gone"))
    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.col(id_col).alias("key"), F.split(text_col, "\n").alias("lines"))
    joined = whole.join(removed, F.col("key").eqNullSafe(F.col("id")), "left")
    left = F.concat_ws("\n", F.filter("lines", lambda _, i: ~F.array_contains("gone", i)))
    text = F.when(F.col("gone").isNull(), F.col("doc")[text_col]).otherwise(left)
    return joined.select(*(text.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns))
