"""Groups of documents whose sets of word shingles overlap by three quarters or more, exactly.

Only groups are asked for, so what is known about one set answers for the sets like it:

1. Equal sets are one set; the document with the smallest key stands for them.
2. All sets order their shingles alike: by hash, the corpus's most common ones last.  Two
   sets that link share a shingle among the first quarter of each, so only those are
   indexed.  An index list names the sets that hold a shingle there, by size.
3. Every set is compared with the set that leads most of its lists, among those that it can
   link with.  A set that links takes over the group of its leader.
4. Sets that share several lists with a leader form a family, such as the edited copies of one
   text.  A large family isn't compared pair by pair, since its pairs grow with its square.
   Its sets are written as differences from a common centre, and what two sets share follows
   from the differences they share (:func:`_links_within_families`).
5. Lists are walked again for pairs of different families and groups, in blocks of similar size;
   blocks whose sizes rule out a link are skipped.  The number of lists two sets share bounds
   their overlap, and the pairs that can still link are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilens.llm.components import components, saved
from taxilens.llm.texts import shingle_sets, slices

#: So many of the most common shingles are put last.  Any number gives the same groups.
COMMON_SHINGLES = 500_000
#: A task counts shingles of about this many at a time.
COUNTED_AT_ONCE = 1_000_000
#: Families of so many sets are described by a centre.  Any number gives the same groups.
LARGE_FAMILY = 16
#: A centre is drawn from about so many sets of its family.  Any sets give the same groups.
CENTRE_SETS = 400
#: Bits of the filter that keeps texts without a candidate out of the comparison's shuffle.
FILTER_BITS = 1 << 23


def _first_quarter(size: int) -> int:
    """How many shingles of a set are indexed."""
    return size - (3 * size + 3) // 4 + 1


def _beyond(n: str) -> Column:
    """How many shingles of a set are not indexed."""
    return F.floor((3 * F.col(n) + 3) / 4) - 1


def _linked(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= 75 * (len(a) + len(b) - shared) and shared > 0


def common_shingles(docs: DataFrame) -> np.ndarray:
    """The shingles that most documents share, counted where a task meets them more than once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        sets: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            found, count = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
            more = count > 1
            sets.clear()
            seen.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(found[more].view(np.int64)), pa.array(count[more].astype(np.int64))], ["shingle", "n"]
            )

        for batch in batches:
            for part in slices(batch):
                for found in shingle_sets(part.column("text").to_pylist()):
                    if (digest := hashlib.blake2b(found.tobytes(), digest_size=16).digest()) not in seen:
                        seen.add(digest)
                        sets.append(found)
                if sum(map(len, sets)) > COUNTED_AT_ONCE:
                    yield counted()
        yield counted()

    counts = saved(
        docs.sparkSession,
        docs.select("text").mapInArrow(run, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n")).where("n >= 8"),
        "common",
    )
    # How often a shingle must occur for at most COMMON_SHINGLES to do so.
    capped = counts.groupBy(F.least("n", F.lit(1_000_000)).alias("n")).count().orderBy(F.desc("n"))
    total, least = 0, 8
    for row in capped.toLocalIterator():
        total += row["count"]
        if total > COMMON_SHINGLES:
            least = row["n"] + 1
            break
    top = counts.where(F.col("n") >= least).select("shingle").toPandas()["shingle"]
    return np.sort(top.to_numpy(np.int64).view(np.uint64))


def set_digests(docs: DataFrame) -> DataFrame:
    """``id``, ``n`` (distinct shingles) and ``digest`` of each set; no digest without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("text").to_pylist())
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary())], ["id", "n", "digest"]
                )

    return docs.mapInArrow(run, f"id {dict(docs.dtypes)['id']}, n bigint, digest binary")


def _indexed(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """``digest``, ``id``, ``n`` and the indexed shingles of every set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows: list[list] = [[], [], [], []]
                for name, found in zip(part.column("id").to_pylist(), shingle_sets(part.column("text").to_pylist())):
                    if name is None or not len(found):
                        continue
                    if len(common):
                        last = common[np.minimum(np.searchsorted(common, found), len(common) - 1)] == found
                        ordered = np.concatenate([found[~last], found[last]])
                    else:
                        ordered = found
                    digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                    for column, value in zip(rows, (digest, name, len(found), ordered[: _first_quarter(len(found))].view(np.int64))):
                        column.append(value)
                types = (pa.binary(), part.schema.field("id").type, pa.int64(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(list(map(pa.array, rows, types)), ["digest", "id", "n", "shingles"])

    return docs.mapInArrow(run, f"digest binary, id {dict(docs.dtypes)['id']}, n bigint, shingles array<bigint>")


def _looked_up(docs: DataFrame, ids: DataFrame, how: str, key: str = "id") -> DataFrame:
    """The rows of ``docs`` whose key may occur in ``ids`` (``left_semi``), or those whose key surely doesn't (``left_anti``).

    A filter of a fixed number of bits, set by hashes of ids, tells them apart without a shuffle.  The bits are looked up by
    a join, so that a task that goes on to read the texts needs one Python process only.
    """

    def place(of: Column) -> Column:
        return F.floor(F.pmod(F.xxhash64(of), F.lit(FILTER_BITS)) / 64)

    def mask(of: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(of), F.lit(64)).cast("int"))

    words = ids.select(place(ids["id"]).alias("place"), mask(ids["id"]).alias("mask")).groupBy("place").agg(F.bit_or("mask").alias("bits"))
    may_occur = (place(docs[key]) == words["place"]) & (mask(docs[key]).bitwiseAND(words["bits"]) != 0) & docs[key].isNotNull()
    return docs.join(F.broadcast(words), may_occur, how)


def _without(docs: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of ``docs`` whose key isn't in ``ids``; only those that may be in it are shuffled."""
    unsure = _looked_up(docs, ids, "left_semi", key)
    return _looked_up(docs, ids, "left_anti", key).union(unsure.join(ids, unsure[key] == ids["id"], "left_anti"))


def linked_pairs(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts link, found by comparing their whole sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                right = part.column("text_b").to_pylist()
                distinct = dict.fromkeys(right)  # a leader's text stands in many rows
                distinct = dict(zip(distinct, shingle_sets(list(distinct))))
                left = shingle_sets(part.column("text_a").to_pylist())
                keep = [_linked(a, distinct[b]) for a, b in zip(left, right)]
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = _looked_up(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")), "left_semi")
    rows = (
        pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
    )
    kind = dict(pairs.dtypes)["a"]
    return rows.mapInArrow(run, f"a {kind}, b {kind}")


def _families(spark: SparkSession, shared: DataFrame) -> DataFrame:
    """``id, family, size`` of the sets in large families, from the lists that sets share with leaders."""
    indexed = F.col("n") - F.floor((3 * F.col("n") + 3) / 4) + 1
    close = shared.where((F.col("shared") >= 2) & (16 * F.col("shared") >= indexed))
    found = saved(spark, components(spark, close.select(F.col("id").alias("a"), F.col("leader").alias("b"))), "families")
    large = found.groupBy("component").agg(F.count("*").alias("size")).where(F.col("size") >= LARGE_FAMILY)
    return saved(spark, found.join(large, "component").select(F.col("node").alias("id"), F.col("component").alias("family"), "size"), "families")


def _shingles_of(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``members`` (with ``id``) and the sorted shingles of each."""
    others = [name for name in members.columns if name != "id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = [found.view(np.int64) for found in shingle_sets(part.column("text").to_pylist())]
                yield part.select(["id", *others]).append_column("shingles", pa.array(sets, pa.list_(pa.int64())))

    kinds = dict(members.dtypes)
    rows = members.join(_looked_up(docs, members.select("id"), "left_semi"), "id").select("id", *others, "text")
    return rows.mapInArrow(run, ", ".join(f"{name} {kinds[name]}" for name in ["id", *others]) + ", shingles array<bigint>")


def _with_each(members: DataFrame, of_family: DataFrame) -> DataFrame:
    """Join one row a family to its members, in parts of some hundred members, so that no task gets a whole family."""
    parts = F.ceil(F.col("size") / 500)
    dealt = members.withColumn("part", F.pmod(F.xxhash64("id"), parts))
    sizes = members.groupBy("family").agg(F.first(parts).alias("parts"))
    copies = of_family.join(sizes, "family").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    return dealt.join(copies, ["family", "part"]).drop("part")


def _links_within_families(spark: SparkSession, docs: DataFrame, families: DataFrame, groups: DataFrame) -> DataFrame:
    """Links that join the groups of each large family as all its links would.

    Let C be any set, and let a set A lack a- of its shingles and add a+ others.  With
    w(A) = 4 a- + 3 a+, two sets link exactly if w(A) + w(B) <= |C| + 7 s, where s is the number
    of differences they share.  So every set is compared with the one of smallest w first.
    Sets of different groups then share a difference in any link, and mostly many.  Ordered
    alike, additions first, two such sets meet among the first of their differences: mostly
    among additions, which few sets of a family share.
    """
    drawn = families.where(F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / CENTRE_SETS)) == 0)
    drawn = _shingles_of(docs, drawn.select("id", "family"))
    # A set counts by a shingle that can't occur, so that one pass gives both the sets and their shingles.
    counts = drawn.select("family", F.explode(F.concat(F.array(F.lit(None).cast("bigint")), "shingles")).alias("shingle"))
    counts = saved(spark, counts.groupBy("family", "shingle").agg(F.count("*").alias("n")), "centres")
    sets = counts.where("shingle IS NULL").select("family", F.col("n").alias("sets"))
    most = counts.where("shingle IS NOT NULL").join(sets, "family").where("2 * n > sets")
    centres = most.groupBy("family").agg(F.collect_list("shingle").alias("centre"))
    centres = families.select("family").distinct().join(centres, "family", "left").withColumn("centre", F.coalesce("centre", F.array().cast("array<bigint>")))

    # Differences, additions first, each kind by hash; what a set lacks is written as its complement.
    added, lacking = F.array_except("shingles", "centre"), F.array_except("centre", "shingles")
    weight = 4 * F.size("lacking") + 3 * F.size("added")
    members = saved(
        spark,
        _with_each(_shingles_of(docs, families), centres)
        .select("id", "family", "size", F.size("centre").alias("c"), F.size("shingles").alias("n"), F.array_sort(added).alias("added"), F.array_sort(lacking).alias("lacking"))
        .select("id", "family", "size", "c", "n", weight.alias("w"), F.concat("added", F.transform("lacking", F.bitwise_not)).alias("differences"))
        .distinct(),
        "differences",
    )

    def linked(w: str, differences: str) -> Column:
        shared = F.size(F.array_intersect("differences", differences))
        return F.col("w") + F.col(w) <= F.col("c") + 7 * shared

    nearest = members.groupBy("family").agg(F.min_by(F.struct("id", "w", "differences"), F.struct("w", "id")).alias("nearest"))
    to_nearest = _with_each(members, nearest).where(linked("nearest.w", "nearest.differences")).select(F.col("id").alias("a"), F.col("nearest.id").alias("b"))
    known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    first_links = saved(spark, known.union(to_nearest), "links")
    groups = saved(spark, components(spark, first_links), "groups")

    # The least w that a set of another group can have, and with it the least number of differences to share.
    grouped = saved(
        spark,
        members.join(groups, members["id"] == groups["node"], "left").select(members["*"], F.coalesce("component", "id").alias("group")),
        "grouped",
    )
    least = grouped.groupBy("family", "group").agg(F.min("w").alias("w"))
    best = least.groupBy("family").agg(F.min(F.struct("w", "group")).alias("best"))
    others = least.join(best, "family").where("group != best.group").groupBy("family", "best").agg(F.min("w").alias("next_w"))
    needed = F.greatest(F.ceil((F.col("w") + F.when(F.col("group") == F.col("best.group"), F.col("next_w")).otherwise(F.col("best.w")) - F.col("c")) / 7), F.lit(1))
    indexed = (
        _with_each(grouped, others)
        .withColumn("kept", F.size("differences") - needed + 1)
        .where("kept > 0")
        .withColumn("all", F.size("differences"))
        .select("family", "id", "group", "n", "w", "c", "all", F.posexplode(F.slice("differences", F.lit(1), F.col("kept").cast("int"))).alias("at", "difference"))
        .withColumn("rest", F.col("all") - F.col("at"))
        .drop("all", "at")
    )
    indexed = saved(spark, indexed, "index")
    carried = ("id", "group", "n", "w", "c", "rest")
    one, other = (indexed.select("family", "difference", *(F.col(name).alias(f"{name}_{side}") for name in carried)) for side in "ab")
    # The first difference that two sets share leaves room for all the others: lists are skipped by position.
    met = (
        one.join(other, ["family", "difference"])
        .where("id_a < id_b AND group_a != group_b AND 3 * n_a <= 4 * n_b AND 3 * n_b <= 4 * n_a")
        .where("w_a + w_b <= c_a + 7 * least(rest_a, rest_b)")
        .select("id_a", "id_b")
        .distinct()
    )
    left = grouped.select(F.col("id").alias("id_a"), "c", "w", "differences")
    right = grouped.select(F.col("id").alias("id_b"), F.col("w").alias("w_b"), F.col("differences").alias("differences_b"))
    rest = met.join(left, "id_a").join(right, "id_b").where(linked("w_b", "differences_b"))
    return first_links.union(rest.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))


def _of_two_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose sets don't belong to one group yet."""
    of_a = groups.select(F.col("node").alias("a"), F.col("component").alias("group_a"))
    of_b = groups.select(F.col("node").alias("b"), F.col("component").alias("group_b"))
    joined = pairs.join(of_a, "a", "left").join(of_b, "b", "left")
    return joined.where("coalesce(group_a, a) != coalesce(group_b, b)").select(*pairs.columns)


def near_copy_groups(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, ``n_shingles`` and ``component_id``.

    Documents link when their sets of five-word shingles have a Jaccard similarity of 0.75 or
    more; a text of fewer words is one shingle, and one without words or a null text links
    with nothing.  ``component_id`` is the smallest key reachable by links, the document's own
    included.  A null key keeps its row and has no component.  Rows that share a key count as
    one document.  Other columns are not read.
    """
    docs = docs.select(docs[key].alias("id"), docs[text].alias("text"))
    members = saved(spark, set_digests(docs), "sets")

    # One indexed set for each digest, and its lists of two sets or more.
    sets = _indexed(docs, common_shingles(docs)).groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("shingles").alias("shingles")
    )
    same = Window.partitionBy("shingle")
    lists = saved(
        spark,
        sets.select("id", "n", F.explode("shingles").alias("shingle"))
        .select("*", F.count("*").over(same).alias("length"), F.min(F.struct("n", "id")).over(same).alias("leader"))
        .where("length > 1")
        .select("shingle", "id", "n", F.col("leader.id").alias("leader"), F.col("leader.n").alias("leader_n")),
        "lists",
    )

    # Every set against the leader of most of its lists, of those that their sizes and these lists let it link with.
    # Links that this leaves out are found below, where all lists that two sets share count.
    shared = saved(spark, lists.where("id != leader").groupBy("id", "n", "leader", "leader_n").agg(F.count("*").alias("shared")), "shared")
    able = (3 * F.col("n") <= 4 * F.col("leader_n")) & (7 * (F.col("shared") + _beyond("n")) >= 3 * (F.col("n") + F.col("leader_n")))
    best = shared.where(able).groupBy("id").agg(F.max(F.struct("shared", "leader")).alias("best"))
    led = saved(spark, best.select(F.col("id").alias("a"), F.col("best.leader").alias("b")), "pairs")
    groups = saved(spark, components(spark, linked_pairs(docs, led)), "groups")

    families = _families(spark, shared)
    if not families.isEmpty():
        groups = saved(spark, components(spark, _links_within_families(spark, docs, families, groups)), "groups")

    # Pairs of different groups and families, by lists and blocks of sizes within a factor of 4/3.
    grouped = (
        lists.join(groups, lists["id"] == groups["node"], "left")
        .join(families.select("id", "family"), "id", "left")
        .select("shingle", "id", "n", "family", F.coalesce("component", "id").alias("group"), F.floor(F.log("n") / np.log(4 / 3)).alias("block"))
    )
    by_family = grouped.groupBy("shingle", "family").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("size"))
    mixed = (
        by_family.groupBy("shingle")
        .agg(
            F.min("low").alias("low"), F.max("high").alias("high"), F.count("*").alias("families"), F.count_if(F.col("family").isNull()).alias("without"),
            F.max(F.when(F.col("family").isNotNull(), F.struct("size", "family")))["family"].alias("main"),
        )
        .where("low != high AND (families > 1 OR without > 0)")
    )
    grouped = grouped.join(mixed.select("shingle", "main"), "shingle").withColumn("in_main", F.coalesce(F.col("family") == F.col("main"), F.lit(False)))
    grouped = saved(spark, grouped, "mixed")
    # Sets of a list's main family never meet each other: one side of a pair is always another set.
    one = grouped.where("NOT in_main").select(
        "shingle", F.explode(F.array(F.col("block") - 1, "block", F.col("block") + 1)).alias("block"),
        *(F.col(name).alias(f"{name}_a") for name in ("id", "n", "group", "family")),
    )
    other = grouped.select("shingle", "block", "in_main", *(F.col(name).alias(f"{name}_b") for name in ("id", "n", "group", "family")))
    met = (
        one.join(other, ["shingle", "block"])
        .where("group_a != group_b AND NOT coalesce(family_a = family_b, false) AND (in_main OR id_a < id_b)")
        .where("3 * n_b <= 4 * n_a AND 3 * n_a <= 4 * n_b")
        .groupBy(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"))
        .agg(F.count("*").alias("shared"), F.first(F.struct("n_a", "n_b")).alias("n"))
        .select("a", "b", "shared", "n.*")
    )

    able = 7 * (F.col("shared") + F.greatest(_beyond("n_a"), _beyond("n_b"))) >= 3 * (F.col("n_a") + F.col("n_b"))
    left = saved(spark, met.where(able).select("a", "b", "shared"), "pairs")

    # The most promising pair of every set first: most groups that belong together join by it.
    for last in (False, False, True):
        tried = left.select("a", "b")
        if not last:
            tried = left.groupBy("a").agg(F.max(F.struct("shared", "b")).alias("best")).select("a", F.col("best.b").alias("b"))
        tried = saved(spark, tried, "tried")
        links = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(linked_pairs(docs, tried))
        groups = saved(spark, components(spark, links), "groups")
        if not last:
            left = saved(spark, _of_two_groups(left.join(tried, ["a", "b"], "left_anti"), groups), "pairs")

    # From sets back to documents.
    stands = members.where("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("node"))
    named = stands.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    return members.join(named, "digest", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near copies: of each group the one with the smallest key stays.

    Documents without words have no copies and stay.  Of rows with the same key and text one
    stays, as after a load that ran twice.  Rows without a key are dropped only as exact copies
    of each other, since a group can't name them.
    """
    groups = saved(spark, near_copy_groups(spark, docs, key, text), "groups")
    dropped = saved(spark, groups.where(f"`{key}` != component_id").select(F.col(key).alias("id")).distinct(), "dropped")
    kept = _without(docs, dropped, key)
    repeated = saved(spark, groups.groupBy(key).count().where("count > 1").select(key), "repeated")
    if repeated.isEmpty():  # no key occurs twice, so no row needs a second look
        return kept
    of_repeated = kept[key].eqNullSafe(repeated[key])
    again = kept.join(repeated, of_repeated, "left_semi").dropDuplicates([key, text])
    return kept.join(repeated, of_repeated, "left_anti").unionByName(again)
