"""Near-duplicate documents by an inverted join of MinHash signature coordinates.

A document's set holds the hashes of its distinct word shingles.  Documents with
equal sets form one class, and each class has a signature of ``COORDINATES``
minima.  Every (coordinate, value) pair is a posting list of the classes that
have it.  Two sets as similar as asked agree in at least ``min_matches``
coordinates, but for a chance of one in a million.  Hence:

* prefix: a class is posted only under its rarest values; the last
  ``min_matches - 1`` values, its longest lists, are skipped and only compared later;
* short lists give pairs, whose matching coordinates are counted and which are
  kept above the threshold;
* a long list gives no pairs of its own.  Its members are posted once more, under
  keys of ``KEY_MINIMA`` further minima each, which parts those that only share
  a passage.  Short lists of keys give pairs again;
* members of a long list of a key are near copies of many others.  They are compared with the
  list's pivot, the member that shares its keys with most others, and then with each other by their
  differences from the pivot.  Two similar sets must share differences, and those are rare even in a large
  group of near copies, so the lists of differences are short (see ``_by_difference``).

Every pair is confirmed on the full sets.  Texts without words are linked with
nothing.  Rows that share an id count as one document with all their texts;
rows with a null id take part, but get the component of their text's other
rows, if any.  Other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb, log
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendaudit.llm.text import TextBlock, blocks, distinct_per_text, mix, random_words, shingles
from lendaudit.operators.graph import connected_components
from lendaudit.session import checkpoint_root

COORDINATES = 24
MISS = 1e-6
#: Longer posting lists are split by keys of several minima, and then joined by differences from a pivot.
SHORT_LIST = 32
KEY_MINIMA = 5
#: A member that differs from its pivot in more elements than this share of the pivot's is compared by its own elements.
FAR = 1.0

_U = np.uint64


def min_matches(percent: int, coordinates: int = COORDINATES, miss: float = MISS) -> int:
    """The most matches that sets of this similarity reach, but for a chance of ``miss``."""
    p, below = percent / 100, 0.0
    for t in range(coordinates):
        below += comb(coordinates, t) * p**t * (1 - p) ** (coordinates - t)
        if below > miss:
            return max(t, 1)
    return coordinates


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for a, b in blocks(column):
        words, at = TextBlock(column.slice(a, b - a), lower=True).words()
        yield a, *distinct_per_text(*shingles(words, at, size))


def _digest(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each set."""
    total = np.concatenate([[_U(0)], np.cumsum(mix(values + _U(0xABCD)), dtype=_U)])
    return (total[at[1:]] - total[at[:-1]]).view(np.int64)


def signatures(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Per document: ``id``, the number of shingles ``n``, a hash ``h`` of the set, and the signature ``sig``."""
    kind = docs.schema[key].dataType.simpleString()
    turns, factors = random_words(COORDINATES, 11), random_words(COORDINATES, 12) | _U(1)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, values, at in _sets(batch.column(1), size):
                n = np.diff(at)
                minima = np.zeros((len(n), COORDINATES), np.uint32)
                if len(values):
                    for i in range(COORDINATES):
                        minima[n > 0, i] = np.minimum.reduceat(((values ^ turns[i]) * factors[i]) >> _U(32), at[:-1][n > 0])
                sig = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * COORDINATES, pa.int32()), pa.array(minima.view(np.int32).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, len(n)), pa.array(n), pa.array(_digest(values, at)), sig], names=["id", "n", "h", "sig"])

    return docs.select(key, text).mapInArrow(rows, f"id {kind}, n long, h long, sig array<int>")


def shingle_sets(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Per document: ``id`` and its full ``set`` of shingle hashes."""
    kind = docs.schema[key].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, values, at in _sets(batch.column(1), size):
                own = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, len(at) - 1), own], names=["id", "set"])

    return docs.select(key, text).mapInArrow(rows, f"id {kind}, set array<long>")


def _keys(sets: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``at``: so many keys for each set that similar ones share a key, but for a chance of ``MISS``."""
    kind = sets.schema["id"].dataType.simpleString()
    n = ceil(log(MISS) / log(1 - (percent / 100) ** KEY_MINIMA)) if percent < 100 else 1
    turns, factors = random_words(n * KEY_MINIMA, 21), random_words(n * KEY_MINIMA, 22) | _U(1)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            at = batch.column(1).offsets.to_numpy()
            values = batch.column(1).values.to_numpy()[at[0]:at[-1]].view(_U)
            keys = np.tile(np.arange(n, dtype=_U), (len(batch), 1))
            for i in range(n * KEY_MINIMA):
                keys[:, i // KEY_MINIMA] = mix(keys[:, i // KEY_MINIMA] + np.minimum.reduceat((values ^ turns[i]) * factors[i], at[:-1] - at[0]))
            own = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * n, pa.int32()), pa.array(keys.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), own], names=["id", "keys"])

    return sets.where(F.size("set") > 0).select("id", "set").mapInArrow(rows, f"id {kind}, keys array<long>").select("id", F.explode("keys").alias("at"))


def _similar(common: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * common >= percent * (a + b - common)


def _postings(classes: DataFrame, matches: int) -> DataFrame:
    """The posting lists after the prefix rule: ``at`` (coordinate and value), ``f`` (classes that have it), and the class."""
    pairs = F.transform("sig", lambda v, i: F.shiftleft(i.cast("long"), 32) + v.cast("long") + F.lit(1 << 31))
    every = classes.select("id", F.explode(pairs).alias("at"))
    shared = every.groupBy("at").agg(F.count(F.lit(1)).alias("f")).where("f > 1")
    # A class with too few shared values has no partner; the others skip their longest lists.
    lists = (every.join(shared, "at").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("f", "at"))).alias("lists"))
             .where(F.size("lists") >= matches)
             .select("id", F.explode(F.slice("lists", F.lit(1), F.size("lists") - (matches - 1))).alias("l")))
    return lists.select("id", "l.at", "l.f")


def _pairs_of_short_lists(postings: DataFrame, classes: DataFrame, matches: int, percent: int) -> DataFrame:
    rows = postings.where(F.col("f") <= SHORT_LIST).select("at", "id").join(classes, "id")
    a, b = rows.alias("a"), rows.alias("b")
    agree = F.size(F.filter(F.zip_with("a.sig", "b.sig", lambda x, y: x == y), lambda same: same))
    return (a.join(b, (F.col("a.at") == F.col("b.at")) & (F.col("a.id") < F.col("b.id")))
            .where((100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")) & (agree >= matches))
            .select(F.col("a.id").alias("src"), F.col("b.id").alias("dst")).distinct())


def _with_pivots(keys: DataFrame) -> DataFrame:
    """``id`` and ``pivot`` of every member of a long list.

    A pivot with changes of its own differs in them from everyone, and these
    common differences would make long lists.  It also has rarer keys, so the
    member whose keys are the most common is taken.  The lists of one group of
    near copies have several pivots; each gives way to the most central
    one that it meets, so that a member is compared once and not under every list.
    """
    central = keys.groupBy("id").agg(F.sum("f").alias("central"))
    long = keys.where(F.col("f") > SHORT_LIST).select("at", "id")
    pivots = long.join(central, "id").groupBy("at").agg(F.max(F.struct("central", "id")).alias("p"))
    members = long.join(pivots, "at").select("id", "p").distinct().checkpoint()
    met = members.groupBy("id").agg(F.max("p").alias("better"))
    return (members.select("id", F.col("p.id").alias("pivot")).join(met.select(F.col("id").alias("pivot"), "better"), "pivot")
            .select("id", F.col("better.id").alias("pivot")).distinct().checkpoint())


def _by_difference(members: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links of each member with its pivot, and candidate pairs among the members of a pivot.

    Let D be the elements in which a member differs from the pivot.  Two
    members x and y differ exactly where D(x) and D(y) differ.  If they are
    similar but y isn't similar to the pivot, D(x) and D(y) share more than
    ``(|D(x)| + slack * (|pivot| - |x|)) / 2`` elements, so y meets one of
    the rarest elements of D(x) in a prefix of the rest.  If both are similar to the pivot,
    they are linked through it and need no pair.  Members far from the pivot
    are compared by their own elements instead, with the usual prefix; those in
    between take part in both.
    """
    slack = (100 - percent) / (100 + percent)
    pivot = sets.select(F.col("id").alias("pivot"), F.col("set").alias("core"))
    rows = (members.join(sets, "id").join(pivot, "pivot")
            .select("pivot", "id", F.size("set").alias("n"), F.size("core").alias("m"), "set",
                    F.concat(F.array_except("set", "core"), F.array_except("core", "set")).alias("d"))
            .withColumn("linked", F.size("d") <= F.lit(slack) * (F.col("n") + F.col("m")) + 1e-9)
            .withColumn("set", F.when(F.size("d") > FAR * F.col("m"), F.col("set")))
            # A large group arrives in one place; its members are spread before their elements are listed.
            .repartition("id", "pivot").checkpoint())
    links = rows.where("linked AND id != pivot").select(F.col("id").alias("src"), F.col("pivot").alias("dst"))
    reach = F.lit((100 - percent) / percent) * F.greatest("n", "m")
    near = rows.where(F.size("d") <= FAR * F.col("m") + reach + 1).select(
        "pivot", F.lit(True).alias("near"), "id", "linked", "n", F.col("d").alias("e"),
        (F.size("d") - F.floor((F.size("d") + slack * (F.col("m") - F.col("n"))) / 2 - 1e-9)).alias("prefix"))
    far = rows.where(F.size("d") > FAR * F.col("m")).select(
        "pivot", F.lit(False).alias("near"), "id", "linked", "n", F.col("set").alias("e"),
        (F.col("n") - F.ceil(F.col("n") * percent / 100 - 1e-9) + 1).alias("prefix"))
    every = near.unionByName(far).withColumn("size", F.size("e")).withColumn("e", F.explode("e"))
    group = ["pivot", "near", "e"]
    # Only elements that a member not linked with the pivot has too can make a pair.
    shared = every.groupBy(*group).agg(F.count(F.lit(1)).alias("f"), F.min("linked").alias("_l")).where("f > 1 AND NOT _l").drop("_l")
    # Each member's elements from the rarest on; ``rest`` is how many it has from this one on.
    # Linked members look for others only from their prefix, and nobody looks for them.
    # Both sides of the join below read this, so it is stored once.
    ranked = (every.join(shared, group).groupBy("pivot", "near", "id", "linked", "n", "size", "prefix")
              .agg(F.sort_array(F.collect_list(F.struct("f", "e"))).alias("es")).withColumn("held", F.size("es"))
              .withColumn("es", F.when(F.col("linked"), F.slice("es", F.lit(1), F.greatest(F.lit(0), (F.col("prefix") - F.col("size") + F.col("held")).cast("int"))))
                          .otherwise(F.col("es")))
              .select("pivot", "near", "id", "linked", "n", "size", "prefix", "held", F.posexplode("es").alias("at", "x"))
              .select("pivot", "near", F.col("x.e").alias("e"), "id", "linked", "n", "size", "prefix", (F.col("held") - F.col("at")).alias("rest")).checkpoint())
    x, y = ranked.where("size - rest < prefix").alias("x"), ranked.where("NOT linked").alias("y")
    lengths = F.col("x.n") + F.col("y.n")
    needed = F.when(F.col("x.near"), (F.col("x.size") + F.col("y.size") - slack * lengths) / 2).otherwise(lengths * (percent / (100 + percent)))
    # The rarest element that a similar pair shares has enough others after it on both sides.
    pairs = (x.join(y, [F.col(f"x.{c}") == F.col(f"y.{c}") for c in group]
                    + [F.col("x.id") != F.col("y.id"), F.least("x.rest", "y.rest") >= needed - 1e-9])
             .select(F.least("x.id", "y.id").alias("src"), F.greatest("x.id", "y.id").alias("dst")))
    return links, pairs.distinct()


def links(docs: DataFrame, classes: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """Pairs of classes whose sets are at least ``percent`` percent similar, enough to connect all that are."""
    matches = min_matches(percent)
    postings = _postings(classes, matches).checkpoint()
    pairs = _pairs_of_short_lists(postings, classes, matches, percent).checkpoint()
    members = postings.where(F.col("f") > SHORT_LIST).select("id").distinct().checkpoint()
    wanted = pairs.select(F.explode(F.array("src", "dst")).alias("id")).unionByName(members).distinct()
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(wanted, "id", "left_semi")
    sets = shingle_sets(texts, "id", "text", size).checkpoint()
    keys = _keys(sets.join(members, "id", "left_semi"), percent).checkpoint()
    keys = keys.join(keys.groupBy("at").agg(F.count(F.lit(1)).alias("f")).where("f > 1"), "at").checkpoint()
    pairs = pairs.unionByName(_pairs_of_short_lists(keys, classes, matches, percent))
    starred, more = _by_difference(_with_pivots(keys), sets, percent)
    a, b = sets.toDF("src", "a"), sets.toDF("dst", "b")
    common = F.size(F.array_intersect("a", "b"))
    confirmed = (pairs.unionByName(more).distinct().join(a, "src").join(b, "dst")
                 .where(_similar(common, F.size("a"), F.size("b"), percent)).select("src", "dst"))
    return confirmed.unionByName(starred)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Every document's group: ``key``, n_shingles, component_id (the group's smallest id) and kept (true for that one)."""
    marked = signatures(docs, key, text, shingle_words).checkpoint()
    classes = (marked.where("n > 0").groupBy("h", "n").agg(F.min("id").alias("id"), F.any_value("sig").alias("sig"))
               .where("id IS NOT NULL").checkpoint())
    groups = connected_components(links(docs, classes, key, text, shingle_words, percent))
    found = classes.select("h", "n", "id").join(groups.toDF("id", "component"), "id", "left").select(
        "h", "n", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return (marked.select("id", "n", "h").join(found, ["h", "n"], "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(False)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, text: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, its columns unchanged.

    Rows are told apart by their place in a stored table, not by an id, so
    repeated rows, rows without an id and different texts under one id are each judged by their text.
    """
    spark = docs.sparkSession
    path = f"{checkpoint_root(spark)}/numbered-{uuid4().hex}"
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(path)
    rows = spark.read.parquet(path)
    found = near_duplicates(rows.select("row", F.col("doc").getField(text).alias("text")), "row", "text", shingle_words, percent)
    return rows.join(found.where("NOT kept").select("row"), "row", "left_anti").select("doc.*")
