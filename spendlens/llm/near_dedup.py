"""Near-duplicate documents by SuperMinHash signatures, banding, verification and union-find.

A document's set holds its distinct word shingles.  SuperMinHash gives each element a random
permutation of the signature's slots and the values 0, 1, 2, ... plus a random fraction in that
order, and keeps the least value of each slot.  All values of rank j lie between j and j + 1, so the
ranks are taken one after the other over the whole set, and the work stops at the first rank that
leaves no slot empty: for all but short texts that is one hash per element.

Documents with equal sets form a class at once.  Classes that agree on a whole band of slots share
a bucket.  Each class in a shared bucket is first compared with the most connected members of its
buckets, which joins almost every group of copies with a few comparisons each.  Whatever is still
apart within a bucket is then compared by an exact prefix join: two sets can only reach the
similarity if they share one of their rarest elements.  No step makes all pairs of a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table
from .components import components
from .storage import stored
from .words import mix, shingles, texts_of

SIGNATURE = "struct<n: long, key: binary, bands: array<long>>"


def super_minhash(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """Signatures of sets of 64-bit hashes, one row each: the least rank and fraction of each slot.

    All sets advance together from rank to rank; those without an empty slot drop out.
    """
    out = np.full(len(sets) * slots, np.iinfo(np.uint64).max, np.uint64)
    elements = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    slot0 = np.repeat(np.arange(len(sets)) * slots, [len(x) for x in sets])
    for j in range(slots):
        draw = mix(elements + np.uint64((2 * j + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        place = j + ((draw & np.uint64(0xFFFFF)) % np.uint64(slots - j)).astype(np.int64)
        if j:  # the next place of each element's permutation, by exchange
            at = row0 + place
            place = order[at].astype(np.int64)
            order[at] = order[row0 + j]
        np.minimum.at(out, slot0 + place, np.uint64(j << 48) | (draw >> np.uint64(16)))
        open_ = (out.reshape(-1, slots).max(axis=1) >> np.uint64(48)) > j
        stay = open_[slot0 // slots]
        if not stay.all():
            elements, slot0 = elements[stay], slot0[stay]
            if j:
                row0 = row0[stay]
            else:
                place = place[stay]
        if not len(elements):
            break
        if not j:
            row0 = np.arange(len(elements)) * slots
            order = np.tile(np.arange(slots, dtype=np.int16), len(elements))
            order[row0 + place] = 0
    return out.reshape(-1, slots)


def signer(size: int, bands: int, rows: int, at_once: int = 100_000):
    """Arrow function: texts to set size, digest of the set and one hash per band of the signature.

    Sets of up to ``at_once`` elements together are signed in one go; a longer text goes alone.
    """

    def band_keys(sets: list[np.ndarray]) -> np.ndarray:
        slots = super_minhash(sets, bands * rows).reshape(len(sets), bands, rows)
        keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(sets), 1))
        for r in range(rows):
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + slots[:, :, r])
        return keys.view(np.int64).ravel()

    def sign(texts: pa.Array) -> pa.Array:
        sizes, digests, keys, held, n_held = [], [], [], [], 0
        for text in texts_of(texts):
            elements = shingles(text, size)
            sizes.append(len(elements))
            if not len(elements):
                digests.append(None)
                continue
            digests.append(np.array([len(elements), elements.sum(), mix(elements).sum()], np.uint64).tobytes())
            if held and n_held + len(elements) > at_once:
                keys.append(band_keys(held))
                held, n_held = [], 0
            held.append(elements)
            n_held += len(elements)
        if held:
            keys.append(band_keys(held))
        ends = np.concatenate([[0], np.cumsum([bands * (n > 0) for n in sizes])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys) if keys else np.empty(0, np.int64)))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists], names=["n", "key", "bands"])

    return sign


def set_reader(size: int):
    """Arrow function: texts to their sets, as sorted 64-bit hashes in one binary value."""

    def read(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(text, size).tobytes() for text in texts_of(texts)], pa.binary())

    return read


def shared(a: pa.Array, b: pa.Array) -> pa.Array:
    """Sizes of the intersections of two columns of sets."""
    sets = lambda column: (np.frombuffer(x.as_buffer(), np.uint64) for x in column)
    return pa.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(sets(a), sets(b))], pa.int64())


def similar(both: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * both >= percent * (a + b - both)


def verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the similarity."""
    side = lambda c: sets.select(F.col("id").alias(c), F.col("n").alias(f"n_{c}"), F.col("elements").alias(f"set_{c}"))
    joined = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
    both = F.arrow_udf(shared, "long")("set_a", "set_b")
    return joined.select("a", "b", "n_a", "n_b", both.alias("both")).where(similar(F.col("both"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b")


def rare_first(common: dict[int, int], percent: int):
    """Arrow function: sets to the elements that any similar set must share one of, with places.

    Elements are ordered by how common they are, then by hash; only those before the point where too
    few are left to reach the similarity with the smallest possible partner are returned.
    """
    keys = np.array(sorted(common), np.uint64)
    counts = np.array([common[int(k)] for k in keys], np.int64)

    def cut(sets: pa.Array) -> pa.Array:
        found = []
        for value in sets:
            elements = np.frombuffer(value.as_buffer(), np.uint64)
            rank = np.zeros(len(elements), np.int64)
            if len(keys):
                at = np.minimum(np.searchsorted(keys, elements), len(keys) - 1)
                rank = np.where(keys[at] == elements, counts[at], 0)
            n = len(elements)
            first = elements[np.lexsort((elements, rank))][:n - -(-percent * n // 100) + 1]
            found.append(first.view(np.int64).tolist())
        return pa.array(found, pa.list_(pa.int64()))

    return cut


def remaining_links(members: DataFrame, labels: DataFrame, sets: DataFrame, percent: int, most_common: int = 200_000) -> DataFrame:
    """Links between classes that share a bucket but not yet a component.

    In each bucket one component is the main one; of any two classes that are apart, at least one
    lies outside it.  Those strays are joined with all classes of such buckets on their rarest
    elements.  The order of rarity only has to be the same for all: it is taken from the strays'
    commonest elements, and any order finds every link.
    """
    placed = members.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    main = placed.groupBy("bucket").agg(F.max_by("component", F.struct("weight", -F.col("id"))).alias("main"),
                                        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_ = stored(placed.join(main, "bucket").groupBy("id", "component").agg(F.max(F.col("component") != F.col("main")).alias("stray")), "open-classes")
    wanted = sets.join(open_, "id")
    to_list = F.arrow_udf(_as_list, "array<long>")
    counts = wanted.where("stray").select(F.explode(to_list("elements")).alias("e")).groupBy("e").count().where("count > 3")
    top = counts.orderBy(F.desc("count"), "e").limit(most_common).collect()
    common = {r["e"] & 0xFFFFFFFFFFFFFFFF: r["count"] for r in top}
    first = F.posexplode(F.arrow_udf(rare_first(common, percent), "array<long>")("elements")).alias("at", "element")
    prefix = stored(wanted.select("id", "component", "stray", "n", first), "rare-elements")
    side = lambda df, c: df.select("element", *[F.col(x).alias(f"{x}_{c}") for x in ("id", "component", "stray", "n", "at")])
    x, y = side(prefix.where("stray"), "x"), side(prefix, "y")
    # The first common element at these places leaves at most this much to share.
    left = F.least(F.col("n_x") - F.col("at_x"), F.col("n_y") - F.col("at_y"))
    may = (F.col("component_x") != F.col("component_y")) & (~F.col("stray_y") | (F.col("id_x") < F.col("id_y")))
    met = x.join(y, "element").where(may & similar(left, F.col("n_x"), F.col("n_y"), percent))
    return verify(met.select(F.col("id_x").alias("a"), F.col("id_y").alias("b")).distinct(), sets, percent)


def _as_list(sets: pa.Array) -> pa.Array:
    return pa.array([np.frombuffer(x.as_buffer(), np.int64) for x in sets], pa.list_(pa.int64()))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, bands: int = 40, rows: int = 6, hubs: int = 3) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the least id of its group) and kept.

    Words are lower-cased and split at white space; a set holds runs of ``size`` words, or the whole
    text if it is shorter.  Documents are linked if their sets share at least ``percent`` percent of
    their union, and grouped by reachability.  With the given bands a pair at 80 percent is missed
    about five times in a million, one at 85 percent never in practice.

    Null or empty texts have no set and stay alone.  ``doc_id`` must be unique and not null.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    signed = docs.select("doc_id", F.arrow_udf(signer(size, bands, rows), SIGNATURE)("text").alias("s"))
    signed = stored(signed.select("doc_id", "s.*"), "signatures")
    keyed = signed.where("n > 0")
    classes = keyed.groupBy("key").agg(F.min("doc_id").alias("id"))
    # The bands are the same for all copies of a set, so only the class's first document sends them.
    firsts = stored(classes.join(keyed, (classes["key"] == keyed["key"]) & (classes["id"] == keyed["doc_id"])).select(classes["key"], "id", "n", "bands").dropDuplicates(["id"]), "classes")
    slots = firsts.select("id", "n", F.explode("bands").alias("bucket"))
    buckets = slots.groupBy("bucket").agg(F.count(F.lit(1)).alias("in_bucket")).where("in_bucket > 1")
    members = stored(slots.join(buckets, "bucket"), "bucket-members")
    weights = members.groupBy("id").agg(F.sum("in_bucket").alias("weight"))
    members = stored(members.join(weights, "id").select("bucket", "id", "n", "weight"), "weighted-members")
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(weights.select("id"), "id").dropDuplicates(["id"])
    sets = texts.select("id", F.arrow_udf(set_reader(size), "binary")("text").alias("elements"))
    sets = stored(sets.withColumn("n", (F.octet_length("elements") / 8).cast("long")), "sets")

    hub = members.groupBy("bucket").agg(F.max_by(F.struct("id", "weight"), F.struct("weight", -F.col("id"))).alias("hub"))
    offered = members.join(hub, "bucket").where("id != hub.id").groupBy("id").agg(F.collect_set(F.struct(F.col("hub.weight").alias("weight"), F.col("hub.id").alias("id"))).alias("hubs"))
    best = F.slice(F.sort_array("hubs", asc=False), 1, hubs)  # at most one per band before the cut
    pairs = offered.select(F.col("id").alias("a"), F.explode(F.transform(best, lambda h: h["id"])).alias("b"))
    links = stored(verify(pairs, sets, percent), "links")
    more = stored(remaining_links(members, components(links), sets, percent), "links")
    groups = components(links.unionByName(more))

    member = signed.join(firsts.select("key", "id"), "key", "left").join(groups, "id", "left")
    component = F.coalesce("component", "id", "doc_id")
    return member.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def keep_one(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, the one with the least id, with all its columns.

    Ids tell documents apart, so they must be unique: rows that repeat one are kept or dropped together.
    """
    dropped = near_duplicates(docs, size, percent).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents, by runs of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), size=4)
