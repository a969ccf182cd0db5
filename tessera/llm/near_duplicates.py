"""Near-duplicate documents by SuperMinHash signatures, banding and union-find.

Every shingle of a document gets a permutation of ranks, one for each component
of the signature, and a component keeps the lowest rank (with a random fraction)
that any shingle has there.  As the ranks of one shingle all differ, signatures
vary less than with independent hashes, and a document stops as soon as no
further rank can win, which long ones do after one or two.

Documents that agree in all components of a band are candidates.  Sets of a few
shingles also meet by the shingles themselves, so that none of their links is left to
chance.  In each
bucket, the members are compared with two leaders on their full shingle sets,
which groups copies without looking at their pairs.  Only members that this
leaves in different groups are then compared with one another.  Set sizes and a
parity map, which bounds from below in how many shingles two sets differ, rule out
most pairs that share a passage and no more before their texts are fetched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.words import (find_words, lowered, mix, run_hashes, text_slices, word_hashes)
from tessera.session import shared_dir

SHINGLE = 5
#: Percent of the union that two linked documents share at least.
LEAST_PERCENT = 75
#: Components of a signature, a prime; four make a band, and the last three stay unused.
COMPONENTS = 127
BAND = 4
#: Sets of up to this many shingles also meet by their shingles.
FEW = 16
#: Words of 64 bits in a parity map.
PACKED = 16

SIGNED = "doc_id long, n_shingles long, same binary, bands array<long>, parity array<long>"


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of lower-cased words."""
    words = find_words(lowered(texts))
    codes = word_hashes(words)
    runs = run_hashes(codes, SHINGLE)
    sets = []
    for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
        if b - a >= SHINGLE:
            sets.append(np.unique(runs[a:b - SHINGLE + 1]))
        else:
            sets.append(run_hashes(codes[a:b], b - a) if a < b else np.zeros(0, np.uint64))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures, a row of COMPONENTS values per set; an empty set has the highest.

    The ranks of a shingle are those of a random affine map modulo the prime
    number of components.  Any two components of it are distributed as in a
    uniformly random permutation, so the estimate has the same variance.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    shingles = np.concatenate([np.zeros(0, np.uint64), *sets])
    doc = np.repeat(np.arange(len(sets)), sizes)
    spread = mix(shingles + np.uint64(1))
    step = 1 + (spread >> np.uint64(40)).astype(np.int64) % (COMPONENTS - 1)
    place = (spread & np.uint64(0xFFFFFFFF)).astype(np.int64) % COMPONENTS
    low = np.full((len(sets), COMPONENTS), np.uint64(2**64 - 1))
    for rank in range(COMPONENTS):
        value = (np.uint64(rank) << np.uint64(57)) | (
            mix(shingles ^ np.uint64(0x9E37 * (rank + 1))) >> np.uint64(7))
        np.minimum.at(low.reshape(-1), doc * COMPONENTS + place, value)
        open_ = low.max(1) >= np.uint64(rank + 1) << np.uint64(57) if rank < COMPONENTS - 1 else None
        if open_ is None or not open_[sizes > 0].any():
            break
        rest = open_[doc]
        if not rest.all():
            shingles, doc, step, place = shingles[rest], doc[rest], step[rest], place[rest]
        place = (place + step) % COMPONENTS
    return low


def band_hashes(low: np.ndarray) -> np.ndarray:
    """One hash for each band of a signature; bands of different places never agree."""
    bands = COMPONENTS // BAND
    parts = low[:, :bands * BAND].reshape(len(low), bands, BAND)
    out = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(BAND):
        out = mix(out * np.uint64(0x100000001B3) + parts[:, :, k])
    return out.astype(np.int64)


def rare_shingles(shingles: np.ndarray) -> list[int]:
    """Sorted shingles of which two linked sets have at least one in common.

    Linked sets share the least percentage of each of them.  If one set's first shingles, as
    many as may be missing in the other and one more, had none in common with the other's,
    too many would be missing.
    """
    missing = len(shingles) * (100 - LEAST_PERCENT) // 100
    return mix(shingles[:missing + 1] ^ np.uint64(0x2545F491)).astype(np.int64).tolist()


def parity_maps(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, which bits an odd number of its shingles fall on, of 64 * PACKED bits.

    A shingle that two sets have in common changes both maps alike, so the maps
    differ in at most as many bits as there are shingles in just one of the sets.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    spread = mix(np.concatenate([np.zeros(0, np.uint64), *sets]) ^ np.uint64(0x5BD1E995))
    maps = np.zeros(len(sets) * PACKED, np.uint64)
    place = (spread >> np.uint64(32)).astype(np.int64) % PACKED
    np.bitwise_xor.at(maps, owner * PACKED + place, np.uint64(1) << (spread & np.uint64(63)))
    return maps.reshape(-1, PACKED).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in text_slices(batch["text"]):
            sets = shingle_sets(batch["text"][first:last])
            bands = [b + (rare_shingles(s) if len(s) <= FEW else []) if len(s) else []
                     for b, s in zip(band_hashes(signatures(sets)).tolist(), sets)]
            same = [np.array([s.sum(), mix(s ^ np.uint64(77)).sum(), len(s)], np.uint64).tobytes()
                    for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][first:last], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(same, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(parity_maps(sets).tolist(), pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "same", "bands", "parity"])


def _sketch() -> Column:
    """What ``_agree`` reads of a document."""
    return F.struct("n_shingles", "parity")


def _agree(x: str, y: str) -> Column:
    """Whether two documents may be linked, so that their full sets need a look.

    Sizes and parity maps rule out no link: sets of a and b shingles that share
    the least percentage p differ in at most (a + b) * (100 - p) / (100 + p).
    """
    # written out word by word, as Spark compiles this but no function over arrays
    bits = sum((F.bit_count(F.col(f"{x}.parity")[k].bitwiseXOR(F.col(f"{y}.parity")[k]))
                for k in range(PACKED)), F.lit(0))
    a, b = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    sizes = F.least(a, b) * 100 >= F.greatest(a, b) * LEAST_PERCENT
    return sizes & (bits * (100 + LEAST_PERCENT) <= (a + b) * (100 - LEAST_PERCENT))


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets are similar enough."""
    held: dict[int, np.ndarray] = {}
    for batch in batches:
        for first, last in text_slices(batch["y"]):
            rows = batch.slice(first, last - first)
            a = rows["a"].to_pylist()
            new = [k for k, i in enumerate(a) if i not in held and i not in a[:k]]
            if len(held) > 500:
                held, new = {}, [k for k, i in enumerate(a) if i not in a[:k]]
            held |= zip((a[k] for k in new), shingle_sets(rows["x"].take(pa.array(new, pa.int64()))))
            keep = []
            for i, y in zip(a, shingle_sets(rows["y"])):
                both = len(np.intersect1d(held[i], y, assume_unique=True))
                keep.append(100 * both >= LEAST_PERCENT * (len(held[i]) + len(y) - both))
            yield rows.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents that share 75 % or more of their shingles, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    shingle is five neighbouring words, A to Z in lower case; a shorter text is
    a single shingle.  The result has a row per row of ``docs``: ``n_shingles``
    (distinct ones), ``component_id`` (the smallest id in the group) and
    ``kept`` (whether that is the document's own).

    Null, empty and wordless texts link with nothing.  Rows that repeat an id
    are one document.  A null id has a null component and is kept.  An empty
    table gives no rows.  Every link is confirmed on the full sets.  Links between sets of
    up to 16 shingles are all found; of larger ones, a pair at exactly the limit is missed
    about once in 100,000.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signed = texts.mapInArrow(_sign, SIGNED).checkpoint()
    # documents with equal sets are one from here on, however many there are
    reps = (signed.where("n_shingles > 0 and doc_id is not null").groupBy("same")
            .agg(F.min(F.struct("doc_id", "bands", _sketch().alias("sketch"))).alias("r"))
            .select("same", "r.*").checkpoint())
    entries = reps.select("doc_id", F.explode("bands").alias("bucket"))
    leaders = (entries.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
               .where("low < high"))
    led = entries.join(leaders, "bucket")
    pairs = led.select(F.explode(F.array(
        F.struct(F.col("low").alias("a"), F.col("doc_id").alias("b")),
        F.struct(F.col("high").alias("a"), F.col("doc_id").alias("b")))).alias("p")).select("p.*")
    links = _confirmed(pairs, reps, texts)
    groups = connected_components(links)
    apart = _mixed_buckets(led.select("bucket", "doc_id"), groups, reps)
    more = _confirmed(_all_apart(apart), reps, texts)
    if not more.isEmpty():
        groups = connected_components(links.union(more))
    found = (reps.select("same", "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .select("same", F.coalesce("component", "doc_id").alias("found")))
    component = F.when(F.col("n_shingles") > 0, F.col("found")).otherwise(F.col("doc_id"))
    return (signed.select("doc_id", "n_shingles", "same").join(found, "same", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def _mixed_buckets(entries: DataFrame, groups: DataFrame, reps: DataFrame) -> DataFrame:
    """The members, with their groups and sketches, of buckets that still hold more than one group."""
    grouped = entries.select("bucket", "doc_id").join(
        groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("group"))
    mixed = (grouped.groupBy("bucket").agg(F.min("group").alias("least"), F.max("group").alias("most"))
             .where("least < most").select("bucket"))
    return grouped.join(mixed, "bucket").join(reps.select("doc_id", "sketch"), "doc_id")


def _all_apart(apart: DataFrame) -> DataFrame:
    """All pairs of members whose groups differ and whose sketches agree.

    Linked sets are of the same class of sizes or of neighbouring ones, so only those
    classes of a bucket meet.
    """
    # a little wider than the sizes of linked sets can differ, for the sake of rounding
    width = math.log(100 / LEAST_PERCENT) * 1.01
    sized = apart.withColumn("sizes", F.floor(F.log("sketch.n_shingles") / width))
    other = sized.select("bucket", F.col("doc_id").alias("b"), F.col("group").alias("other"),
                         F.col("sketch").alias("y"),
                         F.explode(F.sequence(F.col("sizes") - 1, F.col("sizes") + 1)).alias("sizes"))
    return (sized.withColumnRenamed("doc_id", "a").join(other, ["bucket", "sizes"])
            .where(F.col("group") < F.col("other")).where(_agree("sketch", "y")).select("a", "b"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, without those whose group has a document of smaller id.

    Rows with a null id or without words stay, and so do rows that repeat the id of a
    document that stays.  An empty table gives no rows.
    """
    surplus = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    rows = docs.select(F.struct("*").alias("doc"))
    return (rows.join(surplus, F.col("doc.doc_id").cast("long") == F.col("doc_id"), "left_anti")
            .select("doc.*"))


def _confirmed(pairs: DataFrame, reps: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose texts are linked, as ``a`` and ``b``."""
    ordered = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    x = reps.select(F.col("doc_id").alias("a"), F.col("sketch").alias("x"))
    y = reps.select(F.col("doc_id").alias("b"), F.col("sketch").alias("y"))
    near = (ordered.distinct().join(x, "a").join(y, "b").where(_agree("x", "y"))
            .select("a", "b").checkpoint())
    needed = near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    chosen = texts.join(needed, "doc_id").dropDuplicates(["doc_id"]).checkpoint()
    return (near.join(chosen.select(F.col("doc_id").alias("b"), F.col("text").alias("y")), "b")
            .join(chosen.select(F.col("doc_id").alias("a"), F.col("text").alias("x")), "a")
            .select("a", "b", "x", "y").mapInArrow(_linked, "a long, b long").checkpoint())
