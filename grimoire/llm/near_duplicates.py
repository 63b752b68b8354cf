"""Near-duplicate documents by circulant MinHash, banding and exact checks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from grimoire.llm.components import connected_components
from grimoire.llm.names import column, packed
from grimoire.llm.textarrays import Block, mix, per_block, span_hashes
from grimoire.session import shared_dir

#: A text is compared by this many words in a row unless the caller says otherwise.
SHINGLE_WORDS = 5
#: Percent of two sets' union that must be shared.
SIMILARITY = 80
#: 24 bands of 4 coordinates miss a pair of similarity 0.8 three times in a million.
BANDS, ROWS = 24, 4
#: The selective banding between components misses such a pair once in a million.
FINE_BANDS, FINE_ROWS = 192, 12
#: Of the last bits of so many coordinates, two sets of similarity 0.8 differ in a tenth, and in more than
#: FINE_DIFFERENCES never in practice (five standard deviations).
FINE_BITS, FINE_DIFFERENCES = 512, 85
#: Shingles that more documents than this share belong to a family of copies.
FAMILY = 20

_SET_BITS = np.uint64(52)
_SET_MASK = np.uint64((1 << 52) - 1)
_UPPER = np.arange(256, dtype=np.uint8)
_UPPER[ord("A") : ord("Z") + 1] += 32


def shingle_sets(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text: 52-bit hashes in order, and each text's bounds in them.

    A text with fewer words than a shingle has its whole word sequence as its one shingle.
    """
    lower = Block.__new__(Block)
    lower.__dict__ = block.__dict__ | {"data": _UPPER[block.data]}
    hashes = lower.word_hashes()
    starts, found = lower.windows(hashes, words)
    owners = lower.word_owners()[starts]
    short = np.flatnonzero((lower.word_counts > 0) & (lower.word_counts < words))
    whole = span_hashes(hashes, lower.word_bounds[short], lower.word_bounds[short + 1])
    owners, found = np.concatenate([owners, short]), np.concatenate([found, whole])
    keys = (owners.astype(np.uint64) << _SET_BITS) | (found >> np.uint64(12))
    keys.sort()
    keys = keys[np.diff(keys, prepend=keys[:1] ^ np.uint64(1)) != 0]
    bounds = np.searchsorted(keys, np.arange(len(block), dtype=np.uint64) << _SET_BITS)
    return keys & _SET_MASK, np.append(bounds, len(keys))


def _permute(values: np.ndarray, first: int, second: int) -> np.ndarray:
    """A permutation of the 32-bit numbers, applied in place."""
    values ^= values >> np.uint32(16)
    values *= np.uint32(first)
    values ^= values >> np.uint32(15)
    values *= np.uint32(second)
    return values


def signatures(shingles: np.ndarray, starts: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash of the sets that begin at ``starts``: one row per coordinate.

    A first permutation places every shingle on a circle of 2^32 positions. Each
    coordinate turns the circle by one more step, applies the second permutation
    and keeps the smallest number of the set, so two permutations serve them all.
    """
    placed = _permute((shingles >> np.uint64(20)).astype(np.uint32), 0x7FEB352D, 0x846CA68B)
    made = np.empty((coordinates, len(starts)), dtype=np.uint32)
    for turn in range(coordinates):
        made[turn] = np.minimum.reduceat(_permute(placed + np.uint32(turn), 0x2C1B3C6D, 0x297A2D39), starts)
    return made


def _sketcher(words: int):
    def sketch(rows: pa.RecordBatch, block: Block) -> dict:
        shingles, bounds = shingle_sets(block, words)
        sizes = np.diff(bounds)
        filled = np.flatnonzero(sizes)
        bands = np.zeros((len(filled), BANDS), dtype=np.uint64)
        prints = np.zeros((2, len(block)), dtype=np.uint64)
        if len(filled):
            signed = signatures(shingles, bounds[filled], BANDS * ROWS).astype(np.uint64)
            for band in range(BANDS):
                value = np.full(len(filled), band, dtype=np.uint64)
                for row in signed[band * ROWS : (band + 1) * ROWS]:
                    value = mix(value ^ row)
                bands[:, band] = value
            for seed in (0, 1):
                prints[seed, filled] = np.add.reduceat(mix(shingles, seed + 1), bounds[filled])
        offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
        return {
            "doc_id": rows.column(0),
            "n_shingles": pa.array(sizes.astype(np.int64)),
            "print_a": pa.array(prints[0].view(np.int64)),
            "print_b": pa.array(prints[1].view(np.int64)),
            "bands": pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel().view(np.int64))),
        }

    return sketch


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document: its set's size, a 128-bit print of the set and its band hashes."""
    return docs.select(F.col("doc_id").try_cast("long").alias("doc_id"), F.col("text").cast("string")).mapInArrow(
        per_block("text", _sketcher(words)),
        "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>",
    )


def _set_rows(words: int):
    def sets(rows: pa.RecordBatch, block: Block) -> dict:
        shingles, bounds = shingle_sets(block, words)
        values = pa.array(shingles.astype(np.int64))
        return {"doc_id": rows.column(0), "shingles": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values)}

    return sets


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose whole shingle sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_set"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_set"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - shared
    return pairs.join(left, "a").join(right, "b").where(100 * shared >= SIMILARITY * union).select("a", "b")


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Group ``docs(doc_id, text)`` by similarity of their sets of ``words``-word shingles.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that
    links of similarity 0.8 or more lead to. A-Z count as lower case. A null or
    blank text has no shingles and no links; a shorter text has one shingle.
    Rows that share an id are one document in the links; a row without an id
    keeps a null component, and so does one whose id is no whole number. Other
    columns are ignored.

    Equal sets are joined first, so a passage copied a million times is one
    document afterwards. Documents that share a band hash are candidates, and in
    each band's bucket every document is compared with the smallest. Where a
    bucket still holds several components, ``_across_components`` looks for links
    between them with a far more selective banding.
    """
    shared_dir(docs.sparkSession)
    found = sketches(docs, words).checkpoint()
    named = found.where("doc_id is not null and n_shingles > 0")
    prints = ["print_a", "print_b"]
    first = named.groupBy(*prints).agg(F.min("doc_id").alias("first_id")).checkpoint()
    copies = named.join(first, prints).where("doc_id != first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))

    distinct = named.join(first.select(*prints, F.col("first_id").alias("doc_id")), [*prints, "doc_id"], "left_semi")
    banded = distinct.select("doc_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last")).where("centre < last")
    members = banded.join(buckets.select("band", "centre").checkpoint(), "band").distinct().checkpoint()

    wanted = members.select("doc_id").distinct()
    texts = docs.select(F.col("doc_id").try_cast("long").alias("doc_id"), F.col("text").cast("string"))
    texts = texts.join(wanted.hint("shuffle_hash"), "doc_id", "left_semi")
    sets = texts.mapInArrow(per_block("text", _set_rows(words)), "doc_id long, shingles array<long>").checkpoint()

    stars = members.where("doc_id != centre").select(F.col("centre").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = copies.unionByName(_similar(stars, sets)).checkpoint()
    across = _across_components(members, connected_components(links), sets).join(stars, ["a", "b"], "left_anti")
    links = links.unionByName(_similar(across, sets))

    groups = connected_components(links)
    return found.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Keep one row of each group of similar texts, the one with the smallest id.

    Rows without an id or without words belong to no group and stay. Rows that share
    an id but not their text are different documents; of rows with the same id and
    text, one stays. Ids may be texts.
    """
    shared_dir(docs.sparkSession)
    if isinstance(docs.schema["doc_id"].dataType, StringType) or not docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return _drop_by_id_and_text(docs, words)
    groups = near_duplicate_groups(docs, words).select("doc_id", "component_id").checkpoint()
    later = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(later.hint("shuffle_hash"), "doc_id", "left_anti").select(*map(column, docs.columns))


def _drop_by_id_and_text(docs: DataFrame, words: int) -> DataFrame:
    """``drop_near_duplicates`` for tables in which several rows share an id."""
    key = F.when(F.isnotnull("doc_id"), F.xxhash64("doc_id", "text")).alias("key")
    rows = docs.select(packed(docs, []), key)
    copies = docs.select(key, "doc_id").where("key is not null").groupBy("key").agg(F.min("doc_id").alias("id"), F.count("*").alias("n")).checkpoint()
    groups = near_duplicate_groups(docs.select(key.alias("doc_id"), "text"), words)
    groups = groups.select(F.col("doc_id").alias("key"), F.col("component_id").alias("component")).distinct()
    members = copies.join(groups, "key").checkpoint()
    first = members.groupBy("component").agg(F.min(F.struct("id", "key")).alias("first")).select("first.key")
    later = members.join(first, "key", "left_anti").select("key")
    kept = rows.join(later.hint("shuffle_hash"), "key", "left_anti")
    repeated = copies.where("n > 1").select("key")
    once = kept.join(repeated, "key", "left_semi").groupBy("key").agg(F.min_by("row", F.to_json("row")).alias("row"))
    return kept.join(repeated, "key", "left_anti").select("row.*").unionByName(once.select("row.*"))


def _fine_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the hashes of FINE_BANDS bands of FINE_ROWS coordinates to rows with a shingle set."""
    for batch in batches:
        for first in range(0, len(batch), 128):
            rows = batch.slice(first, 128)
            sets = rows.column("shingles")
            starts = np.concatenate([[0], np.cumsum(sets.value_lengths().to_numpy(zero_copy_only=False))])
            signed = signatures(sets.flatten().to_numpy().view(np.uint64), starts[:-1], FINE_BANDS * FINE_ROWS)
            signed = signed.astype(np.uint64).reshape(FINE_BANDS, FINE_ROWS, len(rows))
            values = np.repeat(np.arange(FINE_BANDS, dtype=np.uint64)[:, None], len(rows), axis=1)
            for row in range(FINE_ROWS):
                values = mix(values ^ signed[:, row])
            offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * FINE_BANDS)
            bands = pa.ListArray.from_arrays(offsets, pa.array(values.T.ravel().view(np.int64)))
            last_bits = np.packbits((signed.reshape(-1, len(rows))[:FINE_BITS].T & np.uint64(1)).astype(np.uint8, order="C"), axis=1).view(np.int64)
            per_row = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * last_bits.shape[1])
            bits = pa.ListArray.from_arrays(per_row, pa.array(last_bits.ravel()))
            names = [name for name in batch.schema.names if name != "shingles"]
            yield pa.RecordBatch.from_arrays([*(rows.column(name) for name in names), bands, bits], [*names, "bands", "bits"])


def _across_components(members: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Candidate pairs between documents that share a bucket but not yet a component.

    Large families of edited copies, each a little below the threshold to most
    others, would make all their pairs here. Two exact bounds and a second banding
    prevent that. A shingle that no other document of these buckets has cannot be
    shared, so a document with too many of them has no partner. In a document made
    mostly of shingles that a whole family has, the few others are kept: what two
    such documents share of these, and the smaller of their family parts, is the
    most they have in common. The second banding asks for twelve equal
    coordinates, has so many bands that it misses a link of similarity 0.8 once in
    a million, and rarely joins a pair below 0.6. The last bits of some
    coordinates then rule out most pairs that are less similar.
    """
    placed = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = placed.select("band", "doc_id", F.coalesce("component", "doc_id").alias("component")).checkpoint()
    mixed = placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    open_docs = placed.join(mixed.select("band").checkpoint(), "band", "left_semi").select("doc_id", "component").distinct()
    open_sets = sets.join(open_docs, "doc_id").dropDuplicates(["doc_id"]).checkpoint()

    exploded = open_sets.select("doc_id", F.explode("shingles").alias("shingle"))
    counts = exploded.groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
    counts = counts.where(f"n = 1 or n > {FAMILY}").checkpoint()
    lone = counts.where("n = 1").groupBy("doc_id").agg(F.count("*").alias("lone"))
    family = exploded.join(counts.where("n > 1").select("shingle"), "shingle").groupBy("doc_id").agg(F.collect_set("shingle").alias("family"))
    size = F.size("shingles")
    own = F.transform(F.array_except("shingles", "family"), lambda shingle: (shingle % (1 << 31)).cast("int"))
    rated = open_sets.join(lone, "doc_id", "left").join(family, "doc_id", "left")
    rated = rated.withColumns({"size": size, "shared": size - F.coalesce("lone", F.lit(0)), "common": F.size("family")})
    rated = rated.where(100 * F.col("shared") >= SIMILARITY * F.col("size")).select(
        "doc_id", "component", "size", "shared", "common",
        F.when(2 * F.col("common") > F.col("size"), own).alias("own"), "shingles",
    )
    longs = F.array().cast("array<bigint>")
    fine = rated.mapInArrow(_fine_bands, rated.drop("shingles").withColumns({"bands": longs, "bits": longs}).schema).checkpoint()
    banded = fine.select("doc_id", "component", F.explode("bands").alias("band"))

    mixed = banded.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    banded = banded.join(mixed.select("band", "least").checkpoint(), "band").drop("component")
    banded = banded.join(fine.drop("bands"), "doc_id")
    left, right = banded.where("component != least").alias("l"), banded.alias("r")
    most = F.least("l.common", "r.common") + F.size(F.array_intersect("l.own", "r.own"))
    most = F.when(F.isnotnull("l.own") & F.isnotnull("r.own"), most).otherwise(F.least("l.shared", "r.shared"))
    different = F.zip_with("l.bits", "r.bits", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    pairs = left.join(
        right,
        (F.col("l.band") == F.col("r.band"))
        & (F.col("l.component") != F.col("r.component"))
        & ((F.col("r.component") == F.col("r.least")) | (F.col("l.doc_id") < F.col("r.doc_id")))
        & (100 * most >= SIMILARITY * (F.col("l.size") + F.col("r.size") - most))
        & (F.aggregate(different, F.lit(0), lambda total, one: total + one) <= FINE_DIFFERENCES),
    )
    return pairs.select(F.least("l.doc_id", "r.doc_id").alias("a"), F.greatest("l.doc_id", "r.doc_id").alias("b")).distinct()
