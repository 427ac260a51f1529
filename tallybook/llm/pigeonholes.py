"""Split buckets of 64-bit fingerprints into tiles of bounded size without losing any near-duplicate pair.

The bits that vary within a bucket are assigned round-robin to ``max_distance + 1`` bands. By the pigeonhole principle,
two fingerprints within that Hamming distance match on at least one band, so the bucket can be replaced by one
sub-bucket per band and value. This replicates each row a fixed number of times, whereas pairing hash slices replicates
it once per slice. Buckets are split recursively as long as that reduces the row count. Slice pairing is the fallback
for dense clusters that no band separates.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from tallybook.functions.frames import derive, project, union_by_name, summarize
from tallybook.sources.scratch import materialize


def assign_tiles(members: DataFrame, max_distance: int, tile_size: int) -> DataFrame:
    """Return ``key``, ``tile`` and ``fingerprint`` rows in which near-duplicates with the same ``key`` share a tile.

    A tile holds at most about twice ``tile_size`` rows. A key collision is harmless: it only merges two buckets.
    """
    return union_by_name(
        *(
            _pair_bucket_slices(level)
            for level in _iter_bucket_levels(members, max_distance + 1, tile_size)
        )
    )


def _iter_bucket_levels(
    members: DataFrame, n_bands: int, tile_size: int
) -> Iterator[DataFrame]:
    """Yield the members of the leaf buckets at each depth, with ``slices`` set for oversized buckets."""
    n_slices = f"ceil(count(*) / {tile_size})"
    while True:
        bucket_stats = summarize(
            members,
            ["key"],
            slices=n_slices,
            varying="bit_or(fingerprint) ^ bit_and(fingerprint)",
        )
        oversized = materialize(bucket_stats.where("slices > 1"), "crowded-buckets")
        with_stats = members.join(oversized, "key", "left")
        split_candidates = oversized.where(f"slices > {n_bands}")
        if split_candidates.isEmpty():
            yield with_stats
            return
        sub_buckets = materialize(
            _split_buckets(members, split_candidates, n_bands), "bucket-parts"
        )
        savings = summarize(
            sub_buckets,
            ["key", "part"],
            rows=f"count(*) * (max(slices) / {n_bands} - {n_slices})",
        )
        split_keys = materialize(
            summarize(savings, ["key"], rows="sum(rows)").where("rows > 0"),
            "divided-buckets",
        )
        yield with_stats.join(split_keys, "key", "left_anti")
        members = project(
            sub_buckets.join(split_keys, "key", "left_semi"), "fingerprint", key="part"
        )


def _split_buckets(members: DataFrame, buckets: DataFrame, n_bands: int) -> DataFrame:
    """Emit each member of ``buckets`` once per band, with a sub-bucket key ``part`` hashed from its bits in that band."""
    varying_bits = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
    band_bits = f"filter({varying_bits}, (bit, turn) -> turn % {n_bands} = hand)"
    mask = f"reduce({band_bits}, 0L, (mask, bit) -> mask | shiftleft(1L, bit))"
    band_masks = project(
        buckets,
        "key",
        "slices",
        masks=f"transform(sequence(0, {n_bands - 1}), hand -> {mask})",
    )
    sub_bucket_key = "explode(transform(masks, (mask, hand) -> xxhash64(key, hand, fingerprint & mask)))"
    return project(
        members.join(band_masks, "key"),
        "key",
        "slices",
        "fingerprint",
        part=sub_bucket_key,
    )


def _pair_bucket_slices(members: DataFrame) -> DataFrame:
    """Hash each member to a slice and create one tile per pair of slices in its bucket."""
    sliced = derive(
        members,
        slices="coalesce(slices, 1)",
        own="coalesce(pmod(xxhash64(fingerprint), slices), 0)",
    )
    tile_id = "least(own, other) * slices + greatest(own, other)"
    return project(
        sliced,
        "key",
        "fingerprint",
        tile=f"explode(transform(sequence(0, slices - 1), other -> {tile_id}))",
    )
