"""Near-duplicate document detection using MinHash LSH, odd sketches and exact Jaccard verification.

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates never enter the graph.
2. Nodes that match on a band of the MinHash signature go into the same LSH bucket.
3. Each bucket member is compared with the bucket's hub, its minimum node ID. This costs one pair per
   member and connects most components, regardless of size. Hot buckets first prune members with too
   many unique shingles to match any other, and use the member with the fewest as the hub.
4. Buckets whose non-hub members still span several components are split into tiles of bounded size,
   where only cross-component pairs are compared. No pair is materialized as a row, and none is skipped.
5. Edges found in the tiles connect entire components, so only component roots take part in the merge.

Each comparison first computes the Hamming distance between two odd sketches. Only pairs that may
reach the threshold have their full shingle sets intersected, so every edge is verified exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.llm.batches import CACHED_BYTES, map_text_batches
from epipanel.llm.minhash import ODD_SKETCH_BITS, MinHasher
from epipanel.llm.tables import passthrough_struct, join_lookup
from epipanel.operators.components import component_stars
from epipanel.operators.joins import measure_keys
from epipanel.session import get_shuffle_partitions
from epipanel.sources.scratch import Materializer, stage, workspace

SIMILARITY_PERCENT = 80
SHINGLE_WORDS = 5

# Approximate number of shingles per block of a bucket. Short documents count as MIN_DOCUMENT_WEIGHT.
BLOCK_SHINGLES = 250_000
MIN_DOCUMENT_WEIGHT = 1_000
HOT_BUCKET_BLOCKS = 4

_SKETCH_SCHEMA = "n_shingles long, digest binary, buckets array<long>, odd array<long>"


def find_near_duplicates(
    documents: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    width: int = SHINGLE_WORDS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent``%.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ID in
    the connected component) and ``kept`` (whether the document has that ID). Shingles are compared by
    64-bit hash. The false negative rate for a pair exactly at the threshold is about one in a million.

    Words are split on whitespace, and ASCII letters are lowercased. A text with fewer than ``width``
    words is a single shingle. Null texts and texts without words never match. Neither do rows with a
    null ID, which are kept with a null component. Rows that share an ID are treated as one document
    with the edges of all its texts. Other columns are ignored.
    """
    hasher = MinHasher(percent, width)
    texts = documents.select(F.col("doc_id").cast("long").alias("node"), "text")
    with workspace(documents.sparkSession, "duplicates") as keep:
        sketch_col = map_text_batches(
            "text", hasher.sketches, _SKETCH_SCHEMA, CACHED_BYTES
        )
        sketches = keep(
            texts.select("node", sketch_col.alias("sketch")).select("node", "sketch.*")
        )
        canonicalized = _add_canonical_nodes(sketches, keep)
        node_mapping = keep(canonicalized.select("node", "original", "n_shingles"))
        nodes = canonicalized.filter("n_shingles > 0 AND node = original")
        roots = _find_component_roots(
            texts,
            nodes,
            _build_same_id_edges(node_mapping, keep),
            hasher,
            block_shingles,
            keep,
        ).toDF("original", "root")
        labelled = join_lookup(
            node_mapping, roots, "original", ["node", F.spark_partition_id()], "left"
        )
        component = F.coalesce("root", "original")
        columns = (
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(F.col("node")).alias("kept"),
        )
        return stage(
            labelled.select(F.col("node").alias("doc_id"), *columns), "components"
        )


def drop_near_duplicates(
    documents: DataFrame, percent: int = SIMILARITY_PERCENT, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the minimum ID in each component. Retained rows are unchanged."""
    duplicate_ids = (
        find_near_duplicates(documents, percent, width)
        .filter("NOT kept")
        .select("doc_id")
        .distinct()
    )
    wrapped_df = documents.select(passthrough_struct(documents), "doc_id")
    return join_lookup(
        wrapped_df,
        stage(duplicate_ids, "dropped"),
        "doc_id",
        [F.spark_partition_id()],
        "left_anti",
    ).select("row.*")


def _add_canonical_nodes(sketches: DataFrame, keep: Materializer) -> DataFrame:
    """Add ``original``, the minimum node ID with the same shingle set. Rows with an empty set or null ID map to themselves."""
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    duplicates = by_digest.agg(
        F.min("node").alias("original"), F.max("node").alias("last")
    ).filter("original != last")
    joined = join_lookup(
        sketches,
        keep(duplicates.drop("last")),
        "digest",
        ["node", F.spark_partition_id()],
        "left",
    )
    return joined.withColumn(
        "original", F.when(F.isnotnull("node"), F.coalesce("original", "node"))
    )


def _build_same_id_edges(rows: DataFrame, keep: Materializer) -> DataFrame:
    """For each ID with multiple texts, build edges from their canonical nodes to the smallest one, the ``hub``."""
    bounds = rows.groupBy("node").agg(
        F.min("original").alias("hub"), F.max("original").alias("last")
    )
    multi_text_ids = keep(bounds.filter("hub != last").drop("last"))
    return join_lookup(
        rows, multi_text_ids, "node", ["original", F.spark_partition_id()]
    ).select("original", "hub")


def _find_component_roots(
    texts: DataFrame,
    nodes: DataFrame,
    known_edges: DataFrame,
    hasher: MinHasher,
    block_shingles: int,
    keep: Materializer,
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node ID in its connected component."""
    entries = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    is_hot = (F.sum(_document_weight()) > HOT_BUCKET_BLOCKS * block_shingles).alias(
        "crowded"
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.max("node").alias("last"), is_hot
    )
    hubs = keep(buckets.filter("hub != last").drop("last"))
    members = keep(
        join_lookup(entries, hubs, "bucket", ["node"])
        .distinct()
        .withColumn("faint", F.lit(False))
    )
    profiles = keep(
        _build_candidate_profiles(
            texts, keep(members.select("node").distinct()), hasher
        )
    )
    if not hubs.filter("crowded").isEmpty():
        pruned = _prune_hot_buckets(
            members.filter("crowded"), profiles, hasher.percent, keep
        )
        members = keep(members.filter("NOT crowded").unionByName(pruned))

    stars = component_stars(
        _find_hub_edges(members, profiles, hasher, keep).union(known_edges),
        "node",
        "hub",
    )
    merged_roots = component_stars(
        _links_in_tiles(members, stars, profiles, hasher, block_shingles, keep),
        "node",
        "other",
    )
    remapped = join_lookup(
        stars, merged_roots.toDF("root", "new_root"), "root", ["node"], "left"
    )
    return keep(
        merged_roots.union(remapped.select("node", F.coalesce("new_root", "root")))
    )


def _build_candidate_profiles(
    texts: DataFrame, candidates: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Compute sketches and full shingle sets only for nodes that share a bucket, since the sets are larger than the texts."""
    candidate_texts = join_lookup(
        texts, candidates, "node", [F.spark_partition_id()], "left_semi"
    ).distinct()
    profile_col = map_text_batches(
        "text", hasher.profiles, f"{_SKETCH_SCHEMA}, shingles array<long>", CACHED_BYTES
    )
    return candidate_texts.select("node", profile_col.alias("of")).select(
        "node", "of.buckets", "of.odd", "of.shingles"
    )


def _document_weight() -> Column:
    return F.greatest("n_shingles", F.lit(MIN_DOCUMENT_WEIGHT))


def _prune_hot_buckets(
    members: DataFrame, profiles: DataFrame, percent: int, keep: Materializer
) -> DataFrame:
    """Drop members that cannot match within their bucket, and use the one with the fewest unique shingles as the hub.

    A shingle unique to one member (counted in ``own``) is in the union of every pair with that member,
    but never in the intersection. This gives an upper bound on similarity, so pruning loses no edges.
    Members flagged ``faint`` share too few shingles to be the smaller side of a matching pair, so two
    pages that only share boilerplate are never compared.
    """
    hot_profiles = join_lookup(
        profiles,
        keep(members.select("node").distinct()),
        "node",
        [F.spark_partition_id()],
        "left_semi",
    )
    by_shingle = hot_profiles.select(
        "node", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    ).filter("node = last")
    # The bound does not hold for IDs with multiple texts, so treat them as having no unique shingles.
    single_text_nodes = (
        hot_profiles.groupBy("node").count().filter("count = 1").select("node")
    )
    unique_counts = keep(
        unique_shingles.groupBy("node")
        .agg(F.count("*").alias("own"))
        .join(single_text_nodes, "node")
    )
    member_stats = join_lookup(
        members.drop("hub"), unique_counts, "node", ["bucket"], "left"
    ).fillna({"own": 0})
    best_hub = F.min(
        F.struct(F.col("own").alias("least_own"), F.col("node").alias("hub"))
    ).alias("typical")
    hubs = keep(
        member_stats.groupBy("bucket").agg(best_hub).select("bucket", "typical.*")
    )
    size = F.col("n_shingles")
    shared = F.col("n_shingles") - F.col("own")
    candidates = join_lookup(member_stats, hubs, "bucket", ["node"]).filter(
        100 * shared >= percent * (size + F.col("least_own"))
    )
    return candidates.withColumn(
        "faint", (100 + percent) * shared < 2 * percent * size
    ).select(*members.columns)


def _find_hub_edges(
    members: DataFrame, profiles: DataFrame, hasher: MinHasher, keep: Materializer
) -> DataFrame:
    """Return the verified edges between each ``node`` and the ``hub`` of each of its buckets."""
    pairs = keep(members.filter("node != hub").select("node", "hub").distinct())
    (hub_key_stats,) = measure_keys(pairs, ["hub"])

    def join_pair_profiles(pairs_df: DataFrame, column: str) -> DataFrame:
        hub_profiles = profiles.select(
            F.col("node").alias("hub"), F.col(column).alias(f"hub_{column}")
        )
        return hub_key_stats.join(
            pairs_df.join(profiles.select("node", column), "node"),
            hub_profiles,
            ["node"],
        )

    hamming_distance = sum(
        F.bit_count(F.col("odd")[i].bitwiseXOR(F.col("hub_odd")[i]))
        for i in range(ODD_SKETCH_BITS // 64)
    )
    candidates = (
        join_pair_profiles(pairs, "odd")
        .filter(hamming_distance <= hasher.max_odd_distance)
        .select("node", "hub")
    )
    intersection_size = F.size(F.array_intersect("shingles", "hub_shingles"))
    total_size = F.size("shingles") + F.size("hub_shingles")
    is_similar = (100.0 + hasher.percent) * intersection_size >= float(
        hasher.percent
    ) * F.greatest(total_size, F.lit(1))
    return (
        join_pair_profiles(candidates, "shingles")
        .filter(is_similar)
        .select("node", "hub")
    )


def _links_in_tiles(
    members: DataFrame,
    stars: DataFrame,
    profiles: DataFrame,
    hasher: MinHasher,
    block_shingles: int,
    keep: Materializer,
) -> DataFrame:
    """Find edges between components that the hub comparisons did not connect.

    Pairs within a bucket's largest component need no comparison, and neither do pairs of ``faint``
    members. The larger of those two sets forms the main blocks. The residual members fill the first
    ``stray_blocks`` blocks, and each tile pairs a residual block with itself or with a later block.
    """
    labelled = join_lookup(
        members.filter("node != hub"), stars, "node", ["bucket"], "left"
    ).select(
        "bucket",
        "node",
        "faint",
        F.coalesce("root", "node").alias("label"),
        _document_weight().alias("weight"),
    )
    component_stats = labelled.groupBy("bucket", "label").agg(
        F.sum("weight").alias("weight"),
        F.sum(F.col("weight") * F.col("faint").cast("int")).alias("faint"),
        F.bit_xor(F.xxhash64("node")).alias("nodes"),
    )
    main_weight = F.greatest(F.max("weight"), F.sum("faint"))
    buckets = component_stats.groupBy("bucket").agg(
        F.when(
            main_weight == F.max("weight"), F.max(F.struct("weight", "label"))["label"]
        ).alias("largest"),
        F.ceil((F.sum("weight") - main_weight) / block_shingles).alias("stray_blocks"),
        F.ceil(main_weight / block_shingles).alias("main_blocks"),
        F.bit_xor("nodes").alias("nodes"),
    )
    # Deduplicate buckets with identical members, keeping the one from the earliest band.
    first_bucket = F.min(
        F.struct("bucket", "largest", "stray_blocks", "main_blocks")
    ).alias("first")
    pending_buckets = keep(
        buckets.filter("stray_blocks > 0")
        .groupBy("nodes")
        .agg(first_bucket)
        .select("first.*")
    )

    residual_blocks = F.col("stray_blocks")
    node_hash = F.xxhash64("node")
    is_residual = F.coalesce(F.col("label") != F.col("largest"), ~F.col("faint"))
    block = F.when(is_residual, F.pmod(node_hash, residual_blocks)).otherwise(
        residual_blocks + F.pmod(node_hash, F.col("main_blocks"))
    )
    partner_blocks = F.sequence(
        F.lit(0),
        residual_blocks + F.when(is_residual, F.col("main_blocks")).otherwise(0) - 1,
    )
    block_members = (
        join_lookup(labelled, pending_buckets, "bucket", ["node"])
        .join(profiles, "node")
        .withColumn("block", block)
    )
    tile_members = block_members.withColumn(
        "partner", F.explode(partner_blocks)
    ).select(
        "bucket",
        F.least("block", "partner").alias("first"),
        F.greatest("block", "partner").alias("second"),
        *("block", "label", "buckets", "odd", "shingles"),
    )
    # Tiles are compute-heavy for their size, so repartition explicitly to prevent AQE from coalescing them.
    tile_keys = "bucket", "first", "second"
    tiles = tile_members.repartition(
        get_shuffle_partitions(members.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    return tiles.applyInArrow(
        lambda key, table: hasher.links_in_tile(key, table), "node long, other long"
    )
