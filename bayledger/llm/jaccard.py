"""Exact Jaccard self-join on word shingles, using prefix filtering with token combinations.

1. Shingles unique to one document cannot match, so they are only counted. Documents with too many
   of them cannot reach the threshold and are pruned, which eliminates most of the corpus.
2. Documents with the same size and the same shared shingles collapse to one representative
   (``head``). This covers exact duplicates and copies that differ only in their unique words.
3. Shingles are sorted by frequency, and signatures are generated from each document's prefix: rare
   shingles individually, frequent ones in pairs or triples (see ``signatures``). Matching documents
   always share a signature.
4. One leader is selected per signature, and a document joins the *candidate group* of each of its
   signatures' leaders. Candidate pairs are therefore never materialized as rows.
5. Each document is compared with its top-ranked leader. Documents close enough to the leader that
   they must match each other form a *clique* and skip pairwise comparison.
6. Candidate groups are split into blocks of bounded size, and tasks verify pairs of blocks. Each
   returns a spanning forest and link counts, and connected components merges the forests.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from bayledger.functions.binding import with_column_once
from bayledger.llm.arrays import flatten_list_array, lengths_to_offsets, parent_indices
from bayledger.llm.shingles import find_shared_shingles
from bayledger.llm.signatures import compute_prefix_signatures
from bayledger.operators.components import find_connected_components
from bayledger.operators.groups import salted_join, with_salted_totals
from bayledger.session import get_shuffle_partitions
from bayledger.workspace import ScratchSpace

# Fixed load per document, added to its shingle count. This also bounds the documents per block.
_PER_DOCUMENT_OVERHEAD = 512
_FEWEST_IN_BLOCK = 128
_COLUMN_CHUNK_SIZE = 2048
_SIGNATURE_BATCH_SIZE = 512

# A document, another document in the same component, and a partial link count.
_MATCH_SCHEMA = "STRUCT<doc_id: BIGINT, root: BIGINT, n_links: BIGINT>"


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    count_links: bool = True,
    class_limits: tuple[int, ...] = (8, 128),
    block_load: int = 1 << 19,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` and optionally ``n_links`` for each document.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its set
    of ``width``-word shingles, or by a single shingle if it is shorter. Two documents are linked
    when their Jaccard similarity is at least ``threshold``. ``component_id`` is the smallest id in
    the connected component, and ``n_links`` is the number of directly linked documents.

    Signatures use pairs for shingles with a document frequency of at least ``class_limits[0]``,
    triples from ``class_limits[1]``, and so on. ``class_limits`` and ``block_load`` affect only
    performance, never the result. If ``count_links`` is false, only components are needed, so every
    document linked to a leader joins its clique and fewer comparisons are made.

    Null texts and texts without words have no shingles and no links. Rows with the same id are
    treated as one document with the union of their shingles. Rows with a null id are excluded.
    """
    ratio = Fraction(str(threshold))
    if not 0 < ratio <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    with ScratchSpace(docs.sparkSession) as scratch:
        shingle_sets = scratch.table(
            find_shared_shingles(docs, width, ratio), "shingle-sets"
        )
        duplicates = scratch.table(_find_exact_duplicates(shingle_sets), "twins")
        representatives = duplicates.where(col("doc_id") == col("head")).select(
            "doc_id", "n_twins"
        )
        candidates = shingle_sets.where(col("shingles").isNotNull()).drop("digest")
        representatives = scratch.table(
            candidates.join(representatives, "doc_id"), "twin-heads"
        )
        signatures = scratch.table(
            _compute_signatures(representatives, ratio, class_limits), "signatures"
        )
        members = scratch.table(
            _build_candidate_groups(signatures, representatives), "members"
        )
        cliques = scratch.table(_form_cliques(members, ratio, count_links), "cliques")
        memberships = scratch.table(_build_group_memberships(members, cliques), "seats")
        forests = _verify(_assign_blocks(memberships, block_load), members, ratio)
        matches = scratch.table(forests.union(_build_clique_edges(cliques)), "forests")
        clusters = _propagate_components(shingle_sets, duplicates, matches, ratio)
        return scratch.result(
            clusters if count_links else clusters.drop("n_links"), "classes"
        )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    uncut: DataFrame | None = None,
) -> DataFrame:
    """Keep the rows of ``docs`` whose id is the smallest in its component, or is null.

    Rows with the same id and text are deduplicated. Line deduplication removes exactly the content
    that near-duplicates share, after which they no longer match. To handle this, pass the original
    documents as ``uncut``: only the smallest remaining id in each of their components is kept too.
    A document containing a line absent from its original text is treated as a different document.
    """
    clusters = cluster_near_duplicates(docs, width, threshold, count_links=False)
    duplicate_ids = clusters.where(col("component_id") != col("doc_id")).select(
        "doc_id"
    )
    if uncut is not None:
        clusters = cluster_near_duplicates(uncut, width, threshold, count_links=False)
        duplicate_ids = duplicate_ids.union(
            _find_duplicate_ids(
                clusters.join(_find_derived_doc_ids(docs, uncut), "doc_id", "semi")
            )
        )
    if not docs.groupBy("doc_id").count().where(col("count") > 1).isEmpty():
        docs = docs.dropDuplicates(["doc_id", "text"])
    # The duplicate ids grow with the corpus, so force a sort-merge join instead of a broadcast.
    return docs.join(
        duplicate_ids.hint("merge"),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


def _find_derived_doc_ids(docs: DataFrame, uncut: DataFrame) -> DataFrame:
    """Return the ids of documents whose lines all appear in their original (``uncut``) text."""
    line_hashes = transform(split("text", "\n"), lambda line: xxhash64(line))
    current, original = (
        df.select("doc_id", line_hashes).distinct() for df in (docs, uncut)
    )
    joined = current.toDF("doc_id", "now").join(
        original.toDF("doc_id", "before"), "doc_id"
    )
    return joined.where(F.size(array_except("now", "before")) == 0).select("doc_id")


def _find_duplicate_ids(clusters: DataFrame) -> DataFrame:
    """Return every id except the smallest remaining one in each component."""
    with ScratchSpace(clusters.sparkSession) as scratch:
        members = scratch.table(clusters, "members")
        min_ids = members.groupBy("component_id").agg(F.min("doc_id").alias("doc_id"))
        return scratch.result(
            members.join(min_ids, "doc_id", "left_anti").select("doc_id"), "later"
        )


def _meets_jaccard_threshold[T: (Column, np.ndarray)](
    overlap: T, size: T, other_size: T, ratio: Fraction
) -> T:
    return (
        overlap * ratio.denominator >= (size + other_size - overlap) * ratio.numerator
    )


def _find_exact_duplicates(shingle_sets: DataFrame) -> DataFrame:
    return with_salted_totals(
        shingle_sets.where(col("digest").isNotNull()).drop("shingles"),
        ["digest", "n_shingles"],
        {"head": (F.min, col("doc_id")), "n_twins": (F.sum, lit(1))},
        spread_by=["doc_id"],
    ).select("doc_id", "head", "n_twins")


def _compute_signatures(
    representatives: DataFrame, ratio: Fraction, class_limits: tuple[int, ...]
) -> DataFrame:
    frequent = (
        with_salted_totals(
            representatives.select("doc_id", explode("shingles").alias("shingle")),
            ["shingle"],
            {"frequency": (F.sum, lit(1))},
            spread_by=["doc_id"],
            having=col("frequency") >= class_limits[0],
        )
        .groupBy("doc_id")
        .agg(collect_list(struct("shingle", "frequency")).alias("frequent"))
    )
    # Documents with few unique shingles are central to their group, so prefer them as leaders.
    unique_permille = floor(1000 - 1000 * col("n_shared") / col("n_shingles"))
    tie_break = shiftrightunsigned(xxhash64("doc_id"), 12)
    rank = (shiftleft(unique_permille, 52) + tie_break).alias("rank")

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SIGNATURE_BATCH_SIZE):
                chunk = batch.slice(start, _SIGNATURE_BATCH_SIZE)
                signatures = []
                for size, shingles, frequent_shingles, counts in zip(
                    chunk["n_shingles"].to_pylist(),
                    *(
                        _split_list_array(chunk[name])
                        for name in ("shingles", "shingle", "frequency")
                    ),
                ):
                    frequencies = np.zeros(len(shingles), np.int64)
                    frequencies[np.searchsorted(shingles, frequent_shingles)] = counts
                    signatures.append(
                        compute_prefix_signatures(
                            shingles, frequencies, size, ratio, class_limits
                        )
                    )
                doc_rows = chunk.select(["doc_id", "rank"]).take(
                    parent_indices(list(map(len, signatures)))
                )
                yield doc_rows.append_column(
                    "signature", pa.array(np.concatenate(signatures))
                )

    return (
        representatives.join(frequent, "doc_id", "left")
        .withColumn("frequent", coalesce("frequent", array()))
        .select(
            "doc_id",
            rank,
            "n_shingles",
            "shingles",
            "frequent.shingle",
            "frequent.frequency",
        )
        .mapInArrow(generate_signatures, "doc_id BIGINT, rank BIGINT, signature BIGINT")
    )


def _split_list_array(lists: pa.Array) -> list[np.ndarray]:
    values, lengths = flatten_list_array(lists)
    return np.split(values, lengths_to_offsets(lengths)[1:-1])


def _build_candidate_groups(
    signatures: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return the representatives that share a signature with another representative.

    ``leaders`` lists each document's leaders in rank order, and ``foremost`` is the top-ranked one.
    """
    with_leaders = with_salted_totals(
        signatures,
        ["signature"],
        {"leader": (F.min, struct("rank", "doc_id")), "n_signers": (F.sum, lit(1))},
        spread_by=["doc_id"],
        having=col("n_signers") > 1,
    )
    return (
        with_leaders.groupBy("doc_id")
        .agg(sort_array(collect_set("leader"))["doc_id"].alias("leaders"))
        .withColumn("foremost", col("leaders")[0])
        .join(representatives, "doc_id")
    )


def _form_cliques(
    members: DataFrame, ratio: Fraction, require_pairwise: bool
) -> DataFrame:
    """Return ``doc_id, n_twins, clique`` for members that are close to their top-ranked leader.

    The intersection of two sets is at least the leader's shingles minus those each set lacks, and
    their union is at most the leader's shingles plus those each set adds. They are therefore
    guaranteed to match if each uses at most half of the slack that the threshold allows.
    """
    leaders = members.select(
        col("doc_id").alias("foremost"), struct("n_shingles", "shingles").alias("lead")
    )
    size = col("n_shingles")
    leader_size = col("lead.n_shingles")
    overlap = col("common")
    # Use only the leader's shared shingles as the baseline: even its duplicates lack the unique ones.
    baseline_size = F.size("lead.shingles").cast("long")
    slack_used = (baseline_size - overlap) * ratio.denominator + (
        size - overlap
    ) * ratio.numerator
    within_half_slack = 2 * slack_used <= baseline_size * (
        ratio.denominator - ratio.numerator
    )
    is_match = _meets_jaccard_threshold(overlap, size, leader_size, ratio)
    compared = with_column_once(
        salted_join(
            members.drop("leaders"), leaders, ["foremost"], spread_by=["doc_id"]
        ),
        "common",
        F.size(array_intersect("shingles", "lead.shingles")).cast("long"),
    )
    clique_members = compared.where(
        is_match & within_half_slack if require_pairwise else is_match
    )
    return clique_members.select("doc_id", "n_twins", col("foremost").alias("clique"))


def _build_clique_edges(cliques: DataFrame) -> DataFrame:
    """Return each clique as star-graph edges, plus each member's link count within the clique."""
    size_agg = {"n_documents": (F.sum, col("n_twins"))}
    with_sizes = with_salted_totals(cliques, ["clique"], size_agg, spread_by=["doc_id"])
    link_count = struct("doc_id", "doc_id", col("n_documents") - col("n_twins"))
    edge = struct(greatest("doc_id", "clique"), least("doc_id", "clique"), lit(0))
    return with_sizes.select(
        inline(array(link_count.cast(_MATCH_SCHEMA), edge.cast(_MATCH_SCHEMA)))
    )


def _build_group_memberships(members: DataFrame, cliques: DataFrame) -> DataFrame:
    """Return one row per (leader, member), with ``settled`` true if both are in the same clique."""
    memberships = members.select(
        "doc_id", "n_shared", explode("leaders").alias("leader")
    )
    memberships = memberships.join(cliques.select("doc_id", "clique"), "doc_id", "left")
    leader_cliques = cliques.select(
        col("doc_id").alias("leader"), col("clique").alias("leading")
    )
    is_settled = coalesce(col("clique") == col("leading"), lit(False))
    return salted_join(
        memberships, leader_cliques, ["leader"], ["doc_id"], "left"
    ).select("leader", "doc_id", "n_shared", "clique", is_settled.alias("settled"))


def _assign_blocks(seats: DataFrame, block_load: int) -> DataFrame:
    """Assign each membership a ``block``, to compare with its group's first ``n_partners`` blocks.

    Open blocks (members outside the leader's clique) are numbered first and are compared with every
    block. Settled blocks are compared only with open ones. For parallelism, large groups get
    smaller blocks than the memory limit requires, until there is a tile for every partition.
    """
    is_settled = col("settled")
    load = col("n_shared") + _PER_DOCUMENT_OVERHEAD
    with_totals = with_salted_totals(
        seats,
        ["leader"],
        {
            "open_load": (F.sum, when(is_settled, 0).otherwise(load)),
            "settled_load": (F.sum, when(is_settled, load).otherwise(0)),
            "open_seats": (F.sum, (~is_settled).cast("int")),
            "settled_seats": (F.sum, is_settled.cast("int")),
        },
        spread_by=["doc_id"],
        having=col("open_load") > 0,
    )
    n_pairs = col("open_seats").cast("double") * (
        col("open_seats") + col("settled_seats")
    )
    block_size = sqrt(n_pairs / get_shuffle_partitions(seats.sparkSession))
    block_size = greatest(block_size, lit(_FEWEST_IN_BLOCK))
    n_open, n_settled = (
        ceil(
            greatest(
                col(f"{kind}_load") / block_load, col(f"{kind}_seats") / block_size
            )
        )
        for kind in ("open", "settled")
    )
    doc_hash = xxhash64("doc_id")
    block = when(is_settled, n_open + pmod(doc_hash, n_settled)).otherwise(
        pmod(doc_hash, n_open)
    )
    n_partners = when(is_settled, n_open).otherwise(n_open + n_settled)
    return with_totals.select(
        *("leader", "doc_id", "clique"),
        block.alias("block"),
        n_open.alias("n_open"),
        n_partners.alias("n_partners"),
    )


def _assign_tiles(memberships: DataFrame) -> DataFrame:
    """Replicate each membership once per *tile*, a pair of blocks (``low``, ``high``) to compare.

    A group's tiles are assigned to tasks round-robin, starting at an offset derived from its leader.
    Hash partitioning would cause skew: some tasks would get several tiles of a large group while
    others got none.
    """
    n_tasks = get_shuffle_partitions(memberships.sparkSession)
    low = col("low")
    high = col("high")
    n_open = col("n_open")
    # Tiles of two open blocks form a triangle, and tiles with a settled block form a rectangle.
    triangle_rows = least(high, n_open)
    tile_index = (
        shiftright(triangle_rows * (triangle_rows + 1), 1)
        + (high - triangle_rows) * n_open
        + low
    )
    task = (pmod(xxhash64("leader"), lit(n_tasks)) + tile_index) % n_tasks
    return (
        memberships.withColumn(
            "partner", explode(sequence(lit(0), col("n_partners") - 1))
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .withColumn("task", task.cast("int"))
        .repartitionById(n_tasks, "task")
    )


def _verify(seats: DataFrame, members: DataFrame, ratio: Fraction) -> DataFrame:
    """Verify candidates outside cliques, returning spanning-forest edges and partial link counts."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_blocks(tile, ratio)

    memberships = seats.join(members, "doc_id").select(
        *seats.columns,
        *("n_twins", "n_shingles", "shingles"),
        F.filter("leaders", lambda other: other < col("leader")).alias(
            "lesser_leaders"
        ),
    )
    tiles = _assign_tiles(memberships).groupBy("task", "leader", "low", "high")
    return tiles.applyInArrow(compare_tile, _MATCH_SCHEMA)


def _compare_blocks(tile: pa.Table, ratio: Fraction) -> pa.Table:
    block = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    ids, duplicate_counts, sizes = (
        tile[name].to_numpy() for name in ("doc_id", "n_twins", "n_shingles")
    )

    overlap = _count_intersections(tile["shingles"], left, right)
    is_match = _meets_jaccard_threshold(overlap, sizes[left, None], sizes[right], ratio)
    # A pair can occur in several groups. Count it only in the group with the smallest leader id.
    is_match &= _count_intersections(tile["lesser_leaders"], left, right) == 0
    cliques = (
        tile["clique"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    is_match &= (cliques[left, None] != cliques[right]) | (cliques[right] < 0)
    rows, columns = np.nonzero(np.triu(is_match, 1) if low == high else is_match)
    src = np.concatenate([left[rows], right[columns]])
    dst = np.concatenate([right[columns], left[rows]])

    n_links = np.bincount(src, duplicate_counts[dst], len(ids)).astype(np.int64)
    roots = ids.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
    return pa.table({"doc_id": ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _count_intersections(
    sets: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each ``left`` row with each other row in ``right``."""
    values, lengths = flatten_list_array(sets)
    codes = pd.factorize(values)[0]
    is_repeated = np.bincount(codes) > 1
    keep_mask = is_repeated[codes]
    rows = parent_indices(lengths)[keep_mask]
    columns = (np.cumsum(is_repeated) - 1)[codes[keep_mask]]
    chunk_ids, columns = np.divmod(columns, _COLUMN_CHUNK_SIZE)
    overlap = np.zeros((len(left), len(right)), np.int64)
    for chunk_id in np.unique(chunk_ids):
        in_chunk = chunk_ids == chunk_id
        indicator = np.zeros((len(lengths), columns[in_chunk].max() + 1), np.float32)
        indicator[rows[in_chunk], columns[in_chunk]] = 1
        overlap += (indicator[left] @ indicator[right].T).astype(np.int64)
    return overlap


def _propagate_components(
    shingle_sets: DataFrame, duplicates: DataFrame, matches: DataFrame, ratio: Fraction
) -> DataFrame:
    is_edge = col("root") < col("doc_id")
    roots = find_connected_components(
        matches.where(is_edge).withColumnRenamed("doc_id", "node")
    )
    representative = col("head")
    linked_representatives = (
        matches.where(is_edge | (col("n_links") > 0))
        .withColumn("head", explode(array_distinct(array("doc_id", "root"))))
        .groupBy(representative)
        .agg(
            F.sum(
                when(representative == col("doc_id"), col("n_links")).otherwise(0)
            ).alias("outer")
        )
        .join(roots.withColumnRenamed("node", "head"), "head", "left")
    )
    assignments = salted_join(
        duplicates, linked_representatives, ["head"], spread_by=["doc_id"], how="left"
    )
    # Documents with the same representative may not match each other, but any other document that
    # matches one of them matches them all.
    size = col("n_shingles")
    external_links = col("outer")
    internal_links = when(
        _meets_jaccard_threshold(col("n_shared"), size, size, ratio), col("n_twins") - 1
    )
    component = when(
        (internal_links > 0) | external_links.isNotNull(),
        coalesce("root", representative),
    )
    return shingle_sets.join(assignments, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce(component, "doc_id").alias("component_id"),
        (zeroifnull(internal_links) + zeroifnull(external_links)).alias("n_links"),
    )
