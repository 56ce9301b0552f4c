"""Near-duplicate detection: an exact Jaccard self-join on word shingles, followed by connected components.

The join uses the pigeonhole scheme in :mod:`foliolake.llm.segments`. Each text must probe enough units to
cover its maximum distance, and picks those with the shortest posting lists. Three stages keep this cheap:

1. A segment unique to one text costs nothing to probe. Most texts have enough unique segments to rule out any
   match, and are pruned after a single aggregation of the signatures. Exact duplicates count as one text.
2. The remaining texts are compared with one leader per sampled signature. This connects most groups, however
   large, with a number of comparisons linear in the group size.
3. Only cross-group matches remain, so posting lists confined to one group are skipped. So are lists whose
   texts are all too long to match, given how many shingles the probing text shares with other groups, which
   avoids pairing pages that only share a template. On the remaining lists, smaller groups probe larger ones
   with segments and one-deletion neighbours.

Posting lists are never truncated, and every match is verified against the actual words. The worst case is still
quadratic: many variants of one text whose pairs all fall just below the threshold. Those pairs are pruned without
reading the texts, first by a 1024-bit parity sketch in the join condition, then by a sketch that scales with the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    log2,
    md5,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftleft,
    struct,
    unhex,
    when,
    xxhash64,
)

from foliolake.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_row_indices,
    split_batches_by_bytes,
    slice_texts_by_bytes,
)
from foliolake.llm.columns import document_key, temp_column_name, text_or_empty
from foliolake.llm.segments import (
    PARITY_SKETCH_WORDS,
    WHOLE_BAND,
    BandMemberships,
    Segments,
    JaccardSimilarity,
    build_index_entries,
    distance_lower_bounds,
)
from foliolake.llm.storage import StepScratch, hint_document_join
from foliolake.operators.graphs import connected_components
from foliolake.operators.joins import skew_join

_LEADER_SAMPLES = 4
_CORPUS_SHINGLES_PER_TASK = 5_000_000
_CANDIDATE_SHINGLES_PER_TASK = 750_000
# Salt buckets are hash-partitioned across tasks, which only balances well with many more buckets than tasks.
_PARTS_PER_TASK = 64
_SLICE_BYTES = 2 << 20
# Node and group IDs pack a priority (lowest first) into the top byte and a serial number into the remaining bits.
_SERIAL_BITS = 56


def near_duplicate_groups(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``component_size`` and ``is_first`` for each input row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size forms a single
    shingle. ``component_id`` is the smallest ``doc_id`` in the connected component, or null if all its IDs are null.
    ``is_first`` flags that document, with ties on ``doc_id`` broken by the smallest text hash.
    Null texts and texts without words have no shingles and match nothing. ``document`` holds the row's key.
    """
    scratch = StepScratch(documents.sparkSession)
    result_scratch = StepScratch(documents.sparkSession)
    texts = documents.select(
        "doc_id", document_key().alias("document"), text_or_empty().alias("text")
    )
    texts = texts.withColumn("text_id", unhex(md5("text")))
    profiled = texts.withColumn("profile", _profile(similarity))
    profiles = scratch.table(
        profiled.select("doc_id", "document", "text_id", "profile.*")
    )

    scratch.size_for(_count_shingles(profiles), _CORPUS_SHINGLES_PER_TASK)
    result_scratch.n_tasks = scratch.n_tasks
    nodes = _select_candidate_texts(texts, profiles, similarity, scratch)

    scratch.size_for(_count_shingles(nodes), _CANDIDATE_SHINGLES_PER_TASK)
    groups = _assign_groups(
        nodes,
        _verified(
            _leader_pairs(nodes, similarity, scratch), nodes, similarity, scratch
        ),
        scratch,
    )
    boundary_nodes = _select_boundary_nodes(nodes, groups, similarity, scratch)
    candidates = _unrefuted(
        _cross_group_pairs(boundary_nodes, similarity, scratch),
        boundary_nodes,
        similarity,
        scratch,
    )
    cross_group_edges = _verified(candidates, boundary_nodes, similarity, scratch)
    merged = connected_components(
        cross_group_edges.select(col("group_a").alias("a"), col("group_b").alias("b")),
        scratch,
    )

    labels = skew_join(groups, merged.toDF("group", "merged"), ["group"], "left").join(
        nodes, "node"
    )
    labels = labels.select("text_id", coalesce("merged", "group").alias("label"))
    scratch.n_tasks = result_scratch.n_tasks
    result = result_scratch.table(_label_components(profiles, labels, scratch))
    scratch.clear()
    return result


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group. Identical rows are deduplicated too."""
    key_col = temp_column_name("key")
    first_keys = (
        near_duplicate_groups(documents, similarity)
        .filter("is_first")
        .select(col("document").alias(key_col))
    )
    deduplicated = documents.withColumn(key_col, document_key()).dropDuplicates(
        [key_col]
    )
    return deduplicated.join(hint_document_join(first_keys), key_col, "left_semi").drop(
        key_col
    )


def _count_shingles(texts: DataFrame) -> int:
    return texts.agg(F.sum("n_shingles")).first()[0] or 0


def _profile(similarity: JaccardSimilarity) -> Column:
    """Return a struct column with each text's ``n_shingles``, ``bands`` and per-band ``max_distances``."""

    def compute_profiles(texts: pa.Array) -> pa.Array:
        sizes = np.concatenate(
            [
                similarity.sets(texts[rows]).sizes
                for rows in slice_texts_by_bytes(texts, _SLICE_BYTES)
            ]
        )
        memberships = similarity.memberships(sizes)
        offsets = lengths_to_offsets(np.bincount(memberships.row, minlength=len(sizes)))
        fields = [
            sizes,
            to_list_array(memberships.band, offsets),
            to_list_array(memberships.max_distance, offsets),
        ]
        return pa.StructArray.from_arrays(
            fields, ["n_shingles", "bands", "max_distances"]
        )

    return arrow_udf(
        compute_profiles,
        "n_shingles long, bands array<long>, max_distances array<long>",
    )("text")


def _digests(similarity: JaccardSimilarity) -> Column:
    """Return a struct column with each text's fixed-length ``parities`` and variable-length ``sketch``."""

    def digest_slice(texts: pa.Array) -> pa.Array:
        shingle_sets = similarity.sets(texts)
        parities = to_list_array(
            shingle_sets.parities(), np.arange(len(texts) + 1) * PARITY_SKETCH_WORDS
        )
        return pa.StructArray.from_arrays(
            [parities, shingle_sets.sketches()], ["parities", "sketch"]
        )

    def compute_digests(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                digest_slice(texts[rows])
                for rows in slice_texts_by_bytes(texts, _SLICE_BYTES)
            ]
        )

    return arrow_udf(compute_digests, "parities array<long>, sketch binary")("text")


def _flat_map_segments(
    texts: DataFrame,
    similarity: JaccardSimilarity,
    emit: Callable[[pa.RecordBatch, BandMemberships, Segments], dict],
    schema: str,
) -> DataFrame:
    """Apply ``emit`` to each batch of texts and its segments, and return the emitted rows."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            shingle_sets = similarity.sets(batch["text"])
            memberships = similarity.memberships(shingle_sets.sizes)
            yield pa.record_batch(
                emit(batch, memberships, similarity.segments(shingle_sets, memberships))
            )

    return texts.mapInArrow(map_batches, schema)


def _select_candidate_texts(
    texts: DataFrame,
    profiles: DataFrame,
    similarity: JaccardSimilarity,
    scratch: StepScratch,
) -> DataFrame:
    """Return the distinct texts with too few unique segments to rule out a match, each with a ``node`` ID."""

    def emit_signatures(
        batch: pa.RecordBatch, memberships: BandMemberships, segments: Segments
    ) -> dict:
        owner = batch["owner"].to_numpy()[memberships.row] ^ memberships.band
        return {
            "signature": segments.signature.view(np.int64),
            "owner": owner[segments.membership],
        }

    keyed_texts = texts.select(xxhash64("text_id").alias("owner"), "text")
    unique_segment_counts = (
        _flat_map_segments(
            keyed_texts, similarity, emit_signatures, "signature long, owner long"
        )
        .groupBy("signature")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter(col("owner") == col("last_owner"))
        .groupBy("owner")
        .agg(count("*").alias("n_private"))
    )
    n_unique = coalesce("n_private", lit(0))
    candidates = scratch.table(
        profiles.select(
            "text_id", "n_shingles", inline(arrays_zip("bands", "max_distances"))
        )
        .distinct()
        .withColumn("owner", xxhash64("text_id").bitwiseXOR(col("bands")))
        .join(unique_segment_counts, "owner", "left")
        .filter(n_unique <= col("max_distances"))
        .groupBy("text_id", "n_shingles")
        .agg(F.min(ceil(127 * n_unique / col("n_shingles"))).alias("oddness"))
    )
    # Texts with the lowest share of unique segments sort first, so a group's most central text becomes its leader.
    node_id = shiftleft("oddness", _SERIAL_BITS) + monotonically_increasing_id()
    distinct_texts = skew_join(
        texts.select("text_id", "text"), candidates, ["text_id"]
    ).dropDuplicates(["text_id"])
    return scratch.table(
        distinct_texts.coalesce(scratch.n_tasks).select(
            node_id.alias("node"), "text_id", "n_shingles", "text"
        )
    )


def _leader_pairs(
    nodes: DataFrame, similarity: JaccardSimilarity, scratch: StepScratch
) -> DataFrame:
    """Pair each node ``b`` with the leader ``a`` (the smallest node ID) of each of its first few segments."""

    def emit_samples(
        batch: pa.RecordBatch, memberships: BandMemberships, segments: Segments
    ) -> dict:
        position = np.arange(len(segments.membership)) - np.searchsorted(
            segments.membership, segments.membership
        )
        is_sampled = position < _LEADER_SAMPLES
        rows = memberships.row[segments.membership[is_sampled]]
        return {
            "signature": segments.signature[is_sampled].view(np.int64),
            "b": batch["node"].take(rows),
        }

    samples = scratch.table(
        _flat_map_segments(
            nodes.select("node", "text"),
            similarity,
            emit_samples,
            "signature long, b long",
        )
    )
    leaders = samples.groupBy("signature").agg(F.min("b").alias("a"))
    return (
        skew_join(samples, leaders, ["signature"])
        .filter(col("a") != col("b"))
        .select("a", "b")
        .distinct()
    )


def _verified(
    pairs: DataFrame,
    nodes: DataFrame,
    similarity: JaccardSimilarity,
    scratch: StepScratch,
) -> DataFrame:
    """Return the pairs ``(a, b)`` whose texts meet the similarity threshold, scaling the task count to the workload.

    Pairs are salted by a hash of ``b`` to spread a large group across tasks. The text of ``a`` is shuffled once
    per salt bucket and shingled once per task.
    """

    def verify_pairs(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
        text_pairs = zip(texts_a.cast(pa.binary()), texts_b.cast(pa.binary()))
        return pa.array(
            similarity.links((a.as_py(), b.as_py()) for a, b in text_pairs), pa.bool_()
        )

    pairs = scratch.table(pairs)
    texts = nodes.select("node", "text")
    original_n_tasks = scratch.n_tasks
    total_shingles = _count_shingles(
        pairs.join(
            hint_document_join(nodes.select(col("node").alias("b"), "n_shingles")), "b"
        )
    )
    scratch.size_for(total_shingles, _CANDIDATE_SHINGLES_PER_TASK)
    salt = pmod(xxhash64("b"), lit(_PARTS_PER_TASK * scratch.n_tasks))
    salted = pairs.withColumn("part", salt)
    join_keys = ["a", "part"]
    side_a = salted.select(*join_keys).distinct().join(texts.toDF("a", "text_a"), "a")
    side_b = salted.join(texts.toDF("b", "text_b"), "b")
    with_texts = side_b.repartition(scratch.n_tasks, *join_keys).join(
        side_a.repartition(scratch.n_tasks, *join_keys), join_keys
    )
    # Mark the UDF nondeterministic so that Spark does not push the filter into the join condition.
    is_match = arrow_udf(verify_pairs, "boolean").asNondeterministic()(
        "text_a", "text_b"
    )
    matches = scratch.table(
        with_texts.coalesce(scratch.n_tasks).filter(is_match).select(*pairs.columns)
    )
    scratch.n_tasks = original_n_tasks
    return matches


def _assign_groups(
    nodes: DataFrame, edges: DataFrame, scratch: StepScratch
) -> DataFrame:
    """Assign each ``node`` a ``group`` ID from the connected components of ``edges``. Larger groups get smaller IDs."""
    labels = scratch.table(connected_components(edges, scratch))
    sizes = labels.groupBy("component").agg(count("*").alias("size"))
    with_sizes = nodes.select("node").join(
        skew_join(labels, sizes, ["component"]), "node", "left"
    )
    priority = 64 - floor(log2(coalesce("size", lit(1))))
    serial = coalesce("component", "node").bitwiseAND((1 << _SERIAL_BITS) - 1)
    return scratch.table(
        with_sizes.select(
            "node", (shiftleft(priority, _SERIAL_BITS) + serial).alias("group")
        )
    )


def _select_boundary_nodes(
    nodes: DataFrame,
    groups: DataFrame,
    similarity: JaccardSimilarity,
    scratch: StepScratch,
) -> DataFrame:
    """Return the nodes that could match outside their ``group``, with their digests and ``largest_partner``.

    A cross-group match can only overlap on shingles that occur in multiple groups. The number of such shingles
    in a text gives an upper bound, ``largest_partner``, on the shingle count of any text it can match.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            shingle_sets = similarity.sets(batch["text"])
            exploded = batch.select(["node", "group"]).take(
                offsets_to_row_indices(shingle_sets.bounds)
            )
            yield exploded.append_column(
                "shingle", pa.array(shingle_sets.hashes.view(np.int64))
            )

    with_groups = nodes.select("node", "n_shingles", "text").join(groups, "node")
    shingles = with_groups.repartition(scratch.n_tasks).mapInArrow(
        explode_shingles, "node long, group long, shingle long"
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("is_shared")
    )
    shared_shingles = scratch.table(shingle_flags.filter("is_shared").select("shingle"))
    shared_counts = scratch.table(
        shingles.join(shared_shingles, "shingle")
        .groupBy("node")
        .agg(count("*").alias("n_shared"))
    )
    percent = similarity.percent
    return scratch.table(
        with_groups.join(shared_counts, "node")
        .filter(100 * col("n_shared") >= percent * col("n_shingles"))
        .withColumn(
            "largest_partner",
            expr(f"{100 + percent} * n_shared DIV {percent} - n_shingles"),
        )
        .repartition(scratch.n_tasks)
        .withColumn("digests", _digests(similarity))
        .select("node", "group", "n_shingles", "largest_partner", "text", "digests.*")
    )


def _cross_group_pairs(
    boundary_nodes: DataFrame, similarity: JaccardSimilarity, scratch: StepScratch
) -> DataFrame:
    """Return candidate pairs (``a``, ``b``, ``group_a``, ``group_b``) that include every cross-group match."""
    passthrough_cols = ["node", "group", "n_shingles", "largest_partner"]

    def emit_entries(
        batch: pa.RecordBatch, memberships: BandMemberships, segments: Segments
    ) -> dict:
        entries = build_index_entries(segments, memberships)
        rows = entries.pop("row")
        return {name: batch[name].take(rows) for name in passthrough_cols} | entries

    schema = (
        "node long, group long, n_shingles long, largest_partner long,"
        " signature long, deleted boolean, band long, segment long, units long, spare long"
    )
    entries = _flat_map_segments(
        boundary_nodes.select(*passthrough_cols, "text").repartition(scratch.n_tasks),
        similarity,
        emit_entries,
        schema,
    )
    posting_stats = scratch.table(
        entries.groupBy("signature")
        .agg(
            F.min("n_shingles").alias("smallest"),
            F.min("group").alias("first_group"),
            F.max("group").alias("last_group"),
            count_if(~col("deleted")).alias("n_whole"),
            count_if("deleted").alias("n_deleted"),
        )
        .filter((col("first_group") < col("last_group")) & (col("n_whole") > 0))
        .drop("last_group")
    )
    cross_group_entries = scratch.table(
        entries.join(posting_stats, "signature").filter(
            col("smallest") <= col("largest_partner")
        )
    )
    probes = scratch.table(
        _allocate_probes(cross_group_entries.filter(col("group") > col("first_group")))
    )

    join_keys = ["signature", "deleted"]
    postings = cross_group_entries.select(*probes.columns).join(
        probes.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    node_stats = boundary_nodes.select(
        "node", "n_shingles", "largest_partner", "parities"
    )
    a, b = (
        side.join(node_stats, "node").alias(name)
        for side, name in ((postings, "a"), (probes, "b"))
    )
    key_conditions = [col(f"a.{name}") == col(f"b.{name}") for name in join_keys]
    return (
        b.join(
            a,
            [
                *key_conditions,
                col("a.group") < col("b.group"),
                _passes_pair_filters(similarity),
            ],
        )
        .select("a.node", "b.node", "a.group", "b.group")
        .toDF("a", "b", "group_a", "group_b")
        .distinct()
    )


def _allocate_probes(entries: DataFrame) -> DataFrame:
    """Select the posting lists each node probes, skipping its ``spare`` most expensive units in each band.

    A segment's first unit looks it up among whole segments. The second looks it up among one-deletion neighbours,
    and looks up its own neighbours among whole segments. Units with no cross-group posting list have zero cost.
    """
    is_deleted = col("deleted")

    def probe_key(deleted: bool) -> Column:
        return struct("signature", lit(deleted).alias("deleted"))

    first_cost = (
        when(col("segment") == WHOLE_BAND, 2**62)
        .when(is_deleted, 0)
        .otherwise(col("n_whole"))
    )
    segments = entries.groupBy(
        "node", "group", "band", "spare", "segment", "units"
    ).agg(
        F.sum(first_cost).alias("first_cost"),
        F.sum(when(is_deleted, col("n_whole")).otherwise(col("n_deleted"))).alias(
            "second_cost"
        ),
        collect_list(when(~is_deleted, probe_key(False))).alias("first_probes"),
        collect_list(
            when(is_deleted, probe_key(False)).otherwise(probe_key(True))
        ).alias("second_probes"),
    )
    is_first_unit = col("unit") == 1
    # The second unit depends on the first, so it must never rank as cheaper.
    cost = when(is_first_unit, col("first_cost")).otherwise(
        greatest("first_cost", "second_cost")
    )
    cost_desc_window = Window.partitionBy("node", "band").orderBy(
        cost.desc(), col("unit").desc(), "segment"
    )
    return (
        segments.withColumn("unit", explode(sequence(lit(1), col("units").cast("int"))))
        .filter(cost > 0)
        .withColumn("place", row_number().over(cost_desc_window))
        .filter(col("place") > col("spare"))
        .select(
            "node",
            "group",
            inline(
                when(is_first_unit, col("first_probes")).otherwise(col("second_probes"))
            ),
        )
    )


def _passes_pair_filters(similarity: JaccardSimilarity) -> Column:
    """Return a join condition that applies the size and parity filters to the rows aliased ``a`` and ``b``."""
    size_a = col("a.n_shingles")
    size_b = col("b.n_shingles")
    bit_diffs = [
        bit_count(col("a.parities")[i].bitwiseXOR(col("b.parities")[i]))
        for i in range(PARITY_SKETCH_WORDS)
    ]
    min_distance = greatest(F.abs(size_a - size_b), sum(bit_diffs[1:], bit_diffs[0]))
    passes_size_filter = (size_a <= col("b.largest_partner")) & (
        size_b <= col("a.largest_partner")
    )
    return passes_size_filter & _meets_similarity_threshold(
        min_distance, size_a + size_b, similarity
    )


def _unrefuted(
    pairs: DataFrame,
    nodes: DataFrame,
    similarity: JaccardSimilarity,
    scratch: StepScratch,
) -> DataFrame:
    """Drop the pairs whose sketches rule out a match. A sketch is about a tenth the size of its text."""
    sketches = nodes.select("node", "n_shingles", "sketch")
    a, b = (sketches.toDF(side, f"size_{side}", f"sketch_{side}") for side in "ab")

    def compute_lower_bounds(sketches_a: pa.Array, sketches_b: pa.Array) -> pa.Array:
        return pa.array(distance_lower_bounds(sketches_a, sketches_b))

    min_distance = arrow_udf(compute_lower_bounds, "long").asNondeterministic()(
        "sketch_a", "sketch_b"
    )
    is_candidate = _meets_similarity_threshold(
        min_distance, col("size_a") + col("size_b"), similarity
    )
    return (
        pairs.join(a, "a")
        .join(b, "b")
        .coalesce(scratch.n_tasks)
        .filter(is_candidate)
        .select(*pairs.columns)
    )


def _meets_similarity_threshold(
    distance: Column, total_size: Column, similarity: JaccardSimilarity
) -> Column:
    """Return whether two sets with a symmetric difference of ``distance`` shingles meet the Jaccard threshold."""
    return (100 + similarity.percent) * distance <= (
        100 - similarity.percent
    ) * total_size


def _label_components(
    profiles: DataFrame, labels: DataFrame, scratch: StepScratch
) -> DataFrame:
    """Join the candidate texts' labels back to all documents, and identify each component by its smallest ``doc_id``."""
    text_key = when(col("label").isNull(), col("text_id")).alias("text_id")
    empty_document_key = when(col("n_shingles") == 0, col("document.id")).alias("id")
    labelled = scratch.table(
        skew_join(profiles, labels, ["text_id"], "left").select(
            "doc_id",
            "document",
            "n_shingles",
            struct("label", text_key, empty_document_key).alias("component"),
        )
    )
    component_stats = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id"),
        count("*").alias("component_size"),
        F.min("document").alias("first"),
    )
    is_first = (col("document") == col("first")).alias("is_first")
    return skew_join(labelled, component_stats, ["component"]).select(
        "doc_id", "n_shingles", "component_id", "component_size", is_first, "document"
    )
