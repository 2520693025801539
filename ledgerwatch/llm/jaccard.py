"""An exact Jaccard self-join on word shingles, by prefix filtering (PPJoin+, Xiao et al. 2008).

Shingles are ordered by ascending frequency. Two sets that meet the similarity threshold must share
a shingle in their prefixes (the first fifth of each set at 80%), so only prefixes are joined.

1. Count shingles across the corpus. Prune documents whose prefix shingles occur nowhere else.
2. Group documents of equal size that differ at most in corpus-unique shingles into an equivalence
   class, since they are equally similar to any other document. This avoids generating pairs for
   exact duplicates or instances of the same template.
3. Bucket similar classes into cells of bounded size.
4. Join prefixes class to cell rather than class to class. A class is shuffled once to each cell
   pair in which it has a candidate (a "visit"), however many candidates and shingles match.
5. Within each cell pair, join the classes on their prefixes, apply the length, positional and
   suffix filters, and verify the remaining candidates. Each class pair belongs to exactly one cell
   pair, so it is verified only once.

This spreads a large cluster of near-duplicates over many tasks, which emit spanning links and
counts rather than pairs. Shingles are compared by 56 bits of their hash.

Connected components need far fewer comparisons than link counts. When only components are needed,
a first pass joins the classes containing each shingle to just one of their cells, which connects a
near-duplicate cluster at linear cost. A second pass checks the candidate pairs still disconnected.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    distinct,
    concat_ranges,
    run_start_mask,
    splitmix64,
    rebatch_by_key,
)
from ledgerwatch.llm.clusters import min_connected_ids, assign_components
from ledgerwatch.llm.corpus import select_document_texts, exclude_documents
from ledgerwatch.llm.tally import BlockedCorpus, BlockTotals
from ledgerwatch.llm.words import HASH_MULTIPLIER, hash_words
from ledgerwatch.operators.components import connected_components
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.sources.sinks import stage
from ledgerwatch.sources.workspace import Workspace

SHINGLE_WORDS = 5
MIN_PERCENT = 80
CELL_CLASSES = 256

_CELL_SHINGLES = 1 << 18
_HASH_BITS = 56
_SUFFIX_PARTS = 4


class SimilarPairs(NamedTuple):
    """`pairs` of linked classes, and the `members` (`doc_id`, `class_id`) of all classes.

    A pair's `jaccard` applies to any two documents taken one from each class. Members of the same
    class are linked to each other if `mutual` is true.
    """

    pairs: DataFrame
    members: DataFrame


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, RaggedArray]:
    """Return the distinct shingle hashes, and each text's shingle set as indices into them."""
    words = hash_words(texts)
    lengths = words.lengths()
    bounds = lengths_to_offsets(lengths + width - 1)
    padded = np.zeros(bounds[-1] + width - 1, np.uint64)
    padded[concat_ranges(bounds[:-1], lengths)] = words.values
    hashes = padded[: bounds[-1]].copy()
    for offset in range(1, width):
        hashes *= HASH_MULTIPLIER
        hashes += padded[offset : offset + len(hashes)]

    counts = np.maximum(lengths - width + 1, lengths > 0)
    keys, _, index = distinct(splitmix64(hashes[concat_ranges(bounds[:-1], counts)]))
    pairs = np.sort(np.repeat(np.arange(len(words)) << 32, counts) | index)
    pairs = pairs[run_start_mask(pairs)]
    return keys, RaggedArray(
        pairs & 0xFFFFFFFF, np.searchsorted(pairs, np.arange(len(words) + 1) << 32)
    )


def _count_shingles(
    width: int, documents: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    keys, sets = _build_shingle_sets(documents["text"], width)
    return keys, np.bincount(sets.values, minlength=len(keys))[:, None]


def _order_sets_by_frequency(
    width: int, percent: int, documents: pa.RecordBatch, totals: BlockTotals
) -> pa.RecordBatch:
    """Return each document's set size and, if it can be linked, its shared shingles, rarest first.

    A token packs a shingle's log frequency into the high bits and its hash into the low bits, so
    rare tokens sort first. Shingles unique to one document would sort first and never match, so
    they are omitted.
    """
    keys, sets = _build_shingle_sets(documents["text"], width)
    frequency = totals.sums[:, 0]
    sizes = sets.lengths()
    tokens = (3 * np.log2(frequency)).astype(
        np.uint64
    ) << _HASH_BITS | keys >> 64 - _HASH_BITS
    min_overlap = -(-percent * sizes // 100)
    n_shared = sets.sums(frequency[sets.values] > 1)
    can_link = (sizes > 0) & (n_shared >= min_overlap)

    token_bytes, prefixes, digests, anchors = ([None] * len(sets) for _ in range(4))
    for row in np.flatnonzero(can_link):
        shingle_ids = sets.values[sets.bounds[row] : sets.bounds[row + 1]]
        doc_tokens = np.sort(tokens[shingle_ids[frequency[shingle_ids] > 1]])
        token_bytes[row] = doc_tokens.tobytes()
        prefixes[row] = doc_tokens[: len(doc_tokens) - min_overlap[row] + 1].view(
            np.int64
        )
        digests[row] = hashlib.blake2b(
            token_bytes[row], digest_size=16, key=b"%d" % sizes[row]
        ).digest()
        # Near-duplicates share their more frequent shingles, so they usually get the same MinHash.
        anchors[row] = int(splitmix64(doc_tokens[len(doc_tokens) // 2 :]).min() >> 1)
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"],
            "n_shingles": sizes,
            "mutual": 100 * n_shared >= percent * (2 * sizes - n_shared),
            "digest": pa.array(digests, pa.binary()),
            "anchor": pa.array(anchors, pa.int64()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "tokens": pa.array(token_bytes, pa.binary()),
        }
    )


def _compute_document_sets(
    docs: DataFrame, width: int, percent: int, workspace: Workspace
) -> DataFrame:
    if not 0 < percent <= 100:
        raise ValueError("the similarity must be above 0 and at most 100 percent")
    corpus = BlockedCorpus(select_document_texts(docs), workspace)
    # Key collisions only overestimate a shingle's frequency, and do so equally for all documents.
    frequencies = corpus.tally(partial(_count_shingles, width), key_bytes=4)
    schema = (
        "doc_id long, n_shingles long, mutual boolean, digest binary, anchor long, "
        "prefix array<long>, tokens binary"
    )
    sets = workspace.stage(
        corpus.map(
            partial(_order_sets_by_frequency, width, percent), schema, frequencies
        )
    )
    corpus.release(frequencies)
    return sets


def _build_classes(
    sets: DataFrame, cell_classes: int, workspace: Workspace
) -> DataFrame:
    """Return the `digest`, `class_id`, `copies` and `cell` of each class that can be linked."""
    classes = (
        sets.filter(F.col("digest").isNotNull())
        .groupBy("digest", "anchor", "n_shingles")
        .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"))
    )
    load_factor = F.greatest(
        F.count("*") / cell_classes, F.sum("n_shingles") / _CELL_SHINGLES
    )
    cell_counts = classes.groupBy("anchor").agg(F.ceil(load_factor).alias("parts"))
    cell = F.xxhash64("anchor", F.pmod(F.xxhash64("class_id"), F.col("parts")))
    return workspace.stage(
        join_lookup(classes, cell_counts, ["anchor"]).select(
            "digest", "class_id", "copies", cell.alias("cell")
        )
    )


def _get_class_members(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """Return each document's `n_shingles` and `mutual`, plus `class_id` and `copies` if any."""
    doc_metadata = sets.select("doc_id", "n_shingles", "mutual", "digest")
    members = join_lookup(
        doc_metadata.filter(F.col("digest").isNotNull()),
        classes.drop("cell"),
        ["digest"],
    )
    return members.unionByName(
        doc_metadata.filter(F.col("digest").isNull()), True
    ).drop("digest")


def _build_prefix_postings(
    sets: DataFrame, classes: DataFrame, percent: int
) -> DataFrame:
    """Return one row per class and prefix `token`; `rest` counts the tokens from there onward."""
    suffix_length = F.expr(f"({percent} * n_shingles + 99) div 100 - 1")
    return (
        sets.withColumnRenamed("doc_id", "class_id")
        .join(classes.drop("digest"), "class_id")
        .withColumn("rest", suffix_length + F.size("prefix"))
        .select("*", F.posexplode("prefix").alias("position", "token"))
        .withColumn("rest", F.col("rest") - F.col("position"))
        .select("token", "n_shingles", "rest", *classes.drop("digest").columns)
    )


def _find_candidate_cells(
    probe_postings: DataFrame, index_postings: DataFrame, percent: int, are_hosts: bool
) -> DataFrame:
    """Find the `other` cells in which each probe class has a candidate in `index_postings`.

    Set `are_hosts` when the probe postings are also in the index, to exclude self-matches.
    """
    size = F.col("n_shingles")
    remaining = F.col("rest")
    cell_stats = index_postings.groupBy("token", F.col("cell").alias("other")).agg(
        F.count("*").alias("holders"),
        F.min(size).alias("shortest"),
        F.max(size).alias("longest"),
        F.max(remaining).alias("most_rest"),
    )
    has_other_class = (F.col("cell") != F.col("other")) | (
        F.col("holders") > int(are_hosts)
    )
    length_filter = (100 * F.col("longest") >= percent * size) & (
        100 * size >= percent * F.col("shortest")
    )
    positional_filter = (100 + percent) * F.least(remaining, "most_rest") >= percent * (
        size + F.col("shortest")
    )
    return (
        join_lookup(probe_postings, cell_stats, ["token"])
        .filter(has_other_class & length_filter & positional_filter)
        .select("class_id", "copies", "cell", "other")
        .distinct()
    )


def _find_all_candidate_cells(
    sets: DataFrame, classes: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    postings = _build_prefix_postings(sets, classes, percent)
    return workspace.stage(
        _find_candidate_cells(postings, postings, percent, are_hosts=True)
    )


def _find_candidate_cells_for_postings(
    postings: DataFrame, predicate: str, percent: int, workspace: Workspace
) -> DataFrame:
    """Find candidate cells pairing postings that match `predicate` with all others of the token."""
    postings = workspace.stage(postings)
    selected = postings.filter(predicate)
    unselected = postings.filter(f"NOT ({predicate})")
    bidirectional = _find_candidate_cells(selected, postings, percent, True).union(
        _find_candidate_cells(unselected, selected, percent, False)
    )
    visits = workspace.stage(bidirectional.distinct())
    workspace.release(postings)
    return visits


def _cell_pairs(sets: DataFrame, visits: DataFrame) -> DataFrame:
    """Replicate each class and its tokens per candidate cell `pair`, and partition by that pair."""
    low = F.least("cell", "other")
    high = F.greatest("cell", "other")
    return (
        visits.join(
            sets.selectExpr("doc_id AS class_id", "n_shingles", "tokens"), "class_id"
        )
        .withColumns({"pair": F.xxhash64(low, high), "low": low})
        .repartition("pair")
        .sortWithinPartitions("pair", "low", "cell", "class_id")
    )


def find_similar_sets(
    sets: RaggedArray,
    sizes: np.ndarray,
    percent: int,
    split: int | None = None,
    exclusion_keys: Sequence[np.ndarray] = (),
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each linked set's row, the earlier rows it is linked to, and the intersection sizes.

    Each set is an array of sorted tokens, omitting the `sizes - lengths` leading tokens that cannot
    match. If `split` is given, sets from that row onward are compared only to those before it.
    Pairs with equal values in any of the `exclusion_keys` arrays are skipped.
    """
    tokens, _, rank = distinct(sets.values)
    rows, ends = sets.row_numbers(), sets.bounds[1:]
    remaining = ends[rows] - np.arange(len(rows))
    in_prefix = 100 * remaining >= percent * sizes[rows]
    index = np.flatnonzero(in_prefix & (rows < (split or len(sets))))
    index = index[np.argsort(rank[index], kind="stable")]
    postings = rank[index].astype(np.int64) * len(sets) + rows[index]
    row_token_keys = rows * len(tokens) + rank
    prefix_ends = sets.bounds[:-1] + sets.sums(in_prefix)
    in_probe = np.zeros(len(tokens), bool)

    for row in range(split or 1, len(sets)):
        prefix = np.arange(sets.bounds[row], prefix_ends[row])
        probe_keys = rank[prefix].astype(np.int64) * len(sets)
        hit_starts = np.searchsorted(postings, probe_keys)
        hit_counts = np.searchsorted(postings, probe_keys + row) - hit_starts
        hits = index[concat_ranges(hit_starts, hit_counts)]
        last_hit = np.zeros(row, np.int64)
        np.maximum.at(last_hit, rows[hits], np.arange(len(hits)))
        prefix_overlap = np.bincount(rows[hits], minlength=row)

        # Length filter.
        min_size = np.minimum(sizes[:row], sizes[row])
        max_size = np.maximum(sizes[:row], sizes[row])
        candidates = np.flatnonzero(
            (prefix_overlap > 0) & (100 * min_size >= percent * max_size)
        )
        for keys in exclusion_keys:
            candidates = candidates[keys[candidates] != keys[row]]
        required = (
            -(-percent * (sizes[candidates] + sizes[row]) // (100 + percent))
            - prefix_overlap[candidates]
        )

        # Positional filter: enough tokens must follow the last prefix match to reach the threshold.
        probe_pos = np.repeat(prefix, hit_counts)[last_hit[candidates]] + 1
        candidate_pos = hits[last_hit[candidates]] + 1
        mask = (
            np.minimum(ends[row] - probe_pos, ends[candidates] - candidate_pos)
            >= required
        )
        if not mask.any():
            continue
        candidates = candidates[mask]
        required = required[mask]
        probe_pos = probe_pos[mask]
        candidate_pos = candidate_pos[mask]

        # Suffix filter: split both at the same pivots; the shorter side bounds each part's overlap.
        suffix_length = ends[row] - prefix_ends[row]
        pivots = np.arange(
            prefix_ends[row], ends[row], suffix_length // _SUFFIX_PARTS + 1
        )
        split_points = np.searchsorted(
            row_token_keys, candidates[:, None] * len(tokens) + rank[pivots]
        )
        candidate_part_sizes = np.diff(
            np.column_stack([candidate_pos, split_points, ends[candidates]])
        )
        probe_part_sizes = np.diff(
            np.column_stack(
                [probe_pos, np.tile([*pivots, ends[row]], (len(probe_pos), 1))]
            )
        )
        mask = (
            np.minimum(probe_part_sizes, candidate_part_sizes).sum(axis=1) >= required
        )
        candidates = candidates[mask]
        required = required[mask]
        candidate_pos = candidate_pos[mask]

        probe_ranks = rank[sets.bounds[row] : ends[row]]
        suffixes = RaggedArray(rank, sets.bounds).slices(
            candidate_pos, ends[candidates] - candidate_pos
        )
        in_probe[probe_ranks] = True
        suffix_overlap = suffixes.sums(in_probe[suffixes.values])
        in_probe[probe_ranks] = False
        if (is_linked := suffix_overlap >= required).any():
            yield row, candidates[is_linked], (
                prefix_overlap[candidates] + suffix_overlap
            )[is_linked]


def _find_linked_pairs(percent: int, batch: pa.RecordBatch) -> np.ndarray:
    """Return both row indices and the intersection size of each link in a batch's cell pairs."""
    sets = RaggedArray.from_binary(batch["tokens"], np.uint64)
    sizes = batch["n_shingles"].to_numpy()
    pair, low, cell, other = (
        batch[name].to_numpy() for name in ("pair", "low", "cell", "other")
    )
    links, exclusion_keys = [np.empty((3, 0), np.int64)], []
    if "root" in batch.column_names:
        in_first_pass = batch["has_met"].to_numpy(zero_copy_only=False)
        exclusion_keys = [
            batch["root"].to_numpy(),
            np.where(in_first_pass, -1, np.arange(len(batch))),
        ]
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(pair) | run_start_mask(low)), len(batch)]
    ):
        split = (
            None
            if cell[start] == other[start]
            else int((cell[start:end] == low[start]).sum())
        )
        if end - start > 1 and split not in (0, end - start):
            group_sets = sets.take(np.arange(start, end))
            group_exclusions = [keys[start:end] for keys in exclusion_keys]
            for row, matches, overlap in find_similar_sets(
                group_sets, sizes[start:end], percent, split, group_exclusions
            ):
                links.append(
                    np.stack(
                        [np.full(len(matches), start + row), start + matches, overlap]
                    )
                )
    return np.concatenate(links, axis=1)


def _summarise_links(
    percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the linked document count and local component root for each cell pair and class."""
    for batch in rebatch_by_key(batches, "pair"):
        ids = batch["class_id"].to_numpy()
        copies = batch["copies"].to_numpy()
        left, right, _ = _find_linked_pairs(percent, batch)
        link_counts = np.zeros(len(batch), np.int64)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = min_connected_ids(ids, left, right)
        yield pa.record_batch(
            {"class_id": ids, "root": roots, "links": link_counts}
        ).filter(link_counts > 0)


def _list_links(
    percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "pair"):
        ids = batch["class_id"].to_numpy()
        sizes = batch["n_shingles"].to_numpy()
        left, right, overlap = _find_linked_pairs(percent, batch)
        yield pa.record_batch(
            {
                "class_id": np.minimum(ids[left], ids[right]),
                "other_id": np.maximum(ids[left], ids[right]),
                "jaccard": overlap / (sizes[left] + sizes[right] - overlap),
            }
        )


def _compute_links(
    sets: DataFrame, visits: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    summarise = partial(_summarise_links, percent)
    schema = "class_id long, root long, links long"
    return workspace.stage(_cell_pairs(sets, visits).mapInArrow(summarise, schema))


def _compute_spanning_links(
    sets: DataFrame, classes: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    """Compute a subset of links that yields the same connected components as the full set.

    Runs `_compute_links` in two passes. No pair is verified in both.
    """
    postings = _build_prefix_postings(sets, classes, percent)
    hubs = postings.groupBy("token").agg(F.min("cell").alias("hub"))
    first_pass_visits = _find_candidate_cells_for_postings(
        join_lookup(postings, hubs, ["token"]), "cell = hub", percent, workspace
    )
    first_pass_links = _compute_links(sets, first_pass_visits, percent, workspace)

    edges = first_pass_links.filter("class_id != root").selectExpr(
        "class_id AS source", "root AS target"
    )
    roots = connected_components(edges, stage=workspace.stage).selectExpr(
        "node AS class_id", "root"
    )
    classes_with_root = classes.join(roots, "class_id", "left")
    classes_with_root = workspace.stage(
        classes_with_root.withColumn("root", F.coalesce("root", "class_id"))
    )
    postings = _build_prefix_postings(sets, classes_with_root, percent)
    # If two disconnected classes share a token, at least one is outside its largest component.
    multi_component_tokens = (
        postings.groupBy("token", "root")
        .count()
        .groupBy("token")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("largest"),
            F.count("*").alias("roots"),
        )
        .filter("roots > 1")
    )
    visits = _find_candidate_cells_for_postings(
        join_lookup(postings, multi_component_tokens, ["token"]),
        "root != largest",
        percent,
        workspace,
    )
    already_compared = first_pass_visits.select(
        "class_id", "other", F.lit(True).alias("has_met")
    )
    visits = (
        join_lookup(visits, classes_with_root.select("class_id", "root"), ["class_id"])
        .join(already_compared, ["class_id", "other"], "left")
        .fillna({"has_met": False})
    )
    return first_pass_links.union(_compute_links(sets, visits, percent, workspace))


def find_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    cell_classes: int = CELL_CLASSES,
    count_links: bool = True,
) -> DataFrame:
    """Return each document's `n_shingles`, `n_links`, `component_id` and `kept` flag.

    Counting links is quadratic in the size of a cluster of near-duplicates with distinct edits.
    `count_links=False` omits `n_links` and finds the same components at roughly linear cost.

    A document's shingle set is its distinct n-grams of `width` words, with A-Z lowercased; a
    shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at
    least `percent` percent. A component is labelled with its smallest id, whose document is kept.

    Null or blank texts have no shingles and no links. Rows with a null id are dropped, and
    duplicate ids resolve to the maximum text. Other columns are ignored, and empty input returns
    an empty result. `cell_classes` affects partitioning only, never the result.
    Long texts are never truncated. Each is held by one task, using tens of times its size in memory.
    """
    with Workspace(docs.sparkSession) as workspace:
        sets = _compute_document_sets(docs, width, percent, workspace)
        classes = _build_classes(sets, cell_classes, workspace)
        if count_links:
            links = _compute_links(
                sets,
                _find_all_candidate_cells(sets, classes, percent, workspace),
                percent,
                workspace,
            )
        else:
            links = _compute_spanning_links(sets, classes, percent, workspace)
        components = assign_components(
            _get_class_members(sets, classes), "doc_id", links, links, workspace
        )
        return stage(components if count_links else components.drop("n_links"))


def find_similar_pairs(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    cell_classes: int = CELL_CLASSES,
) -> SimilarPairs:
    """Return the links used by `find_near_duplicates`, as class pairs and class members."""
    with Workspace(docs.sparkSession) as workspace:
        sets = _compute_document_sets(docs, width, percent, workspace)
        classes = _build_classes(sets, cell_classes, workspace)
        pairs = _cell_pairs(
            sets, _find_all_candidate_cells(sets, classes, percent, workspace)
        ).mapInArrow(
            partial(_list_links, percent),
            "class_id long, other_id long, jaccard double",
        )
        members = _get_class_members(sets, classes).withColumn(
            "class_id", F.coalesce("class_id", "doc_id")
        )
        return SimilarPairs(
            stage(pairs), stage(members.select("doc_id", "class_id", "mutual"))
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """Return the documents that `find_near_duplicates` keeps, with all their columns."""
    components = find_near_duplicates(docs, width, percent, count_links=False)
    return exclude_documents(docs, components.filter(~F.col("kept")))
