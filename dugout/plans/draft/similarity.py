"""Set-based analysis of drafted squads: frequent player pairs and similarity search."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.operators.skew import GroupSizes, spread
from dugout.rules import MANAGER_KEY, PLAYER_KEY
from dugout.sizes import get_row_bound_or_count
from dugout.storage import materialize

_UNIQUE_SQUAD_KEY = ["season", "squad"]
_BUCKET_KEY = ["season", "tree", "shelf"]

# The number of MinHashes in a squad's signature for each LSH tree, and the bits kept per hash.
_SIGNATURE_LENGTH = 7
_BITS_PER_HASH = 9
# The leading hashes two squads must share to sort adjacently among roughly 100,000 squads.
_MATCH_PREFIX_LENGTH = 5


def build_drafted_squads(choices: DataFrame) -> DataFrame:
    """Collect each manager's distinct drafted players into the sorted array ``squad``."""
    by_manager = choices.filter("entry IS NOT NULL").groupBy(MANAGER_KEY)
    return by_manager.agg(F.sort_array(F.collect_set("element")).alias("squad"))


def find_frequent_pairs(choices: DataFrame, support_divisor: int = 200) -> DataFrame:
    """Find player pairs that occur in at least two squads and ``1 / support_divisor`` of a season's.

    Identical squads are deduplicated and weighted by their count. Pairs are generated only within
    a squad, so they grow linearly with the squads, and are partially aggregated before the shuffle.
    """
    unique_squads = materialize(
        build_drafted_squads(choices)
        .groupBy(_UNIQUE_SQUAD_KEY)
        .agg(F.count("*").alias("copies"))
    )
    members = unique_squads.select("*", F.posexplode("squad").alias("place", "element"))
    season_totals = unique_squads.groupBy("season").agg(
        F.sum("copies").alias("all_squads")
    )
    frequent_players = materialize(
        members.groupBy(PLAYER_KEY)
        .agg(F.sum("copies").alias("squads"))
        .join(season_totals, "season")
        .filter(f"squads >= 2 AND squads * {support_divisor} >= all_squads")
    )
    players_a = frequent_players.withColumnsRenamed(
        {"element": "element_a", "squads": "squads_a"}
    )
    players_b = frequent_players.selectExpr(
        "season", "element AS element_b", "squads AS squads_b"
    )
    return (
        members.withColumnRenamed("element", "element_a")
        .join(players_a, ["season", "element_a"], "left_semi")
        .withColumn(
            "element_b", F.expr("explode(slice(squad, place + 2, size(squad)))")
        )
        .join(players_b, ["season", "element_b"], "left_semi")
        .groupBy("season", "element_a", "element_b")
        .agg(F.sum("copies").alias("together"))
        .join(players_a, ["season", "element_a"])
        .filter(f"together >= 2 AND together * {support_divisor} >= all_squads")
        .join(players_b, ["season", "element_b"])
        .selectExpr(
            "season",
            "element_a",
            "element_b",
            "together",
            "squads_a",
            "squads_b",
            "double(together) * all_squads / (double(squads_a) * squads_b) AS lift",
        )
    )


def required_tree_count(recall: float, similarity: float) -> int:
    """Return the number of LSH trees needed to reach ``recall`` at the given ``similarity``."""
    return math.ceil(
        math.log1p(-recall) / math.log1p(-(similarity**_MATCH_PREFIX_LENGTH))
    )


def _minhash_signature() -> Column:
    minhashes = (
        f"array_min(transform(squad, p -> xxhash64(p, tree, {n})))"
        for n in range(_SIGNATURE_LENGTH)
    )
    bit_fields = (
        f"shiftleft({minhash} & {(1 << _BITS_PER_HASH) - 1}, {_BITS_PER_HASH * n})"
        for n, minhash in enumerate(minhashes)
    )
    return F.expr(" | ".join(bit_fields))


def _assign_buckets(signatures: DataFrame) -> DataFrame:
    """Add the bucket ID ``shelf``, splitting oversized buckets by longer signature prefixes.

    Each tree starts as one bucket. If a bucket is still oversized at the full signature length,
    its squads are nearly identical and can be split arbitrarily.
    """
    signatures = signatures.withColumn("shelf", F.lit(0).cast("long"))
    for dropped_hashes in reversed(range(-1, _SIGNATURE_LENGTH)):
        oversized = GroupSizes(signatures, _BUCKET_KEY).oversized
        if oversized is None:
            break
        prefix = F.shiftright("word", _BITS_PER_HASH * max(dropped_hashes, 0))
        sub_bucket = F.xxhash64(
            "shelf", prefix if dropped_hashes >= 0 else F.pmod("id", "_parts")
        )
        bucket = F.when(F.isnull("_parts"), F.col("shelf")).otherwise(sub_bucket)
        signatures = (
            signatures.join(oversized, _BUCKET_KEY, "left")
            .withColumn("shelf", bucket)
            .drop("_parts")
        )
    return signatures


def _find_candidate_pairs(unique_squads: DataFrame, num_trees: int) -> DataFrame:
    """Pair each squad's ``id`` with the nearest ``other`` from another league in each direction.

    Uses an LSH forest: the more players two squads share, the more likely their signatures share a
    prefix and sort adjacently within a tree. The bucket shuffle carries IDs rather than player
    arrays, with a fixed number of rows per squad.
    """
    replicated = spread(unique_squads, "id").withColumn(
        "tree", F.expr(f"explode(sequence(1, {num_trees}))")
    )
    signatures = replicated.select(
        "season", "tree", "id", "home", _minhash_signature().alias("word")
    )
    signature_count = num_trees * get_row_bound_or_count(unique_squads)
    signatures = spread(
        _assign_buckets(materialize(signatures)),
        *_BUCKET_KEY,
        row_count=signature_count,
    )
    for side, order in (("below", F.asc), ("above", F.desc)):
        window = Window.partitionBy(_BUCKET_KEY).orderBy(order("word"), order("id"))
        league_changed = F.coalesce(
            F.lag("home").over(window) != F.col("home"), F.lit(True)
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        signatures = signatures.withColumn(
            side, F.when(league_changed, F.lag("id").over(window))
        )
        signatures = signatures.withColumn(
            side, F.last(side, ignorenulls=True).over(running_window)
        )
    neighbour = F.explode(F.array_compact(F.array("below", "above"))).alias("other")
    pairs = signatures.filter("home IS NOT NULL").select("id", neighbour)
    return materialize(spread(pairs, "other", row_count=2 * signature_count).distinct())


def _select_best_matches(
    unique_squads: DataFrame, pairs: DataFrame, min_similarity: float
) -> DataFrame:
    """Select each squad's most similar candidate in ``pairs``, if it meets ``min_similarity``."""
    row_count = get_row_bound_or_count(pairs) + get_row_bound_or_count(unique_squads)
    other_squads = unique_squads.selectExpr(
        "id AS other", "squad AS other_squad", "first", "last"
    )
    candidates = GroupSizes(pairs, ["other"]).join(
        pairs, other_squads, row_count=row_count
    )
    join_sides = (candidates, unique_squads.select("id", *_UNIQUE_SQUAD_KEY))
    candidates, query_squads = (
        spread(side, "id", row_count=row_count) for side in join_sides
    )
    jaccard = "size(array_intersect(squad, other_squad)) / size(array_union(squad, other_squad))"
    return (
        candidates.join(query_squads.hint("shuffle_hash"), "id")
        .withColumn("similarity", F.expr(jaccard))
        .filter(F.col("similarity") >= min_similarity)
        .groupBy("id", *_UNIQUE_SQUAD_KEY)
        .agg(F.expr("max(struct(similarity, first, last)) AS best"))
        .select(*_UNIQUE_SQUAD_KEY, "best.*")
    )


def find_similar_squads(
    choices: DataFrame, min_similarity: float = 0.4, recall: float = 0.95
) -> DataFrame:
    """Match each squad to a similar one in another league, with their exact Jaccard similarity.

    Identical squads are deduplicated first, keeping their first and last manager. This resolves
    every squad with an exact match in another league, regardless of the number of duplicates. A
    squad found only in its ``home`` league is matched to its best LSH candidate. ``recall`` is the
    target recall for pairs with a similarity of 0.5.
    """
    squads = materialize(build_drafted_squads(choices))
    manager = F.struct("league_id", "entry")
    unique_squads = materialize(
        squads.groupBy(_UNIQUE_SQUAD_KEY)
        .agg(F.min(manager).alias("first"), F.max(manager).alias("last"))
        .withColumn(
            "home",
            F.expr("if(first.league_id = last.league_id, first.league_id, NULL)"),
        )
        .withColumn("id", F.xxhash64(*_UNIQUE_SQUAD_KEY))
    )
    pairs = _find_candidate_pairs(
        unique_squads, required_tree_count(recall, similarity=0.5)
    )
    near_matches = _select_best_matches(unique_squads, pairs, min_similarity)
    exact_matches = (
        unique_squads.filter("home IS NULL")
        .drop("home", "id")
        .withColumn("similarity", F.lit(1.0))
    )
    return (
        GroupSizes(squads, _UNIQUE_SQUAD_KEY)
        .join(squads, exact_matches.unionByName(near_matches), "left")
        .withColumn("twin", F.expr("if(first.league_id != league_id, first, last)"))
        .selectExpr(
            *MANAGER_KEY,
            "size(squad) AS squad_size",
            "twin.league_id AS twin_league_id",
            "twin.entry AS twin_entry",
            "similarity",
        )
    )
