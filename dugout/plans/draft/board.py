"""The published draft board, which compares each player's draft slot with their season points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.functions.game import overall_pick
from dugout.operators.columns import cast_columns, cast_ids_to_string
from dugout.operators.folding import CompactRows
from dugout.operators.lookups import with_join_hint
from dugout.operators.ranking import Rank, RowNumber, TiedRank, with_ranks
from dugout.operators.skew import GroupSizes, spread
from dugout.rules import LEAGUE_KEY, MANAGER_KEY, PICKS_PER_ROUND, to_sort_key
from dugout.sinks.formats import with_fragments
from dugout.sizes import get_row_bound_or_count
from dugout.sources.tables import CHOICES

CHOICE_COLUMNS = ["element", "entry", "entry_name", "round", "pick"]
MEASURES = """position_points_rank pick_order position_pick_order points_vs_position_pick
    points_vs_position_pick_rank all_players_position_points_rank
    all_players_points_vs_position_pick all_players_points_vs_position_pick_rank""".split()

# Catalogue order, then draft order for a player who was drafted more than once.
BOARD_ORDER = ["catalogue_pos", "player", "choice_pos"]


def draft_board(choices: DataFrame, players: DataFrame) -> DataFrame:
    """Return one row per choice of a catalogue player and per undrafted player, for each draft.

    Most rows are undrafted players. They are generated from each league's set of drafted players
    to avoid the shuffle of an outer join. Choices are repartitioned into bounded partitions before
    deduplication, since a single scan task may read many millions of them.
    """
    rank_columns = [
        "id AS player",
        "src_pos AS catalogue_pos",
        "element_type",
        "total_points",
    ]
    catalogue = with_join_hint(
        players.selectExpr("season", *rank_columns), no_larger_than=players
    )
    repartitioned = spread(
        choices, *CHOICES.key, row_count=get_row_bound_or_count(choices)
    )
    drafted = (
        CHOICES.distinct(repartitioned, *CHOICE_COLUMNS)
        .withColumnRenamed("src_pos", "choice_pos")
        .withColumn("player", F.col("element"))
        .join(catalogue, ["season", "player"])
    )
    drafts = choices.groupBy(LEAGUE_KEY).agg(F.collect_set("element").alias("taken"))
    undrafted = (
        spread(drafts, "league_id")
        .join(catalogue, "season")
        .filter("NOT array_contains(taken, player)")
        .drop("taken")
    )
    return drafted.unionByName(undrafted, allowMissingColumns=True)


def _max_board_rows(choices: DataFrame, players: DataFrame) -> int:
    """Return an upper bound on the row count of ``draft_board`` without building it."""
    player_counts = players.groupBy("season").agg(F.count("*").alias("listed"))
    drafts = choices.groupBy(LEAGUE_KEY).agg(F.count("*").alias("chosen"))
    bound = drafts.join(F.broadcast(player_counts), "season").agg(
        F.expr("sum(chosen + listed)")
    )
    return bound.first()[0] or 0


def _row_number_desc(column: str, among: str = "true") -> RowNumber:
    is_eligible = F.expr(
        f"{among} AND {column} IS NOT NULL AND element_type IS NOT NULL"
    )
    return RowNumber([F.desc(column), *BOARD_ORDER], among=is_eligible)


def board_measures(picks_per_round: int = PICKS_PER_ROUND) -> dict[str, Rank | Column]:
    """Define the board's ranks within each playing position and the differences between them.

    A difference is positive if the player outperformed their draft slot. It is computed both among
    drafted players and among all players.
    """
    return {
        "pick_order": overall_pick(picks_per_round),
        "typed_pick_order": F.expr("if(element_type IS NULL, NULL, pick_order)"),
        "position_pick_order": TiedRank(
            "typed_pick_order", ascending=True, average=True
        ),
        "position_points_rank": _row_number_desc(
            "total_points", among="entry_name IS NOT NULL"
        ),
        "all_players_position_points_rank": _row_number_desc("total_points"),
        "points_vs_position_pick": F.expr("position_pick_order - position_points_rank"),
        "all_players_points_vs_position_pick": F.expr(
            "position_pick_order - all_players_position_points_rank"
        ),
        "points_vs_position_pick_rank": _row_number_desc("points_vs_position_pick"),
        "all_players_points_vs_position_pick_rank": _row_number_desc(
            "all_players_points_vs_position_pick"
        ),
    }


def build_ranked_board(
    choices: DataFrame, players: DataFrame, picks_per_round: int = PICKS_PER_ROUND
) -> DataFrame:
    """Build the board with its measures, including only the player columns they require."""
    board = draft_board(choices, players)
    measures = board_measures(picks_per_round)
    sizes = GroupSizes(choices, LEAGUE_KEY)
    row_count = _max_board_rows(choices, players)
    ranked = with_ranks(
        board, to_sort_key([*LEAGUE_KEY, "element_type"]), measures, sizes, row_count
    )
    return cast_columns(ranked.drop("typed_pick_order"), "double", *MEASURES)


def build_published_board(
    choices: DataFrame, players: DataFrame, picks_per_round: int = PICKS_PER_ROUND
) -> CompactRows:
    """Build the published board with all ``players`` columns, followed by the sort columns."""
    fragments = {"_player": players.drop("season", "src_pos").columns}
    output_columns = [*LEAGUE_KEY, *CHOICE_COLUMNS, *fragments["_player"], *MEASURES]
    details = with_fragments(
        cast_ids_to_string(players.selectExpr("*", "id AS player"), "id"), fragments
    )
    details = with_join_hint(
        details.drop("src_pos", "element_type", "total_points"), players
    )

    def join_player_details(ranked: DataFrame) -> DataFrame:
        board = cast_ids_to_string(
            ranked.join(details, ["season", "player"]), "element"
        )
        return board.select(
            *output_columns, *ranked.drop(*output_columns).columns, *fragments
        )

    ranked = build_ranked_board(choices, players, picks_per_round)
    return CompactRows(ranked, join_player_details, fragments=fragments).stored()


def compute_draft_grades(choices: DataFrame, players: DataFrame) -> DataFrame:
    """Rank managers by their picks' total gain over draft slot, with their best and worst pick."""
    totals = (
        build_ranked_board(choices, players)
        .withColumnRenamed("all_players_points_vs_position_pick", "gain")
        .dropna(subset=["entry", "gain"])
        .groupBy(MANAGER_KEY)
        .agg(
            F.count("*").alias("picks"),
            F.sum("total_points").alias("season_points"),
            F.sum("gain").alias("total_gain"),
            F.expr("min_by(player, struct(-gain, player)) AS steal_element"),
            F.expr("min_by(player, struct(gain, player)) AS bust_element"),
        )
    )
    rank_spec = {"grade_rank": TiedRank("total_gain")}
    ranked = with_ranks(totals, LEAGUE_KEY, rank_spec, GroupSizes(choices, LEAGUE_KEY))
    return cast_columns(ranked, "int", "grade_rank")
