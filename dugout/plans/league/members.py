"""League members and their gameweek calendar."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dugout.functions.game import team_name
from dugout.operators.columns import cast_columns, cast_ids_to_string
from dugout.operators.folding import CompactRows
from dugout.operators.ranking import RowNumber, with_ranks
from dugout.operators.series import build_spine
from dugout.rules import GAMEWEEKS, LEAGUE_KEY, LEAGUE_WEEK_KEY
from dugout.sinks.formats import with_fragments
from dugout.sizes import inherit_row_bounds

# Member attributes in the calendar, which are constant across gameweeks.
_MEMBER_COLUMNS = (
    """entry_id team_name team team_player_first_name team_player_last_name short_name
    waiver_pick alphabetic_order""".split()
)


def name_entries(entries: DataFrame) -> DataFrame:
    """Fill in missing team names with the placeholder team's name."""
    return inherit_row_bounds(entries.withColumn("entry_name", team_name()), entries)


def managed_entries(entries: DataFrame) -> DataFrame:
    """Return the members that submit line-ups, excluding the placeholder team."""
    return entries.filter("entry_id IS NOT NULL")


def alphabetic_order(entries: DataFrame) -> DataFrame:
    """Rank each league's named members by name (code point order), with ties in source order."""
    rank_spec = {"alphabetic_order": RowNumber(["entry_name", "src_pos", "id"])}
    return cast_columns(
        with_ranks(entries, LEAGUE_KEY, rank_spec), "int", "alphabetic_order"
    )


def team_spine(entries: DataFrame, gameweeks: int = GAMEWEEKS) -> DataFrame:
    """Return one row per member and gameweek, including unplayed gameweeks."""
    return build_spine(entries, "gw", gameweeks)


def build_member_calendar(
    entries: DataFrame, gameweeks: int = GAMEWEEKS, extra_cols: Sequence[str] = ()
) -> CompactRows:
    """Build the published calendar, the spine to which dashboards join weekly team data.

    The ``extra_cols`` of ``entries`` are appended after the published columns.
    """
    fragments = {"_member": _MEMBER_COLUMNS}
    column_renames = {
        "entry_name": "team_name",
        "id": "team",
        "player_first_name": "team_player_first_name",
        "player_last_name": "team_player_last_name",
    }

    def expand_gameweeks(members: DataFrame) -> DataFrame:
        members = cast_ids_to_string(members, "entry_id").withColumnsRenamed(
            column_renames
        )
        member_weeks = team_spine(with_fragments(members, fragments), gameweeks)
        return member_weeks.select(
            *LEAGUE_WEEK_KEY, *_MEMBER_COLUMNS, *extra_cols, *fragments
        )

    members = alphabetic_order(name_entries(entries))
    return CompactRows(members, expand_gameweeks, str(gameweeks), fragments).stored()
