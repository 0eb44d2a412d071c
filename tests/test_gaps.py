"""Check squad reconstruction for missing gameweeks against hand-computed results."""

from dugout.plans.squads.gaps import reconstruct_squads
from dugout.sources.tables import CHOICES, ENTRIES, PICKS, REQUESTS
from tests.support import make_df, collect_sorted_tuples


def test_missing_week_is_reconstructed_from_last_squad_and_accepted_transfers(spark):
    entries = make_df(spark, ENTRIES, "id entry_id", (1, 5), (2, 6), (3, None), (4, 7))
    entry_picks = [
        (5, 2, 10),
        (5, 2, 11),
        (5, 2, 11),
        (5, 2, 12),
        (5, 5, 19),
        (5, 39, 1),
        (5, 0, 1),
    ]
    other_picks = [(6, 3, 20), (6, 4, 20), (6, 5, 20), (6, 6, 20), (99, 6, 1)]
    picks = make_df(spark, PICKS, "entry_id gw element", *entry_picks, *other_picks)
    choices = make_df(
        spark, CHOICES, "entry element", (6, 20), (6, 21), (6, 21), (None, 22), (5, 1)
    )
    requests = make_df(
        spark,
        REQUESTS,
        "entry event element_out element_in result",
        (5, 4, 13, 10, "a"),
        (5, 3, 10, 13, "a"),
        (5, 4, 11, 11, "a"),
        (5, 4, 77, 14, "a"),
        (5, 4, 14, 15, "a"),
        (5, 2, 12, 50, "a"),
        (5, 3, 12, 51, "di"),
        (5, None, 12, 52, "a"),
        (None, 3, 12, 53, "a"),
        (6, 1, 21, 23, "a"),
        (6, 0, 20, 54, "a"),
    )
    reconstructed_df = reconstruct_squads(
        picks, entries, choices, requests.union(requests)
    )
    assert collect_sorted_tuples(
        reconstructed_df, "entry_id gw element base_gw origin"
    ) == [
        (5, 3, 11, 2, "lineup"),
        (5, 3, 12, 2, "lineup"),
        (5, 3, 13, 2, "request"),
        (5, 4, 10, 2, "request"),
        (5, 4, 11, 2, "request"),
        (5, 4, 12, 2, "lineup"),
        (5, 4, 15, 2, "request"),
        (5, 6, 19, 5, "lineup"),
        (6, 2, 20, 0, "draft"),
        (6, 2, 23, 0, "request"),
    ]
