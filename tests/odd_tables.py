"""Generate small synthetic tables with a high density of edge cases.

Values come from narrow ranges, so ties are frequent. The data includes duplicate rows, null optional
fields, gameweeks outside the season, IDs beyond float precision, and orphaned foreign keys. The
malformed response bodies are also synthetic.
"""

import json
from itertools import count, product
from random import Random

from dugout.sources import tables
from tests.support import timestamp_at, make_fetch, write_test_table

SEASONS, LEAGUES = (2030, 2031), (1, 2, 3)
WEEKS = (0, 1, 2, 3, 5, 21, 24, 25, 38, 39)
PLAYER_IDS = range(1, 25)
EDGE_CASE_NAMES = [
    "Zebras",
    "ants",
    "Average",
    "null",
    "",
    " padded ",
    'a "quoted", name',
    "back\\slash\\",
    "two\nlines",
    "carriage\rreturn",
    "both\r\nbreaks",
    "tab\tbed",
    "#first",
    "éclair",
    "éclair",
    "Ａ wide",
    "\U0001f98a fox",
]
INVALID_FETCHES = [
    (404, "{}"),
    (403, "Please log in"),
    (429, ""),
    (503, None),
    (None, None),
    (200, None),
    (200, ""),
    (200, '{"picks": [{"element": 1'),
    (200, "{} trailing"),
    (200, "[{}]"),
    (200, "<html></html>"),
]


class _TableGenerator(Random):
    def __init__(self, seed):
        super().__init__(seed)
        self.ids = count(2**53 + 1)

    def maybe(self, *values):
        return None if self.random() < 0.12 else self.choice(values)

    def some(self, values, fraction=0.8):
        return [value for value in values if self.random() < fraction]

    def numbered(self, rows):
        positions = sorted(self.sample(range(3 * len(rows)), len(rows)))
        return [{**row, "src_pos": position} for row, position in zip(rows, positions)]

    def players(self):
        return [
            {
                "id": player_id,
                "first_name": self.maybe("Ana", " ana", "Öla", "öla "),
                "second_name": self.maybe("Berg", "BERG", "Dal", "Eik", "Foss"),
                "web_name": self.maybe(*EDGE_CASE_NAMES),
                "element_type": self.maybe(1, 2, 2, 3, 3, 4, 5),
                "team": self.maybe(1, 2, 3, 10),
                "total_points": self.maybe(-1, 0, 10, 20),
                "form": self.maybe("1.50"),
            }
            for player_id in self.sample(PLAYER_IDS, 20)
        ]

    def classic_players(self):
        first_names = ("Ana", "ÖLA")
        last_names = ("Berg ", "dal", "Eik", "Gran", "Haug", "Is")
        return [
            {
                "id": player_id,
                "first_name": self.choice(first_names),
                "second_name": self.choice(last_names),
            }
            for player_id in self.some(PLAYER_IDS)
        ]

    def prices(self):
        row_indices = range(self.randrange(8))
        return [
            {"round": self.choice(WEEKS), "value": self.choice((0, 45, 46))}
            for _ in row_indices
        ]

    def fixtures(self):
        return [
            [
                {
                    "stat": stat,
                    "points": self.maybe(-1, 0, 2),
                    "value": self.maybe(0, 90),
                }
                for stat in self.some(("minutes", "bonus"))
            ]
            for _ in range(self.randrange(3))
        ]

    def members(self, member_ids):
        return [
            {
                "id": member_id,
                "entry_id": self.maybe(member_id + 1000),
                "entry_name": self.maybe(
                    *EDGE_CASE_NAMES[member_id % 15 :][:3], "ants"
                ),
                "player_first_name": self.maybe(*EDGE_CASE_NAMES),
                "waiver_pick": self.maybe(1, 2, 3),
            }
            for member_id in self.some(member_ids, 0.85)
        ]

    def matches(self, member_ids):
        schedule = ((gw, self.sample(member_ids, len(member_ids))) for gw in WEEKS)
        return [
            {
                "event": gw,
                "finished": self.maybe(True, True, True, False),
                "league_entry_1": home,
                "league_entry_1_points": self.maybe(0, 30, 31),
                "league_entry_2": away,
                "league_entry_2_points": self.maybe(0, 30, 31),
            }
            for gw, shuffled_ids in schedule
            for home, away in zip(shuffled_ids[::2], shuffled_ids[1::2])
        ]

    def lineup(self):
        player_ids = self.sample(PLAYER_IDS, self.choice((1, 4, 4, 15)))
        slots = (
            range(1, 16)
            if len(player_ids) == 15
            else [self.maybe(1, 11, 12, 16) for _ in player_ids]
        )
        return [
            {"element": player_id, "position": slot}
            for player_id, slot in zip(player_ids, slots)
        ]

    def draft(self, entry_ids):
        return [
            {
                "element": self.choice(PLAYER_IDS[:12]),
                "entry": self.maybe(*entry_ids),
                "entry_name": self.maybe("", "ants"),
                "round": self.maybe(1, 2, 3),
                "pick": self.maybe(1, 2, 10),
            }
            for _ in range(5 * len(entry_ids))
        ]

    def requests(self, entry_ids):
        return [
            {
                "element_in": self.choice((1, 2, 3, 4, self.randrange(30))),
                "element_out": self.choice((1, 2, 3, 4, self.randrange(30))),
                "entry": self.maybe(entry_ids[0], entry_ids[0], *entry_ids),
                "event": self.maybe(*WEEKS),
                "kind": self.maybe("w", "w", "f", "all"),
                "result": self.maybe("a", "a", "a", "di"),
                "added": timestamp_at(
                    self.randrange(20) * 30 + self.choice((0, 0, 0.001))
                ),
            }
            for _ in range(12 * len(entry_ids))
        ]

    def attempts(self, feed, body, failing=0.1, **key_fields):
        """Generate fetch attempts for one document, mixing separately generated bodies with failures."""
        payloads = [
            body() for _ in range(0 if self.random() < failing else self.randint(1, 4))
        ]
        json_bodies = [
            json.dumps(
                {} if self.random() < 0.05 else payload,
                default=lambda timestamp: f"{timestamp:%Y-%m-%dT%H:%M:%S.%fZ}",
                indent=self.choice((None, 1)),
                ensure_ascii=self.random() < 0.5,
            )
            for payload in payloads
        ]
        responses = [(200, text) for text in json_bodies] + self.some(
            INVALID_FETCHES, 0.1
        )
        return [
            make_fetch(feed, text, self.choice((-60, 0, 59, 60)), status, **key_fields)
            for status, text in responses
        ]

    def season_tables(self):
        yield tables.PLAYERS, self.numbered(self.players())
        yield tables.CLUBS, [
            {"id": club_id, "short_name": self.maybe("ABC")} for club_id in (10, 2, 1)
        ]
        yield tables.CLASSIC_PLAYERS, self.classic_players()
        for player_id in PLAYER_IDS:
            prices = self.numbered(self.prices())
            yield tables.PRICE_HISTORY, [
                {**price, "element_id": player_id} for price in prices
            ]
            for gw in WEEKS:
                for fixture_seq, score_lines in enumerate(self.fixtures()):
                    fixture_key = {
                        "element_id": player_id,
                        "gw": gw,
                        "fixture_seq": fixture_seq,
                    }
                    yield tables.SCORE_LINES, [
                        line | fixture_key for line in score_lines
                    ]

    def season_fetches(self):
        def make_live_payload():
            fixtures_by_player = {
                p: [[score_lines, 7] for score_lines in self.fixtures()]
                for p in PLAYER_IDS
            }
            return {
                "elements": {
                    p: {"explain": fixtures}
                    for p, fixtures in fixtures_by_player.items()
                }
            }

        clubs = [{"id": 1, "short_name": "ABC"}, {"short_name": "no id"}]
        yield from self.attempts(
            "catalogue", lambda: {"elements": self.players(), "teams": clubs}, failing=0
        )
        yield from self.attempts(
            "classic", lambda: {"elements": self.classic_players()}, 0
        )
        for gw in (None, *range(1, 39)):
            make_body = (
                make_live_payload
                if gw in (None, *WEEKS)
                else lambda: {"elements": self.choice(([], {}))}
            )
            yield from self.attempts("live", make_body, 0, gw=gw)
        for player_id in (None, *PLAYER_IDS):
            yield from self.attempts(
                "history", lambda: {"history": self.prices()}, element_id=player_id
            )

    def league_tables(self, league_size):
        member_ids = [next(self.ids) for _ in range(league_size)]
        entry_ids = [member_id + 1000 for member_id in member_ids]
        yield tables.ENTRIES, (
            self.numbered(self.members(member_ids)) if league_size > 2 else []
        )
        yield tables.MATCHES, self.matches(member_ids)
        yield tables.CHOICES, self.numbered(self.draft(entry_ids))
        yield tables.REQUESTS, self.numbered(self.requests(entry_ids))
        body_factories = {
            "details": lambda: {
                "league_entries": self.members(member_ids),
                "matches": self.matches(member_ids),
            },
            "choices": lambda: {"choices": self.draft(entry_ids)},
            "transactions": lambda: {"transactions": self.requests(entry_ids)},
        }
        for feed, make_body in body_factories.items():
            yield tables.LEAGUE_PAYLOADS, self.attempts(feed, make_body)
        for entry_id, gw in self.some(product(entry_ids, WEEKS)):
            lineup_key = {"entry_id": entry_id, "gw": gw}
            yield tables.PICKS, [pick | lineup_key for pick in self.lineup()]
            lineup_key["gw"] = self.maybe(gw)
            yield tables.LEAGUE_PAYLOADS, self.attempts(
                "lineups", lambda: {"picks": self.lineup()}, **lineup_key
            )


def generate_edge_case_rows(seed):
    """Return a mapping from each table to its generated rows, in random order."""
    generator = _TableGenerator(seed)
    rows_by_table = {}
    for season in SEASONS:
        batches = [(None, table, batch) for table, batch in generator.season_tables()]
        batches.append((None, tables.SEASON_PAYLOADS, generator.season_fetches()))
        for league_id, league_size in zip(LEAGUES, (8, 4, 2)):
            batches += [
                (league_id, table, batch)
                for table, batch in generator.league_tables(league_size)
            ]
        for league_id, table, batch in batches:
            key_fields = {"season": season, "league_id": league_id}
            rows_by_table.setdefault(table, []).extend(
                row | key_fields for row in batch
            )
    duplicate_free_tables = {
        tables.ENTRIES,
        tables.PLAYERS,
        tables.CLUBS,
        tables.CLASSIC_PLAYERS,
    }
    for table, rows in rows_by_table.items():
        generator.shuffle(rows)
        for fetch_id, record in enumerate(rows):
            record["fetch_id"] = fetch_id
        if table not in duplicate_free_tables | {tables.PRICE_HISTORY}:
            rows += generator.some(rows, 0.2)
    return rows_by_table


def write_edge_case_tables(data_dir, seed):
    """Write the generated tables to a directory and return its path."""
    for table, rows in generate_edge_case_rows(seed).items():
        write_test_table(data_dir, table, rows)
    return str(data_dir)
