"""Tests for entity resolution of matches, referee names and players."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from tests.brute_force import connected_components, edit_distance
from tests.builders import make_document, make_event, surrogate_key_of, make_raw_row
from tests.compare import collect_sorted_rows
from whistlebook.operators.analysis import identity, players


def test_matches_are_grouped_by_url_id_or_complete_fixture_key(make_inputs):
    rng = random.Random(11)
    rows, edges = [], []
    for row_id in range(120):
        url = f"url {rng.randrange(300)}"
        match_id = rng.choice([None, rng.randrange(120)])
        week = rng.choice([None, *range(1, 12)])
        home = rng.choice([None, 1, 11, *range(3, 14)])
        page_data = make_document(home, week=week, id=match_id) if row_id % 9 else None
        rows.append(
            make_raw_row(
                f"m{row_id}",
                page_data,
                id=row_id,
                source_url=url,
                fuente=rng.choice("ab"),
            )
        )
        edges.append((row_id, url))
        if page_data and match_id is not None:
            edges.append((row_id, match_id))
        if page_data and week and home:
            edges.append((row_id, (week, home)))
    groups_df = identity.match_identity_groups(
        make_inputs(raw_partido=rows).read("raw_partido")
    )
    expected = sorted(
        (node, min(group), len(group))
        for group in connected_components(range(120), edges)
        for node in group
    )
    assert collect_sorted_rows(groups_df, "id", "group_id", "group_size") == expected


def test_name_groups_match_brute_force_pairwise_comparison(make_payloads):
    def normalize_name(name):
        return " ".join(
            filter(None, name.lower().translate(str.maketrans("áñ", "an")).split(" "))
        )

    rng = random.Random(13)
    names = [
        "".join(rng.choices("aÁnÑbcde𝒳 ", k=rng.randint(4, 6))) for _ in range(150)
    ]
    names += [
        " ",
        "x",
        "Ana  Gil ",
        "ANA GIL",
        "Ana Gill",
        "Ana Gli",
        "Ana Gli",
        *names[:20],
    ]
    name_counts = Counter(names)
    similar_pairs = [
        pair
        for pair in combinations(name_counts, 2)
        if edit_distance(*map(normalize_name, pair)) <= 1
    ]
    groups = connected_components(
        name_counts, [(name, pair) for pair in similar_pairs for name in pair]
    )
    payloads = make_payloads(
        *(
            make_raw_row(f"m{i}", make_document(referee=name))
            for i, name in enumerate(names)
        )
    )
    assert collect_sorted_rows(
        identity.referee_name_groups(payloads).drop("arbitro_id")
    ) == sorted(
        (
            name,
            name_counts[name],
            min(group, key=lambda candidate: (-name_counts[candidate], candidate)),
            len(group),
        )
        for group in groups
        for name in group
    )


def test_player_resolution_links_transfers_and_separates_namesakes(make_payloads):
    # Appearances are (club, season, month). Month 1 is January of the season's starting year, so months can exceed 12.
    people = [
        ("Stays", [(1, 2022, 9), (1, 2023, 9), (1, 2024, 9)]),
        ("Moves", [(1, 2022, 9), (2, 2023, 9), (3, 2024, 9)]),
        ("Moves in winter", [(1, 2022, 9), (1, 2022, 12), (2, 2022, 14), (2, 2023, 9)]),
        ("Comes back", [(1, 2022, 9), (1, 2025, 9)]),
        ("Twin", [(1, 2022, 9), (1, 2022, 16)]),
        ("Twin", [(2, 2022, 10), (2, 2022, 15)]),
        ("Unclear", [(1, 2022, 9), (1, 2022, 16)]),
        ("Unclear", [(2, 2022, 10), (2, 2022, 15)]),
        ("Unclear", [(3, 2023, 9)]),
    ]
    rows = []
    for name, appearances in people:
        for club, season, month in appearances:
            match_date = (
                f"{season + (month - 1) // 12}-{(month - 1) % 12 + 1:02}-10T19:00:00Z"
            )
            lineups = {"home": {"starts": [name, None, ""], "staff": ["Coach"]}}
            coach_cards = [make_event(10, club, "Coach")]
            match = make_document(
                club,
                9,
                season=str(season),
                date=match_date,
                events=coach_cards,
                data={"lineups": lineups},
            )
            rows.append(make_raw_row(f"m{len(rows)}", match))

    resolved_rows = players.resolve_player_identities(make_payloads(*rows)).collect()
    careers = defaultdict(set)
    for row in resolved_rows:
        careers[row.persona_id].add(
            (row.jugador_nombre, row.equipo_id, row.temporada_id)
        )
    assert set(map(frozenset, careers.values())) == {
        frozenset(
            (name, surrogate_key_of(club), surrogate_key_of(season))
            for club, season, _ in appearances
        )
        for name, appearances in people
    }
    assert {row.jugador_nombre: row.n_namesakes for row in resolved_rows} == Counter(
        name for name, _ in people
    )
