"""Test data generators. All data is synthetic, including the deliberately corrupted records."""

import io
import json
import random
import warnings
import zipfile
from datetime import datetime, timedelta, timezone

from scorebook.schemas import STORED_TABLES

START_TIME = datetime(2022, 9, 1, 12, tzinfo=timezone.utc)

NAMES = [
    "T Quorvane",
    "A Ash",
    "a ash",
    "É Elm",
    "D O'Dunn",
    " F Fir",
    "12",
    "Z" * 300,
    "G 🏏",
]
TEAMS = ["Reds", "Reds", "Blues", "Blues", "Golds", "reds", "Île"]
SEASONS = ["2019", "2019", "2019/20", "2019/20", "2021", "all", "", None]
DATES = [
    "2019-06-01",
    "2019-06-01",
    "2020-05-31",
    "2020-06-01",
    "2021-03-04",
    "2021-07-09",
]
BAD_DATES = ["2019-02-30", "2019-6-1", "2019-06-01 ", "", None]
EDGE_CASE_TEXT = [
    'The "Oval", North',
    "two\r\nlines",
    " padded ",
    "\\N",
    "007",
    "null",
    "",
    None,
]
WICKET_KINDS = [
    "bowled",
    "caught",
    "caught and bowled",
    "lbw",
    "run out",
    "retired hurt",
    "",
    None,
]

UNREADABLE_BODIES = [
    None,
    " \n\t",
    "<html>Try again later</html>",
    '{"info": {"city": "Nor',
    '{"info": {}} trailing',
    "[{}]",
    '{"info": {"overs": "twenty"}}',
]


def make_zip(
    members: list[tuple[str, str | bytes]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def archive_row(archive_id: int, content: bytes | None) -> dict:
    path = f"bundle{archive_id}.zip"
    return {
        "archive_id": archive_id,
        "path": path,
        "fetched_at": START_TIME,
        "content": content,
    }


def file_row(
    file_id: int, body: dict | str | None, path: str = "", minute: int = 0
) -> dict:
    return {
        "file_id": file_id,
        "path": path or f"m{file_id}.json",
        "modified_at": START_TIME + timedelta(minutes=minute),
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def ball_row(ball_id: int, batter: str | None, bowler: str | None, **overrides) -> dict:
    defaults = {
        name: 0
        for name, dtype in STORED_TABLES["deliveries"].items()
        if dtype != "STRING"
    }
    return (
        defaults | {"id": ball_id, "batter_id": batter, "bowler_id": bowler} | overrides
    )


def message_row(message_id: int, minute: float = 0, **overrides) -> dict:
    event_time = START_TIME + timedelta(minutes=minute)
    ball = {"match_ref": 1, "innings_no": 1, "over": 0, "ball": 1, "revision": 0}
    timestamps = {"bowled_at": event_time, "sent_at": event_time}
    return {
        "message_id": message_id,
        "withdrawn": False,
        **ball,
        **timestamps,
    } | overrides


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {
        **_generate_stored_tables(rng),
        "match_files": _generate_files(rng),
        "match_archives": _generate_archives(rng),
        "ball_feed": _generate_feed(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_stored_tables(rng: random.Random) -> dict[str, list[dict]]:
    players = [{"name": name, "registry": f"p{n}"} for n, name in enumerate(NAMES)]
    player_ids = (
        ["p0"] * 6
        + [f"p{n}" for n in range(len(NAMES) - 1)]
        + ["stranger", "", None, None]
    )
    matches, innings, deliveries = [], [], []

    def add_innings(match_id: int, values: dict, balls: list[dict]) -> None:
        inning_id = 3 * len(innings) - 4
        innings.append(values | {"id": inning_id, "match_id": match_id})
        for ball in balls:
            keys = {
                "id": 7 * len(deliveries) - 50,
                "inning_id": inning_id,
                "match_id": match_id,
            }
            deliveries.append(ball | keys)

    for match_index in range(70):
        match_info = _generate_match_info(rng)
        ball_counts = rng.choices(
            [0, 3, 14, 30], k=rng.choice([0, 1, 2, 2, 2, 2, 2, 3])
        )
        ball_counts = {5: [600, 20], 6: [2] * 15}.get(match_index, ball_counts)
        match_innings = [
            (
                _generate_innings(rng),
                [_generate_stored_ball(rng, player_ids, i) for i in range(count)],
            )
            for count in ball_counts
        ]
        for copy_index in range({7: 14, 8: 2, 9: 3, 10: 3, 11: 2}.get(match_index, 1)):
            matches.append(match_info | {"id": 2 * len(matches) + 1})
            for values, balls in match_innings:
                add_innings(
                    matches[-1]["id"], values, balls[::-1] if copy_index == 2 else balls
                )

    add_innings(
        4,
        _generate_innings(rng),
        [_generate_stored_ball(rng, player_ids, i) for i in range(5)],
    )
    deliveries[-1]["inning_id"] = 1
    deliveries[-9]["match_id"] = 1
    return {
        "players": players,
        "match_info": matches,
        "innings": innings,
        "deliveries": deliveries,
    }


def _generate_match_info(rng: random.Random) -> dict:
    officials = ("match_referee", "reserve_umpire", "tv_umpire", "umpire1", "umpire2")
    choices = {
        "city": EDGE_CASE_TEXT,
        "date": DATES * 3 + BAD_DATES,
        "event_name": ["Cup", "Cup", "Cup", "League", "", None],
        "match_number": [0, 1, None],
        "gender": ["male", "male", "male", "female", "", None],
        "match_type": ["T20", "T20", "ODM", "", None],
        "winner": TEAMS + ["", None],
        "overs": [20, 20, 20, 2, 0, None],
        "season": SEASONS,
        "venue": ["Park"] * 6 + EDGE_CASE_TEXT,
        "toss_decision": ["bat", "field", None],
        "toss_winner": TEAMS + ["", None],
        **dict.fromkeys(
            (*officials, "player_of_match"), NAMES[:3] + ["Nobody", "", None]
        ),
    }
    return {column: rng.choice(values) for column, values in choices.items()}


def _generate_innings(rng: random.Random) -> dict:
    return {
        "team": rng.choice(TEAMS * 2 + ["", None]),
        "target_overs": rng.choice([0.0, 1.4, 17.4, 20.0, None]),
        "target_runs": rng.choice([0, 1, 12, 40, 41, None]),
    }


def _generate_stored_ball(
    rng: random.Random, player_ids: list, ball_index: int
) -> dict:
    extras = {
        kind: int(rng.random() < 0.06)
        for kind in ("wides", "no_balls", "byes", "leg_byes")
    }
    is_scoreless_over = ball_index // 6 % 4 == 1
    runs = 0 if is_scoreless_over else rng.choice([0, 1, 2, 4, 5, 6, 6, 30, -4, None])
    is_wicket = rng.random() < 0.25
    return ball_row(
        0,
        rng.choice(player_ids),
        "p1" if is_scoreless_over else rng.choice(player_ids),
        non_striker_id=rng.choice(player_ids),
        over=None if rng.random() < 0.05 else float(ball_index // 6),
        runs_batter=runs,
        runs_extra=sum(extras.values()),
        runs_total=rng.choice([(runs or 0) + sum(extras.values())] * 9 + [5, None]),
        wicket=int(is_wicket),
        wicket_kind=rng.choice(WICKET_KINDS) if is_wicket or ball_index == 2 else None,
        player_out=rng.choice(player_ids) if is_wicket or ball_index == 2 else None,
        fielder=rng.choice(player_ids) if is_wicket or ball_index == 2 else None,
        **extras,
    )


def _generate_document(rng: random.Random) -> dict:
    names = NAMES + [f"N{n}" for n in range(8)] + [""]

    def maybe_null(value):
        return value if rng.random() < 0.9 else None

    def make_ball() -> dict:
        name = rng.choice(names)
        wicket = {
            "kind": rng.choice(WICKET_KINDS),
            "player_out": maybe_null(rng.choice(names)),
            "fielders": rng.choices(
                [{"name": rng.choice(names)}, {}, None], k=rng.randrange(3)
            ),
        }
        extras = [{"wides": 1}, {"noballs": 1, "byes": 2, "legbyes": 3, "penalty": 5}]
        return {
            "batter": rng.choice(
                [name] * 6 + [{"name": name}, {"shirt": 7}, 12, [name], None]
            ),
            "bowler": maybe_null(rng.choice(names)),
            "non_striker": maybe_null(rng.choice(names)),
            "runs": maybe_null(
                {"batter": maybe_null(rng.randrange(7)), "total": rng.randrange(7)}
            ),
            "extras": rng.choice(
                [None, None, *extras, 3, [], '{"wides": 1}', {"wides": "1"}]
            ),
            "wickets": rng.choice(
                [None] * 3 + [[], [{}], [wicket], [wicket, {"kind": "lbw"}]]
            ),
        }

    def make_innings() -> dict:
        overs = [
            {
                "over": maybe_null(n),
                "deliveries": maybe_null([maybe_null(make_ball()) for _ in range(3)]),
            }
            for n in range(rng.randrange(4))
        ]
        target = rng.choice([None, {"overs": 17.4, "runs": 20}, {"overs": 20}])
        return {
            "team": maybe_null(rng.choice(TEAMS)),
            "target": target,
            "overs": maybe_null(overs),
        }

    info = {
        "city": rng.choice(EDGE_CASE_TEXT + [[]]),
        "dates": rng.choice([[], [None]] + [[day, "later"] for day in DATES[:3]] * 3),
        "event": maybe_null({"name": "Cup", "match_number": rng.choice([None, 1])}),
        "gender": rng.choice(["male", "male", None]),
        "match_type": rng.choice(["T20", None]),
        "officials": maybe_null(
            {"umpires": names[: rng.randrange(4)], "tv_umpires": maybe_null(["TV"])}
        ),
        "outcome": maybe_null(
            {"winner": maybe_null(rng.choice(TEAMS)), "by": maybe_null({"wickets": 3})}
        ),
        "registry": {
            "people": {
                n: maybe_null(f"p{rng.randrange(24)}") for n in rng.sample(names, 5)
            }
        },
        "season": rng.choice([2019, "2019", "2019/20", "2019/20", None]),
        "toss": maybe_null({"decision": "bat", "winner": "Reds"}),
        "venue": maybe_null("Park"),
        "unknown": {"a.b": [[1.5, True], {}], "a": {"b": None}},
    }
    return {
        "info": info,
        "innings": [maybe_null(make_innings()) for _ in range(rng.randrange(4))],
    }


def _generate_bodies(rng: random.Random, count: int) -> list[str]:
    bodies = [
        json.dumps(
            _generate_document(rng),
            indent=rng.choice([None, 1]),
            ensure_ascii=rng.random() < 0.5,
        )
        for _ in range(count)
    ]
    duplicate_key_body = (
        '{"info": {"registry": {"people": {"R1": "r1", "R2": "r2", "R1": "r2"}}}}'
    )
    return [*bodies, "{}", duplicate_key_body]


def _generate_files(rng: random.Random) -> list[dict]:
    bodies = _generate_bodies(rng, 30)
    # Each pair conflicts with the previous one on either the name or the registry ID.
    pairs = [{f"C{n // 2}": f"c{(n + 1) // 2}"} for n in range(20)]
    conflict_chain = [{"info": {"registry": {"people": pair}}} for pair in pairs]
    file_specs = [(body, "") for body in [*bodies[:12], *conflict_chain]]
    versions = bodies[12:] + bodies[12:14] * 4 + UNREADABLE_BODIES
    file_specs += [
        (body, rng.choice(["busy.json"] * 3 + ["é/other.json"])) for body in versions
    ]
    file_specs += [(bodies[0], "upper.JSON"), ("notes", "notes.txt")]
    files = [
        file_row(1000 * n - 3, body, path, rng.randrange(6))
        for n, (body, path) in enumerate(file_specs)
    ]
    return files + [files[2]] * 15 + files[-5:]


def _generate_archives(rng: random.Random) -> list[dict]:
    bodies = _generate_bodies(rng, 24)
    large_zip = make_zip(
        [(f"réserve/{99 - n}.json", body) for n, body in enumerate(bodies[6:])]
    )
    uncompressed_zip = make_zip(
        [("a.json", '{"x": "intact"}'), ("b.json", bodies[5])], zipfile.ZIP_STORED
    )
    contents = [
        make_zip(
            [("b.json", bodies[0]), ("bad.json", b'{"x": "\xff"}'), ("worse.json", "")]
        ),
        None,
        make_zip(
            [
                ("same.json", bodies[1]),
                ("same.json", bodies[2]),
                ("g.JSON", "?"),
                ("d/", ""),
            ]
        ),
        large_zip[: len(large_zip) // 2],
        large_zip,
        b"<html>Try again later</html>",
        make_zip([]),
        uncompressed_zip.replace(b"intact", b"broken"),
        make_zip(
            [("c.json", bodies[3]), ("copy.json", bodies[3]), ("notes.txt", "text")]
        ),
    ]
    return [archive_row(10 * n - 10, content) for n, content in enumerate(contents)]


def _generate_feed(rng: random.Random) -> list[dict]:
    misspelt_names = [
        "t quorvane ",
        "É Elm",
        "A Ask",
        "Ash",
        "G",
        "Z" * 298,
        "Z" * 297,
        "Nobody",
        "",
    ]
    names = NAMES + misspelt_names + [None]
    messages = []
    for message_id in rng.sample(range(1000), 300):
        minute = rng.choice([0, 5, 10, 20, 30.001, 45, 55, 60, 120, 120.5, 300])
        is_hot_key = rng.random() < 0.33
        key_bounds = {"match_ref": 5, "innings_no": 3, "over": 3, "ball": 4}
        overrides = {
            **(
                {}
                if is_hot_key
                else {column: rng.randrange(1, n) for column, n in key_bounds.items()}
            ),
            "revision": rng.choice([0, 0, 0, 1, 2]),
            "withdrawn": rng.random() < 0.2,
            "sent_at": START_TIME
            + timedelta(minutes=minute + rng.choice([0, 0, 10, 10.01, 60, 3000])),
            "team": rng.choice(TEAMS + [None]),
            **{role: rng.choice(names) for role in ("batter", "bowler", "non_striker")},
            "runs": rng.choice([None, {}, {"batter": 4, "total": 5}, {"total": 1}]),
            "extras": rng.choice(
                [None, {"wides": 1}, {"noballs": 1, "penalty": 5}, {"byes": 2}]
            ),
            "wickets": rng.choice([None, None, [], [{}], [{"kind": "bowled"}]]),
            **({"bowled_at": None} if rng.random() < 0.05 else {}),
        }
        messages.append(message_row(message_id, minute, **overrides))
    withdrawn_ball_messages = [
        message_row(1001, 0, match_ref=9),
        message_row(1002, 4000, match_ref=9, revision=1, withdrawn=True),
    ]
    return messages + rng.sample(messages, 40) + withdrawn_ball_messages
