"""The rules of a load in plain Python, one document after another, to compare the jobs with."""

import io
import json
import zipfile
from dataclasses import dataclass, field

from scorebook.schemas import PLAYER_ROLES
from tests.support.tables import read_table

BALL_SCHEMA = {"runs": {"batter": int, "total": int}, "wickets": [{"fielders": [{}]}]}
DOCUMENT_SCHEMA = {
    "info": {
        "dates": [object],
        "event": {"match_number": int},
        "match_type_number": int,
        "officials": dict.fromkeys(
            ["match_referees", "reserve_umpires", "tv_umpires", "umpires"], [object]
        ),
        "outcome": {"by": {"wickets": int}},
        "overs": int,
        "player_of_match": [object],
        "registry": {"people": {}},
        "toss": {},
    },
    "innings": [
        {
            "target": {"overs": float, "runs": int},
            "overs": [{"over": float, "deliveries": [BALL_SCHEMA]}],
        }
    ],
}

MATCH_INFO_TEXT_PATHS = {
    **{
        name: [name]
        for name in ("city", "gender", "match_type", "season", "team_type", "venue")
    },
    "date": ["dates", 0],
    "event_name": ["event", "name"],
    "match_referee": ["officials", "match_referees", 0],
    "reserve_umpire": ["officials", "reserve_umpires", 0],
    "tv_umpire": ["officials", "tv_umpires", 0],
    "umpire1": ["officials", "umpires", 0],
    "umpire2": ["officials", "umpires", 1],
    "winner": ["outcome", "winner"],
    "player_of_match": ["player_of_match", 0],
    "toss_decision": ["toss", "decision"],
    "toss_winner": ["toss", "winner"],
}
MATCH_INFO_NUMBER_PATHS = {
    "match_number": ["event", "match_number"],
    "match_type_number": ["match_type_number"],
    "win_by_wickets": ["outcome", "by", "wickets"],
    "overs": ["overs"],
}
EXTRAS = {
    "wides": "wides",
    "no_balls": "noballs",
    "byes": "byes",
    "leg_byes": "legbyes",
}


def get_nested(value, *path):
    """The value at a path of keys and positions, or None."""
    for step in path:
        if isinstance(step, int):
            value = (
                value[step] if isinstance(value, list) and step < len(value) else None
            )
        else:
            value = value.get(step) if isinstance(value, dict) else None
    return None if value == [] else value


def matches_schema(value, layout) -> bool:
    if value is None or layout is object:
        return True
    if isinstance(layout, dict):
        return isinstance(value, dict) and all(
            matches_schema(value.get(k), v) for k, v in layout.items()
        )
    if isinstance(layout, list):
        return isinstance(value, list) and all(
            matches_schema(item, layout[0]) for item in value
        )
    return type(value) in (int, layout) and (
        layout is float or -(2**31) <= value < 2**31
    )


def parse_json_object(name: str, body: str | bytes | None) -> dict | None:
    try:
        value = json.loads(body.decode() if isinstance(body, bytes) else body or "")
    except ValueError:
        return None
    return value if name.endswith(".json") and isinstance(value, dict) else None


def parse_document(name: str, body: str | bytes | None) -> dict | None:
    value = parse_json_object(name, body)
    return value if matches_schema(value, DOCUMENT_SCHEMA) else None


def read_distinct_files(folder: str) -> list[dict]:
    files = {row["file_id"]: row for row in read_table(folder, "match_files")}
    return [files[file_id] for file_id in sorted(files)]


def read_file_documents(folder: str) -> list[dict]:
    """The readable files in load order, each with its parsed `document`."""
    files = [
        f | {"document": parse_document(f["path"], f["body"])}
        for f in read_distinct_files(folder)
    ]
    return [file for file in files if file["document"] is not None]


def read_archive_members(folder: str) -> dict[int, list[dict] | None]:
    """The `.json` members of each archive in load order; None for an unreadable archive."""
    archives = sorted(
        read_table(folder, "match_archives"), key=lambda row: row["archive_id"]
    )
    return {row["archive_id"]: _read_zip_members(row) for row in archives}


def archive_documents(archives: dict[int, list[dict] | None]) -> list[dict]:
    members = (member for listed in archives.values() for member in listed or [])
    return [member for member in members if member["document"] is not None]


def extract_people(document: dict) -> dict[str, str]:
    people = get_nested(document, "info", "registry", "people") or {}
    return {name: registry for name, registry in people.items() if registry is not None}


def extract_match_info(document: dict) -> dict:
    text = {
        name: get_nested(document, "info", *path)
        for name, path in MATCH_INFO_TEXT_PATHS.items()
    }
    numbers = {
        name: get_nested(document, "info", *path) or 0
        for name, path in MATCH_INFO_NUMBER_PATHS.items()
    }
    return {
        name: "" if value is None else str(value) for name, value in text.items()
    } | numbers


@dataclass
class Load:
    """Rows carry the columns of their table, of their source, and some more for the tests."""

    players: dict[str, dict] = field(default_factory=dict)
    match_info: list[dict] = field(default_factory=list)
    innings: list[dict] = field(default_factory=list)
    deliveries: list[dict] = field(default_factory=list)

    @classmethod
    def onto(cls, folder: str) -> "Load":
        players = {row["name"]: row for row in read_table(folder, "players")}
        keyed = (
            read_table(folder, name) for name in ("match_info", "innings", "deliveries")
        )
        return cls(
            players, *(sorted(rows, key=lambda row: row["id"]) for rows in keyed)
        )

    def table(self, name: str) -> list[dict]:
        return list(self.players.values()) if name == "players" else getattr(self, name)

    def add(self, sources: list[dict]) -> "Load":
        for source in sources:
            taken = {player["registry"] for player in self.players.values()}
            source = source | {"match_id": _next_id(self.match_info)}
            for name, registry in extract_people(source["document"]).items():
                if name not in self.players and registry not in taken:
                    self.players[name] = source | {"name": name, "registry": registry}
                    taken.add(registry)
            heading = extract_match_info(source["document"])
            self.match_info.append(source | heading | {"id": source["match_id"]})
            for innings_no, innings in enumerate(
                get_nested(source["document"], "innings") or [], 1
            ):
                self._add_innings(
                    source | heading | {"innings_no": innings_no}, innings
                )
        return self

    def _add_innings(self, source: dict, innings: dict | None) -> None:
        source = source | {
            "inning_id": _next_id(self.innings),
            "team": get_nested(innings, "team") or "",
            "target_overs": float(get_nested(innings, "target", "overs") or 0),
            "target_runs": get_nested(innings, "target", "runs") or 0,
        }
        self.innings.append(source | {"id": source["inning_id"]})
        placed = [
            (
                {
                    "over_pos": over_pos,
                    "ball_pos": ball_pos,
                    "over": float(get_nested(over, "over") or 0),
                },
                b,
            )
            for over_pos, over in enumerate(get_nested(innings, "overs") or [], 1)
            for ball_pos, b in enumerate(get_nested(over, "deliveries") or [], 1)
        ]
        for ball_no, (place, ball) in enumerate(placed, 1):
            keys = {"id": _next_id(self.deliveries), "ball_no": ball_no}
            self.deliveries.append(source | place | keys | self._ball(ball))

    def _ball(self, ball: dict | None) -> dict:
        batter = get_nested(ball, "batter")
        wickets = get_nested(ball, "wickets") or []
        names = {
            "batter": batter if isinstance(batter, str) else get_nested(batter, "name"),
            "bowler": get_nested(ball, "bowler"),
            "non_striker": get_nested(ball, "non_striker"),
            "player_out": get_nested(wickets, 0, "player_out"),
            "fielder": get_nested(wickets, 0, "fielders", 0, "name"),
        }
        extras = {
            column: get_nested(ball, "extras", key) for column, key in EXTRAS.items()
        }
        extras = {
            column: value if type(value) is int else 0
            for column, value in extras.items()
        }
        return {
            **{
                c: self.players.get(names[r], {}).get("registry")
                for r, c in PLAYER_ROLES.items()
            },
            **extras,
            "names": names,
            "wickets": wickets,
            "runs_batter": get_nested(ball, "runs", "batter") or 0,
            "runs_extra": sum(extras.values()),
            "runs_total": get_nested(ball, "runs", "total") or 0,
            "wicket": min(len(wickets), 1),
            "wicket_kind": (get_nested(wickets, 0, "kind") or "") if wickets else None,
        }


def _next_id(rows: list[dict]) -> int:
    return rows[-1]["id"] + 1 if rows else 1


def _read_zip_members(archive: dict) -> list[dict] | None:
    try:
        opened = zipfile.ZipFile(io.BytesIO(archive["content"] or b""))
    except zipfile.BadZipFile:
        return None
    members = []
    for info in opened.infolist():
        if info.filename.endswith(".json"):
            try:
                content = opened.read(info)
            except zipfile.BadZipFile:
                content = None
            place = {"archive_id": archive["archive_id"], "member_no": len(members) + 1}
            found = {
                "content": content,
                "document": parse_document(info.filename, content),
            }
            members.append(place | {"member": info.filename} | found)
    return members
