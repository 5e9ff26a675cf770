"""Tests for match file parsing and the jobs that read only match files."""

import json
from collections import Counter, defaultdict

import pytest

from scorebook.plans import documents
from scorebook.schemas import STORED_TABLES
from scorebook.sources.documents import DOCUMENT_PARTS, parse_documents
from scorebook.warehouse.store import TableStore
from tests.support.brute_force import (
    Load,
    get_nested,
    read_distinct_files,
    read_file_documents,
    parse_json_object,
    extract_people,
)
from tests.support.graphs import components_of
from tests.support.invented import file_row
from tests.support.tables import (
    assert_same_rows,
    group_rows,
    read_table,
    collect_dicts,
    collect_tuples,
    write_tables,
)

# Synthetic file bodies by expected parse status. Many are intentionally corrupt.
BODIES_BY_STATUS = {
    "ok": [
        "{}",
        ' \n{"info": null, "innings": [null]}\r\n',
        '{"info": {"season": 2019, "city": {"any": "shape"}}}',
        '{"mark": 1, "items": [], "unparsed": 2}',
        '{"info": {"overs": 1, "overs": 2147483647}}',
        '{"info": {"overs": "x", "overs": 20}}',
        '{"info": {"overs": 20.0, "dates": []}}',
        '{"innings": [7], "info": {"dates": {"a": ["]"]}, "x": {}, "dates": []}, "innings": []}',
        '{"unknown": ' + "[" * 30_000 + "]" * 30_000 + "}",
        '{"unknown": ' + "9" * 2_000 + "}",
        '{"innings": [{"overs": [{"deliveries": [{"batter": [1], "extras": "x"}]}]}]}',
        '{"innings": [{"overs": [{"deliveries": [{"extras": {"wides": 1, "wides": 2}}]}]}]}',
    ],
    "empty": [None, "", " \t\r\n"],
    "malformed": [
        '{"info": {',
        "{} {}",
        "{},{}",
        "{}]",
        '{}],"items":[{},{}',
        "{'a': 1}",
        '{"a": NaN}',
        '1, "a": 2',
        '{"a": "' + "x" * 60_000,
        '{"a": ' + "[" * 2_000 + "]" * 1_999 + "}",
        '{"a": 01}',
        '{"a": 1,}',
        '{"a"["b"]}',
        '{"info": {"overs": tru, "overs": 20}}',
        '{"a": "raw\ttab"}',
        '{"info": {"overs": "twenty"}',
        " ",
        "<html></html>",
    ],
    "not_object": [
        "[{}]",
        "[]",
        "null",
        "7",
        '"{}"',
        "true",
        "[" * 2_000 + "]" * 2_000,
    ],
    "mistyped": [
        '{"info": []}',
        '{"info": {"overs": "20"}}',
        '{"info": {"overs": 20, "overs": "x"}}',
        '{"info": {"overs": "x", "other": {"overs": 1}, "city": "overs"}, "overs": 1}',
        '{"info": {"overs": ""}}',
        '{"info": {"overs": []}}',
        '{"info": {"overs": 2147483648.0}}',
        '{"info": {"overs": 20.5}}',
        '{"info": {"overs": true}}',
        '{"info": {"overs": 2147483648}}',
        '{"info": {"dates": "2019-06-01"}}',
        '{"info": {"registry": {"people": ["A"]}}}',
        '{"innings": {}}',
        '{"innings": [{"target": {"overs": "NaN"}}]}',
        '{"innings": [{"overs": [{"deliveries": [{"wickets": [{"fielders": ["A"]}]}]}]}]}',
    ],
}


@pytest.fixture
def load(data_dir):
    return Load().add(read_file_documents(data_dir))


@pytest.mark.parametrize("parts", [(), DOCUMENT_PARTS])
def test_parse_assigns_first_matching_status(spark, parts):
    cases = [
        ("m.json", body, s) for s, bodies in BODIES_BY_STATUS.items() for body in bodies
    ]
    cases += [("m.JSON", "{}", "skipped"), ("m.json.txt", None, "skipped")]
    files_df = spark.createDataFrame(
        [case[:2] for case in cases], "path STRING, body STRING"
    )
    assert_same_rows(
        parse_documents(files_df, parts).select("path", "body", "status"), cases
    )


def test_parse_distinguishes_values_by_json_type_not_text(spark):
    people = {"A": [], "[B]": "[]", "C": None, "\0": "\0", "D": 7}
    info = {
        "city": "[]",
        "venue": [],
        "season": ["[", 'a"['],
        "registry": {"people": people},
    }
    balls = [
        {"batter": '{"name": "A"}', "bowler": "[]", "extras": '{"wides": 1}'},
        {
            "batter": {"name": "[]"},
            "bowler": [],
            "extras": {"byes": "2", "x": [], "wides": 1},
        },
    ]
    body = json.dumps({"info": info, "innings": [{"overs": [{"deliveries": balls}]}]})
    bodies = [body, body.replace('"[]"', r'"\u005b]"').replace(": []", ": [ ]")]
    files_df = spark.createDataFrame(
        [("m.json", body) for body in bodies], ["path", "body"]
    )
    for row in collect_dicts(parse_documents(files_df)):
        header = row["heading"]
        assert (header["city"], header["venue"]) == ("[]", "")
        assert json.loads(header["season"]) == info["season"]
        assert dict(map(dict.values, row["people"])) == {
            "[B]": "[]",
            "\0": "\0",
            "D": "7",
        }
        actual = [
            (b["batter"], b["bowler"], b["wides"], b["byes"]) for b in row["balls"]
        ]
        assert actual == [('{"name": "A"}', "[]", 0, 0), ("[]", None, 1, 0)]


def test_validation_classifies_every_file_and_preserves_body(spark, data_dir, tmp_path):
    results = collect_dicts(
        documents.document_validation(spark, data_dir, str(tmp_path))
    )
    arrival_counts = Counter(
        row["file_id"] for row in read_table(data_dir, "match_files")
    )
    assert {row["file_id"]: row["arrivals"] for row in results} == arrival_counts

    accepted = read_file_documents(data_dir)
    accepted_ids = {file["file_id"] for file in accepted}
    assert {row["file_id"] for row in results if row["status"] == "ok"} == accepted_ids
    excluded = [
        file
        for file in read_distinct_files(data_dir)
        if file["file_id"] not in accepted_ids
    ]
    snapshot = TableStore(spark, str(tmp_path)).latest()
    assert_same_rows(snapshot.read("accepted_files"), accepted)
    rejected = [file for file in excluded if file["path"].endswith(".json")]
    assert_same_rows(snapshot.read("rejected_files").drop("status"), rejected)


def test_matches_flatten(spark, data_dir, load):
    assert_same_rows(documents.matches_flatten(spark, data_dir), load.match_info)


def test_innings_unnest(spark, data_dir, load):
    assert_same_rows(documents.innings_unnest(spark, data_dir), load.innings)


def test_deliveries_unnest(spark, data_dir, load):
    balls_df = documents.deliveries_unnest(spark, data_dir)
    assert balls_df.dtypes == [
        (c, dtype.lower()) for c, dtype in STORED_TABLES["deliveries"].items()
    ]
    assert_same_rows(balls_df, load.deliveries)


def test_players_registry(spark, data_dir, load):
    expected = [(p["name"], p["registry"], p["file_id"]) for p in load.table("players")]
    assert_same_rows(documents.players_registry(spark, data_dir), expected)


def test_registry_conflicts(spark, data_dir, load):
    registry_by_name = {
        name: player["registry"] for name, player in load.players.items()
    }
    name_by_registry = {registry: name for name, registry in registry_by_name.items()}
    file_ids_by_pair = defaultdict(list)
    for match in load.match_info:
        for pair in extract_people(match["document"]).items():
            file_ids_by_pair[pair].append(match["file_id"])
    expected = [
        (
            name,
            registry,
            ids[0],
            len(ids),
            registry_by_name.get(name),
            name_by_registry.get(registry),
        )
        for (name, registry), ids in file_ids_by_pair.items()
        if registry_by_name.get(name) != registry
    ]
    assert expected
    assert_same_rows(documents.registry_conflicts(spark, data_dir), expected)


def test_unresolved_names(spark, data_dir, load):
    expected = [
        (ball["id"], role, name, ball["file_id"])
        for ball in load.deliveries
        for role, name in ball["names"].items()
        if name
        and (
            name not in load.players or load.players[name]["file_id"] > ball["file_id"]
        )
    ]
    assert expected
    assert_same_rows(documents.unresolved_names(spark, data_dir), expected)


def test_misattributed_balls(spark, data_dir, load):
    misattributed = defaultdict(list)
    for ball in load.deliveries:
        for role in ("batter", "bowler"):
            name = ball["names"][role]
            credited_id = ball[f"{role}_id"] or ""
            if (source_id := extract_people(ball["document"]).get(name)) not in (
                None,
                credited_id,
            ):
                misattributed[role, name, source_id, credited_id].append(ball)
    expected = [
        (
            *key,
            len(balls),
            sum(b["runs_batter"] for b in balls),
            len(group_rows(balls, "file_id")),
        )
        for key, balls in misattributed.items()
    ]
    assert expected
    assert_same_rows(documents.misattributed_balls(spark, data_dir), expected)


def test_dismissals_unnest(spark, data_dir, load):
    expected = []
    for ball in load.deliveries:
        for wicket_no, wicket in enumerate(ball["wickets"], 1):
            for fielder_no, fielder in list(
                enumerate(get_nested(wicket, "fielders") or [], 1)
            ) or [(0, None)]:
                key = (
                    ball["file_id"],
                    ball["innings_no"],
                    ball["ball_no"],
                    wicket_no,
                    fielder_no,
                )
                values = (
                    get_nested(wicket, "kind"),
                    get_nested(wicket, "player_out"),
                    ball["names"]["bowler"],
                )
                expected.append(
                    (
                        *key,
                        *(
                            value or ""
                            for value in (*values, get_nested(fielder, "name"))
                        ),
                    )
                )
    assert_same_rows(documents.dismissals_unnest(spark, data_dir), expected)


def test_field_census(spark, data_dir):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    file_ids_by_field = defaultdict(list)

    def visit(path, value, file_id):
        if path != "$":
            file_ids_by_field[path, json_types.get(type(value), "number")].append(
                file_id
            )
        if isinstance(value, dict):
            for key, child in value.items():
                visit(
                    f"{path}.{'*' if path == '$.info.registry.people' else key}",
                    child,
                    file_id,
                )
        elif isinstance(value, list):
            for item in value:
                visit(f"{path}[]", item, file_id)

    for file in read_distinct_files(data_dir):
        visit("$", parse_json_object(file["path"], file["body"]), file["file_id"])
    expected = [
        (*key, len(ids), len(set(ids)), min(ids))
        for key, ids in file_ids_by_field.items()
    ]
    assert_same_rows(documents.document_field_census(spark, data_dir), expected)


def test_field_census_has_no_nesting_depth_limit(spark, tmp_path):
    # A duplicate key overrides the deeply nested value, so its paths are not all enumerated.
    template = (
        '{"a": '
        + "[" * 200_000
        + "%s"
        + "]" * 200_000
        + ', "a": {"b": [1, "]"]}, "a.b": []}'
    )
    files = [
        file_row(n, template % leaf)
        for n, leaf in enumerate(["1", "NaN", "1,", "[}", '"'])
    ]
    census_df = documents.document_field_census(
        spark, write_tables(tmp_path, match_files=files)
    )
    paths = [("$.a", "object", 1), ("$.a.b", "array", 2)]
    paths += [("$.a.b[]", "number", 1), ("$.a.b[]", "string", 1)]
    assert_same_rows(census_df, [(*path, 1, 0) for path in paths])


def test_identity_clusters(spark, data_dir):
    stored = {(row["name"], row["registry"]) for row in read_table(data_dir, "players")}
    pairs = stored.union(
        *(extract_people(f["document"]).items() for f in read_file_documents(data_dir))
    )
    cluster_by_vertex = components_of([(("name", n), ("id", r)) for n, r in pairs])
    expected = []
    for name, registry in pairs:
        cluster = cluster_by_vertex["id", registry]
        ids = [value for vertex_type, value in cluster if vertex_type == "id"]
        counts = len(cluster) - len(ids), len(ids)
        expected.append((name, registry, min(ids), *counts, (name, registry) in stored))
    assert_same_rows(documents.identity_clusters(spark, data_dir), expected)


def revisions_by_path(load):
    revisions = sorted(
        load.match_info, key=lambda match: (match["modified_at"], match["file_id"])
    )
    return group_rows(revisions, "path").values()


def test_file_edition_history(spark, data_dir, load):
    expected = []
    for files in revisions_by_path(load):
        changed = [
            new
            for old, new in zip([{}, *files], files)
            if old.get("body") != new["body"]
        ]
        for edition, (file, next_file) in enumerate(
            zip(changed, [*changed[1:], {}]), 1
        ):
            validity = {
                "valid_from": file["modified_at"],
                "valid_to": next_file.get("modified_at"),
            }
            expected.append(
                file | validity | {"edition": edition, "is_current": not next_file}
            )
    assert_same_rows(documents.file_edition_history(spark, data_dir), expected)


def test_edition_ball_changes(spark, data_dir, load):
    balls_by_file = defaultdict(dict)
    for ball in load.deliveries:
        names = [
            ball["names"][role] or "" for role in ("batter", "bowler", "non_striker")
        ]
        values = (ball["runs_total"], ball["runs_batter"], len(ball["wickets"]), names)
        balls_by_file[ball["file_id"]][
            ball["innings_no"], ball["over_pos"], ball["ball_pos"]
        ] = values
    expected = []
    for files in revisions_by_path(load):
        ids = [file["file_id"] for file in files]
        for old_id, new_id in zip(ids, ids[1:]):
            for key in balls_by_file[old_id].keys() | balls_by_file[new_id].keys():
                old = balls_by_file[old_id].get(key)
                new = balls_by_file[new_id].get(key)
                if old != new:
                    change_type = (
                        "changed" if old and new else "added" if new else "removed"
                    )
                    expected.append(
                        (
                            new_id,
                            *key,
                            old_id,
                            change_type,
                            old and old[0],
                            new and new[0],
                        )
                    )
    assert expected
    assert_same_rows(documents.edition_ball_changes(spark, data_dir), expected)


def test_directory_loads_files_in_path_order(spark, tmp_path):
    (tmp_path / "a b").mkdir()
    for name, city in [
        ("z.json", "Last"),
        ("a b/m.json", "Fírst"),
        ("n.JSON", "Skipped"),
    ]:
        (tmp_path / name).write_text(json.dumps({"info": {"city": city}}, indent=2))
    # Synthetic file with intentionally invalid UTF-8.
    (tmp_path / "c.json").write_bytes(b'{"info": {"city": "\xff"}}')
    matches_df = documents.matches_flatten(spark, str(tmp_path))
    assert sorted(collect_tuples(matches_df.select("id", "city"))) == [
        (1, "Fírst"),
        (2, "Last"),
    ]


def test_skips_only_table_store_manifests(spark, tmp_path):
    (tmp_path / "_versions").mkdir()
    for name in ("0000000001.json", "match.json"):
        (tmp_path / "_versions" / name).write_text(json.dumps({"info": {"city": name}}))
    matches_df = documents.matches_flatten(spark, str(tmp_path / "_versions"))
    assert collect_tuples(matches_df.select("city")) == [("match.json",)]


def test_validation_includes_hidden_and_empty_files(spark, tmp_path):
    for name, body in [
        ("a.json", "{}"),
        ("_b.json", "{}"),
        (".c.json", "[]"),
        ("empty.json", ""),
    ]:
        (tmp_path / name).write_text(body)
    expected = [(1, "not_object"), (2, "ok"), (3, "ok"), (4, "empty")]
    for _ in range(2):
        result_df = documents.document_validation(
            spark, str(tmp_path), str(tmp_path / "sorted")
        )
        assert_same_rows(result_df.select("file_id", "status"), expected)
