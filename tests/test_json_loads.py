"""JSON line and song-file loading: typing rules, quarantine reasons, strict failure."""

from __future__ import annotations

import decimal
import json

import pytest

from encore.plans import staging
from encore.session import fresh_namespace, session_conf
from encore.sources.jsonload import EVENT_JSON_PATHS, LoadError

from rows import event, files_frame, line, lines_frame, song


def _by_line(df):
    return {r["line_no"]: r for r in df.collect()}


def test_event_lines_typing_and_quarantine(spark):
    bodies = [
        line(),                                                   # 1 plain
        "   ",                                                    # 2 blank: skipped
        line(userId=""),                                          # 3 '' user id -> NULL
        json.dumps({**event(), "userId": 39, "sessionId": "12"}),  # 4 numbers quoted or not
        json.dumps({k: v for k, v in event().items() if k != "gender"}),  # 5 missing key
        json.dumps({**event(), "extra": 1}),                      # 6 unknown key ignored
        json.dumps({**event(), "registration": "1.5409E12"}),     # 7 exponent form
        line()[:40],                                              # 8 cut off
        line() + line(),                                          # 9 two objects
        json.dumps({**event(), "userId": "abc"}),                 # 10 non-numeric user
        json.dumps({**event(), "length": 99999.5}),               # 11 too large for DECIMAL(9,5)
        json.dumps({**event(), "method": "DELETE"}),              # 12 6 bytes for a 5-byte column
        json.dumps({**event(), "length": 1.123455}),              # 13 rounds half up
        json.dumps({**event(), "artist": "Beyoncé"}, ensure_ascii=True),  # 14 \\u escape
        "[" + line() + "]",                                       # 15 top-level array
        json.dumps({**event(), "ts": 1.5e12}),                    # 16 integral ts in float form
        json.dumps({**event(), "ts": 1710720000000.5}),           # 17 fractional ts
    ]
    out = _by_line(staging.staged_lines(lines_frame(spark, bodies)))
    assert 2 not in out
    good = {1, 3, 4, 5, 6, 7, 13, 14, 16}
    bad = {8, 9, 10, 11, 12, 15, 17}
    assert {n for n, r in out.items() if r["reason"] is None} == good
    assert {n for n, r in out.items() if r["reason"] is not None} == bad
    assert out[3]["userId"] is None
    assert out[4]["userId"] == 39 and out[4]["sessionId"] == 12
    assert out[5]["gender"] is None
    assert out[7]["registration"] == pytest.approx(1.5409e12)
    assert out[13]["length"] == decimal.Decimal("1.12346")
    assert out[14]["artist"] == "Beyoncé"
    assert out[16]["ts"] == 1_500_000_000_000
    assert all(out[n]["ts"] is None for n in bad)


def test_strict_load_writes_nothing_on_a_bad_line(spark):
    namespace = fresh_namespace(spark, "strict")
    bodies = [line(), line(method="DELETE")]
    with pytest.raises(LoadError):
        staging.load_events_strict(spark, lines_frame(spark, bodies), namespace)
    table = f"{namespace}.staging_events"
    assert not spark.catalog.tableExists(table) or spark.table(table).count() == 0
    loaded = staging.load_events_strict(spark, lines_frame(spark, [line(), line(), "  "]), namespace)
    assert loaded.count() == 2


def test_song_files_by_key_name(spark):
    bodies = [
        json.dumps(song()),
        json.dumps(song(), indent=2),                                   # pretty-printed
        json.dumps({**song(), "year": "1999", "duration": "123.456789"}),  # quoted numbers
        json.dumps({k: v for k, v in song().items() if k != "artist_location"}),
        "",                                                              # empty: skipped
        json.dumps(song())[:30],                                         # cut off
        "[" + json.dumps(song()) + "]",                                  # array
        json.dumps(song()) + json.dumps(song()),                         # two objects
        json.dumps({**song(), "artist_location": ""}),                   # '' stays ''
    ]
    rows = {r["file"]: r for r in staging.staged_files(files_frame(spark, bodies)).collect()}
    reasons = [rows[f"song_data/A/B/C/TR{i:04d}.json"]["reason"] for i in range(9) if i != 4]
    assert [r is None for r in reasons] == [True, True, True, True, False, False, False, True]
    third = rows["song_data/A/B/C/TR0002.json"]
    assert third["year"] == 1999 and third["duration"] == decimal.Decimal("123.45679")
    assert rows["song_data/A/B/C/TR0003.json"]["artist_location"] is None
    assert rows["song_data/A/B/C/TR0008.json"]["artist_location"] == ""


def test_prefix_reaches_nested_folders(spark):
    lines = spark.createDataFrame([
        ("log_data/2024/03/a.json", 1, line()),
        ("log_data/2024/03/replay/b.json", 1, line()),
        ("log_data/2024/04/c.json", 1, line(method="DELETE")),  # bad, but outside the prefix
    ], "file string, line_no int, body string")
    out = staging.load_events_strict(spark, staging.lines_under(lines, "log_data/2024/03/"),
                                     fresh_namespace(spark, "prefix"), keep_file=True)
    assert sorted(r["file"] for r in out.collect()) == [
        "log_data/2024/03/a.json", "log_data/2024/03/replay/b.json"]


def test_dedupe_and_late_lines(spark):
    bodies = [line(ts=1710720000000), line(ts=1710720000000),
              json.dumps(event(ts=1710720000000), separators=(",", ":")),  # same record, other spelling
              line(ts=1710720000000, song="Song B")]
    lines = spark.createDataFrame(
        [("log_data/2024/03/2024-03-20-events.json", i + 1, b) for i, b in enumerate(bodies)]
        + [("log_data/undated.json", 1, line())],
        "file string, line_no int, body string")
    copies = sorted(r["copies"] for r in staging.distinct_records(staging.loaded_lines(lines)).collect())
    assert copies == [1, 4]
    late = staging.late_lines(staging.loaded_lines(lines)).collect()
    assert [(str(r["file_day"]), str(r["event_day"]), r["days_late"], r["lines"]) for r in late] == [
        ("2024-03-20", "2024-03-18", 2, 4)]


def test_resume_after_stops_equals_one_run(spark):
    rows = [(f"log_data/f{f:02d}.json", i + 1, line(itemInSession=i, sessionId=f) if i < 3 else ["{", " "][f % 2])
            for f in range(12) for i in range(4)]
    lines = spark.createDataFrame(rows, "file string, line_no int, body string")
    namespace = fresh_namespace(spark, "resume_test")
    staging.resume_load(spark, lines, namespace, lines_per_commit=8, stop_after=1)
    partial = staging.resume_load(spark, lines, namespace, lines_per_commit=8, stop_after=2).count()
    assert 0 < partial < 36
    for _ in range(2):
        done = staging.resume_load(spark, lines, namespace, lines_per_commit=8)
        assert sorted((r["file"], r["itemInSession"]) for r in done.collect()) == sorted(
            (f"log_data/f{f:02d}.json", i) for f in range(12) for i in range(3))
    bad = staging.set_aside(spark, namespace).collect()
    assert sorted((r.file, r.line_no, r.body) for r in bad) == [(f"log_data/f{f:02d}.json", 4, "{") for f in range(0, 12, 2)]
    assert spark.table(f"{namespace}.loaded_files").agg({"line_count": "sum"}).first()[0] == 48


def test_resume_ignores_what_a_killed_attempt_left_and_takes_later_files(spark):
    def landed(*files):
        return spark.createDataFrame([(f, i + 1, line(itemInSession=i)) for f in files for i in range(3)],
                                     "file string, line_no int, body string")

    namespace = fresh_namespace(spark, "resume_killed")
    assert staging.resume_load(spark, landed("a"), namespace).count() == 3
    # Stopped between a file's lines and its ledger entry: the lines are there, the entry is not.
    spark.table(f"{namespace}.lines_by_load").drop("load_id", "file").selectExpr("'b' AS file", "*", "'killed' AS load_id").write.insertInto(
        f"{namespace}.lines_by_load")
    done = staging.resume_load(spark, landed("a", "b", None), namespace)
    assert sorted(r["file"] or "" for r in done.collect()) == [""] * 3 + ["a"] * 3 + ["b"] * 3
    assert staging.resume_load(spark, landed("a", "b", None), namespace).count() == 9


def test_folders_of_raw_files_load_at_any_depth(spark, tmp_path):
    """Made-up files: two good lines and a bad one in nested folders, and song files over several lines."""
    logs = {"log data/2024/03/a.json": line(itemInSession=1) + "\n\n" + "{\n", "log data/deep/er/ü+b 1%.txt": line(itemInSession=2)}
    songs = {"A/B/one.json": json.dumps(song(), indent=2), "A/two": "", "three.json": "[1]"}
    for root, files in (("logs", logs), ("songs", songs)):
        for name, body in files.items():
            (tmp_path / root / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / root / name).write_text(body, encoding="utf-8")
    (tmp_path / "paths.json").write_text(json.dumps({"jsonpaths": list(EVENT_JSON_PATHS)}))
    (tmp_path / "short.json").write_text(json.dumps({"jsonpaths": list(EVENT_JSON_PATHS[:17])}))
    namespace = fresh_namespace(spark, "folders")
    got = staging.load_log_folder(spark, f"{tmp_path}/logs", f"{tmp_path}/paths.json", namespace).collect()
    assert {(r.file, r.itemInSession) for r in got} == set(zip(logs, (1, 2)))
    assert [(r.file, r.body) for r in spark.table(f"{namespace}.quarantine_events").collect()] == [("log data/2024/03/a.json", "{")]
    assert [r.file for r in staging.load_song_folder(spark, f"file://{tmp_path}/songs/", namespace).collect()] == ["A/B/one.json"]
    assert [r.file for r in spark.table(f"{namespace}.quarantine_songs").collect()] == ["three.json"]
    with pytest.raises(LoadError, match="17 JSON paths"):
        staging.load_log_folder(spark, f"{tmp_path}/missing", f"{tmp_path}/short.json", namespace)


def test_quarantine_keeps_each_bad_line_as_it_came(spark):
    namespace = fresh_namespace(spark, "quarantined")
    view = staging.quarantine_events(spark, lines_frame(spark, [line(), "{", "  ", line(method="DELETE")]), namespace)
    assert "body" not in view.columns and view.count() == 3
    bad = {r["line_no"]: r for r in spark.table(f"{namespace}.quarantine_events").collect()}
    assert {n: r["body"] for n, r in bad.items()} == {2: "{", 4: line(method="DELETE")}
    assert all(r["file"] and r["reason"] for r in bad.values())


def test_failed_load_leaves_a_filled_table_unchanged_under_early_task_commits(spark):
    namespace = fresh_namespace(spark, "early_commit")
    staging.load_events_strict(spark, lines_frame(spark, [line()]), namespace)
    rows = lines_frame(spark, [line()] * 20 + [line(method="DELETE")]).repartition(8)
    with session_conf(spark, "mapreduce.fileoutputcommitter.algorithm.version", "2"):
        with pytest.raises(LoadError):
            staging.load_events_strict(spark, rows, namespace)
    spark.catalog.refreshTable(f"{namespace}.staging_events")
    assert spark.table(f"{namespace}.staging_events").count() == 1


def test_paths_file_rules(spark):
    from encore.sources.jsonload import parse_json_rows
    from encore.tables import TableSpec

    spec = TableSpec(name="t", columns=(("x", "int"), ("y", "string")))
    df = spark.createDataFrame([('{"a": {"b": [1, 2]}, "c": "z"}',)], "body string")
    row = parse_json_rows(df, spec, ["$['a']['b'][1]", "$['c']"]).first()
    assert (row["x"], row["y"], row["reason"]) == (2, "z", None)
    with pytest.raises(LoadError):
        parse_json_rows(df, spec, ["$['a']"])


def test_more_strict_rejections(spark):
    bodies = [json.dumps({**event(), "length": 10000.0}),
              json.dumps({**event(), "gender": "é"}),      # 2 bytes in a 1-byte column
              json.dumps({**event(), "length": 9999.99999})]
    out = _by_line(staging.staged_lines(lines_frame(spark, bodies)))
    assert out[1]["reason"] is not None and out[2]["reason"] is not None
    assert out[3]["reason"] is None and out[3]["length"] == decimal.Decimal("9999.99999")


def test_songs_write_refuses_null_year_or_artist(spark):
    from encore.operators.quality import ConstraintViolation
    from encore.plans import warehouse
    from encore.tables import SONGS

    namespace = fresh_namespace(spark, "songs_nn")
    warehouse.create_table(spark, namespace, SONGS)
    rows = spark.createDataFrame(
        [("SO1", "T", None, 2000, decimal.Decimal("1.5")), ("SO2", "U", "AR1", None, decimal.Decimal("2"))],
        "song_id string, title string, artist_id string, year int, duration decimal(9,5)")
    with pytest.raises(ConstraintViolation):
        warehouse.append(rows, namespace, SONGS)
    assert warehouse.read(spark, namespace, "songs").count() == 0


def test_numbers_that_json_does_not_write_are_refused(spark):
    bodies = [json.dumps({**event(), "userId": v}) for v in ("39.0000001", "39.0", "3.9e1", "12d")]
    bodies += [json.dumps({**event(), "registration": v}) for v in ("NaN", "Infinity", "1e999", "12d", "1.5e12")]
    got = _by_line(staging.staged_lines(lines_frame(spark, bodies)))
    assert [got[i + 1]["reason"] is None for i in range(len(bodies))] == [False, True, True, False, False, False, False, False, True]
