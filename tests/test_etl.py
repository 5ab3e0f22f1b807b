"""The whole load on a few invented plays, with results worked out by hand."""

import json

import pytest
from pyspark.errors import SparkRuntimeException

from listening_warehouse import schemas
from listening_warehouse.__main__ import main
from listening_warehouse.plans import warehouse
from listening_warehouse.plans.tables import Warehouse

HOUR = 3_600_000


def _event(song, ts, user="7"):
    return json.dumps({"artist": "As reported", "auth": "Logged In", "song": song, "ts": ts, "userId": user, "level": "free",
                       "page": "NextSong", "sessionId": 1, "itemInSession": 0, "length": 200.5})


def _song(number, title, artist):
    return json.dumps({"num_songs": 1, "song_id": f"SO{number}", "title": title, "artist_id": f"AR{artist}",
                       "artist_name": artist, "duration": 200.5, "year": 0})


@pytest.fixture
def folders(tmp_path):
    """Two events at hour 1 with two records of their title, one at hour 2 with one, one without any."""
    events, songs = tmp_path / "events" / "2026" / "03", tmp_path / "songs" / "A" / "B"
    events.mkdir(parents=True)
    songs.mkdir(parents=True)
    (events / "a.json").write_text("\n".join([_event("Rain", HOUR), _event("Rain", HOUR), "", _event("Sun", 2 * HOUR, "")]))
    (events.parent / "b.json").write_text(_event("Unknown", 3 * HOUR) + "\n")
    (songs / "a.json").write_text(_song(1, "Rain", "Ann"))
    (songs.parent / "b.json").write_text(_song(2, "Rain", "Bob") + "\n" + _song(3, "Sun", "Ann"))
    mapping = tmp_path / "mapping.json"
    mapping.write_text(json.dumps({"jsonpaths": [f"$['{f.name}']" for f in schemas.STAGING_EVENTS.fields]}, indent=1))
    return tmp_path


def _load(wh, folders):
    warehouse.load_json_folders(wh, str(folders / "events"), str(folders / "songs"), str(folders / "mapping.json"))


def test_folders_of_json_files_become_a_star(spark, folders):
    root = str(folders / "warehouse")
    Warehouse(spark, root).reset()
    _load(Warehouse(spark, root), folders)
    later = spark.newSession()
    Warehouse(later, root).register()
    found = {}
    for r in warehouse.summary(later).collect():
        found.setdefault(r["report"], {})[r["item"]] = r["row_count"]
    assert found == {
        "row_counts": {"staging_events_table": 4, "staging_songs_table": 3, "songplay_table": 6, "user_table": 2,
                       "song_table": 3, "artist_table": 2, "time_table": 3},
        "top_artists": {"Ann": 3, "Bob": 2}, "top_hours": {"1": 4, "2": 1, "3": 1}}


@pytest.mark.parametrize("place", ["events/2026/bad.json", "songs/A/bad.json"])
def test_a_bad_record_leaves_every_table_empty(spark, folders, place):
    (folders / place).write_text("{'title': 'single quotes are no JSON'}")
    wh = Warehouse(spark, str(folders / "warehouse"))
    wh.reset()
    with pytest.raises(SparkRuntimeException, match="bad.json"):
        _load(wh, folders)
    assert {r["row_count"] for r in Warehouse(spark, wh.root).row_counts().collect()} == {0}


def test_commands_share_a_warehouse_folder(spark, folders, capfd):
    root = str(folders / "warehouse")
    main(["reset", root])
    main(["load", root, str(folders / "events"), str(folders / "songs"), str(folders / "mapping.json")])
    main(["sql", root, "SELECT count(*) AS plays FROM songplay_table"])
    assert "|6    |" in capfd.readouterr().out
