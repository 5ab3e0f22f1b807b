"""Artists under several ids, on made-up catalogs."""

from listening_warehouse.operators.identities import match_chances, resolve_artist_identities


def test_places_tell_artists_of_one_name_apart(spark):
    rows, names = [], [a + b for a in ("Harrow", "Lindqvist", "Okonkwo", "Távora", "Mireille") for b in (" Quartet", " Brothers", " & Sons", " Orkest")]
    for i, name in enumerate(names):
        for k in range(3):
            rows.append((f"X{i}", name + (" feat. Ann" if k else ""), f"Town{i}, AB", 1.5 * i, 2.0, f"song {i} {k}"))
        rows.append((f"Y{i}", name[:2] + name[3:], f"town{i}, ab ", None, None, f"song {i} {k}"))
    rows += [("Z1", "Harrow Quartet", "Elsewhere, CD", 80.0, 9.0, "other"), ("Z2", None, "Town1, AB", None, None, None), ("Z3", "", None, None, None, ""), rows[0]]
    columns = "artist_id string, artist_name string, artist_location string, artist_latitude double, artist_longitude double, title string"
    catalog = spark.createDataFrame(rows, columns)
    got = {r.artist_id: r.entity_id for r in resolve_artist_identities(catalog).collect()}
    want = {f"{side}{i}": f"X{i}" for i in range(len(names)) for side in "XY"}
    assert got == want | {z: z for z in ("Z1", "Z2", "Z3")}
    assert resolve_artist_identities(catalog.limit(0)).count() == 0


def test_evidence_is_learned_from_the_pairs():
    kinds = [{"edits": 1, "place": 1, "position": None, "songs": 1, "n": 900}, {"edits": 1, "place": 0, "position": None, "songs": 0, "n": 900},
             {"edits": 1, "place": None, "position": None, "songs": 1, "n": 50}, {"edits": 1, "place": None, "position": None, "songs": 0, "n": 50}]
    both, neither, shared, apart = match_chances(kinds)
    assert both > 0.99 and neither < 0.01 and shared > 0.9 and apart < 0.1
    assert match_chances([]) == []
