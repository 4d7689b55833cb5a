"""Dimension export readers: JSON arrays numbered in file order, JSON Lines as given."""

import json
import os
import tempfile

import pytest

from pixelflow.operators.contacts import customer_lookup
from pixelflow.sources.exports import read_contacts, read_export, read_profiles

# Made-up CRM records for the test: a repeated id, NULL and missing fields,
# non-ASCII text and a record spread over several lines.
PROFILES_A = [
    {"id": "u1", "email": "a@example.com", "loyalty_status": "gold", "country": "DE"},
    {"id": "u2", "email": None, "loyalty_status": "silver"},
    {"id": "u1", "email": "a2@example.com", "loyalty_status": None, "country": "FR"},
]
PROFILES_B = [
    {"id": "u3", "email": "zoë@example.com", "loyalty_status": "bronze", "country": "ES"},
    {"id": None, "email": "nobody@example.com", "loyalty_status": "gold", "country": "IT"},
    {"id": "u2", "email": "b@example.com", "loyalty_status": "silver", "country": "PL"},
]


def write_arrays(folder: str) -> None:
    with open(os.path.join(folder, "part-a.json"), "w", encoding="utf-8") as out:
        json.dump(PROFILES_A, out, indent=2, ensure_ascii=False)
    with open(os.path.join(folder, "part-b.json"), "w", encoding="utf-8") as out:
        out.write("\n  " + json.dumps(PROFILES_B, ensure_ascii=False))


def expected_rows():
    rows = []
    for pos, rec in enumerate(PROFILES_A + PROFILES_B):
        rows.append((rec.get("id"), rec.get("email"), rec.get("loyalty_status"), rec.get("country"), pos))
    return rows


def test_json_array_files_are_numbered_file_after_file(spark):
    folder = tempfile.mkdtemp(prefix="pixelflow-export-")
    write_arrays(folder)
    got = read_profiles(spark, os.path.join(folder, "*.json"))
    assert got.columns == ["id", "email", "loyalty_status", "country", "file_pos"]
    rows = [tuple(r) for r in got.orderBy("file_pos").collect()]
    assert rows == expected_rows()


def test_json_lines_export_keeps_its_own_positions(spark):
    folder = tempfile.mkdtemp(prefix="pixelflow-export-")
    path = os.path.join(folder, "contacts.json")
    # Made-up contact records for the test.
    records = [
        {"id": "u1", "salutation": " Mr ", "phone": "+49 1", "file_pos": 7},
        {"id": "u2", "salutation": None, "phone": None, "file_pos": 3},
    ]
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join(json.dumps(r) for r in records) + "\n")
    got = read_contacts(spark, path)
    assert sorted(tuple(r) for r in got.collect()) == [("u1", " Mr ", "+49 1", 7), ("u2", None, None, 3)]


def test_a_folder_of_json_exports_is_read_and_lines_need_a_position(spark, tmp_path):
    lines, arrays, unnumbered = (tmp_path / name for name in ("lines", "arrays", "unnumbered"))
    for folder in (lines, arrays, unnumbered):
        folder.mkdir()
    (lines / "a.json").write_text('{"file_pos": 1, "id": "u1"}\n')
    (lines / "b.json").write_text('{"file_pos": 2, "id": "u2"}\n')
    (arrays / "a.json").write_text('[{"id": "u1"}, {"id": "u2"}]')
    (arrays / "b.json").write_text('[{"id": "u3"}]')
    (unnumbered / "a.json").write_text('{"id": "u1"}\n')
    schema = "id string, file_pos bigint"
    kinds = spark.createDataFrame([], schema).schema
    assert {tuple(r) for r in read_export(spark, str(lines), kinds).select("file_pos", "id").collect()} == {(1, "u1"), (2, "u2")}
    numbered = read_export(spark, str(arrays), kinds).orderBy("file_pos").collect()
    assert [r.id for r in numbered] == ["u1", "u2", "u3"]
    with pytest.raises(Exception, match="no file_pos"):
        read_export(spark, str(unnumbered), kinds).collect()


def test_a_cut_off_file_fails_the_read(spark, tmp_path):
    for name, whole, cut in (("arrays", '[{"id": "u1"}]', '[{"id": "u2"}, {"id": "u'), ("lines", '{"id": "u1", "file_pos": 1}\n', '{"id": "u2", "file_pos": 2}\n{"id": "u')):
        folder = tmp_path / name
        folder.mkdir()
        (folder / "a.json").write_text(whole)
        assert read_profiles(spark, str(folder)).count() == 1
        (folder / "b.json").write_text(cut)
        with pytest.raises(Exception, match="(?i)malformed"):
            read_profiles(spark, str(folder)).collect()


def test_the_lookup_holds_the_latest_record_of_both_exports(spark):
    # Made-up records: repeated and missing ids, ids that differ in case, padded and empty fields.
    profiles = [("u1", "a@example.com", "gold", "DE", 1), ("u1", None, "new", "", 2), (None, "x", "x", "x", 3), ("U1", "b@example.com", None, None, 4)]
    contacts = [("u1", " Ms. ", "007", 1), ("u2", "", "1", 2), ("u2", "Mr.", None, 3), (None, "x", "x", 4)]
    got = customer_lookup(
        spark.createDataFrame(profiles, "id string, email string, loyalty_status string, country string, file_pos long"),
        spark.createDataFrame(contacts, "id string, salutation string, phone string, file_pos long"),
    )
    assert {tuple(r) for r in got.collect()} == {
        ("u1", None, "new", "", "Ms.", "007", True, True),
        ("U1", "b@example.com", None, None, None, None, True, False),
        ("u2", None, None, None, "Mr.", None, False, True),
    }
