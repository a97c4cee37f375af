import hashlib
import io
import os
import urllib.error
import zipfile
from pathlib import Path

import pytest

from tallywing.plans import queries
from tallywing.quality.arrivals import find_duplicate_files
from tallywing.sources import archives
from tallywing.sources.scratch import materialize
from tests import plain_csv
from tests.helpers import assert_rows, create_df, table, build_zip


def read_files_recursively(directory):
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def extract(spark, output_dir, *contents):
    archives_df = table(
        spark,
        "zip_archives",
        *(
            {"archive_id": key, "content": content}
            for key, content in enumerate(contents)
        ),
    )
    return materialize(archives.extract_archives(archives_df, str(output_dir)), "test")


def build_zip_with_bad_checksum(*members):
    """Build a corrupt archive by modifying its last entry after the checksum is computed."""
    return build_zip(
        *members, ("note.txt", "original"), compression=zipfile.ZIP_STORED
    ).replace(b"original", b"modified")


def test_rejected_archives_leave_no_files(spark, tmp_path):
    valid_member = ("a.csv", "x\n1\n")
    # Simulated corruption: a truncated archive, an HTML error page, and compressed data with zeroed bytes.
    bzip2 = build_zip(("a.csv", os.urandom(500)), compression=zipfile.ZIP_BZIP2)
    unreadable = [
        None,
        b"",
        build_zip(valid_member)[:-30],
        b"<html>Not found</html>",
        bzip2[:60] + bytes(40) + bzip2[100:],
    ]
    unreadable += [
        build_zip_with_bad_checksum(valid_member),
        build_zip_with_bad_checksum(("../a", "")),
    ]
    unsafe = [
        build_zip(valid_member, (name, "x"))
        for name in ("../up.txt", "/abs.txt", "a/../../up.txt", "a/..")
    ]

    entries_df = extract(spark, tmp_path / "raw", *unreadable, *unsafe)

    rejected = sorted(archives.rejected_archives(entries_df).collect())
    assert [row.status for row in rejected] == ["unreadable"] * len(unreadable) + [
        "unsafe"
    ] * len(unsafe)
    assert all(row.reason for row in rejected)
    assert archives.extracted_entries(entries_df).isEmpty()
    assert read_files_recursively(tmp_path) == {}


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_extraction_avoids_path_collisions_and_is_idempotent(spark, tmp_path):
    members = [
        ("a", b"1"),
        ("a", b"2"),
        ("a/b", b"3"),
        ("..dots", b"4"),
        ("é [x]*.csv", b"5"),
        ("n" * 400, b"6"),
        ("e", b""),
    ]
    contents = build_zip(*members, ("d/", b"")), build_zip(("a", b"other"))

    entries = (
        extract(spark, tmp_path, *contents).orderBy("archive_id", "position").collect()
    )

    extracted_files = [
        (entry.member, Path(entry.path).read_bytes())
        for entry in entries
        if not entry.is_dir
    ]
    assert extracted_files == [*members, ("a", b"other")]
    assert [
        (Path(entry.path).is_dir(), entry.num_bytes, entry.sha256)
        for entry in entries
        if entry.is_dir
    ] == [(True, 0, None)]
    files_before_rerun = read_files_recursively(tmp_path)
    extract(spark, tmp_path, *contents)
    assert read_files_recursively(tmp_path) == files_before_rerun


def test_modified_archive_does_not_overwrite_previous_extraction(spark, tmp_path):
    old_entry, new_entry = (
        extract(spark, tmp_path, build_zip(("a.csv", text))).first()
        for text in ("old", "new")
    )
    assert (Path(old_entry.path).read_text(), Path(new_entry.path).read_text()) == (
        "old",
        "new",
    )


def test_storage_error_fails_job_instead_of_rejecting_archive(spark, tmp_path):
    (tmp_path / "raw").write_text("a file where the folder should be")
    with pytest.raises(Exception, match="Cannot create directory"):
        extract(spark, tmp_path / "raw", build_zip(("a.csv", "x")))


def test_summary_preserves_entry_order_and_distinguishes_empty_from_rejected(
    spark, tmp_path
):
    entries_df = extract(
        spark, tmp_path, build_zip(("z", ""), ("d/", ""), ("a", "")), build_zip(), None
    )
    summary_df = archives.summarize_archives(entries_df)
    assert_rows(
        summary_df.drop("elapsed_time"),
        [(0, "sound", 3, "z|d/|a"), (1, "sound", 0, ""), (2, "unreadable", None, None)],
    )
    assert summary_df.filter("elapsed_time >= 0").count() == 3


def test_finds_duplicate_files_regardless_of_name_or_archive(spark, tmp_path):
    first = build_zip(("a.csv", "x"), ("b.csv", "y"))
    second = build_zip(("y.txt", "y"), ("c.CSV", "y"), ("d.csv", "z"))
    assert_rows(
        find_duplicate_files(extract(spark, tmp_path, first, second)),
        [(1, 2, "c.CSV", 1, 0, 2)],
    )


def test_fetch_writes_to_landing_dir_and_reports_missing_files(spark, tmp_path):
    (tmp_path / "remote").write_bytes(b"not judged")
    addresses = [
        (1, str(tmp_path / "remote")),
        (2, (tmp_path / "remote").as_uri()),
        (3, str(tmp_path / "gone")),
        (4, None),
    ]
    manifest_df = create_df(spark, "archive_id bigint, address string", addresses)
    fetched = ("fetched", 10, hashlib.sha256(b"not judged").hexdigest())
    for _ in range(2):
        report_df = archives.fetch_archives(manifest_df, str(tmp_path / "landing"))
        expected_rows = [
            (1, *fetched),
            (2, *fetched),
            (3, "missing", None, None),
            (4, "missing", None, None),
        ]
        assert_rows(
            report_df.select("archive_id", "status", "num_bytes", "sha256"),
            expected_rows,
        )
        expected_files = {
            tmp_path / f"landing/{key}-{fetched[2][:16]}.zip": b"not judged"
            for key in (1, 2)
        }
        assert read_files_recursively(tmp_path / "landing") == expected_files


class _FakeResponse(io.BytesIO):
    def __init__(self, content, bytes_remaining):
        super().__init__(content)
        self.length = bytes_remaining


def test_fetch_retries_truncated_download_but_not_404(tmp_path, monkeypatch):
    responses = [
        _FakeResponse(b"par", 2),
        _FakeResponse(b"whole", 0),
        urllib.error.HTTPError("", 404, "Not Found", None, None),
    ]

    def fake_urlopen(url, timeout):
        if isinstance(responses[0], Exception):
            raise responses.pop(0)
        return responses.pop(0)

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    monkeypatch.setattr("time.sleep", lambda seconds: None)
    results = [
        archives._fetch(str(tmp_path), 3, 1, key, "https://example.invalid/a.zip")[0]
        for key in (1, 2)
    ]
    assert [result["status"] for result in results] == ["fetched", "missing"]
    assert read_files_recursively(tmp_path) == {Path(results[0]["path"]): b"whole"}


def test_sample_archive_entries_and_summaries_match_reference(spark, data_dir):
    expected_entries, expected_summaries = [], []
    for archive in plain_csv.archives(data_dir):
        status, members = plain_csv.unzip(archive.pop("content"))
        for position, (name, content) in enumerate(members, start=1):
            digest = None if name.endswith("/") else hashlib.sha256(content).hexdigest()
            expected_entries.append(
                (
                    archive["archive_id"],
                    position,
                    name,
                    name.endswith("/"),
                    len(content),
                    digest,
                )
            )
        listing = (
            (len(members), "|".join(name for name, _ in members))
            if status == "sound"
            else (None, None)
        )
        expected_summaries.append((*archive.values(), status, *listing))
    assert_rows(queries.archive_extract(spark, data_dir), expected_entries)
    assert_rows(
        queries.archive_summary(spark, data_dir).drop("elapsed_time"),
        expected_summaries,
    )
