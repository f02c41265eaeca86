from itertools import product

from millrace.sources import landing
from tests.configuration import make_entity, tables
from tests.support import to_multiset, get_physical_plan, utc

FILE_SCHEMA = "file_path string, file_bytes binary"


def test_file_matching_equals_brute_force_without_nested_loop_join(spark, frame):
    suffix_by_flags = {("Y", "N"): ".zip.aes", ("N", "Y"): ".zip", (None, "y"): ".dat"}
    rules = list(
        product(
            ["/in", "/in/", None],
            ["A", "AA", "a_*", "", "1.d", "é", "x" * 40, None],
            suffix_by_flags,
        )
    )
    file_names = [
        "AAA1.dat",
        "A.DAT",
        "a_*é.zip",
        "ab1.zip",
        "A.zip.aes",
        "A.dat.tmp",
        ".dat",
    ]
    paths = [
        f"{directory}/{name}" for directory in ("/in", "/in/A") for name in file_names
    ]
    entities = [
        make_entity(
            job_id,
            volume_details=dict(
                working_dir=directory,
                file_pattern=pattern,
                is_encrypted=is_encrypted,
                is_zipped=is_zipped,
            ),
        )
        for job_id, (directory, pattern, (is_encrypted, is_zipped)) in enumerate(rules)
    ]
    expected = [
        (job_id, f"{directory}/{name}")
        for (job_id, (directory, pattern, flags)), name in product(
            enumerate(rules), file_names
        )
        if directory == "/in"
        and pattern is not None
        and pattern in name
        and name.endswith(suffix_by_flags[flags])
    ]
    matched_df = landing.match_files_to_entities(
        tables(spark, [], entities)[1],
        frame([(path, b"") for path in paths], FILE_SCHEMA),
    )
    assert to_multiset(matched_df.select("job_id", "file_path")) == to_multiset(
        expected
    )
    assert "NestedLoop" not in get_physical_plan(matched_df)


def test_duplicates_reference_earliest_file_with_same_content(frame):
    earlier = utc("2024-01-01 00:00:00.9")
    later = utc("2024-01-01 00:00:02.1")
    files = [
        ("b", earlier, b"x"),
        ("B", earlier, b"x"),
        ("A", later, b"x"),
        ("once", earlier, b"y"),
    ]
    files += [
        (f"{content}{copy_number}", earlier, content)
        for content in (b"", None)
        for copy_number in (1, 2)
    ]
    duplicates_df = landing.find_duplicate_files(
        frame(files, "file_path string, modified_at timestamp, file_bytes binary")
    )
    assert to_multiset(duplicates_df) == to_multiset(
        [("b", "B", 0, 3), ("A", "B", 1, 3)]
    )


def test_landing_files_cannot_escape_root_directory(frame, tmp_path):
    files = {"/in/a b.dat.gz": b"not compressed", "/../../out.dat": b""}
    assert (
        landing.write_landing_files(
            frame(files.items(), FILE_SCHEMA), f"file:{tmp_path}/root"
        )
        == 2
    )
    written_files = {
        str(path.relative_to(tmp_path)): path.read_bytes()
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    assert written_files == {
        "root/in/a b.dat.gz": b"not compressed",
        "root/out.dat": b"",
    }
