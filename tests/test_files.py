from ratetide.sources.files import HadoopFileSystem

NAMES = [
    "commit=00000002",
    "commit=00000001",
    "a b",
    "100%25",
    "x,y",
    "é🙂",
    "two\nlines",
    "q?#",
]


def test_listing_is_sorted_and_preserves_special_characters(spark, tmp_path):
    for name in NAMES:
        (tmp_path / name).mkdir()
    fs = HadoopFileSystem(spark, str(tmp_path))
    assert fs.names(str(tmp_path)) == sorted(NAMES)
    assert fs.names(str(tmp_path), "commit=") == ["commit=00000001", "commit=00000002"]


def test_listing_is_empty_for_empty_or_missing_directory(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    assert fs.names(str(tmp_path)) == fs.names(str(tmp_path / "absent")) == []
