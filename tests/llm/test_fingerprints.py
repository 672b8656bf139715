import random

import pytest
import xxhash
from pyspark.sql.functions import col, isnotnull, length, lit, when

from ringplan.llm.fingerprints import (
    DEFAULT_CELLS,
    compare_versions,
    subtract_fingerprints,
)
from tests.llm.corpora import collect_by_id, with_clashing_columns, words
from tests.support import assert_rows_equal, make_df, collect_rows


def make_version_pairs(pairs):
    return make_df(
        "doc_id long, old string, new string",
        ((doc_id, *pair) for doc_id, pair in enumerate(pairs)),
    )


def digests(text) -> set[int]:
    paragraphs = {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(paragraph.encode(), seed=42), signed=True)
        for paragraph in paragraphs
    }


def test_sketch_decoding_recovers_exact_paragraph_diff():
    rng = random.Random(3)
    pairs = [
        [("\n".join(words(rng, rng.randrange(size), size))) for _ in "ab"]
        for size in (3, 10, 40, 400) * 40
    ]
    pairs += [
        (None, None),
        (None, ""),
        ("", "é\n😀"),
        (" \n\t", "a"),
        ("a\na\nb", "b\r\n a"),
    ]
    actual = collect_by_id(compare_versions(make_version_pairs(pairs), "old", ["new"]))
    for doc_id, (old, new) in enumerate(map(digests, pair) for pair in pairs):
        row = actual[doc_id]
        difference = actual[doc_id]["new_difference"]
        assert difference["decoded"]
        assert (difference["removed"], difference["added"]) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert difference["likeness"] == (
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row["old_fingerprint"] == row["new_fingerprint"]) == (old == new)


def test_sketch_size_scales_with_diff_size_not_text_length():
    long_text = "\n".join(f"paragraph {i}" for i in range(100_000))
    actual = collect_by_id(
        compare_versions(
            make_version_pairs([(long_text, f"{long_text}!"), (long_text, "other")]),
            "old",
            ["new"],
        )
    )
    assert actual[0]["new_difference"]["cells"] == DEFAULT_CELLS
    assert actual[0]["new_difference"]["added"] == [*digests("paragraph 99999!")]
    assert (
        len(actual[1]["new_difference"]["removed"])
        == 100_000
        < actual[1]["new_difference"]["cells"]
        < 300_000
    )
    assert len(actual[1]["old_fingerprint"]) == len(actual[1]["new_fingerprint"])


def test_subtract_fingerprints_recovers_diff_without_text_or_reports_failure():
    long_text = "\n".join(map(str, range(500)))
    fingerprints_df = compare_versions(
        make_version_pairs(
            [(long_text, f"{long_text}\nnew"), (long_text, "few"), ("one", None)]
        ),
        "old",
        ["new"],
    )
    new_fingerprint = when(isnotnull("new"), col("new_fingerprint"))
    actual = collect_by_id(
        fingerprints_df.select(
            "doc_id",
            subtract_fingerprints(col("old_fingerprint"), new_fingerprint).alias("d"),
        )
    )
    assert (actual[0]["d"]["added"], actual[0]["d"]["likeness"]) == (
        [*digests("new")],
        500 / 501,
    )
    assert (actual[1]["d"]["decoded"], actual[1]["d"]["likeness"]) == (False, None)
    assert actual[2]["d"]["removed"] == [*digests("one")]


def test_handles_duplicate_rows_column_collisions_and_empty_input():
    input_df = with_clashing_columns(
        make_df("doc_id long, old string, new string", [(None, "a", "b")] * 2)
    )
    result_df = compare_versions(
        input_df.withColumn("old_fingerprint", lit(1)), "old", ["new"]
    )
    assert_rows_equal(
        result_df.drop("old_fingerprint", "new_fingerprint", "new_difference"),
        collect_rows(input_df),
    )
    assert_rows_equal(
        result_df.select("new_difference.likeness", length("old_fingerprint")),
        [(0.0, 24 * DEFAULT_CELLS)] * 2,
    )
    assert_rows_equal(compare_versions(make_version_pairs([]), "old", ["new"]), [])
    with pytest.raises(ValueError, match="multiple"):
        compare_versions(input_df, "old", ["new"], cells=10)
