import random
import re

import pytest

from ringplan.llm.license_templates import LICENSE_NOTICES, LicenseTemplate
from ringplan.llm.licenses import WORD_PATTERN, find_licenses
from ringplan.llm.queries import license_scan
from tests.llm.corpora import collect_by_id, make_documents, with_clashing_columns
from tests.support import assert_rows_equal, data_dir, collect_rows, run_sql

LICENSE_TOKENS = [f"t{i}" for i in range(40)]


def spans(
    word_lists: list[list[str]],
    templates=(LicenseTemplate("own", " ".join(LICENSE_TOKENS), 0.8),),
) -> list[list[tuple]]:
    rows_by_id = collect_by_id(
        find_licenses(make_documents(enumerate(map(" ".join, word_lists))), templates)
    )
    return [
        [(x["start"], x["end"], round(x["score"], 3)) for x in rows_by_id[n]["matches"]]
        for n in range(len(word_lists))
    ]


def test_merges_adjacent_diagonals_and_verifies_spans():
    w = LICENSE_TOKENS
    cases = [
        (["x"] * 3 + w + ["x"], [(3, 43, 1.0)]),
        (w[:10] + ["x", "y"] + w[10:20] + w[21:30] + ["z"] + w[31:], [(0, 41, 0.9)]),
        (w[:20] + ["x"] * 8 + w[20:], [(0, 48, 0.8)]),
        (w[:20] + ["x"] * 9 + w[20:], []),
        (w[8:], [(0, 32, 0.8)]),
        (w[9:], []),
        (w + w, [(0, 40, 1.0), (40, 80, 1.0)]),
        # Swapped blocks get enough votes on nearby diagonals, but their word order does not match.
        (w[4:8] + w[:4] + w[12:16] + w[8:12] + w[16:], []),
    ]
    assert spans([words for words, _ in cases]) == [expected for _, expected in cases]


def test_edited_notice_in_comment_matches_only_its_template():
    texts = [notice.text.upper().split() for notice in LICENSE_NOTICES]
    edited_texts = [
        " ".join(["/*", *words[:9], "really\n *", *words[9:20], *words[21:], "*/"])
        for words in texts
    ]
    rows_by_id = collect_by_id(
        find_licenses(make_documents(enumerate(edited_texts)), LICENSE_NOTICES)
    )
    for doc_id, notice in enumerate(LICENSE_NOTICES):
        assert [
            (x["label"], 0.8 < x["score"] < 1) for x in rows_by_id[doc_id]["matches"]
        ] == [(notice.label, True)]


def min_substring_edit_distance(template_words: list[str], words: list[str]) -> int:
    """Return the minimum edit distance between `template_words` and any contiguous span of `words`."""
    row = [0] * (len(words) + 1)
    for template_word in template_words:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(
                    prev_row[i] + (word != template_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def test_edited_notice_scores_match_min_substring_edit_distance():
    rng, texts, expected = random.Random(7), [], []
    for template_id, notice in [*enumerate(LICENSE_NOTICES)] * 6:
        template_words = re.findall(WORD_PATTERN, notice.text.lower())
        words = list(template_words)
        positions = range(3, len(template_words) - 3, 4)
        for pos in sorted(
            rng.sample(positions, rng.randint(0, len(positions))), reverse=True
        ):
            words[pos : pos + 1] = rng.choice([[], ["other"], ["further", words[pos]]])
        texts.append(["filler"] * rng.randrange(30) + words + ["filler"] * 5)
        score = round(
            1
            - min_substring_edit_distance(template_words, texts[-1])
            / len(template_words),
            9,
        )
        expected.append((template_id, [score] if score >= notice.min_score else []))
    rows_by_id = collect_by_id(
        find_licenses(make_documents(enumerate(map(" ".join, texts))), LICENSE_NOTICES)
    )
    assert {bool(scores) for _, scores in expected} == {True, False}
    for doc_id, (template_id, scores) in enumerate(expected):
        assert [
            x["score"]
            for x in rows_by_id[doc_id]["matches"]
            if x["template"] == template_id
        ] == pytest.approx(scores)


def test_scans_rows_independently_of_ids_and_other_columns():
    rows = [
        (1, "Apache License Version"),
        (1, "x License Version 2.0"),
        (None, "cc by"),
        (None, "cc by"),
        (2, None),
    ]
    result_df = find_licenses(with_clashing_columns(make_documents(rows))).select(
        "doc_id", "n_words", "matches.label"
    )
    assert_rows_equal(
        result_df,
        [
            (1, 3, []),
            (1, 5, []),
            (None, 2, ["cc-by"]),
            (None, 2, ["cc-by"]),
            (2, 0, []),
        ],
    )
    assert_rows_equal(find_licenses(make_documents([])), [])
    with pytest.raises(ValueError, match="needs a word"):
        find_licenses(make_documents([]), [LicenseTemplate("none", "...")])


def test_query_finds_all_key_phrase_occurrences(spark, tmp_path):
    rng = random.Random(6)
    phrases = {
        ("cc", "by"): "cc-by",
        ("general", "public", "license"): "gpl",
        ("all", "rights", "reserved"): "reserved",
    }
    fragments = [
        "CC",
        "by",
        "cc-by",
        "All Rights",
        "reserved",
        "General_Public",
        "LICENSE",
        "lİcense",
        "é",
        "4",
    ]
    texts = [
        text
        for (text,) in collect_rows(
            run_sql(data_dir("sf0.01"), "SELECT text FROM documents")
        )
    ]
    texts += [
        "".join(rng.choice(fragments) + rng.choice(" \n.   ") for _ in range(40))
        for _ in range(100)
    ]
    texts += [
        None,
        "",
        "?",
        "cc",
        "cc by " * 3000,
        f"{'word ' * 300_000}cc by",
        "Released under the MIT License.",
    ]
    make_documents(enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    rows_by_id = collect_by_id(license_scan(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = [
            (pos, label)
            for pos in range(len(words))
            for phrase, label in phrases.items()
            if tuple(words[pos : pos + len(phrase)]) == phrase
        ]
        starts = [pos for pos, _ in matches]
        labels = sorted({label for _, label in matches})
        row = rows_by_id[doc_id]
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (
            len(words),
            len(matches),
            ",".join(labels),
        )
        assert (row["first_word"], row["last_word"]) == (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert set(labels) <= set(row["labels"].split(",")) and (
            row["score"] > 0
        ) == bool(row["labels"])
    assert rows_by_id[len(texts) - 1]["labels"] == "mit"
