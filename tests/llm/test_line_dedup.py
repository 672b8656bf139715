import random

import pytest
from pyspark.sql import functions as F

from ringplan.llm.line_dedup import remove_repeated_lines, recover_original_texts
from ringplan.llm.queries import LINE_WINDOW_DEDUP_SQL, line_window_dedup
from tests.llm.corpora import collect_by_id, make_documents, with_clashing_columns
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    data_dir,
    physical_plan,
    collect_rows,
    run_sql,
)


def reference_line_dedup(texts: dict, window_size: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(texts.items()):
        lines, removed_indices = (text or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        for start in range(len(nonblank_indices) - window_size + 1):
            window = tuple(
                lines[i].strip(" \t\r")
                for i in nonblank_indices[start : start + window_size]
            )
            if window in seen:
                removed_indices.update(
                    range(
                        nonblank_indices[start],
                        nonblank_indices[start + window_size - 1] + 1,
                    )
                )
            seen.add(window)
        result.append(
            (
                doc_id,
                text
                and "\n".join(
                    x for n, x in enumerate(lines) if n not in removed_indices
                ),
                len(removed_indices),
            )
        )
    return result


@pytest.fixture(scope="module")
def corpus() -> dict:
    rng = random.Random(8)
    lines = [*"abcdefg", "ab", "bc", " a\r", "", " ", "é😀"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(30))) for _ in range(150)] + [
        None,
        "",
        "\n\n\n\n",
        "a\nb",
    ]
    return dict(zip(rng.sample(range(-99, 999), len(texts)), texts))


@pytest.mark.parametrize("size", [1, 3, 4])
def test_dedup_matches_sequential_reference(corpus, size):
    result_df = remove_repeated_lines(make_documents(corpus.items()), size)
    assert_rows_equal(
        result_df.drop("removed_spans"), reference_line_dedup(corpus, size)
    )
    assert "Python" not in physical_plan(result_df)


def test_merges_overlapping_or_adjacent_windows_into_spans():
    texts = ["a b c d", "e f g", "x a b c d e f g y b c d", "a b x c d", "a b c d"]
    rows_by_id = collect_by_id(
        remove_repeated_lines(
            make_documents(enumerate(text.replace(" ", "\n") for text in texts))
        )
    )
    assert [rows_by_id[doc_id]["text"] for doc_id in range(5)] == [
        "a\nb\nc\nd",
        "e\nf\ng",
        "x\ny",
        "a\nb\nx\nc\nd",
        "",
    ]
    assert rows_by_id[2]["removed_spans"] == [
        {"start": 1, "end": 8},
        {"start": 9, "end": 12},
    ]


def test_handles_long_text_with_many_spans():
    text = "\n".join(f"{i}\na\nb\nc" for i in range(50_000))
    row = (
        remove_repeated_lines(make_documents([(1, text)]).repartition(1))
        .select("text", F.size("removed_spans"))
        .first()
    )
    assert tuple(row) == (
        "0\na\nb\nc\n" + "\n".join(map(str, range(1, 50_000))),
        49_999,
    )


def test_handles_null_and_duplicate_ids_with_clashing_columns():
    rows = [
        (None, "a\nb\nc\nd"),
        (5, "a\nb\nc"),
        (5, "a\nb\nc"),
        (6, "x\ny\nz\n"),
        (6, "\nx\ny\nz"),
        (None, None),
    ]
    result_df = remove_repeated_lines(with_clashing_columns(make_documents(rows)))
    assert_rows_equal(
        result_df.select("doc_id", "n_removed_lines"),
        [(None, 3), (5, 0), (5, 0), (6, 0), (6, 3), (None, 0)],
    )
    assert set(
        collect_rows(result_df.select("key", "KEY_", "lines", "spans", "`a.b`"))
    ) == {("mine",) * 5}
    assert_rows_equal(remove_repeated_lines(make_documents([])), [])


def test_query_matches_reference_sql(spark, corpus, tmp_path):
    make_documents(corpus.items()).write.parquet(str(tmp_path / "documents.parquet"))
    for input_dir in (str(tmp_path), data_dir("sf0.01")):
        assert_tables_equal(
            line_window_dedup(spark, input_dir),
            run_sql(input_dir, LINE_WINDOW_DEDUP_SQL),
        )


def test_recovers_original_only_if_its_lines_are_a_strict_superset():
    originals = make_documents(
        [
            (1, "a\nb\nc"),
            (1, "a\nb\nc"),
            (2, "d\ne"),
            (3, "f\ng"),
            (None, "h\ni"),
            (4, None),
        ]
    )
    docs = make_documents(
        [
            (1, "a\nc"),
            (1, "a\nc"),
            (2, "d\ne"),
            (3, "other"),
            (None, "h"),
            (4, None),
            (5, "new"),
        ]
    )
    recovered_df = recover_original_texts(
        with_clashing_columns(docs), with_clashing_columns(originals)
    )
    assert_rows_equal(recovered_df.select("key.id", "text"), [(1, "a\nb\nc")])
