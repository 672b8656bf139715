"""Detect license text by diagonal voting, using only built-in Spark expressions.

Each word n-gram in a document is hashed and joined to an index of template n-grams. A hit votes for a diagonal: its
position in the document minus its position in the template. An exact copy puts all its votes on one diagonal, and each
inserted or deleted word shifts later hits by one, so neighbouring diagonals are merged. Spans with enough votes are
verified by their word-level edit distance from the template.

The text is read once, and only the hits are shuffled.
"""

import math
import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    flatten,
    isnotnull,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    rpad,
    sort_array,
    struct,
    translate,
    xxhash64,
)

from ringplan.llm.corpus import sanitize_text
from ringplan.llm.license_templates import TEMPLATES, LicenseTemplate
from ringplan.workspace import materialize

# Matches a run of digits, letters and non-ASCII characters. Assumes A-Z has already been lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The templates are broadcast, at roughly 200 bytes per word.
MAX_TEMPLATE_WORDS = 500_000

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# For word-level edit distance, each distinct template word is encoded as one character, starting at this code point.
_FIRST_SYMBOL = 0x10000
_UNKNOWN_WORD_SYMBOL = "?"


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_words: int = 3,
) -> DataFrame:
    """Return one row per input row with `doc_id`, `n_words` and its license `matches`, sorted by start.

    A match has a `start` and an exclusive `end` as zero-based word offsets, its `template` index and `label`, and a
    `score`: 1 minus the edit distance per template word. Words in the span that no hit covers count as edits.
    Templates shorter than `gram_words` are matched as a single n-gram. Ties between neighbouring diagonals go to the
    earliest one.

    Null and empty texts have no words, and texts are never truncated. Rows are processed independently, even with
    duplicate or null ids. Other columns are ignored, and empty input produces empty output.
    """
    template_words = [
        re.findall(WORD_PATTERN, template.text.translate(_LOWER_ASCII))
        for template in templates
    ]
    if (
        not template_words
        or not all(template_words)
        or sum(map(len, template_words)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"Each template needs a word, and all together may have {MAX_TEMPLATE_WORDS}."
        )
    catalog, ngram_index = _build_template_tables(
        docs.sparkSession, templates, template_words, gram_words
    )
    ngram_sizes = sorted({min(gram_words, len(words)) for words in template_words})
    hits = materialize(_find_ngram_hits(docs, ngram_index, ngram_sizes), "license-hits")
    spans = _verified(
        _find_candidates(hits.filter(isnotnull("template")), catalog), catalog
    )
    match = struct("start", "end", "template", "label", "score")
    matches = spans.groupBy("row").agg(sort_array(collect_list(match)).alias("matches"))
    documents = (
        hits.select("row", "doc_id", "n_words")
        .dropDuplicates(["row"])
        .join(matches, "row", "left")
    )
    return documents.select(
        "doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )


def _build_template_tables(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    template_words: list[list[str]],
    gram_words: int,
) -> tuple[DataFrame, DataFrame]:
    """Build the template catalog (one row per template) and the n-gram index (one row per template n-gram)."""
    catalog, ngram_index = [], []
    for template_id, (template, words) in enumerate(zip(templates, template_words)):
        symbols = {
            word: chr(_FIRST_SYMBOL + i) for i, word in enumerate(dict.fromkeys(words))
        }
        encoded, size = "".join(map(symbols.get, words)), min(gram_words, len(words))
        offsets = range(len(words) - size + 1)
        max_edits = math.floor(round(len(words) * (1 - template.min_score), 9))
        # Each edit invalidates at most `size` n-grams.
        limits = {"max_edits": max_edits, "min_votes": len(offsets) - size * max_edits}
        catalog.append(
            {
                "template": template_id,
                "label": template.label,
                "spelling": encoded,
                **limits,
            }
        )
        ngram_index += (
            {
                "template": template_id,
                "offset": pos,
                "gram": words[pos : pos + size],
                "symbols": encoded[pos : pos + size],
            }
            for pos in offsets
        )
    return spark.createDataFrame(pa.Table.from_pylist(catalog)), spark.createDataFrame(
        pa.Table.from_pylist(ngram_index)
    )


def _find_ngram_hits(
    docs: DataFrame, ngram_index: DataFrame, ngram_sizes: list[int]
) -> DataFrame:
    """Find the n-grams that occur in a template. Always keep each document's first position so no document is lost."""
    lowercased = translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words")
    tokenized = docs.select(
        monotonically_increasing_id().alias("row"), col("doc_id").alias("doc_id"), words
    )
    offsets = range(ngram_sizes[-1])
    shifted = arrays_zip(
        *(
            F.slice("words", offset + 1, F.size("words")).alias(f"word_{offset}")
            for offset in offsets
        )
    )
    n_words = F.size("words").cast("long").alias("n_words")
    windows = tokenized.select(
        "row", "doc_id", n_words, posexplode_outer(shifted).alias("position", "run")
    )
    word_cols = [col(f"run.word_{offset}") for offset in offsets]
    ngrams = windows.withColumn(
        "hash",
        explode(
            array(*(xxhash64(lit(size), *word_cols[:size]) for size in ngram_sizes))
        ),
    )
    same_hash = col("hash") == xxhash64(F.size("gram"), "gram")
    same_words = F.slice(array(*word_cols), 1, F.size("gram")) == col("gram")
    return (
        ngrams.join(broadcast(ngram_index), same_hash & same_words, "left")
        .filter(isnotnull("template") | (coalesce("position", lit(0)) == 0))
        .select("row", "doc_id", "n_words", "template", "position", "offset", "symbols")
    )


def _find_candidates(hits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Merge the `hits` around each diagonal that is a local vote maximum and whose window reaches `min_votes`."""
    diagonals = (
        hits.groupBy(
            "row", "template", (col("position") - col("offset")).alias("diagonal")
        )
        .agg(
            count("*").alias("votes"),
            collect_list(struct("position", "symbols")).alias("hits"),
        )
        .join(
            broadcast(catalog.select("template", "max_edits", "min_votes")), "template"
        )
    )
    # Each edit shifts a match by at most one diagonal. Scaling keeps the total shift below 1 for every template.
    scaled_diagonal = col("diagonal") / (col("max_edits") + 0.5)
    window = (
        Window.partitionBy("row", "template")
        .orderBy(scaled_diagonal)
        .rangeBetween(-1, 1)
    )
    rank_key = struct("votes", (-col("diagonal")).alias("earliness"))
    is_candidate = (rank_key == F.max(rank_key).over(window)) & (
        F.sum("votes").over(window) >= col("min_votes")
    )
    merged = diagonals.withColumns(
        {"elected": is_candidate, "hits": collect_list("hits").over(window)}
    )
    return merged.filter("elected").select(
        "row", "template", sort_array(flatten("hits")).alias("hits")
    )


def _verified(candidates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Encode each span from its hits, one symbol per word, and keep those within `max_edits` of their template."""
    start = col("hits")[0]["position"]
    last_hit = element_at("hits", -1)

    def append_hit(acc: Column, hit: Column) -> Column:
        return concat(
            rpad(acc, hit["position"] - start, _UNKNOWN_WORD_SYMBOL), hit["symbols"]
        )

    edits = levenshtein(aggregate("hits", lit(""), append_hit), "spelling")
    return (
        candidates.join(broadcast(catalog), "template")
        .withColumns(
            {
                "start": start,
                "end": last_hit["position"] + length(last_hit["symbols"]),
                "edits": edits,
            }
        )
        .filter("edits <= max_edits")
        .withColumn("score", 1 - col("edits") / length("spelling"))
    )
