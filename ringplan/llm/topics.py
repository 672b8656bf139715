"""Topic clustering with spherical k-means (Dhillon and Modha, 2001), using only built-in Spark expressions.

Feature hashing converts each text to a small vector of word counts, ignoring short words. The component along the
language's baseline vector is removed, so that clusters reflect topics rather than languages. Each iteration scans the
vectors of all documents once and returns one sum per topic. The sums are integers, so partitioning can't affect them.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_repeat,
    char,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    greatest,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    replace,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from ringplan.llm.corpus import unique_column_name
from ringplan.operators.joins import join_lookup
from ringplan.workspace import materialize, temporary_table

# Each hash bucket is encoded as one ASCII character, starting at this code point.
_FIRST_SYMBOL, N_BUCKETS = 48, 64
# Vectors are scaled to this L2 norm before being quantized to integers.
_VECTOR_SCALE = 1000


def word_counts(text: Column) -> Column:
    """Return case-insensitive word counts per hash bucket, for words of at least four letters or digits."""
    words = regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}\p{N}]{4,}+"), 0
    )
    # Counting occurrences in a string is much cheaper than counting them in an array.
    symbols = transform(
        words, lambda word: char(_FIRST_SYMBOL + pmod(F.hash(word), N_BUCKETS))
    )
    return transform(
        array_repeat(array_join(symbols, ""), N_BUCKETS),
        lambda chars, bucket: octet_length(chars)
        - octet_length(replace(chars, char(_FIRST_SYMBOL + bucket))),
    )


@dataclass(frozen=True)
class TopicModel:
    """A baseline word count vector (`usual`) for each `lang`, and topic centroids fitted to the residuals."""

    languages: DataFrame
    centres: list[list[float]]

    def assign(self, df: DataFrame) -> DataFrame:
        """Replace `word_counts` with `topic`, the index of the centroid with the highest cosine similarity.

        Ties resolve to the lowest index, so texts with no qualifying words, including null and empty texts, get
        topic 0. Languages not seen in training use a zero baseline. Rows are assigned independently, an existing
        `topic` column is overwritten, and all other columns are preserved. Empty input returns an empty DataFrame.
        """
        baseline_col = unique_column_name(df, "usual")
        joined = join_lookup(
            df,
            self.languages.toDF("lang", baseline_col),
            ["lang"],
            spread_by=["word_counts"],
        )
        return joined.withColumn(
            "topic", _nearest_topic(_orthogonal_residual(baseline_col), self.centres)
        ).drop("word_counts", baseline_col)


def fit_topics(df: DataFrame, n_topics: int = 8, rounds: int = 4) -> TopicModel:
    """Fit at most `n_topics` topics on all rows of a materialized DataFrame with `lang` and `word_counts` columns.

    Cluster assignments are initialized by hash, then every row is reassigned to its nearest centroid for `rounds`
    iterations. Empty clusters are dropped. A null `lang` is treated as its own language, rows are not deduplicated,
    vectors are normalized so that long texts carry no extra weight in the centroids, and other columns are ignored.
    Empty input produces a single topic.
    """
    if n_topics < 1 or rounds < 0:
        raise ValueError(
            "There must be at least one topic, and the number of rounds can't be negative."
        )
    baselines = _sum_vectors_by_group(df, "lang", "word_counts").select(
        "lang", _normalize_vector(col("total")).alias("usual")
    )
    languages = materialize(baselines, "usual-words")
    joined = join_lookup(
        df.select("lang", "word_counts"), languages, ["lang"], spread_by=["word_counts"]
    )
    directions = joined.select(_orthogonal_residual("usual").alias("departure")).select(
        monotonically_increasing_id().alias("row"),
        _normalize_vector(col("departure"), _VECTOR_SCALE)
        .cast("array<smallint>")
        .alias("direction"),
    )
    with temporary_table(directions, "directions") as materialized:
        assignments = materialized.withColumn(
            "topic", pmod(xxhash64("direction"), n_topics)
        )
        for _ in range(rounds + 1):
            totals = [
                total
                for _, total in sorted(
                    _sum_vectors_by_group(assignments, "topic", "direction").collect()
                )
                if any(total)
            ]
            centres = [
                [value / math.hypot(*total) for value in total] for total in totals
            ] or [[0.0] * N_BUCKETS]
            assignments = _reassign_topics(materialized, centres)
    return TopicModel(languages, centres)


def _sum_vectors_by_group(df: DataFrame, group_col: str, vector_col: str) -> DataFrame:
    """Return the element-wise sum of each group's vectors as `total`."""
    exploded = df.select(group_col, posexplode(vector_col).alias("bucket", "value"))
    sums = exploded.groupBy(group_col, "bucket").agg(F.sum("value").alias("value"))
    return sums.groupBy(group_col).agg(
        sort_array(collect_list(struct("bucket", "value")))["value"].alias("total")
    )


def _reassign_topics(directions: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Assign each direction vector to its nearest centroid, as `_nearest_topic` does.

    Uses aggregations because Spark generates code for them, whereas higher-order array functions are interpreted.
    """
    exploded = directions.select(
        "row", "direction", posexplode("direction").alias("bucket", "value")
    )
    scores = array(
        *(
            F.sum(col("value") * get(_array_literal(centre), "bucket"))
            for centre in centres
        )
    )
    scored = exploded.groupBy("row", "direction").agg(scores.alias("scores"))
    return scored.selectExpr(
        "direction", "array_position(scores, array_max(scores)) - 1 AS topic"
    )


def _array_literal(centre: list[float]) -> Column:
    return expr(f"array({', '.join(f'{weight!r}D' for weight in centre)})")


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x.cast("double") * y),
        lit(0.0),
        lambda acc, x: acc + x,
    )


def _scale_vector(vector: Column, factor: Column) -> Column:
    # The factor is computed once, outside the loop over the buckets.
    return zip_with(vector, array_repeat(factor, N_BUCKETS), lambda x, y: x * y)


def _normalize_vector(counts: Column, target_norm: float = 1.0) -> Column:
    """Scale the vector to the target L2 norm, clamping the divisor to at least 1 so that rounding noise stays small."""
    return _scale_vector(
        counts, target_norm / greatest(sqrt(_dot(counts, counts)), lit(1.0))
    )


def _orthogonal_residual(baseline_col: str) -> Column:
    counts = col("word_counts")
    baseline = coalesce(baseline_col, array_repeat(lit(0.0), N_BUCKETS))
    return zip_with(
        counts, _scale_vector(baseline, _dot(counts, baseline)), lambda x, y: x - y
    )


def _nearest_topic(vector: Column, centres: list[list[float]]) -> Column:
    scores = zip_with(
        array_repeat(vector, len(centres)), array(*map(_array_literal, centres)), _dot
    )
    candidates = transform(
        scores,
        lambda score, topic: struct((-score).alias("distance"), topic.alias("topic")),
    )
    return array_min(candidates)["topic"]
