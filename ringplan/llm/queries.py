"""Corpus queries with production settings. Each query takes a SparkSession and a warehouse directory.

Input tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic) and `embeddings` (vec_id, embedding,
label).
"""

import os
from hashlib import sha256
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    sha2,
    size,
    struct,
    transform,
    try_element_at,
    try_sum,
    xxhash64,
)

from ringplan.llm.byte_bpe import ByteBpe, encode_documents
from ringplan.llm.corpus import sanitize_text
from ringplan.llm.credentials import RULES, find_credentials
from ringplan.llm.jaccard_join import cluster_by_jaccard
from ringplan.llm.license_templates import KEY_PHRASES, TEMPLATES
from ringplan.llm.licenses import find_licenses
from ringplan.llm.line_dedup import remove_repeated_lines
from ringplan.llm.mixing import Margin, count_tokens, draw, sample_mixture, rake
from ringplan.llm.sentence_pieces import PieceModel, encode_pieces
from ringplan.llm.sharding import assign_shards, rendezvous_shard
from ringplan.llm.topics import fit_topics, word_counts
from ringplan.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    fit_toxicity,
    score_toxicity,
)
from ringplan.llm.vector_codes import encode_vectors, train_codebooks
from ringplan.llm.vector_join import cluster_by_cosine
from ringplan.operators.joins import join_lookup
from ringplan.sources.tables import read_table
from ringplan.workspace import materialize

SHARD_WEIGHTS = (1.0,) * 40
RECORD_OVERHEAD_BYTES = 16
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Sample half of the tokens. The exponents smooth source shares the most, language shares less, and topics slightly.
MIXTURE = (
    Margin("topic", exponent=0.9),
    Margin("lang", exponent=0.7),
    Margin("source", exponent=0.5),
)
MIXTURE_FRACTION = 0.5
# Include the text hash in the sampling key so that documents with a null id are sampled independently.
_DRAW_BY = ("doc_id", "text_hash")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of high-confidence secrets per document, plus the spans of all credential findings."""

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("findings", lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_credentials(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_findings(rule.kind) for rule in RULES if rule.strong),
        sha2(
            format_spans(F.filter("findings", lambda finding: finding["strong"])), 256
        ).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def rendezvous_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its assignment after adding one more shard."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(
        materialize(records, "records"), "doc_id", SHARD_WEIGHTS, ["text_crc32", "size"]
    )
    return sharded.withColumn(
        "grown_shard", rendezvous_shard(col("doc_id"), [*SHARD_WEIGHTS, 1.0])
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the multilingual vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return ByteBpe.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )


def tokenize_with_digests(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Return each document's packed `token_ids`, digests of the ids and decoded bytes, `n_tokens` and `n_chars`."""
    return encode_documents(
        docs.select("doc_id", "text"), vocabulary, packed=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
        coalesce(try_element_at("token_ends", lit(-1)), lit(0))
        .cast("long")
        .alias("n_chars"),
        "token_ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    return tokenize_with_digests(
        read_table(spark, data_dir, "documents"), load_vocabulary()
    ).drop("token_ids")


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's piece count, digests of its ids and decoded text, and the number of bytes spanned."""
    model = PieceModel.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / PIECE_MODEL_FILE
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, model, round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_text", 256).alias("decoded_sha256"),
        coalesce(try_element_at("token_ends", lit(-1)), lit(0))
        .cast("long")
        .alias("n_bytes"),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid vector's 16-byte code and quantization error, its label's total error and a codebook digest."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codebooks = train_codebooks(embeddings)
    codes = materialize(
        encode_vectors(embeddings, codebooks).select(
            "vec_id", "label", "code", "error"
        ),
        "codes",
    )
    label_errors = materialize(
        codes.groupBy("label").agg(try_sum("error").alias("label_error")),
        "label-errors",
    )
    return join_lookup(
        codes, label_errors, ["label"], spread_by=["vec_id", "code"]
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(
            sha256(",".join(map(str, codebooks.entries.flat)).encode()).hexdigest()
        ).alias("codebooks_sha256"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count at word 5-gram Jaccard similarity >= 0.8."""
    return cluster_by_jaccard(read_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's key phrase positions, detected license labels and best match score."""

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    phrase_matches = F.filter(
        "matches",
        lambda match: match["template"].isin(list(map(TEMPLATES.index, KEY_PHRASES))),
    )
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(phrase_matches).cast("long").alias("n_base"),
        array_min(phrase_matches["start"]).cast("long").alias("first_word"),
        array_max(phrase_matches["start"]).cast("long").alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a four-grade model (clean, mild, strong, severe) on the warehouse's binary toxicity labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity(docs, labels, "toxic", TrainingConfig(toxic_grades=3))


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity prediction, expected severity and median grade from 0 (clean) to 3 (severe)."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", "toxic", "toxic_probability", "expected_severity", "grade"
    )


def line_window_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows across the corpus, keeping the first occurrence of each."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "n_removed_lines"
    )


LINE_WINDOW_DEDUP_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, number AS first, lead(number, 2) OVER ahead AS last,
           [content, lead(content, 1) OVER ahead, lead(content, 2) OVER ahead] AS contents
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines) WHERE content <> ''
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY number) QUALIFY last IS NOT NULL
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first, last)) AS number, true AS goes
    FROM (SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first) > 1)
), rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), '') AS text,
           count(goes) AS removed
    FROM lines LEFT JOIN covered USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(removed, 0)::INTEGER AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine >= 0.95, its connected component and its representative flag."""
    return cluster_by_cosine(read_table(spark, data_dir, "embeddings"))


EMBEDDING_NEAR_DEDUP_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON len(a.v) = len(b.v) AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.v, b.v) >= 0.95
), reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT reach.vec_id, other FROM reach JOIN links ON links.vec_id = reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
       min(reached) AS component_id, vec_id = min(reached) AS kept, count(*) AS component_size
FROM reach GROUP BY vec_id
"""


def _mixing_columns() -> list[Column]:
    """Return the document feature columns needed for mixture sampling."""
    return [
        *map(col, ("doc_id", "source", "lang")),
        count_tokens(col("text")).alias("n_tokens"),
        word_counts(sanitize_text()).alias("word_counts"),
        xxhash64(sanitize_text()).alias("text_hash"),
    ]


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source, language, token count, topic, calibrated sampling probability and sampled flag.

    Each row also reports the target shares for its topic, language and source, and the shares achieved by raking.
    """
    features = materialize(
        read_table(spark, data_dir, "documents").select(_mixing_columns()), "profiles"
    )
    with_topics = materialize(fit_topics(features).assign(features), "topics")
    return sample_mixture(
        with_topics, MIXTURE, MIXTURE_FRACTION, draw_by=_DRAW_BY, report=True
    ).drop("text_hash")


def sample_documents(docs: DataFrame) -> DataFrame:
    """Return the rows `raked_mixture` would sample, with all input columns. Text is read twice but never shuffled."""
    features = materialize(docs.select(_mixing_columns()), "profiles")
    topic_model = fit_topics(features)
    sampling_rates = rake(topic_model.assign(features), MIXTURE, MIXTURE_FRACTION)
    with_topics = topic_model.assign(
        docs.select(*_mixing_columns(), struct("*").alias("document"))
    )
    return (
        draw(with_topics, sampling_rates, MIXTURE, _DRAW_BY)
        .filter("sampled")
        .select("document.*")
    )
