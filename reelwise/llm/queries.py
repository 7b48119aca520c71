"""Queries that run each corpus operator on a full table in a data directory, with DuckDB SQL equivalents if any."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, crc32, expr, format_string, lit, sha2

from reelwise.llm import (
    licenses,
    line_dedup,
    mixing,
    nearest,
    packing,
    pieces,
    quality,
    simhash,
)
from reelwise.llm.alignment import TokenizerAligner, PairCounts
from reelwise.llm.corpus import in_fold
from reelwise.llm.inputs import (
    BYTE_TOKENIZER,
    PIECE_MODEL,
    read_documents,
    read_input,
    tokenizer_path,
)
from reelwise.llm.language_model import BloomLanguageModel
from reelwise.llm.license_templates import FAMILY_NAMES
from reelwise.llm.prefix_trie import PrefixTrie
from reelwise.llm.token_counts import count_tokens
from reelwise.llm.toxicity import ToxicityModel
from reelwise.sources.files import output_folder

# Vectors whose id is a multiple of QUERY_STRIDE are used as queries, each returning N_NEIGHBORS results.
QUERY_STRIDE = 20
N_NEIGHBORS = 20

# Quantization scale: vector components are multiplied by this and floored, so scores are integers.
VECTOR_STEPS = 64

CONTEXT_TOKENS = 1024

# Number of folds; one fold is held out from training.
TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every twentieth embedding, by inner product after quantization."""
    is_finite_sql = "forall(embedding, x -> abs(double(x)) < double('inf'))"
    quantized_sql = f"if({is_finite_sql}, transform(embedding, x -> floor({VECTOR_STEPS} * double(x))), NULL) AS embedding"
    vectors = read_input(spark, data_dir, "embeddings").selectExpr(
        "vec_id", quantized_sql
    )
    return nearest.top_k_search(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, N_NEIGHBORS
    )


NEAREST_EMBEDDINGS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor({VECTOR_STEPS} * x::DOUBLE)) AS v
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % {QUERY_STRIDE} = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= {N_NEIGHBORS}
"""


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and, separately, where it mentions the three main licence families."""
    family_names = [template.name for template in FAMILY_NAMES]
    scanned = licenses.scan_licenses(read_documents(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("spans", lambda span: span.template.isin(family_names))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens and flag those over the context limit. Uses a new cache by default."""
    path = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    cache_dir = output_folder(spark, cache_dir)
    counts = count_tokens(read_documents(spark, data_dir), path, cache_dir)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% from training. Non-toxic labels are only used for the prior."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(TOXICITY_FOLDS)
    labels = (
        read_input(spark, data_dir, "labels")
        .filter(~held_out)
        .filter("toxic IN (0, 1)")
    )
    prior = labels.agg(avg("toxic")).first()[0] or 0.0
    model = ToxicityModel.fit(docs.filter(~held_out), labels.filter("toxic = 1"), prior)
    predicted = expr("int(score >= 0.5) AS predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's sampled SentencePiece ids and whether they decode back to its text."""
    return pieces.encode(
        read_documents(spark, data_dir), tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 90%, with an exact unigram baseline."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(LANGUAGE_MODEL_FOLDS)
    model = BloomLanguageModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.unigrams.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, number of duplicate lines dropped, and the SHA-256 of the remaining text."""
    deduplicated = line_dedup.dedup_lines(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = rf"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS normal
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split)
), shared AS (
    SELECT normal, max(doc_id) AS keeper FROM lines WHERE length(normal) >= {line_dedup.MIN_CHARACTERS}
    GROUP BY normal HAVING count(DISTINCT doc_id) >= {line_dedup.MIN_DOCUMENTS}
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (doc_id = coalesce(keeper, doc_id)), ''))
        AS kept_sha256
FROM lines LEFT JOIN shared USING (normal) GROUP BY doc_id
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail result, using references built from the whole corpus."""
    return quality.assess_quality(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    docs = read_documents(spark, data_dir)
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and measure how common its pairs are in the corpus."""
    docs = read_documents(spark, data_dir)
    aligner = TokenizerAligner.of(
        spark,
        *(
            tokenizer_path(name, tokenizer_dir)
            for name in (BYTE_TOKENIZER, PIECE_MODEL)
        ),
    )
    metrics = PairCounts.fit(docs, aligner).measure(docs)
    return metrics.withColumn(
        "groups_sha256", expr("if(n_groups = 0, '', sha2(groups, 256))")
    ).drop("groups")


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its last turn and the savings from sharing it."""
    turns = read_input(spark, data_dir, "conversations")
    return PrefixTrie.of(turns).with_turns(turns)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk after packing the corpus into 2,048-token sequences."""
    chunks = packing.split_into_pieces(
        read_documents(spark, data_dir), tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return packing.place(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))
