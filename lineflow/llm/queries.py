"""Queries that apply each text operator to a full table, called as ``query(spark, data_dir)``."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.llm import bpe, whitening
from lineflow.llm.classifier import fit_knn_model, score_with_knn
from lineflow.llm.divergence import compute_source_divergence
from lineflow.llm.extraction import extract_main_text
from lineflow.llm.frames import broadcast_if_small
from lineflow.llm.jaccard import find_near_duplicate_groups
from lineflow.llm.neighbours import find_nearest_neighbours
from lineflow.llm.packing import tokenize_into_pieces, pack_pieces
from lineflow.llm.passages import drop_repeated_passages
from lineflow.llm.quality_rules import apply_quality_rules, fit_log_ratios
from lineflow.llm.token_counts import max_prefix_length, add_prefix_token_counts
from lineflow.session import apply_defaults

PACKING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
TOKEN_LIMIT = 512


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return apply_defaults(spark).read.parquet(f"{data_dir}/{table}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and filter flags, using positive labels as the trusted set."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    trusted_ids = read(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    trusted = documents.join(broadcast_if_small(trusted_ids), "doc_id", "left_semi")
    results = apply_quality_rules(documents, fit_log_ratios(trusted, documents))
    return results.selectExpr("* EXCEPT (text, log_ratio)", "log_ratio")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    documents, labels = (
        read(spark, data_dir, table) for table in ("documents", "labels")
    )
    scored = score_document_quality(documents, labels)
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity of at least 0.8 on 5-word shingles."""
    groups = find_near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur earlier in the corpus."""
    cleaned = drop_repeated_passages(read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_words", "removed_spans")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is a multiple of 20."""
    embeddings = read(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter("vec_id % 20 = 0"), embeddings, k=20
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.from_rank_file(
        _get_tokenizer_path(ENCODING_RANKS, tokenizer_dir)
    )
    encoded = bpe.encode(read(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token sequences."""
    return build_packing_index(read(spark, data_dir, "documents"), tokenizer_dir)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each valid embedding along the top four principal components, with fit statistics."""
    quantised = whitening.quantise_embeddings(
        read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    )
    model = whitening.fit_whitening(quantised, components=4)
    whitened = whitening.whiten(
        quantised.withColumn("deviation", whitening.scaled_squared_deviation(model)),
        model,
    )
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(model.explained).cast("array<double>")[F.col("pos")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's divergence from others in its language, and its top 200 terms."""
    return compute_source_divergence(read(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, whether it exceeds 512, and how many characters fit."""
    tokenizer_path = _get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return add_prefix_token_counts(
        read(spark, data_dir, "documents"), tokenizer_path
    ).select(
        "doc_id",
        F.expr("bigint(nvl(octet_length(text), 0)) AS n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        max_prefix_length(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def score_document_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``documents`` with a k-NN model fitted on an 80% split of the ``quality`` labels."""
    train_labels = labels.filter(~_is_holdout()).select(
        "doc_id", F.col("quality").alias("label")
    )
    return score_with_knn(documents, fit_knn_model(documents, train_labels))


def build_packing_index(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack ``documents``, replacing each piece's token ids with a CRC32 checksum."""
    pieces = tokenize_into_pieces(
        documents, _get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    checksummed = pieces.selectExpr(
        "* EXCEPT (token_bytes)", "crc32(token_bytes) AS ids_crc32"
    )
    return pack_pieces(checksummed)


def _is_holdout() -> Column:
    return F.expr("crc32(string(doc_id)) % 5 <=> 0")


def _get_tokenizer_path(name: str, tokenizer_dir: str | None) -> Path:
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Pass the folder that holds {name}, or set TOKENIZER_DIR to it"
        )
    return Path(tokenizer_dir) / name
