"""Predefined queries that run the corpus operators over full tables in a dataset directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    multi_index,
    packing,
    pii,
    sharding,
    toxicity,
    url_filter,
    warc,
)
from orderlake.llm.byte_bpe import ByteBpe
from orderlake.llm.jaccard_join import JaccardJoin
from orderlake.llm.url_filter import ALLOW, BLOCK, Rule
from orderlake.sources.scratch import materialize, temporary_folder

NUM_SHARDS = 24
NUM_NEIGHBOURS = 20
WINDOW_TOKENS, END_OF_DOCUMENT = 2_048, 1
FORMAT_VALIDATED_KINDS = ("email", "ip", "card", "phone")
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table from a dataset directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence. Labels for 20% of the ids are held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("STRING")) % 5 == 0
    model = toxicity.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("INT")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "telling_words",
        "neighbours",
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards with equal row counts, clustered by language, source and size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    text_crc32 = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    metadata_df = docs.select(
        "doc_id", "lang", "source", sharding.stored_size().alias("size"), text_crc32
    )
    # Break ties by checksum so that identical texts within a cell are adjacent and compress better.
    sharded_df = sharding.assign_shards(
        materialize(metadata_df),
        ["lang", "source", "size"],
        NUM_SHARDS,
        ties=["text_crc32", "doc_id"],
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for every 20th vector id, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = multi_index.build(vectors)
    queries = vectors.filter("vec_id % 20 = 0")
    return index.search(
        queries, NUM_NEIGHBOURS, index.budget_for(queries, NUM_NEIGHBOURS)
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components, at 0.8 Jaccard similarity on five-word shingles."""
    return JaccardJoin().components(read_corpus_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the 2,048-token windows, with a checksum instead of its token ids."""
    return training_pieces(read_corpus_table(spark, data_dir, "documents")).drop("ids")


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token windows and return each chunk with its token ids and their checksum."""
    chunks = packing.pack_documents(
        docs,
        get_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        WINDOW_TOKENS,
        END_OF_DOCUMENT,
    )
    return chunks.select(
        *chunks.columns[:3], F.crc32("ids").alias("ids_crc32"), *chunks.columns[3:]
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the format-validated spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pii_df = (
        pii.fit(docs)
        .find(docs)
        .select(
            "doc_id", "spans", F.expr("filter(spans, span -> span.certain) AS certain")
        )
    )

    def serialize_spans(col_name: str) -> Column:
        parts = F.transform(
            col_name,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    counts = (
        F.expr(f"bigint(size(filter(certain, s -> s.kind = '{kind}'))) AS n_{kind}")
        for kind in FORMAT_VALIDATED_KINDS
    )
    return pii_df.select(
        "doc_id",
        *counts,
        F.sha2(serialize_spans("certain"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC and return their metadata. Large duplicate payloads become revisit records."""
    with temporary_folder(spark, "warc") as warc_dir:
        warc.write(read_corpus_table(spark, data_dir, "pages"), warc_dir)
        records = warc.read(spark, warc_dir).selectExpr(
            "page_id",
            "record_type",
            "record_id",
            "refers_to",
            "length(payload) AS size",
            "sha1(payload) AS digest",
        )
        records = materialize(records)
    return warc.with_originals(records, ["page_id", "size", "digest"]).selectExpr(
        "page_id",
        "bigint(coalesce(original.size, size)) AS payload_bytes",
        "coalesce(original.digest, digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), referred AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referred
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by its matching rule, falling back to similarity with rule-matched URLs."""
    classified_df = url_filter.classify_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_chance"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    tokenizer = ByteBpe.from_file(
        spark, get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return tokenizer.round_trip(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
