"""Jobs that run each corpus operator on a full table with production settings.

Each table is stored as ``<name>.parquet`` in the data directory. The jobs return counts and digests
for auditing a run; the underlying operators return the actual texts, spans, ids and files.
"""

from __future__ import annotations

import os
import string
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnwatch.llm.dedup.simhash import find_near_duplicate_groups
from earnwatch.llm.licenses.scanning import scan_licenses
from earnwatch.llm.licenses.templates import KEY_PHRASES, TEMPLATES
from earnwatch.llm.quality.ranking import classify_quality
from earnwatch.llm.quality.repetition import judge_repetition
from earnwatch.llm.search.va_file import VectorFile
from earnwatch.llm.tokens import bpe
from earnwatch.llm.tokens.chunks import token_count
from earnwatch.llm.tokens.packing import tokenize_and_split, pack_pieces
from earnwatch.llm.urls.filtering import classify_urls
from earnwatch.llm.urls.links import extract_alias_links
from earnwatch.llm.urls.rules import UrlRules
from earnwatch.llm.warc.reader import read_archives
from earnwatch.llm.warc.writer import extract_page_id, write_archives
from earnwatch.sources.folders import WorkFolder, shared_folder

URL_RULES = UrlRules(
    allow=("com/", "www.example.com/en/"),
    block=("example.com/en/", "net/es/", "net/fr/"),
)
NUM_FOLDS = 5
VECTOR_SCALE = 256
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5
PACKING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and quality rule results."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge_repetition(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "repeat_chars",
        "longest_repeat",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's record metadata.

    Size and digest come from the payload for response records, and from the headers for revisit
    records, which omit the payload. If ``archive_dir`` is not set, the files are deleted on exit.
    """
    if archive_dir is None:
        work_dir = WorkFolder(shared_folder(spark))
        work_dir.create()
        work_dir.remove_at_exit()
        archive_dir = work_dir.path
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    headers = F.col("headers")
    is_response = F.col("record_type") == "response"
    declared_size = F.col("http_headers")["content-length"].cast("long")
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return read_archives(spark, archive_dir).select(
        extract_page_id(headers["warc-record-id"]).alias("page_id"),
        F.when(is_response, F.octet_length("payload"))
        .otherwise(declared_size)
        .alias("payload_bytes"),
        F.when(is_response, _hex_to_base32(F.sha1("payload")))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        "record_type",
        extract_page_id(headers["warc-refers-to"]).alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the URL rules and declared page aliases."""
    pages = read_table(spark, data_dir, "pages")
    classified_df = classify_urls(pages, URL_RULES, extract_alias_links(pages))
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "alias_of"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, with key phrase match positions as a baseline.

    The score is the maximum coverage of any template, or 0 if none matched.
    """

    def concat_labels(spans_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{spans_col}.label")), ",")

    key_phrase_ids = [TEMPLATES.index(phrase) for phrase in KEY_PHRASES]
    scanned_df = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    key_phrase_spans = F.filter(
        "spans", lambda span: span["template"].isin(key_phrase_ids)
    )
    return scanned_df.withColumn("base", key_phrase_spans).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        concat_labels("base").alias("base_labels"),
        concat_labels("spans").alias("labels"),
        F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)).alias("score"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return the top 5 other embeddings by fixed-point inner product."""

    def to_fixed_point(component: Column) -> Column:
        scaled = component.cast("double") * VECTOR_SCALE
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", to_fixed_point).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return VectorFile.build(vectors).search(queries, NUM_NEIGHBOURS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, prediction and held-out test fold flag."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = classify_quality(docs, read_training_labels(spark, data_dir))
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups_df.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing into 2048-token sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer_path = _get_tokenizer_path(tokenizer_dir, ENCODING_TOKENIZER)
    encoded_df = bpe.encode(read_table(spark, data_dir, "documents"), tokenizer_path)
    return bpe.decode(encoded_df.select("doc_id", "ids"), tokenizer_path).select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents, replacing each piece's token ids with a checksum to avoid shuffling them."""
    pieces_df = tokenize_and_split(
        docs, _get_tokenizer_path(tokenizer_dir, PACKING_TOKENIZER)
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_sql_definition(name: str) -> str:
    """Return the DuckDB SQL equivalent of ``archived_pages`` or ``nearest_embeddings``."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def _get_tokenizer_path(folder: str | None, filename: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def _hex_to_base32(hex_col: Column) -> Column:
    """Convert hex to RFC 4648 Base32. The length must be a multiple of 10 (8 Base32 characters)."""
    chunks = F.regexp_extract_all(hex_col, F.lit("(.{10})"))
    digits = F.array_join(
        F.transform(chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    spark_alphabet = string.digits + string.ascii_uppercase[:22]
    return F.translate(digits, spark_alphabet, string.ascii_uppercase + "234567")
