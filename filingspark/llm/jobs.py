"""The operators applied to the tables of a folder: ``documents``, ``pages``,
``labels`` and ``embeddings``.

Each function takes the session and the folder and returns one row per document,
page, piece or pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.llm import exact_dedup, hard_negatives, html_text, jaccard, mixing, packing, quality, secrets, simhash, token_counts, token_files, toxicity, whitening
from filingspark.llm.tokens import tokenizer_path
from filingspark.llm.vectors import is_finite
from filingspark.plans.lineage import new_work_dir
from filingspark.sources.tables import read_table

TOKEN_LIMIT = 1024


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text", *columns)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document.  A fifth of the documents, by a checksum of
    their id, is held out: its labels are never used."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    docs = _documents(spark, folder)
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.join(labels, "doc_id").where(~held_out))
    return toxicity.toxicity_scores(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html")).drop("html")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the kinds that stand alone, a checksum of
    their places, and the places of all parts."""
    spans = F.col("spans")
    alone = [kind.name for kind in secrets.KINDS if not kind.weak]
    count = lambda name: F.size(F.filter(spans, lambda s: s["kind"] == name)).cast("bigint").alias(f"n_{name}")
    listed = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.sha2(listed(F.filter(spans, lambda s: s["kind"].isin(alone))), 256)
    return secrets.find_secrets(_documents(spark, folder)).select("doc_id", *map(count, alone), base.alias("base_sha256"), listed(spans).alias("spans"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, with a checksum of each piece's ids."""
    packed = packing.pack(_documents(spark, folder), tokenizer_path("byte_bpe_50k.json"), TOKEN_LIMIT, end_id=0)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, ratios and verdict of the quality rules for every document."""
    found = quality.judged(_documents(spark, folder))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, *[c for c in found.columns if c not in first])


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and which one stays."""
    return exact_dedup.duplicate_groups(_documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the component of near duplicates it is in."""
    found = simhash.near_duplicates(_documents(spark, folder), shingle=3, max_bits=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    counted = token_counts.prefix_token_counts(_documents(spark, folder), tokenizer_path("byte_bpe_50k.json"))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes")
    return counted.select("doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents and lists what the files hold."""
    path = new_work_dir(spark, "token_files")
    token_files.write_token_files(_documents(spark, folder), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return token_files.id_checksums(token_files.read_token_files(spark, path))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return mixing.mix(_documents(spark, folder, "source")).select("doc_id", "size", "source_size", "target", "taken")


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Three hard negatives for each of five positives of every anchor: an embedding whose id is
    divisible by 50.  Every seventh label is moved on by one, as noise."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda c: F.floor(256 * c.cast("double")).cast("double"))
    vectors = read_table(spark, folder, "embeddings").where(is_finite(F.col("embedding")))
    return hard_negatives.hard_negatives(vectors.select("vec_id", moved.alias("label"), whole.alias("vector")), F.col("vec_id") % 50 == 0)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 leading whitened components of every embedding, its entries as whole numbers of 1/64."""
    whole = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    vectors = read_table(spark, folder, "embeddings").where(is_finite(F.col("embedding")))
    return whitening.whitened_components(vectors.select("vec_id", whole.alias("vector")), 32)


def alike_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 percent of their shingles of four words."""
    return jaccard.alike_documents(_documents(spark, folder), shingle=4, percent=85)
