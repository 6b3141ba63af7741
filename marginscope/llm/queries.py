"""Each operator applied to its whole table, with what a later job needs to compare results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginscope.llm import (
    byte_pairs,
    embeddings,
    language,
    line_rules,
    metric_tree,
    packing,
    preferences,
    repeated_spans,
    simhash,
    term_grid,
    token_files,
    turn_repair,
)
from marginscope.llm.storage import new_folder, stored, table
from marginscope.llm.tokens import RANKS_FILE, TOKENIZER_FILE, tokenizer_path

# Documents that score less are taken for bad ones.
QUALITY_CUT = 0.3


def document_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    ranks = tokenizer_path(RANKS_FILE)
    encoded = byte_pairs.encode_documents(table(spark, sf_dir, "documents"), ranks)
    return byte_pairs.decode_documents(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as read back from token files: its place, size and checksum."""
    folder = new_folder(spark, "token-files")
    token_files.write_token_files(
        table(spark, sf_dir, "documents"), folder, tokenizer_path(TOKENIZER_FILE)
    )
    return token_files.read_token_files(spark, folder).select(
        "doc_id",
        "start",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document piece in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(table(spark, sf_dir, "documents"), tokenizer_path(TOKENIZER_FILE))
    sized = pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return packing.pack(stored(sized, "token-pieces"))


def _held_out() -> Column:
    """A fifth of all documents, by a checksum of their id, on which models are judged."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def cleaned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's counts, and whether the line rules keep it."""
    return line_rules.clean_documents(table(spark, sf_dir, "documents")).drop("clean_text")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality, scored by a model fitted on labels of four fifths of them."""
    featured = stored(preferences.with_features(table(spark, sf_dir, "documents")), "features")
    labels = table(spark, sf_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    model = preferences.train(featured.where(~_held_out()).join(labels, "doc_id"))
    return preferences.score(featured, model, at_cut=QUALITY_CUT).select(
        "doc_id",
        _held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_CUT).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language, predicted by a model fitted on four fifths of them."""
    docs = table(spark, sf_dir, "documents")
    model = language.train(docs.where(~_held_out()))
    return language.identify(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near-duplicates."""
    prints = simhash.fingerprints(table(spark, sf_dir, "documents"), shingle_words=3)
    grouped = simhash.near_duplicates(stored(prints, "fingerprints"), radius=2)
    return grouped.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector's number of near vectors, its group, and whether it stands for the group."""
    return embeddings.near_vectors(table(spark, sf_dir, "embeddings"), threshold=0.9).withColumn(
        "kept", F.col("vec_id") == F.col("component_id")
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's words that no earlier document has in the same sequence of 13."""
    cleaned = repeated_spans.remove_repeated_spans(
        table(spark, sf_dir, "documents").select("doc_id", "text"), stored
    )
    # The words again, whatever white space the text had between them.
    words = F.trim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("row.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def closest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors with the highest integer product for every fiftieth vector."""
    vectors = table(spark, sf_dir, "embeddings").select(
        "vec_id",
        # Flooring would turn components that are not finite into numbers.
        F.transform(
            "embedding",
            lambda x: F.when(F.abs(x) < 2.0**31, F.floor(256 * x.cast("double")).cast("double")).otherwise(x),
        ).alias("components"),
    )
    return metric_tree.highest_products(vectors, vectors.where("vec_id % 50 = 0"), count=5)


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item, which may have leaked from it."""
    return term_grid.rank_documents(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), count=10
    )


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's faults, its cheapest repair, and a digest of the repaired turns."""
    repaired = turn_repair.repair_turns(turns, conversations)
    digests = turn_repair.text_digests(repaired.turns)
    return repaired.report.join(digests, "conv_id", "left").select(
        *repaired.report.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
