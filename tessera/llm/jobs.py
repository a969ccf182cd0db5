"""Runnable corpus jobs: each takes a session and a warehouse folder and returns a DataFrame.

A job applies one operator to its whole table and derives short digests (counts,
checksums) from the operator's output, so that results can be compared and
stored without the texts themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import (exact_topk, merkle_manifest, mixing, near_duplicates, packing,
                         quality_network, repeated_passages, reply_trees, token_histogram,
                         toxicity_chain, url_rules, vector_groups, whitening)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out() -> Column:
    """A fifth of the documents, by checksum of the id, is held out of every training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_classes(spark: SparkSession, root: str) -> DataFrame:
    """The quality score and class of every document, learned from labels outside the held-out part."""
    docs = _table(spark, root, "documents")
    net = quality_network.fit_quality_network(docs, _table(spark, root, "labels"), ~held_out())
    good = F.col("score") >= quality_network.LEAST_SCORE
    return quality_network.quality_scores(docs, net).select(
        "doc_id", held_out().alias("held_out"), "score", good.cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by category, learned from labels outside the held-out part."""
    docs = _table(spark, root, "documents")
    chain = toxicity_chain.fit_toxicity_chain(docs, _table(spark, root, "labels"), ~held_out())
    return toxicity_chain.toxicity_scores(docs, chain)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place and a checksum of its ids."""
    pieces = packing.power_of_two_pieces(_table(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"),
                         "bucket")


def token_length_totals(spark: SparkSession, root: str) -> DataFrame:
    """Token totals of all documents for every context limit."""
    lengths = token_histogram.encoded_lengths(_table(spark, root, "documents"))
    return token_histogram.length_histogram(lengths)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from each document, beside its source's size and target."""
    mixed = mixing.mix_sources(_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.size("places")).alias("taken"), "source", "places")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format linear conversations and digest what their formatted text reads back as.

    Rows follow one another by ``turn`` (null last, ties by role and text); each
    answers the one before, so a conversation is a tree with a single path.  Rows
    with a null ``conv_id`` are one conversation.
    """
    by_turn = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    place = F.row_number().over(by_turn)
    messages = conversations.select(
        F.col("conv_id").alias("tree_id"), place.alias("id"), "role", "text",
        F.lit(0.0).alias("score")).withColumn("parent_id", F.when(F.col("id") > 1, F.col("id") - 1))
    formatted = reply_trees.format_reply_trees(messages)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for tree, text, spans in zip(*(batch[c].to_pylist() for c in
                                           ("tree_id", "formatted", "loss_spans"))):
                turns = reply_trees.read_turns(text)
                said = "".join(f"{role}\n{body}\n" for role, body in turns)
                loss = "".join(reply_trees.unescaped(text[s["begin"]:s["end"]]) for s in spans)
                rows.append((tree, len(turns), _sha256(said), len(loss), _sha256(loss), len(text)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)] if rows else
                                             [pa.array([], t) for t in DIGEST_TYPES],
                                             names=DIGEST_NAMES)

    return formatted.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, "
                                "loss_chars long, loss_sha256 string, formatted_chars long")


DIGEST_NAMES = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                "formatted_chars"]
DIGEST_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    return vector_groups.group_vectors(_table(spark, root, "embeddings"))


def nearest_by_product(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth embedding with all others."""
    return exact_topk.highest_products(_table(spark, root, "embeddings"),
                                       F.col("vec_id") % 100 == 0)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a checksum of those that stay."""
    cleaned = repeated_passages.remove_repeated_passages(_table(spark, root, "documents"))
    words = F.filter(F.split("doc.text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    kept = F.coalesce(F.array_join(words, " "), F.lit(""))
    return cleaned.select("doc.doc_id", "n_words", "n_removed",
                          F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, root, "documents"))


#: Hosts and paths that are judged before any pattern.
SITES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether the address of every page is allowed, and the rule that decided."""
    sites = spark.createDataFrame(SITES, "host string, path string, verdict string")
    patterns = spark.createDataFrame([(p, url_rules.BLOCK) for p in url_rules.UNWANTED],
                                     "pattern string, verdict string")
    return url_rules.judge_urls(_table(spark, root, "pages"), sites, patterns)


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The proof of every document, and whether it notices a changed text.

    A third of the documents, by checksum of the id, is checked with its text in lower case.
    """
    def leaf(text: Column) -> Column:
        return merkle_manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"),
                                          F.col("n_chars"), text)

    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    leaves = _table(spark, root, "documents").select(
        F.col("lang").alias("tree"), F.col("doc_id").alias("id"), leaf(F.col("text")).alias("leaf"),
        F.when(changed, leaf(lowered)).alias("changed_leaf"))
    siblings = F.flatten(F.transform("proof", lambda s: F.array(s["left"], s["right"])))
    folded = merkle_manifest.fold(F.coalesce("changed_leaf", "leaf"), "proof")
    return (merkle_manifest.merkle_manifest(leaves)
            .select(F.col("id").alias("doc_id"), "leaf", "subroot", "root",
                    merkle_manifest.digest(siblings).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def whitened_components(spark: SparkSession, root: str) -> DataFrame:
    """The leading whitened components of all embeddings, one row each, on a grid of 1/64.

    ``deviation`` is null where it doesn't fit into a long.
    """
    grid = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = _table(spark, root, "embeddings").select("vec_id", F.when(finite, grid).alias("grid"))
    model, error = whitening.fit_whitening(vectors, "grid")
    sums = F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<long>")
    apart = F.zip_with("grid", sums, lambda x, s: x * model.count - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"),
                            lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    rows = whitening.whitened_vectors(vectors, model, "grid").withColumn("deviation", deviation)
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"),
                    F.lit(error).alias("identity_error")))
